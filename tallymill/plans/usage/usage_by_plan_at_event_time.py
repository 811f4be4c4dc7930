"""Weekly usage by the account's plan at event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import null_to_unknown
from tallymill.functions.dates import week_of
from tallymill.operators.as_of import as_of_join
from tallymill.plans.inputs import build_plan_entries, read_valid_usage_log
from tallymill.sources.tables import read_table


def usage_by_plan_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly events and active accounts by the account's plan as of each event.

    Events from deleted accounts are labeled ``closed``, and those with no plan on record ``unknown``.

    Joining on the current plan would reattribute an account's history on every upgrade. Returns one row
    per ``week_start`` and ``plan_name``; an account that changes plan mid-week can be active in both.
    """
    events = read_valid_usage_log(spark, data_dir, "account_id").select(
        "event_id", "account_id", "event_ts"
    )
    plan_history = build_plan_entries(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "account_changes"),
    )
    with_plan = as_of_join(
        events,
        plan_history.drop("received_ts"),
        on="account_id",
        fact_order=("event_ts", "event_id"),
        entry_order=("entry_ts", "change_id"),
    )
    plan_name = F.when(F.col("closed"), "closed").otherwise(
        null_to_unknown("plan_name")
    )
    return with_plan.groupBy(
        week_of("event_ts").alias("week_start"), plan_name.alias("plan_name")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("account_id").alias("active_accounts"),
    )
