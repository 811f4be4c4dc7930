"""Monthly transitions between plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import null_to_unknown
from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import day_of, month_of
from tallymill.operators.ordered import last_before
from tallymill.plans.inputs import build_plan_entries
from tallymill.plans.loads.account_plan_history import (
    build_plan_timeline,
    find_plan_transitions,
)
from tallymill.sources.tables import read_table


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades, closures and reopenings by month, source plan and target plan.

    ``mean_days_before`` is the average number of calendar days spent on the previous plan. Closed
    accounts use the plan label ``closed``. Changes that repeat the current plan are ignored.
    """
    entries = build_plan_entries(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "account_changes"),
    )
    timeline = build_plan_timeline(entries)
    transitions = timeline.scan(
        find_plan_transitions(timeline), since_ts=last_before("entry_ts")
    )
    return (
        transitions.filter(all_not_null("since_ts"))
        .groupBy(
            month_of("entry_ts").alias("month_start"),
            _plan_label(F.col("previous")).alias("from_plan"),
            _plan_label(F.col("state")).alias("to_plan"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("account_id").alias("account_count"),
            F.avg(F.datediff(day_of("entry_ts"), day_of("since_ts"))).alias(
                "mean_days_before"
            ),
        )
    )


def _plan_label(state: Column) -> Column:
    return F.when(state["closed"], "closed").otherwise(
        null_to_unknown(state["plan_name"])
    )
