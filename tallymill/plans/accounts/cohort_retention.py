"""Weekly cohort retention matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import scalar_aggregate
from tallymill.functions.dates import explode_weeks, week_of
from tallymill.functions.numbers import safe_divide
from tallymill.plans.inputs import read_valid_usage_log
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import read_table


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly sign-up cohort's retention rate for every week the log covers from sign-up onward.

    ``week_index`` is the number of weeks since sign-up, so cohorts can be compared at the same age.
    Returns one row per ``cohort_week`` and ``week_index``; ``retained`` is 0 if no account was active.
    """
    account_cohorts = read_table(spark, data_dir, "accounts").select(
        "account_id", week_of("signup_ts").alias("cohort_week")
    )
    active_weeks = (
        read_valid_usage_log(spark, data_dir)
        .select("account_id", week_of("event_ts").alias("week"))
        .distinct()
    )
    # Visitors without a cohort do not count toward retention, but are needed to find the log's date range.
    activity = active_weeks.join(account_cohorts, "account_id", "left")
    retained = checkpoint(
        activity.groupBy("cohort_week", "week").agg(F.count("*").alias("retained"))
    )

    first_week = scalar_aggregate(retained, F.min("week"))
    last_week = scalar_aggregate(retained, F.max("week"))
    cohort_sizes = account_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    week_spine = cohort_sizes.withColumn(
        "week", explode_weeks(F.greatest("cohort_week", first_week), last_week)
    )
    matrix = week_spine.join(retained, ["cohort_week", "week"], "left").fillna(
        {"retained": 0}
    )
    return matrix.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_index"),
        "cohort_size",
        "retained",
        safe_divide("retained", "cohort_size").alias("retention_rate"),
    )
