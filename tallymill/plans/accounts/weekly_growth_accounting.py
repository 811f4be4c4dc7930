"""New, retained, reactivated and churned accounts per week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import explode_weeks, week_of
from tallymill.plans.inputs import read_valid_usage_log
from tallymill.sources.scratch import checkpoint


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split weekly active accounts into new, retained and reactivated, and count churned accounts.

    Accounts active the previous week count as ``kept_accounts`` if active again, else as ``lost_accounts``.

    A flat total can hide churn that is offset by new accounts. Returns one row per ``week_start``,
    without gaps. An account is new in the week it first appears in the log, regardless of sign-up date.
    """
    log = read_valid_usage_log(spark, data_dir, "account_id")
    active_weeks = log.select(
        "account_id", week_of("event_ts").alias("week_start")
    ).distinct()
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("account_id").orderBy("week_start")
    )
    days_since_active = F.col("days_away")
    weekly_counts = checkpoint(
        active_weeks.withColumn(
            "days_away", F.datediff("week_start", previous_active_week)
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_accounts"),
            F.count_if(days_since_active.isNull()).alias("new_accounts"),
            F.count_if(days_since_active == 7).alias("kept_accounts"),
            F.count_if(days_since_active > 7).alias("returned_accounts"),
        )
    )
    week_spine = weekly_counts.select(
        explode_weeks(F.min("week_start"), F.max("week_start")).alias("week_start")
    )
    previous_counts = weekly_counts.select(
        F.date_add("week_start", 7), "active_accounts"
    ).toDF("week_start", "before")
    gap_filled = (
        week_spine.join(weekly_counts, "week_start", "left")
        .join(previous_counts, "week_start", "left")
        .fillna(0)
    )
    return gap_filled.withColumn(
        "lost_accounts", F.col("before") - F.col("kept_accounts")
    ).drop("before")
