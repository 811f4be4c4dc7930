"""Active accounts over rolling 1-, 7- and 28-day windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import day_of, explode_days
from tallymill.functions.numbers import explode_range, safe_divide, sum_if
from tallymill.plans.inputs import read_valid_usage_log
from tallymill.sources.scratch import checkpoint

WINDOW_DAYS = (1, 7, 28)


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of distinct accounts active in the trailing 1, 7 and 28 days.

    Each account is counted only by its latest active day, which makes counts additive and avoids
    exploding accounts into 28 windows. An active day is valid until the next one, for at most 28 days.

    Returns one row per ``report_day``, including days with no activity. ``stickiness`` is the ratio
    of the 1-day count to the 28-day count.
    """
    log = read_valid_usage_log(spark, data_dir, "account_id")
    active_days = log.select("account_id", day_of("event_ts").alias("day")).distinct()
    next_active_day = F.lead("day").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    validity_days = F.least(F.datediff(next_active_day, "day"), F.lit(max(WINDOW_DAYS)))
    interval_counts = checkpoint(
        active_days.withColumn("stands_for", validity_days)
        .groupBy("day", "stands_for")
        .count()
    )

    counts_by_age = interval_counts.withColumn(
        "age", explode_range(F.lit(0), F.col("stands_for") - 1)
    )
    date_spine = interval_counts.select(
        explode_days(F.min("day"), F.max("day")).alias("report_day")
    )
    return (
        date_spine.join(
            counts_by_age.withColumn("report_day", F.date_add("day", "age")),
            "report_day",
            "left",
        )
        .groupBy("report_day")
        .agg(
            *(
                sum_if(F.col("age") < days, "count").alias(f"active_{days}d")
                for days in WINDOW_DAYS
            )
        )
        .withColumn("stickiness", safe_divide("active_1d", "active_28d"))
    )
