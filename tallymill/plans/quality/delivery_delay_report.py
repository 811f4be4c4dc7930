"""Report event delivery latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import platform_or_unknown
from tallymill.functions.dates import day_of, interval_minutes
from tallymill.functions.numbers import safe_divide, sum_if
from tallymill.operators.distinct import count_distinct_ids
from tallymill.plans.inputs import read_valid_usage_log

# Output columns, mapped to their maximum delay in minutes.
DELAY_THRESHOLDS_MINUTES = {
    "within_minute": 1,
    "within_hour": 60,
    "within_day": 24 * 60,
    "within_3_days": 3 * 24 * 60,
}


def delivery_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of events that arrived within each delay threshold, per day and platform.

    This shows how long late data keeps changing a day's metrics, and which platform or outage causes it.
    """
    delay = F.col("received_ts") - F.col("event_ts")
    events = read_valid_usage_log(spark, data_dir).select(
        "event_id",
        day_of("event_ts").alias("event_day"),
        platform_or_unknown().alias("platform"),
        *(
            (delay <= interval_minutes(threshold)).alias(name)
            for name, threshold in DELAY_THRESHOLDS_MINUTES.items()
        ),
    )
    counts = count_distinct_ids(
        events, ["event_day", "platform", *DELAY_THRESHOLDS_MINUTES], events="event_id"
    )
    shares = (
        safe_divide(sum_if(name, "events"), F.sum("events")).alias(name)
        for name in DELAY_THRESHOLDS_MINUTES
    )
    return counts.groupBy("event_day", "platform").agg(
        F.sum("events").alias("event_count"), *shares
    )
