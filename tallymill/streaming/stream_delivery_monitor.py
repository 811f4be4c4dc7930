"""Streaming delivery health metrics for the usage log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import platform_or_unknown, event_time_status
from tallymill.functions.dates import interval_minutes, month_of
from tallymill.sources.incremental import merge_into
from tallymill.sources.store import Store, Table
from tallymill.sources.tables import read_stream
from tallymill.streaming.runner import run_stream

LATE_MINUTES = 60

COUNT_COLUMNS = [
    "delivered_rows",
    "late_rows",
    "stale_rows",
    "future_rows",
    "timeless_rows",
]
DELIVERIES = Table(
    "hourly_deliveries",
    f"hour_start timestamp_ntz, platform string, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, month date",
    partition_by="month",
)


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain row counts per arrival hour and platform, including how many were late or had an invalid event time.

    This monitors ingestion, not business activity, so duplicates are counted. Late rows are over an hour
    old but still valid; rows with a stale, future or missing event time are excluded from reports.

    Since there are no ids to track, the counts are kept in Spark's state store: one small row per hour
    and platform.
    """
    time_status = event_time_status()
    is_late = (time_status == "ok") & (
        F.col("event_ts") < F.col("received_ts") - interval_minutes(LATE_MINUTES)
    )
    hourly_counts = (
        read_stream(spark, data_dir, "usage_log")
        .groupBy(
            F.window("received_ts", "1 hour"), platform_or_unknown().alias("platform")
        )
        .agg(
            F.count("*").alias("delivered_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.count_if(time_status == "stale").alias("stale_rows"),
            F.count_if(time_status == "future").alias("future_rows"),
            F.count_if(time_status == "no_time").alias("timeless_rows"),
        )
        .withColumns(
            {"hour_start": F.col("window.start"), "month": month_of("window.start")}
        )
    )
    return (
        run_stream(hourly_counts, output_dir, _upsert_hourly_counts, mode="update")
        .read(DELIVERIES)
        .drop("month")
    )


def _upsert_hourly_counts(store: Store, changed_hours: DataFrame) -> None:
    merge_into(store, DELIVERIES, changed_hours, _get_latest_counts)


def _get_latest_counts(hours: DataFrame) -> DataFrame:
    """Return the latest counts per hour and platform. Counts only increase, so taking the max makes replays idempotent."""
    return hours.groupBy("month", "hour_start", "platform").agg(
        *(F.max(name).alias(name) for name in COUNT_COLUMNS)
    )
