"""Streaming hourly event counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import event_name
from tallymill.functions.dates import month_of, time_bucket_start
from tallymill.functions.numbers import safe_divide, sums
from tallymill.sources.incremental import merge_into
from tallymill.sources.store import Store, Table
from tallymill.streaming.runner import (
    read_event_stream,
    run_stream,
    deduplicate_event_batch,
)

HOURLY_USAGE = Table(
    "hourly_usage",
    """hour_start timestamp_ntz, event_name string, event_count bigint, signed_in_events bigint,
    timed_events bigint, total_response_ms double, month date""",
    partition_by="month",
)


def stream_hourly_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of event counts, signed-in event counts and mean response time by hour and event name.

    Hours are based on event time. Late-arriving events update the hour they occurred in, and duplicates count once.
    """
    events = read_event_stream(
        spark,
        data_dir,
        event_name().alias("event_name"),
        F.col("account_id").isNotNull().alias("signed_in"),
        F.when(F.col("response_ms") >= 0, F.col("response_ms")).alias("response_ms"),
    )
    hourly_usage = run_stream(events, output_dir, _update_hourly_usage).read(
        HOURLY_USAGE
    )
    mean_response_ms = safe_divide("total_response_ms", "timed_events").alias(
        "mean_response_ms"
    )
    return hourly_usage.select(
        "hour_start", "event_name", "event_count", "signed_in_events", mean_response_ms
    )


def _update_hourly_usage(store: Store, batch: DataFrame) -> None:
    new_events = deduplicate_event_batch(store, batch)
    increments = new_events.select(
        month_of("event_ts").alias("month"),
        time_bucket_start("event_ts", 60).alias("hour_start"),
        "event_name",
        F.lit(1).alias("event_count"),
        F.col("signed_in").cast("int").alias("signed_in_events"),
        F.col("response_ms").isNotNull().cast("int").alias("timed_events"),
        F.col("response_ms").cast("double").alias("total_response_ms"),
    )
    merge_into(store, HOURLY_USAGE, increments, _sum_hourly_usage)


def _sum_hourly_usage(hours: DataFrame) -> DataFrame:
    return hours.groupBy("month", "hour_start", "event_name").agg(
        *sums("event_count", "signed_in_events", "timed_events", "total_response_ms")
    )
