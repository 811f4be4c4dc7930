"""Streaming alerts for high error rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import is_event, platform_or_unknown
from tallymill.functions.dates import day_of, month_of, time_bucket_start
from tallymill.functions.numbers import safe_divide, sum_if, sums
from tallymill.sources.incremental import append_new_ids, merge_into
from tallymill.sources.store import Store, Table
from tallymill.streaming.runner import read_event_stream, run_stream

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
MIN_ERRORS = 2
MIN_ERROR_PERCENT = 20

SEEN_IDS = Table(
    "seen_ids",
    """received_day date, quarter timestamp_ntz, platform string, is_error boolean, id_block bigint,
    id_mask bigint, week date""",
    partition_by="week",
    rebalance=False,
)
WINDOW_SCHEMA = """window_start timestamp_ntz, platform string, window_end timestamp_ntz,
    event_count bigint, error_count bigint"""
WINDOWS = Table("error_windows", f"{WINDOW_SCHEMA}, month date", partition_by="month")
ALERTS = Table(
    "error_alerts",
    f"{WINDOW_SCHEMA}, error_rate double, month date",
    partition_by="month",
)


def stream_error_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of one-hour sliding windows in which a platform's error rate is at least 20%.

    Windows slide every 15 minutes and need at least two errors to trigger an alert. Counts are
    stored for all windows, so late-arriving events can raise, update or retract an alert.
    """
    events = read_event_stream(
        spark,
        data_dir,
        platform_or_unknown().alias("platform"),
        is_event("error").alias("is_error"),
    )
    return run_stream(events, output_dir, _update_alerts).read(ALERTS).drop("month")


def _update_alerts(store: Store, batch: DataFrame) -> None:
    time_buckets = {
        "received_day": day_of("received_ts"),
        "quarter": time_bucket_start("event_ts", SLIDE_MINUTES),
    }
    bucketed_events = batch.withColumns(time_buckets).drop("received_ts", "event_ts")
    new_ids = append_new_ids(
        store, SEEN_IDS, bucketed_events, "event_id", ranges=["received_day"]
    ).rows
    # Pre-aggregate by 15-minute bucket so that counts, not events, are replicated into four overlapping windows.
    new_event_count = F.bit_count("id_mask")
    bucket_counts = new_ids.groupBy("platform", "quarter").agg(
        F.sum(new_event_count).alias("event_count"),
        sum_if("is_error", new_event_count).alias("error_count"),
    )
    sliding_window = F.window(
        "quarter", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
    )
    increments = bucket_counts.withColumn("window", sliding_window).withColumns(
        {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "month": month_of("window.start"),
        }
    )
    windows = merge_into(store, WINDOWS, increments, _sum_window_counts)

    error_count = F.col("error_count")
    event_count = F.col("event_count")
    alerts = windows.rows.filter(
        (error_count >= MIN_ERRORS)
        & (100 * error_count >= MIN_ERROR_PERCENT * event_count)
    )
    store.replace(
        ALERTS,
        alerts.withColumn("error_rate", safe_divide(error_count, event_count)),
        windows.partitions,
    )


def _sum_window_counts(windows: DataFrame) -> DataFrame:
    return windows.groupBy("month", "window_start", "window_end", "platform").agg(
        *sums("event_count", "error_count")
    )
