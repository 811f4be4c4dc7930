"""Incrementally refresh the daily usage summary, including late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import has_valid_event_time, platform_or_unknown
from tallymill.functions.dates import day_of, is_in_dates, week_of
from tallymill.functions.numbers import sum_if
from tallymill.operators.distinct import build_id_bitmaps, merge_bitmaps
from tallymill.sources.feeds import new_rows, ingest_feed
from tallymill.sources.incremental import get_affected_partitions
from tallymill.sources.store import Store, Table

SUMMARY_KEYS = ["event_day", "platform"]

EVENT_IDS = Table(
    "event_ids",
    "event_day date, platform string, is_late boolean, id_block bigint, id_mask bigint, event_week date",
    partition_by="event_week",
    rebalance=False,
)
VISITORS = Table(
    "visitors",
    """event_day date, platform string, device_id string, account_id bigint,
    last_received_ts timestamp_ntz, event_week date""",
    partition_by="event_week",
    rebalance=False,
)
DAILY_USAGE = Table(
    "daily_usage",
    """event_day date, platform string, event_count bigint, devices bigint, active_accounts bigint,
    late_events bigint, last_received_ts timestamp_ntz""",
    partition_by="event_day",
    rebalance=False,
)


def daily_usage_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new log files into the stored summary by event day and platform, and return the summary.

    Each batch overwrites only the affected day partitions, so a late event updates the day it occurred.
    A rerun resumes after the last completed batch.

    Returns one row per ``event_day`` and ``platform``, with ``event_count``, exact distinct ``devices``
    and ``active_accounts``, ``late_events`` (received on a later day) and ``last_received_ts``.
    """
    store = Store(spark, output_dir)
    with new_rows(store, data_dir, "usage_log") as log:
        columns = (
            "event_id",
            "received_ts",
            "event_ts",
            "device_id",
            "account_id",
            platform_or_unknown().alias("platform"),
        )
        ingest_feed(
            store,
            log.filter(has_valid_event_time()).select(*columns),
            ["event_id"],
            refresh_days,
        )
    return store.read(DAILY_USAGE)


def refresh_days(store: Store, log_batch: DataFrame) -> None:
    """Merge a batch of log rows into the summary. Rows must have a valid event time and a ``platform``.

    Exact distinct counts are not additive, so each batch stores two sets per day: its event ids, as
    bitmaps, and its visitors. Each affected day is recomputed from the union of its sets, which is
    much smaller than the raw events and is unaffected by duplicate events or replayed batches.
    """
    events = log_batch.withColumns(
        {
            "event_week": week_of("event_ts"),
            "event_day": day_of("event_ts"),
            "is_late": day_of("received_ts") > day_of("event_ts"),
        }
    )
    appended_ids = store.append(
        EVENT_IDS,
        build_id_bitmaps(events, ["event_week", *SUMMARY_KEYS, "is_late"], "event_id"),
    )
    if not appended_ids.partitions:
        return
    by_visitor = events.groupBy("event_week", *SUMMARY_KEYS, "device_id", "account_id")
    store.append(
        VISITORS, by_visitor.agg(F.max("received_ts").alias("last_received_ts"))
    )

    affected_days = get_affected_partitions(appended_ids.rows, DAILY_USAGE)
    is_affected = is_in_dates("event_day", affected_days)
    summary_inputs = (
        store.read(table, appended_ids.partitions).filter(is_affected)
        for table in (EVENT_IDS, VISITORS)
    )
    store.replace(
        DAILY_USAGE,
        _aggregate_daily_usage(*summary_inputs).repartition(
            len(affected_days), "event_day"
        ),
        affected_days,
    )


def _aggregate_daily_usage(event_ids: DataFrame, visitors: DataFrame) -> DataFrame:
    events_per_block = F.bit_count("id_mask")
    event_counts = (
        merge_bitmaps(event_ids, [*SUMMARY_KEYS, "is_late"])
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.sum(events_per_block).alias("event_count"),
            sum_if("is_late", events_per_block).alias("late_events"),
        )
    )
    visitor_counts = visitors.groupBy(*SUMMARY_KEYS).agg(
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("account_id").alias("active_accounts"),
        F.max("last_received_ts").alias("last_received_ts"),
    )
    return event_counts.join(visitor_counts, SUMMARY_KEYS)
