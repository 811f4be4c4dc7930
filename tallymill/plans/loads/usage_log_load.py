"""Load the raw usage log into a cleaned table partitioned by day and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import cleaning
from tallymill.functions.dates import day_of, month_of
from tallymill.functions.numbers import null_to_zero
from tallymill.operators.distinct import deduplicate_with_counts
from tallymill.operators.lookup import lookup_join
from tallymill.sources.feeds import has_rewritten_files, new_rows
from tallymill.sources.incremental import pop_matching_rows
from tallymill.sources.scratch import short_lived_stages, stage
from tallymill.sources.store import Store, Table
from tallymill.sources.tables import declared_schema, read_table, enforce_not_null

EVENTS = Table(
    "events",
    f"{declared_schema('usage_log')}, platform string, page string, copies bigint, event_day date",
    partition_by="event_day",
    rebalance=False,
)
QUARANTINE = Table(
    "quarantined_events",
    f"{declared_schema('usage_log')}, copies bigint, verdict string, received_month date",
    partition_by="received_month",
)


def usage_log_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, clean and store events by day, quarantining those with invalid timestamps in raw form.

    A file with a missing or mistyped column is rejected. Each run loads new files into both tables in
    one commit, so a rerun or interruption never duplicates an event within or across the tables.
    New events are appended. A day's partition is rewritten only if one of its events is redelivered.

    Returns every stored event in cleaned form, with the number of ``copies`` of it in the log and
    its ``verdict``: ``ok``, ``no_time``, ``future`` or ``stale``.
    """
    store = Store(spark, output_dir)
    with new_rows(
        store, data_dir, "usage_log", nested=True
    ) as log, short_lived_stages():
        if recount := has_rewritten_files(store, data_dir, "usage_log"):
            # A rewritten file's previous contents are unknown, so recount its events' copies across all files.
            event_ids = stage(log.distinct()).select("event_id")
            log = lookup_join(
                read_table(spark, data_dir, "usage_log"),
                event_ids,
                "event_id",
                "left_semi",
            )
        load_events(store, enforce_not_null(log, "event_id", "received_ts"), recount)

    accepted = store.read(EVENTS).withColumn("verdict", F.lit("ok"))
    rejected = _clean_events(store.read(QUARANTINE)).withColumn(
        "event_day", day_of("event_ts")
    )
    attribute_columns = [
        "event_day",
        "account_id",
        "device_id",
        "event_name",
        "country",
        "platform",
        "page",
    ]
    columns = ["event_id", *attribute_columns, "copies", "verdict"]
    return accepted.select(columns).union(rejected.select(columns))


def load_events(store: Store, log: DataFrame, recount: bool = False) -> None:
    """Upsert events from raw log rows, incrementing stored ``copies`` counts or, with ``recount``, replacing them."""

    def upsert_events(table: Table, raw_rows: DataFrame, events: DataFrame) -> None:
        if store.folders(table):
            stored_counts = pop_matching_rows(
                store, table, raw_rows, "event_id", "copies"
            ).toDF("event_id", "earlier")
            if not recount:
                events = lookup_join(events, stored_counts, "event_id").withColumn(
                    "copies", F.col("copies") + null_to_zero("earlier")
                )
        store.append(table, events)

    classified = log.withColumn("verdict", cleaning.event_time_status())
    is_valid = F.col("verdict") == "ok"
    valid_rows = (
        classified.filter(is_valid)
        .drop("verdict")
        .withColumn("event_day", day_of("event_ts"))
    )
    upsert_events(
        EVENTS,
        valid_rows,
        _clean_events(
            deduplicate_with_counts(valid_rows, "event_id", together="event_day")
        ),
    )
    invalid_rows = classified.filter(~is_valid).withColumn(
        "received_month", month_of("received_ts")
    )
    upsert_events(
        QUARANTINE,
        invalid_rows,
        invalid_rows.groupBy(*invalid_rows.columns).agg(F.count("*").alias("copies")),
    )


def _clean_events(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "event_name": cleaning.event_name(),
            "country": cleaning.country_or_unknown(),
            "platform": cleaning.platform_or_unknown(),
            "page": cleaning.page(),
        }
    )
