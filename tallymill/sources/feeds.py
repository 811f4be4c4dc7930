"""Incremental ingestion of a raw table's new files into a store, batched by day."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.functions.dates import day_of, is_in_dates
from tallymill.functions.numbers import null_to_zero
from tallymill.operators.lookup import lookup_join, estimate_row_bytes
from tallymill.sources.scratch import short_lived_stages, stage
from tallymill.sources.store import Store, Table
from tallymill.sources.tables import (
    validate_nested_fields,
    list_files,
    read_validated_files,
    schema_errors,
)

ApplyBatch = Callable[[Store, DataFrame], None]

INGESTED_FILES = Table(
    "taken_files", "path string, length bigint, modified_micros bigint"
)


@contextmanager
def new_rows(
    store: Store, data_dir: str, name: str, nested: bool = False
) -> Iterator[DataFrame]:
    """Yield the rows of raw table files added or modified since the store's last successful ingestion.

    Cost scales with the data delivered since the last run. A missing or mistyped column raises
    ``SchemaError``; ``nested`` adds a pass to check for missing struct fields. If the block exits without
    an error, the files are marked as ingested in the same commit as its pending writes.
    """
    files = list_files(store.spark, data_dir, name)
    if store.folders(INGESTED_FILES):
        files = stage(
            files.join(store.read(INGESTED_FILES), files.columns, "left_anti")
        )
    path_bytes = null_to_zero(F.sum(F.octet_length("path") + estimate_row_bytes(1)))
    min_mtime, max_mtime, lookup_bytes = files.agg(
        F.min("modified_micros"), F.max("modified_micros"), path_bytes
    ).first()
    df = read_validated_files(store.spark, data_dir, name, min_mtime, max_mtime)
    with schema_errors():
        if nested:
            validate_nested_fields(df, name)
        # Filter by path: the mtime range may include files already ingested or added after the listing.
        yield lookup_join(
            df, files.select("path"), "path", "left_semi", lookup_bytes
        ).drop("path")
    if min_mtime is not None:
        store.append(INGESTED_FILES, files)
        store.commit()


def has_rewritten_files(store: Store, data_dir: str, name: str) -> bool:
    """Return whether any ingested file has since been modified, so its rows may be redelivered."""
    if not store.folders(INGESTED_FILES):
        return False
    files = list_files(store.spark, data_dir, name)
    ingested = store.read(INGESTED_FILES)
    return (
        not files.join(ingested, files.columns, "left_anti")
        .join(ingested, "path", "left_semi")
        .isEmpty()
    )


def ingest_feed(
    store: Store, feed: DataFrame, id_columns: list[str], apply_batch: ApplyBatch
) -> None:
    """Ingest a feed in ``spark.tallymill.feedBatches`` batches of consecutive ``received_ts`` days.

    The feed is staged once before the first commit, so it should contain only the required columns.
    Each commit records a fingerprint of ``id_columns`` per day. A rerun resumes after the last commit
    and reprocesses days whose fingerprint changed, so ``apply_batch`` must ignore rows already applied.
    """
    with short_lived_stages():
        # Parquet page skipping works on dates, but not on timestamps without a time zone.
        staged_feed = stage(
            feed.withColumn("_day", day_of("received_ts")).sortWithinPartitions("_day")
        )
        by_day = staged_feed.groupBy(F.col("_day").cast("string").alias("day"))
        # Safe to collect: there is only one small row per day.
        day_stats = sorted(
            by_day.agg(
                _fingerprint(id_columns).alias("mark"), F.count("*").alias("rows")
            ).collect()
        )
        pending_days = [
            row
            for row in day_stats
            if store.notes.get(f"received {row.day}") != row.mark
        ]
        for batch in _split_evenly(
            pending_days, settings.get(store.spark, settings.FEED_BATCHES)
        ):
            in_batch = is_in_dates("_day", [row.day for row in batch])
            store.notes.update({f"received {row.day}": row.mark for row in batch})
            commit_batch(store, staged_feed.filter(in_batch).drop("_day"), apply_batch)


def commit_batch(store: Store, batch: DataFrame, apply_batch: ApplyBatch) -> None:
    """Apply one batch and commit its writes atomically."""
    with short_lived_stages():
        apply_batch(store, batch)
    store.commit()


def _fingerprint(id_columns: list[str]) -> Column:
    """Return an aggregate expression for a short, order-independent fingerprint of the rows."""
    row_hash = F.xxhash64(*id_columns)
    # Duplicates cancel out in the XOR but still affect the sum, whose hashes are shifted to avoid overflow.
    parts = F.count("*"), F.bit_xor(row_hash), F.sum(F.shiftright(row_hash, 40))
    return F.concat_ws(":", *(part.cast("string") for part in parts))


def _split_evenly(days: list[Row], num_batches: int) -> list[list[Row]]:
    """Split ``days`` into contiguous batches with roughly equal row counts."""
    batches = defaultdict(list)
    cumulative_rows = 0
    total_rows = sum(day.rows for day in days)
    for day in days:
        batches[cumulative_rows * num_batches // total_rows].append(day)
        cumulative_rows += day.rows
    return list(batches.values())
