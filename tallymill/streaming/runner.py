"""Helpers for running streaming queries that write to a store."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallymill import settings
from tallymill.functions.cleaning import has_valid_event_time
from tallymill.functions.dates import day_of, week_of
from tallymill.sources.feeds import ApplyBatch, commit_batch
from tallymill.sources.incremental import deduplicate_batch
from tallymill.sources.store import Store, Table
from tallymill.sources.tables import read_stream, schema_errors

SEEN_IDS = Table(
    "seen_ids",
    "received_day date, id_block bigint, id_mask bigint, week date",
    partition_by="week",
    rebalance=False,
)


def read_event_stream(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Stream log rows with a valid event time, selecting their id, both timestamps, event ``week`` and ``columns``."""
    events = read_stream(spark, data_dir, "usage_log").filter(has_valid_event_time())
    return events.select(
        "event_id",
        "received_ts",
        "event_ts",
        week_of("event_ts").alias("week"),
        *columns,
    )


def deduplicate_event_batch(store: Store, batch: DataFrame) -> DataFrame:
    """Deduplicate a :func:`read_event_stream` batch against itself and earlier batches, and record its new ids."""
    with_received_day = batch.withColumn("received_day", day_of("received_ts")).drop(
        "received_ts"
    )
    return deduplicate_batch(
        store, SEEN_IDS, with_received_day, "event_id", "received_day"
    )


def run_stream(
    stream: DataFrame,
    output_dir: str | None,
    apply_batch: ApplyBatch,
    mode: str = "append",
) -> Store:
    """Apply and commit each micro-batch, resuming from the checkpoint in the output folder.

    Returns once all available files are processed. If ``spark.tallymill.stream.pollSeconds`` is set,
    it polls for new files until the query is stopped.
    """
    spark = stream.sparkSession
    store = Store(spark, output_dir)
    poll_seconds = settings.get(spark, settings.STREAM_POLL_SECONDS)
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, _batch_id: commit_batch(store, batch, apply_batch)
    )
    query = (
        writer.outputMode(mode)
        .trigger(**trigger)
        .option("checkpointLocation", f"{store.root}/_stream")
        .start()
    )
    try:
        with schema_errors():
            query.awaitTermination()
    finally:
        query.stop()
    return Store(spark, store.root)
