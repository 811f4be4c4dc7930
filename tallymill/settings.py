"""Tuning settings, read from the Spark session config and set with ``--conf``. None affects results."""

from pyspark.sql import SparkSession

BROADCAST_MAX_BYTES = "spark.tallymill.broadcastMaxBytes"
MIN_SLICE_ROWS = "spark.tallymill.minSliceRows"
FEED_BATCHES = "spark.tallymill.feedBatches"
STREAM_FILES_PER_BATCH = "spark.tallymill.stream.filesPerBatch"
STREAM_POLL_SECONDS = "spark.tallymill.stream.pollSeconds"

DEFAULTS = {
    BROADCAST_MAX_BYTES: 64 * 1024 * 1024,
    MIN_SLICE_ROWS: 10_000,
    FEED_BATCHES: 3,
    STREAM_FILES_PER_BATCH: 10_000,
    STREAM_POLL_SECONDS: 0,
}

ZERO_ALLOWED_SETTINGS = {BROADCAST_MAX_BYTES, STREAM_POLL_SECONDS}

SHARES_PER_PARTITION = 4
MAX_SHARES = 32_768


def get(spark: SparkSession, key: str) -> int:
    """Return a setting's validated value from the session config, or its default."""
    value = int(spark.conf.get(key, str(DEFAULTS[key])))
    min_value = 0 if key in ZERO_ALLOWED_SETTINGS else 1
    if value < min_value:
        raise ValueError(f"{key} must be at least {min_value}, not {value}")
    return value


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    adaptive_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(adaptive_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def share_count(spark: SparkSession) -> int:
    """Return the number of equal shares a table is split into; a key exceeding one share is a hot key."""
    return min(SHARES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SHARES)
