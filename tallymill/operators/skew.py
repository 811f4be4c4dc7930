"""Data skew detection: find hot keys and compute their salt factors."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.functions.columns import scalar_aggregate

SAMPLE_ROWS_PER_SHARE = 100

# Maps a salt factor (the number of tasks to split a key across) to the hashes of its hot keys.
HotKeys = dict[int, list[int]]


def get_row_count_and_skew_threshold(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum number of rows one task should process for a single key."""
    spark, row_count = df.sparkSession, df.count()
    return row_count, max(
        -(-row_count // settings.share_count(spark)),
        settings.get(spark, settings.MIN_SLICE_ROWS),
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash a key of any type, including null. A collision only causes a cold key to be treated as hot."""
    return F.xxhash64(F.lit(",".join(keys)), *keys)


def find_hot_keys(df: DataFrame, *key_lists: Sequence[str]) -> list[HotKeys]:
    """Find the keys that exceed the skew threshold for each list of key columns, in a single pass.

    Counts come from a sample, so they may affect partitioning but must never affect results. Only
    the hot keys' hashes are collected to the driver, at most ``settings.share_count`` per key list.
    """
    spark = df.sparkSession
    min_slice_rows = settings.get(spark, settings.MIN_SLICE_ROWS)
    fraction = min(1.0, SAMPLE_ROWS_PER_SHARE / min_slice_rows)
    sample = df.select(F.array(*map(key_hash, key_lists)).alias("hashes")).sample(
        fraction, seed=0
    )
    counts = (
        sample.select(F.posexplode("hashes").alias("place", "hash"))
        .groupBy("place", "hash")
        .count()
    )
    sample_rows_per_task = scalar_aggregate(counts, F.sum("count")) / (
        len(key_lists) * settings.share_count(spark)
    )
    tasks_needed = F.ceil(
        F.col("count")
        / F.greatest(sample_rows_per_task, F.lit(fraction * min_slice_rows))
    )

    # Round salt factors up to a power of two so each row needs few set lookups, however many keys are hot.
    hot_keys = [defaultdict(list) for _ in key_lists]
    for row in (
        counts.withColumn("shares", tasks_needed).filter(F.col("shares") > 1).collect()
    ):
        hot_keys[row.place][2 ** (row.shares - 1).bit_length()].append(row.hash)
    return hot_keys


def ways_of(keys: Sequence[str], hot: HotKeys) -> Column:
    """Return the salt factor for a row's key: the number of tasks to split it across, or 1 if it is not hot."""
    return F.coalesce(
        *(
            F.when(key_hash(keys).isin(hashes), salt_factor)
            for salt_factor, hashes in hot.items()
        ),
        F.lit(1)
    )


def compute_salt_factors(df: DataFrame, *key_lists: Sequence[str]) -> list[Column]:
    """Return a salt factor expression (see :func:`ways_of`) for each list of key columns."""
    return list(map(ways_of, key_lists, find_hot_keys(df, *key_lists)))
