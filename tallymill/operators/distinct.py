"""Distinct counts and deduplication for at-least-once feeds, with minimal shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_if
from tallymill.operators.skew import find_hot_keys, ways_of


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], **id_columns: str
) -> DataFrame:
    """Return the exact count of distinct non-null values in each named integer column, grouped by ``keys``.

    Sequential ids shuffle up to 64 times fewer rows than with ``count_distinct``; sparse ids
    shuffle at most the same number.
    """
    stack_args = [
        arg
        for index, column in enumerate(id_columns.values())
        for arg in (F.lit(index), column)
    ]
    ids = df.select(
        *keys, F.stack(F.lit(len(id_columns)), *stack_args).alias("_place", "_id")
    )
    counts = [
        sum_if(F.col("_place") == index, F.bit_count("id_mask")).alias(name)
        for index, name in enumerate(id_columns)
    ]
    return build_id_bitmaps(ids, [*keys, "_place"], "_id").groupBy(*keys).agg(*counts)


def build_id_bitmaps(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Encode each group's ids as bitmaps, with one ``id_mask`` bit per id in each ``id_block`` of 64."""
    id_bits = df.select(
        *keys, id_block(id_column).alias("id_block"), id_bit(id_column).alias("id_mask")
    )
    return merge_bitmaps(id_bits, keys)


def id_block(id_column: str) -> Column:
    return F.shiftright(F.col(id_column).cast("bigint"), 6)


def id_bit(id_column: str) -> Column:
    bit_offset = F.col(id_column).cast("bigint").bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)


def merge_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge id bitmaps with a bitwise OR. Duplicate ids set the same bit, so each is counted once."""
    return bitmaps.groupBy(*keys, "id_block").agg(F.bit_or("id_mask").alias("id_mask"))


def deduplicate_with_counts(df: DataFrame, id_column: str, together: str) -> DataFrame:
    """Deduplicate by id, add each id's row count as ``copies``, and partition by the ``together`` column.

    Rows with the same id must be identical. ``distinct`` would partition on all columns, so a partitioned
    write or an aggregation by ``together`` would need a second shuffle; here one shuffle serves both.
    Hot partition values are salted, and heavily duplicated ids are pre-aggregated map-side.
    """
    hot_ids, hot_values = find_hot_keys(df, [id_column], [together])
    preaggregated = df.withColumn("copies", F.lit(1))
    if hot_ids:
        is_hot_id = ways_of([id_column], hot_ids) > 1
        hot_id_counts = (
            df.filter(is_hot_id).groupBy(*df.columns).agg(F.count("*").alias("copies"))
        )
        preaggregated = hot_id_counts.unionByName(preaggregated.filter(~is_hot_id))
    salt = F.pmod(F.xxhash64(id_column), ways_of([together], hot_values))
    salted = preaggregated.withColumn("_salt", salt).repartition(together, "_salt")
    # A window needs no further shuffle and sorts once, whereas an aggregate would hash the wide rows twice.
    id_window = Window.partitionBy(together, "_salt", id_column).orderBy(id_column)
    counted = salted.withColumns(
        {
            "copies": F.sum("copies").over(id_window),
            "_copy": F.row_number().over(id_window),
        }
    )
    return counted.filter(F.col("_copy") == 1).select(*df.columns, "copies")
