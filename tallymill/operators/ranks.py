"""Ranks, top-k rows and exact percentiles without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.lookup import lookup_join, estimate_row_bytes
from tallymill.operators.ordered import scan_in_order, sum_before
from tallymill.sources.scratch import checkpoint


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    For this pattern Spark keeps only ``k`` rows per group in every task before the shuffle (a
    partial ``WindowGroupLimit``), so a large group is never shuffled in full. The optimization only
    applies up to a configured threshold, so a larger ``k`` raises ``ValueError`` instead of running slowly.
    """
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k > int(df.sparkSession.conf.get(threshold_key)):
        raise ValueError(f"Raise {threshold_key} to at least {k}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def with_rank_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``c_below`` and ``c_tied`` for each numeric, non-null column ``c``.

    They count the rows with a smaller and an equal value, respectively. Only distinct values are
    sorted, so ties add no cost. ``df`` is read twice and should be materialized.
    """
    values = df.unpivot([], list(columns), "_column", "_value")
    histogram = values.groupBy("_column", "_value").agg(F.count("*").alias("tied"))
    rank_counts = checkpoint(
        scan_in_order(histogram, ["_column"], ["_value"], below=sum_before("tied"))
    )
    distinct_counts = dict(rank_counts.groupBy("_column").count().collect())
    for column in columns:
        rank_lookup = rank_counts.filter(F.col("_column") == column).select(
            F.col("_value").cast(df.schema[column].dataType).alias(column),
            F.col("below").alias(f"{column}_below"),
            F.col("tied").alias(f"{column}_tied"),
        )
        size_bytes = distinct_counts.get(column, 0) * estimate_row_bytes(
            len(rank_lookup.columns)
        )
        df = lookup_join(df, rank_lookup, column, known_bytes=size_bytes)
    return df


def describe_histogram(
    histogram: DataFrame, keys: Sequence[str], **percentiles: float
) -> DataFrame:
    """Compute exact statistics per group from a histogram of each distinct ``value`` and its ``frequency``.

    Returns the non-null ``keys``, ``n``, ``mean``, ``max``, the sample ``stddev`` and one column per
    named percentile, interpolated linearly. The built-in ``percentile`` would hold all of a
    group's distinct values in one task's memory.
    """
    value = F.col("value").cast("double")
    frequency = F.col("frequency")
    preceding_count = F.col("before")
    cumulative = checkpoint(
        scan_in_order(histogram, keys, ["value"], before=sum_before(frequency))
    )
    totals = cumulative.groupBy(*keys).agg(
        F.sum(frequency).alias("n"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )

    def value_at(index: Column) -> Column:
        return F.max(F.when(preceding_count <= index, value))

    def interpolate_percentile(fraction: float) -> Column:
        position = fraction * (F.col("n") - 1)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * (position - F.floor(position))

    sum_of_squares = F.sum(frequency * F.pow(value - F.col("mean"), 2))
    return (
        lookup_join(cumulative, totals, keys)
        .groupBy(*keys, "n", "mean")
        .agg(
            F.max("value").alias("max"),
            F.sqrt(F.try_divide(sum_of_squares, F.col("n") - 1)).alias("stddev"),
            *(
                interpolate_percentile(fraction).alias(name)
                for name, fraction in percentiles.items()
            ),
        )
    )
