"""Aggregating range joins, implemented as running sums to avoid materializing range-point pairs.

A range contains the points with the same key from ``start_ts`` (inclusive) to ``end_ts`` (exclusive).
A key with a million ranges that each contain a million points costs three million rows, not a trillion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ordered import scan_in_order, sum_before

TIMELINE_ORDER = ["_time", "_is_point"]


def count_points_in_ranges(
    ranges: DataFrame, points: DataFrame, on: str, time_column: str, count_column: str
) -> DataFrame:
    """Add to each range the number of points whose ``time_column`` falls in it. Ranges must be distinct rows."""
    timeline = _build_timeline(
        ranges, points.select(on, time_column), time_column
    ).drop(time_column)
    running_counts = scan_in_order(
        timeline,
        [on],
        TIMELINE_ORDER,
        _passed=sum_before(F.col("_is_point").cast("int")),
    )
    point_count = -F.sum(_signed_delta("_passed"))
    return (
        running_counts.filter(~F.col("_is_point"))
        .groupBy(*ranges.columns)
        .agg(point_count.alias(count_column))
    )


def sum_covering_ranges(
    points: DataFrame, ranges: DataFrame, on: str, time_column: str, *value_columns: str
) -> DataFrame:
    """Add to each point the sums of ``value_columns`` over the ranges that contain it, or 0 if none do.

    Values should be integers or decimals, so that a range's end subtracts exactly what its start added.
    """
    timeline = _build_timeline(
        ranges.select(on, "start_ts", "end_ts", *value_columns), points, time_column
    )
    timeline = timeline.select(
        *points.columns,
        *TIMELINE_ORDER,
        *(_signed_delta(name).alias(name) for name in value_columns),
    )
    running_sums = scan_in_order(
        timeline,
        [on],
        TIMELINE_ORDER,
        **{f"_{name}": sum_before(name) for name in value_columns},
    )
    return running_sums.filter("_is_point").select(
        *points.columns, *(F.col(f"_{name}").alias(name) for name in value_columns)
    )


def _build_timeline(
    ranges: DataFrame, points: DataFrame, time_column: str
) -> DataFrame:
    """Union the points with both endpoints of every range. Endpoints sort before points at the same timestamp."""
    stacked_endpoints = F.stack(
        F.lit(2), "start_ts", F.lit(True), "end_ts", F.lit(False)
    ).alias("_time", "_opens")
    endpoint_events = ranges.select(
        "*", stacked_endpoints, F.lit(False).alias("_is_point")
    )
    point_events = points.withColumns(
        {"_time": F.col(time_column), "_is_point": F.lit(True)}
    )
    return endpoint_events.unionByName(point_events, allowMissingColumns=True)


def _signed_delta(value_column: str) -> Column:
    return F.when(F.col("_opens"), F.col(value_column)).otherwise(-F.col(value_column))
