"""Sessionization: group each key's activity into sessions separated by an inactivity gap."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import interval_minutes, time_bucket_start


def zero_length_span(time_column: str) -> list[Column]:
    """Return ``start_ts`` and ``end_ts`` columns that represent an event as a zero-length span."""
    return [F.col(time_column).alias("start_ts"), F.col(time_column).alias("end_ts")]


def sessionize(
    spans: DataFrame, key: str, gap_minutes: int, **measures: Callable[[str], Column]
) -> DataFrame:
    """Merge each key's spans (``start_ts``, ``end_ts``) that are at most ``gap_minutes`` apart.

    Returns one row per session, numbered from 1 per key in ``session_no``. Each measure maps a
    column to its aggregate function, such as ``F.sum`` or ``F.min``. The output is also valid
    input, so stored sessions and new events can be merged in one call.

    Spans that start in the same ``gap_minutes`` time bucket always share a session and are
    pre-aggregated. The window then sees at most one row per bucket, so its work per key is
    bounded by the time range, regardless of the number of events.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in dict(start_ts=F.min, end_ts=F.max, **measures).items()
    ]
    buckets = spans.groupBy(key, time_bucket_start("start_ts", gap_minutes)).agg(
        *agg_exprs
    )

    window = Window.partitionBy(key).orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col("start_ts") <= max_previous_end + interval_minutes(gap_minutes), 0
    ).otherwise(1)
    session_no = F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    numbered = buckets.withColumn("_opens", is_new_session).withColumn(
        "session_no", session_no
    )
    return numbered.groupBy(key, "session_no").agg(*agg_exprs)
