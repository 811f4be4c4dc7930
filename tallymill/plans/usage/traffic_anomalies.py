"""Anomaly detection for hourly traffic per country."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cleaning import country_or_unknown
from tallymill.functions.columns import scalar_aggregate
from tallymill.functions.dates import (
    day_of,
    explode_days,
    start_of_day,
    interval_minutes,
    time_bucket_start,
)
from tallymill.functions.numbers import explode_range
from tallymill.operators.distinct import count_distinct_ids
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import read_table

HISTORY_DAYS = 14
DEVIATION_THRESHOLD = 5


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's hourly event counts, including empty hours, with the previous two weeks.

    ``baseline`` is the median for the same hour over the previous 14 days and ``spread`` is the median
    absolute deviation (MAD), both robust to outliers. A deviation over five MADs is a spike or a drop.

    Events are bucketed by arrival time, so collector outages are detected too. Returns one row per
    ``country`` and ``hour_start``, with a ``verdict`` of ``spike``, ``drop``, ``normal`` or, for the
    first 14 days, ``no_history``.
    """
    usage_log = read_table(spark, data_dir, "usage_log")
    events = usage_log.select(
        "event_id",
        country_or_unknown().alias("country"),
        time_bucket_start("received_ts", 60).alias("hour_start"),
    )
    counts = checkpoint(
        count_distinct_ids(events, ["country", "hour_start"], event_count="event_id")
    )
    dense_counts = (
        _build_hourly_grid(counts)
        .join(counts, ["country", "hour_start"], "left")
        .fillna({"event_count": 0})
    )

    same_hour_window = Window.partitionBy("country", F.hour("hour_start")).orderBy(
        "hour_start"
    )
    trailing_counts = F.collect_list("event_count").over(
        same_hour_window.rowsBetween(-HISTORY_DAYS, -1)
    )
    history = F.col("history")
    baseline = F.col("baseline")
    with_baseline = (
        dense_counts.withColumn("history", trailing_counts)
        .withColumn(
            "baseline", F.when(F.size(history) == HISTORY_DAYS, _median(history))
        )
        .withColumn(
            "spread",
            _median(F.transform(history, lambda count: F.abs(count - baseline))),
        )
    )
    deviation = F.col("event_count") - baseline
    threshold = DEVIATION_THRESHOLD * F.greatest("spread", F.lit(1))
    verdict = (
        F.when(baseline.isNull(), "no_history")
        .when(deviation > threshold, "spike")
        .when(-deviation > threshold, "drop")
        .otherwise("normal")
    )
    return with_baseline.select(
        "country",
        "hour_start",
        "event_count",
        "baseline",
        "spread",
        verdict.alias("verdict"),
    )


def _build_hourly_grid(counts: DataFrame) -> DataFrame:
    """Return every (country, hour) pair from the log's first hour to its last."""
    return (
        counts.select("country")
        .distinct()
        .withColumns(
            {
                "first": scalar_aggregate(counts, F.min("hour_start")),
                "last": scalar_aggregate(counts, F.max("hour_start")),
            }
        )
        .withColumn("day", explode_days(day_of("first"), day_of("last")))
        .withColumn("hour", explode_range(F.lit(0), F.lit(23)))
        .withColumn(
            "hour_start",
            start_of_day(F.col("day")) + F.col("hour") * interval_minutes(60),
        )
        .filter(F.col("hour_start").between(F.col("first"), F.col("last")))
        .select("country", "hour_start")
    )


def _median(history: Column) -> Column:
    sorted_values = F.sort_array(history)
    return (
        F.get(sorted_values, (HISTORY_DAYS - 1) // 2)
        + F.get(sorted_values, HISTORY_DAYS // 2)
    ) / 2
