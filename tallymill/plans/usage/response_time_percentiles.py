"""Exact response time statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import event_name, platform_or_unknown
from tallymill.operators.ranks import describe_histogram
from tallymill.sources.tables import read_table


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response time percentiles, mean and standard deviation per platform and event.

    Negative values indicate a missing measurement and are excluded; outliers are kept.

    Returns one row per ``platform`` and ``event_name``. Percentiles are interpolated between adjacent
    values, for SLA checks where an approximation is not sufficient.
    """
    usage_log = read_table(spark, data_dir, "usage_log").withColumn(
        "platform", platform_or_unknown()
    )
    measured = usage_log.filter(F.col("response_ms") >= 0).withColumn(
        "event_name", event_name()
    )
    histogram = measured.groupBy(
        "platform", "event_name", F.col("response_ms").alias("value")
    ).agg(F.count_distinct("event_id").alias("frequency"))
    return describe_histogram(
        histogram, ["platform", "event_name"], p50_ms=0.5, p95_ms=0.95, p99_ms=0.99
    ).select(
        "platform",
        "event_name",
        F.col("n").alias("event_count"),
        "p50_ms",
        "p95_ms",
        "p99_ms",
        F.col("mean").alias("mean_ms"),
        F.col("stddev").alias("stddev_ms"),
        F.col("max").alias("max_ms"),
    )
