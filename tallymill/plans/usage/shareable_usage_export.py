"""Daily page usage export, anonymized by generalizing or suppressing small groups."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cleaning import (
    country_or_unknown,
    empty_to_null,
    null_to_unknown,
    page,
)
from tallymill.functions.dates import day_of
from tallymill.functions.numbers import sums
from tallymill.operators.ranks import top_k_per_group
from tallymill.plans.inputs import partial_event_counts, read_valid_usage_log
from tallymill.sources.exports import export_csv
from tallymill.sources.scratch import short_lived_stages, stage

# Dimensions are rolled up from last to first.
DIMENSIONS = ["event_day", "country", "platform", "page"]


def shareable_usage_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_devices: int = 10,
) -> DataFrame:
    """Export event and device counts per day, country, platform and page, enforcing a minimum group size.

    Groups with at least ``min_devices`` devices are released in full. The remaining events are rolled
    up by dropping page, platform, country and day in turn; ``merge_level`` is the number of dropped
    dimensions, which are null. Groups still below the threshold are suppressed.

    Writes CSV files to ``shareable_usage``, overwriting their contents on a rerun, and returns a
    DataFrame that reads those files.
    """
    dimension_columns = (
        day_of("event_ts").alias("event_day"),
        country_or_unknown().alias("country"),
        null_to_unknown(empty_to_null(F.col("client.platform"))).alias("platform"),
        null_to_unknown(page()).alias("page"),
    )
    unreleased = partial_event_counts(
        read_valid_usage_log(spark, data_dir), *dimension_columns, "device_id"
    )
    released = []
    with short_lived_stages():
        for level in range(len(DIMENSIONS) + 1):
            group_keys = ["merge_level", *DIMENSIONS[: len(DIMENSIONS) - level]]
            by_device = unreleased.withColumn("merge_level", F.lit(level)).groupBy(
                *group_keys, "device_id"
            )
            device_events = stage(by_device.agg(*sums("events")))
            totals = F.sum("events").alias("event_count"), F.count("device_id").alias(
                "devices"
            )
            released.append(
                device_events.groupBy(group_keys)
                .agg(*totals)
                .filter(F.col("devices") >= min_devices)
            )
            unreleased = _get_small_group_rows(device_events, group_keys, min_devices)
        report = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), released
        )
        return export_csv(report, output_dir, "shareable_usage")


def _get_small_group_rows(
    device_events: DataFrame, group_keys: list[str], min_devices: int
) -> DataFrame:
    """Return all rows of groups below ``min_devices``, using top-k to avoid large window partitions."""
    top_rows = top_k_per_group(
        device_events, group_keys, [F.asc_nulls_last("device_id")], min_devices, "place"
    )
    with_counts = top_rows.withColumn(
        "devices", F.count("device_id").over(Window.partitionBy(group_keys))
    )
    return with_counts.filter(F.col("devices") < min_devices)
