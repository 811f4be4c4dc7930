"""Approximate distinct devices per day, week and month, from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import platform_or_unknown
from tallymill.functions.dates import day_of, month_of, week_of
from tallymill.functions.numbers import sums
from tallymill.operators.distinct import count_distinct_ids
from tallymill.plans.inputs import read_valid_usage_log
from tallymill.sources.store import publish

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error below 1%.
SKETCH_BITS = 14

GRAINS = {"day": day_of, "week": week_of, "month": month_of}


def approx_active_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct devices per platform by day, week and month, with exact event counts.

    Publishes one sketch per day and platform, and derives all three grains from those sketches alone.

    Distinct counts are not additive, but sketches can be merged into longer periods without rescanning the
    log. Returns one row per ``grain``, ``period_start`` and ``platform``; ``devices`` is accurate to about 2%.
    """
    sketches = build_daily_device_sketches(
        read_valid_usage_log(spark, data_dir, "device_id")
    )
    return roll_up_sketches(publish(sketches, output_dir, "device_sketches"))


def build_daily_device_sketches(usage_log: DataFrame) -> DataFrame:
    group_keys = ["event_day", "platform"]
    events = usage_log.withColumns(
        {"event_day": day_of("event_ts"), "platform": platform_or_unknown()}
    )
    # Hash the device ID first, because the sketch would otherwise skip empty strings.
    sketches = events.groupBy(*group_keys).agg(
        F.hll_sketch_agg(F.xxhash64("device_id"), SKETCH_BITS).alias("sketch")
    )
    return count_distinct_ids(events, group_keys, event_count="event_id").join(
        sketches, group_keys
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    with_periods = sketches.withColumns(
        {grain: truncate_date("event_day") for grain, truncate_date in GRAINS.items()}
    )
    return (
        with_periods.unpivot(
            ["platform", "event_count", "sketch"], list(GRAINS), "grain", "period_start"
        )
        .groupBy("grain", "period_start", "platform")
        .agg(
            *sums("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices")
        )
    )
