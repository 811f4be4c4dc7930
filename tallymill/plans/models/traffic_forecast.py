"""Forecast two weeks of daily traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cleaning import platform_or_unknown
from tallymill.functions.dates import day_of
from tallymill.functions.numbers import explode_range, null_to_zero, safe_divide, sum_if
from tallymill.operators.distinct import count_distinct_ids
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import read_table

HOLDOUT_DAYS = 14
BASELINE_DAYS = 28

# Ridge penalty: the sum of squared deviations of 21 consecutive days, so a slope fitted to three weeks is halved.
SLOPE_PRIOR = 770

# Each platform's weekly seasonality is shrunk toward the global pattern, with a prior weight of this many events.
SEASONALITY_PRIOR_EVENTS = 10_000


def traffic_forecast(
    spark: SparkSession, data_dir: str, half_life_days: float = 56.0
) -> DataFrame:
    """Forecast each platform's daily events for the log's last two weeks, from the days before them.

    The forecast is a linear trend times a weekday seasonality factor. The trend is fitted to all earlier
    days with weights that halve every ``half_life_days``; shorter histories shrink the slope more.
    Actual counts and a flat four-week mean baseline are included for comparison.

    Returns one row per ``platform`` and ``forecast_day``. Days are based on ``received_ts``.
    """
    log = read_table(spark, data_dir, "usage_log")
    events = log.select(
        "event_id",
        platform_or_unknown().alias("platform"),
        day_of("received_ts").alias("day"),
    )
    counts = checkpoint(
        count_distinct_ids(events, ["platform", "day"], events="event_id")
    )
    last_day = F.lit(counts.agg(F.max("day").cast("string")).first()[0]).cast("date")
    holdout_start = F.date_sub(last_day, HOLDOUT_DAYS - 1)

    # Offsets are relative to the first holdout day, so training must use only negative offsets.
    offset = F.col("offset")
    counts = counts.select(
        "platform", F.datediff("day", holdout_start).alias("offset"), "events"
    )
    history = checkpoint(_fill_missing_days(counts.filter(offset < 0)))
    baseline = sum_if(offset >= -BASELINE_DAYS, "events") / BASELINE_DAYS
    return (
        _forecast(history, half_life_days)
        .join(
            history.groupBy("platform").agg(baseline.alias("baseline_events")),
            "platform",
        )
        .join(counts, ["platform", "offset"], "left")
        .select(
            "platform",
            F.date_add(holdout_start, offset).alias("forecast_day"),
            null_to_zero("events").alias("actual_events"),
            "baseline_events",
            "forecast_events",
        )
    )


def _fill_missing_days(counts: DataFrame) -> DataFrame:
    """Zero-fill each platform's missing training days, starting from its first event."""
    first_offsets = counts.groupBy("platform").agg(F.min("offset").alias("first"))
    date_spine = first_offsets.select(
        "platform", explode_range(F.col("first"), F.lit(-1)).alias("offset")
    )
    return date_spine.join(counts, ["platform", "offset"], "left").fillna({"events": 0})


def _forecast(history: DataFrame, half_life_days: float) -> DataFrame:
    factors = _compute_weekday_factors(history)

    def with_weekday_factor(days: DataFrame) -> DataFrame:
        joined = days.withColumn("weekday", _weekday()).join(
            factors, ["platform", "weekday"], "left"
        )
        return joined.fillna({"factor": 1})

    trends = _fit_trends(with_weekday_factor(history), half_life_days)
    horizon = with_weekday_factor(
        trends.withColumn("offset", explode_range(F.lit(0), F.lit(HOLDOUT_DAYS - 1)))
    )
    level = F.greatest(
        F.col("intercept") + F.col("slope") * F.col("offset"), F.lit(0.0)
    )
    return horizon.select(
        "platform", "offset", (level * F.col("factor")).alias("forecast_events")
    )


def _fit_trends(history: DataFrame, half_life_days: float) -> DataFrame:
    """Fit a weighted ridge regression of seasonally adjusted event counts on day offset for each platform."""
    day = F.col("offset")
    events = F.col("events")
    factor = F.col("factor")

    def weighted_sum(value: Column) -> Column:
        return F.sum(F.pow(F.lit(2.0), day / half_life_days) * value)

    mean_day = weighted_sum(factor * day) / weighted_sum(factor)
    mean_level = weighted_sum(events) / weighted_sum(factor)
    sum_of_squares = weighted_sum(factor * day * day) - mean_day * weighted_sum(
        factor * day
    )
    slope = (weighted_sum(events * day) - mean_day * weighted_sum(events)) / (
        sum_of_squares + SLOPE_PRIOR
    )
    return history.groupBy("platform").agg(
        (mean_level - slope * mean_day).alias("intercept"), slope.alias("slope")
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Compute weekday factors relative to each platform's daily mean.

    Factors of low-volume platforms are shrunk toward the global pattern.
    """
    platform_window = Window.partitionBy("platform")
    weekday_stats = (
        history.groupBy("platform", _weekday().alias("weekday"))
        .agg(F.avg("events").alias("usual"), F.sum("events").alias("events"))
        .withColumns(
            {
                "mean": F.avg("usual").over(platform_window),
                "evidence": F.sum("events").over(platform_window),
            }
        )
    )
    global_factors = weekday_stats.groupBy("weekday").agg(
        safe_divide(F.sum("usual"), F.sum("mean")).alias("shared")
    )
    platform_weight = F.col("evidence") / (F.col("evidence") + SEASONALITY_PRIOR_EVENTS)
    factor = platform_weight * safe_divide("usual", "mean") + (
        1 - platform_weight
    ) * F.col("shared")
    return weekday_stats.join(F.broadcast(global_factors), "weekday").select(
        "platform", "weekday", factor.alias("factor")
    )


def _weekday() -> Column:
    return F.pmod("offset", F.lit(7))
