"""Error rate comparison between consecutive app versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import is_event, platform_or_unknown
from tallymill.functions.dates import day_of
from tallymill.functions.numbers import safe_divide, sum_if
from tallymill.operators.distinct import count_distinct_ids
from tallymill.operators.ordered import last_before, scan_in_order
from tallymill.plans.inputs import read_valid_usage_log

# Captures the first dot-separated number sequence and any following hyphen or letter (a pre-release marker).
VERSION_PATTERN = r"([0-9]++(?:\.[0-9]++)*+)([-A-Za-z]?)"

Z_SCORE_THRESHOLD = 3


def app_release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app version's error rate with that of the previous version on the same platform.

    Versions sort numerically, then pre-release before release, then lexicographically: 4.9,
    4.10-rc1, 4.10, v4.11. The verdict is ``worse`` or ``better`` if the error rates differ by more than
    three standard errors, ``first`` for a platform's lowest version, and ``same`` otherwise. Versions
    that are null or contain no digits still get counts and a rate, with the verdict ``unordered``.
    """
    events = read_valid_usage_log(spark, data_dir).select(
        "event_id",
        platform_or_unknown().alias("platform"),
        "client.app_version",
        day_of("event_ts").alias("day"),
        is_event("error").alias("is_error"),
    )
    releases = (
        count_distinct_ids(
            events, ["platform", "app_version", "day", "is_error"], events="event_id"
        )
        .groupBy("platform", "app_version")
        .agg(
            F.min("day").alias("first_day"),
            F.sum("events").alias("event_count"),
            sum_if("is_error", "events").alias("error_count"),
        )
    )
    previous_release = last_before(
        F.when(
            F.col("is_ordered"), F.struct("app_version", "event_count", "error_count")
        )
    )
    sort_keys = ["numbers", "is_release", "app_version"]
    with_previous = scan_in_order(
        releases.withColumns(_version_sort_keys()),
        ["platform"],
        sort_keys,
        previous=previous_release,
    )

    z_score = _z_score(F.struct("event_count", "error_count"), F.col("previous"))
    verdict = (
        F.when(~F.col("is_ordered"), "unordered")
        .when(F.col("previous").isNull(), "first")
        .when(z_score > Z_SCORE_THRESHOLD, "worse")
        .when(z_score < -Z_SCORE_THRESHOLD, "better")
        .otherwise("same")
    )
    return with_previous.select(
        *releases.columns,
        safe_divide("error_count", "event_count").alias("error_rate"),
        F.col("previous.app_version").alias("previous_version"),
        z_score.alias("z_score"),
        verdict.alias("verdict"),
    )


def _version_sort_keys() -> dict[str, Column]:
    """Build version sort keys. Components compare by length, then by digits, to avoid integer overflow."""
    numeric_version, prerelease_marker = (
        F.regexp_extract(F.concat_ws("", "app_version"), VERSION_PATTERN, group)
        for group in (1, 2)
    )
    components = F.transform(
        F.split(numeric_version, r"\."),
        lambda component: F.ltrim(component, F.lit("0")),
    )
    return {
        "is_ordered": numeric_version != "",
        "numbers": F.transform(
            components,
            lambda component: F.struct(F.length(component), component.alias("digits")),
        ),
        "is_release": prerelease_marker == "",
    }


def _z_score(current: Column, previous: Column) -> Column:
    """Return the two-proportion z statistic, or null if the pooled error rate is 0 or 1."""
    pooled_rate = (current["error_count"] + previous["error_count"]) / (
        current["event_count"] + previous["event_count"]
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / current["event_count"] + 1 / previous["event_count"])
    )
    return safe_divide(
        current["error_count"] / current["event_count"]
        - previous["error_count"] / previous["event_count"],
        F.sqrt(variance),
    )
