"""Cleaning rules for raw log and account fields, centralized to keep reports consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.dates import interval_days, interval_minutes

UNKNOWN = "unknown"

# Clock skew tolerance: how far a device's timestamp may lag or lead the collector's and still be valid.
MAX_LATE_DAYS = 7
MAX_EARLY_MINUTES = 10

# Captures the value of the first utm_campaign parameter between a URL's first "?" and any "#".
CAMPAIGN_PATTERN = r"\A[^?#]*+\?(?:[^#]*?&)??utm_campaign=([^&#]*)"


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_unknown(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def event_name() -> Column:
    """Return ``event_name`` trimmed and lowercased, or ``unknown`` if it is null or blank."""
    return null_to_unknown(empty_to_null(F.lower(F.trim("event_name"))))


def is_event(name: str) -> Column:
    """Check whether the trimmed, lowercased ``event_name`` equals ``name``. Never returns null."""
    return F.lower(F.trim("event_name")).eqNullSafe(name)


def normalized_country_code() -> Column:
    """Return ``country`` trimmed and uppercased, or null if it is blank."""
    return empty_to_null(F.upper(F.trim("country")))


def country_or_unknown() -> Column:
    return null_to_unknown(normalized_country_code())


def platform_or_unknown() -> Column:
    return null_to_unknown("client.platform")


def page() -> Column:
    """Return ``url`` without its query string and fragment, or null if the result is empty."""
    return empty_to_null(F.substring_index(F.substring_index("url", "?", 1), "#", 1))


def has_page() -> Column:
    """Check whether :func:`page` is non-null. Much cheaper than splitting the URL."""
    url = F.col("url")
    return (url != "") & ~url.startswith("?") & ~url.startswith("#")


def extract_campaign() -> Column:
    """Extract ``utm_campaign`` from ``url``, lowercased but not URL-decoded; null if missing or empty."""
    return empty_to_null(F.lower(F.regexp_extract("url", CAMPAIGN_PATTERN, 1)))


def _is_future() -> Column:
    return F.col("event_ts") > F.col("received_ts") + interval_minutes(
        MAX_EARLY_MINUTES
    )


def _is_stale() -> Column:
    return F.col("event_ts") < F.col("received_ts") - interval_days(MAX_LATE_DAYS)


def has_valid_event_time() -> Column:
    """Check whether the clock skew between device and collector is small enough for event-time reporting."""
    return ~_is_future() & ~_is_stale()


def event_time_status() -> Column:
    """Classify the event timestamp as ``ok``, ``no_time``, ``future`` or ``stale``."""
    return (
        F.when(F.col("event_ts").isNull(), "no_time")
        .when(_is_future(), "future")
        .when(_is_stale(), "stale")
        .otherwise("ok")
    )
