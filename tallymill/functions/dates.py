"""Calendar arithmetic on timezone-naive timestamps.

``date_trunc``, ``timestamp_diff`` and ``months_between`` convert through the session time zone and
shift timestamps that fall in a DST gap. These helpers avoid that, so results are time zone independent.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def interval_minutes(minutes: int) -> Column:
    return F.expr(f"INTERVAL {minutes} MINUTES")


def interval_days(days: int) -> Column:
    return F.expr(f"INTERVAL {days} DAYS")


def day_of(time: Column | str) -> Column:
    return F.to_date(time)


def is_in_dates(column: str, iso_dates: list[str]) -> Column:
    """Check whether a date is in a non-empty list. Uses a single SQL expression to avoid a JVM call per date."""
    return F.expr(f"`{column}` IN ({', '.join(f'DATE {day!r}' for day in iso_dates)})")


def week_of(time: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day_of(time), "week")


def month_of(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def month_index(time: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(time) * 12 + F.month(time)


def previous_month_window(partition_key: str, month_column: str) -> WindowSpec:
    """Return a window over each key's previous calendar month. Unlike ``lag``, it never skips missing months."""
    return (
        Window.partitionBy(partition_key)
        .orderBy(month_index(month_column))
        .rangeBetween(-1, -1)
    )


def start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def time_bucket_start(time: Column | str, width_minutes: int) -> Column:
    """Floor ``time`` to the start of its tumbling window. Selecting this drops rows with a null timestamp."""
    return F.window(time, f"{width_minutes} minutes")["start"]


def interval_to_seconds(duration: Column) -> Column:
    """Convert a timestamp difference of at most 100 days to fractional seconds."""
    # The cast truncates to whole seconds. Scaling before and after is much faster than casting to decimal.
    return (duration * 1_000_000).cast("bigint") / 1_000_000


def explode_days(start: Column, end: Column, step: int = 1) -> Column:
    """Generate one row every ``step`` days from ``start`` to ``end`` inclusive; no rows if ``end`` is earlier."""
    return F.explode(F.when(start <= end, F.sequence(start, end, interval_days(step))))


def explode_weeks(start: Column, end: Column) -> Column:
    return explode_days(start, end, step=7)
