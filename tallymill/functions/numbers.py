"""Monetary, ratio and sum expressions with consistent null and zero handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(24,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_money(value: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, treating null as 0."""
    return null_to_zero(value).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def sum_if(condition: Column | str, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return null_to_zero(F.sum(F.when(_to_column(condition), _to_column(value))))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column name. All-null columns sum to 0."""
    return [null_to_zero(F.sum(column)).alias(column) for column in columns]


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive; no rows if ``end`` is smaller or null."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))
