"""General helpers for writing column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet reader."""
    predicate = F.lit(True)
    for column in columns:
        predicate &= F.col(column).isNotNull()
    return predicate


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.agg(agg_expr).scalar()


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that Spark cannot inline its expression into downstream filters."""
    return F.explode(F.array(value))
