"""Equi-join of a possibly skewed fact table with a dimension table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.functions.numbers import null_to_zero
from tallymill.operators.skew import compute_salt_factors
from tallymill.sources.scratch import stage, staged_row_number


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    known_bytes: int | None = None,
) -> DataFrame:
    """Join ``facts`` with ``dimension``, which must have a flat schema and few rows per join key.

    The dimension's size is measured unless the caller passes a guaranteed upper bound as ``known_bytes``.
    It is broadcast if it fits within ``spark.tallymill.broadcastMaxBytes``. Otherwise both sides are
    shuffled with the hot keys salted. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Semi
    and anti joins only test whether a key exists, so their dimension may have any number of duplicates.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if facts.select(join_keys).dtypes != dimension.select(join_keys).dtypes:
        raise TypeError(
            f"Both sides must hold {', '.join(join_keys)} in the same types, or hot keys would hash apart"
        )
    size_bytes = (
        measure_broadcast_bytes(dimension) if known_bytes is None else known_bytes
    )
    if size_bytes <= settings.get(facts.sparkSession, settings.BROADCAST_MAX_BYTES):
        return facts.join(F.broadcast(dimension), join_keys, how)
    if how in ("left_semi", "left_anti"):
        dimension = dimension.select(join_keys).distinct()
    return _salted_join(stage(facts), dimension, join_keys, how)


def estimate_row_bytes(column_count: int) -> int:
    """Estimate the in-memory size of one broadcast row and its index entry, excluding string data."""
    return 32 + 8 * column_count


def measure_broadcast_bytes(df: DataFrame) -> int:
    """Compute the approximate memory needed to broadcast a DataFrame with a flat schema."""
    string_bytes = [
        null_to_zero(F.octet_length(name))
        for name, sql_type in df.dtypes
        if sql_type == "string"
    ]
    row_bytes = sum(
        string_bytes, F.lit(estimate_row_bytes(len(df.columns))).cast("bigint")
    )
    return df.agg(null_to_zero(F.sum(row_bytes))).first()[0]


def _salted_join(
    facts: DataFrame, dimension: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join after salting the hot keys in ``facts`` and replicating their dimension rows for each salt value."""
    [salt_factor] = compute_salt_factors(facts, join_keys)
    salted_facts = facts.withColumn("_salt", staged_row_number() % salt_factor)
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_factor - 1))
    )
    return salted_facts.join(
        replicated_dimension.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
