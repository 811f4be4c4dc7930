"""As-of join: match each fact to the nearest preceding or following entry with the same join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.operators.ordered import first_after, last_before, scan_in_order


def as_of_join(
    facts: DataFrame,
    entries: DataFrame,
    on: str | Sequence[str],
    fact_order: tuple[str, str],
    entry_order: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Join each fact to the latest entry at or before it, with null entry columns if there is no match.

    With ``forward``, match the earliest entry at or after it instead. ``fact_order`` and ``entry_order``
    each name a time column and an id column. Entries with the same time are ordered by ascending id,
    nulls first. Join keys containing a null never match. Every fact must have an id, and duplicate
    facts are returned once.

    Both sides are sorted into a single timeline per key, so the join never fans out and tolerates
    keys that are skewed on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    sort_columns = ["_time", "_comes_second", "_id"]

    def to_timeline(
        df: DataFrame, time_column: str, id_column: str, comes_second: bool
    ) -> DataFrame:
        return df.withColumnsRenamed(
            {time_column: "_time", id_column: "_id"}
        ).withColumn("_comes_second", F.lit(comes_second))

    entry_struct = F.struct(
        *(column for column in entries.columns if column not in join_keys)
    ).alias("_entry")
    entry_rows = entries.filter(all_not_null(*join_keys)).select(
        *join_keys, *entry_order, entry_struct
    )
    timeline = to_timeline(facts, *fact_order, comes_second=not forward).unionByName(
        to_timeline(entry_rows, *entry_order, comes_second=forward),
        allowMissingColumns=True,
    )
    is_fact = F.col("_entry").isNull()
    nearest_entry = first_after("_entry") if forward else last_before("_entry")
    previous_fact_id = last_before(F.when(is_fact, F.col("_id")))
    matched = scan_in_order(
        timeline,
        join_keys,
        sort_columns,
        _match=nearest_entry,
        _fact_before=previous_fact_id,
    )
    deduplicated = matched.filter(
        is_fact & ~F.col("_id").eqNullSafe(F.col("_fact_before"))
    )
    return deduplicated.withColumnsRenamed(
        dict(zip(["_time", "_id"], fact_order))
    ).select(*facts.columns, "_match.*")
