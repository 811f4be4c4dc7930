"""Incremental merges of batches from an at-least-once source into stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import null_to_zero
from tallymill.operators.distinct import (
    id_bit,
    id_block,
    build_id_bitmaps,
    merge_bitmaps,
)
from tallymill.operators.lookup import lookup_join
from tallymill.sources.scratch import stage
from tallymill.sources.store import UNPARTITIONED, Store, Table, WriteResult


def append_new_rows(
    store: Store,
    table: Table,
    batch: DataFrame,
    key_columns: Sequence[str],
    ranges: Sequence[str],
) -> WriteResult:
    """Deduplicate ``batch``, then append and return the rows whose key is not stored yet.

    Rows with the same key must be identical. A stored duplicate can then only be in the batch's
    partitions and within its min/max bounds on ``ranges``: non-null columns such as id and arrival
    time. The cost of deduplication therefore scales with the batch, not with the table.
    """
    new_rows = batch.distinct()
    if store.folders(table):
        existing = _read_pruned_rows(store, table, batch, ranges)
        new_rows = new_rows.join(
            existing,
            [new_rows[column].eqNullSafe(existing[column]) for column in key_columns],
            "left_anti",
        )
    return store.append(table, new_rows)


def append_new_ids(
    store: Store, table: Table, batch: DataFrame, id_column: str, ranges: Sequence[str]
) -> WriteResult:
    """Like :func:`append_new_rows`, but store and return id bitmaps, for jobs that only need counts.

    The batch's other columns should be coarse-grained, such as hours, so that adjacent ids share a bitmap.
    None of them may be null.
    """
    keys = [column for column in batch.columns if column != id_column]
    bitmaps = build_id_bitmaps(batch, keys, id_column)
    if store.folders(table):
        bitmaps = stage(bitmaps)
        seen_bitmaps = merge_bitmaps(
            _read_pruned_rows(store, table, bitmaps, ["id_block", *ranges]), keys
        )
        joined = bitmaps.join(
            seen_bitmaps.withColumnRenamed("id_mask", "seen_mask"),
            [*keys, "id_block"],
            "left",
        )
        new_id_mask = F.col("id_mask").bitwiseAND(
            F.bitwise_not(null_to_zero("seen_mask"))
        )
        bitmaps = joined.withColumn("id_mask", new_id_mask).filter(
            F.col("id_mask") != 0
        )
    return store.append(table, bitmaps)


def deduplicate_batch(
    store: Store, table: Table, batch: DataFrame, id_column: str, day_column: str
) -> DataFrame:
    """Return the distinct rows of ``batch`` with unseen ids, and record those ids in ``table`` as daily bitmaps."""
    keys = [table.partition_by, day_column]
    new_rows = stage(batch.distinct())
    if store.folders(table):
        with_id_block = new_rows.withColumn("id_block", id_block(id_column))
        seen_bitmaps = merge_bitmaps(
            _read_pruned_rows(store, table, with_id_block, ["id_block", day_column]),
            keys,
        )
        is_new = null_to_zero("id_mask").bitwiseAND(id_bit(id_column)) == 0
        new_rows = stage(
            with_id_block.join(seen_bitmaps, [*keys, "id_block"], "left")
            .filter(is_new)
            .select(new_rows.columns)
        )
    store.append(table, build_id_bitmaps(new_rows, keys, id_column))
    return new_rows


def pop_matching_rows(
    store: Store, table: Table, batch: DataFrame, id_column: str, *columns: str
) -> DataFrame:
    """Delete the stored rows that match the batch's ids, and return their ids and ``columns``.

    An id must always map to the same partition. Only partitions with deleted rows are rewritten.
    """
    candidates = _read_pruned_rows(store, table, batch, [id_column]).select(
        id_column, table.partition_by, *columns
    )
    superseded = stage(
        candidates.join(batch.select(id_column).distinct(), id_column, "left_semi")
    )
    if affected_partitions := get_affected_partitions(superseded, table):
        remaining = lookup_join(
            store.read(table, affected_partitions),
            superseded.select(id_column),
            id_column,
            "left_anti",
        )
        store.replace(table, remaining, affected_partitions)
    return superseded.select(id_column, *columns)


def merge_into(
    store: Store,
    table: Table,
    changes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> WriteResult:
    """Rewrite the affected partitions by applying ``combine`` to the union of their stored rows and ``changes``."""
    affected_partitions = []
    if store.folders(table):
        changes = stage(combine(changes))
        affected_partitions = get_affected_partitions(changes, table)
        if not affected_partitions:
            return WriteResult(store.read(table, []), [])
        changes = changes.unionByName(store.read(table, affected_partitions))
    return store.replace(table, combine(changes), affected_partitions)


def lookup_stored_rows(
    store: Store,
    table: Table,
    batch: DataFrame,
    join_key: str,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Return the stored rows whose ``join_key`` appears in the batch. The join is skipped on a table's first batch."""
    stored = store.read(table, partitions)
    if not store.folders(table):
        return stored
    return lookup_join(stored, batch.select(join_key), join_key, "left_semi")


def get_affected_partitions(df: DataFrame, table: Table) -> list[str]:
    """Collect the distinct partition values in ``df``. These are calendar periods or buckets, so the list is small."""
    return df.agg(_partition_values(table)).first()[0]


def _read_pruned_rows(
    store: Store, table: Table, batch: DataFrame, ranges: Sequence[str]
) -> DataFrame:
    """Read the stored rows, pruned to the batch's partitions and its min/max bounds on the ``ranges`` columns."""
    # Collect the bounds as strings to avoid time zone conversion.
    bound_exprs = (
        F.array(F.min(column), F.max(column)).cast("array<string>") for column in ranges
    )
    affected_partitions, *bounds = batch.agg(
        _partition_values(table), *bound_exprs
    ).first()
    pruned = store.read(table, affected_partitions)
    for column, (lower, upper) in zip(ranges, bounds):
        sql_type = batch.schema[column].dataType
        pruned = pruned.filter(
            F.col(column).between(
                F.lit(lower).cast(sql_type), F.lit(upper).cast(sql_type)
            )
        )
    return pruned


def _partition_values(table: Table) -> Column:
    return F.collect_set(table.partition_by or F.lit(UNPARTITIONED)).cast(
        "array<string>"
    )
