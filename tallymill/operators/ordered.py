"""Running sums and lag/lead values within ordered groups of any size.

A plain window sorts each group in a single task. Here a group that exceeds the skew threshold is
range-partitioned into consecutive slices. The window is evaluated per slice and then combined with
the total or last value carried over from the preceding slices. Sampling only determines the range
bounds; any choice of bounds gives the same exact result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import pushdown_barrier
from tallymill.functions.numbers import null_to_zero
from tallymill.operators.skew import key_hash, get_row_count_and_skew_threshold
from tallymill.sources.scratch import checkpoint, stage, staged_row_number

SLICE, TIE = "_slice", "_tie"
SAMPLE_ROWS_PER_SLICE = 20


@dataclass(frozen=True)
class Scan:
    """A window computation over the preceding or following rows, excluding the current row."""

    value: Column | str
    additive: bool = False
    from_following: bool = False

    def over(
        self, value: Column | str, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression. All scan types use the same ordering, so they share one sort."""
        window = Window.partitionBy(*keys).orderBy(*order)
        if not self.additive:
            offset = F.lit(1)
            default = F.lit(None)
            ignore_nulls = F.lit(True)
            function_name = "lead" if self.from_following else "lag"
            return F.call_function(
                function_name, value, offset, default, ignore_nulls
            ).over(window)

        def running_sum(frame_end: int) -> Column:
            return null_to_zero(
                F.sum(value).over(
                    window.rowsBetween(Window.unboundedPreceding, frame_end)
                )
            )

        return (
            running_sum(Window.unboundedFollowing) - running_sum(0)
            if self.from_following
            else running_sum(-1)
        )

    def of_slice(self, order: Sequence[str]) -> Column:
        """Build the aggregate that reduces a slice to the value carried over to the next one."""
        if self.additive:
            return F.sum(self.value)
        agg_func = F.min_by if self.from_following else F.max_by
        return agg_func(self.value, F.when(F.isnotnull(self.value), F.struct(*order)))

    def combine(self, partial: Column, carry: Column) -> Column:
        return (
            partial + null_to_zero(carry)
            if self.additive
            else F.coalesce(partial, carry)
        )


class _MinScan(Scan):
    def over(
        self, value: Column | str, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        return F.min(value).over(
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_slice(self, order: Sequence[str]) -> Column:
        return F.min(self.value)

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.least(partial, carry)


def min_before(value: Column | str) -> Scan:
    """Return a scan for the minimum ``value`` over the preceding rows; null for the first row."""
    return _MinScan(value)


def sum_before(value: Column | str) -> Scan:
    """Return a scan that sums ``value`` over the preceding rows; 0 for the first row."""
    return Scan(value, additive=True)


def sum_after(value: Column | str) -> Scan:
    """Return a scan that sums ``value`` over the following rows; 0 for the last row."""
    return Scan(value, additive=True, from_following=True)


def last_before(value: Column | str) -> Scan:
    """Return a scan for the last non-null ``value`` in the preceding rows."""
    return Scan(value)


def first_after(value: Column | str) -> Scan:
    """Return a scan for the first non-null ``value`` in the following rows."""
    return Scan(value, from_following=True)


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed within each group of ``keys`` in ascending ``order``.

    With no keys, the whole table is one group. Ties in ``order`` are allowed if their relative order
    does not matter, as with duplicates; a large run of tied rows is sliced like any other rows.
    """
    timeline = Timeline(rows, keys, order)
    return timeline.scan(timeline.rows, **scans).drop(TIE)


class Timeline:
    """Stages ``rows`` and computes range bounds once, for scans that depend on earlier scan results."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.rows = stage(rows).withColumn(TIE, staged_row_number())
        self._keys, self._order = keys, order
        self._cuts = choose_range_bounds(self.rows, keys, [*order, TIE])

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Like :func:`scan_in_order`, for any subset of the timeline's rows, which may have extra columns."""
        return _scan_slices(rows, self._keys, self._order, self._cuts, scans)


def _scan_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bounds: "Cuts | None",
    scans: dict[str, Scan],
) -> DataFrame:
    columns = rows.columns
    if bounds is None:
        return rows.select(
            *columns,
            *(
                scan.over(scan.value, keys, order).alias(name)
                for name, scan in scans.items()
            ),
        )

    sliced = bounds.with_slice(rows)
    agg_exprs = [scan.of_slice(order).alias(name) for name, scan in scans.items()]
    slice_summaries = sliced.filter(bounds.is_hot).groupBy(*keys, SLICE).agg(*agg_exprs)
    slice_key = F.struct(*keys, SLICE)
    carry_values = slice_summaries.select(
        slice_key.alias("_which_slice"),
        *(
            scan.over(name, keys, [SLICE]).alias(f"_carried_{name}")
            for name, scan in scans.items()
        ),
    )
    partials = {
        name: scan.over(scan.value, [*keys, SLICE], order)
        for name, scan in scans.items()
    }
    # Safe to broadcast at any table size: at most two slices per bound, and roughly settings.share_count bounds.
    joined = sliced.withColumns(partials).join(
        F.broadcast(carry_values), slice_key == F.col("_which_slice"), "left"
    )
    return joined.select(
        *columns,
        *(
            scan.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


class Cuts(NamedTuple):
    """Range bounds for skewed groups: ``length`` ascending ``positions`` to compare with each row's sort key."""

    positions: Column
    length: int
    own_position: Column
    is_hot: Column

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the slice index: the number of bounds at or before each row, or null if its group is not split."""
        slice_index = F.col(SLICE)
        indexed = rows.withColumns(
            {"_position": self.own_position, SLICE: F.when(self.is_hot, 0)}
        )
        # Binary search, with one projection per step so that it stays within codegen.
        for power in reversed(range(self.length.bit_length())):
            candidate_index = slice_index + 2**power
            is_bound_reached = F.get(self.positions, candidate_index - 1) <= F.col(
                "_position"
            )
            indexed = indexed.withColumn(
                SLICE, F.when(is_bound_reached, candidate_index).otherwise(slice_index)
            )
        # Block predicate pushdown: a pushed-down filter expression would triple in size at each step.
        return indexed.select(*rows.columns, pushdown_barrier(slice_index).alias(SLICE))


def choose_range_bounds(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Cuts | None:
    """Choose bounds that split a materialized table's groups into slices sized near the skew threshold.

    Returns None if no group is larger than that. The bounds are every twentieth row of a group in a
    sample of twenty rows per slice, so ``settings.share_count`` limits both the sample and the bound count.
    """
    row_count, rows_per_slice = get_row_count_and_skew_threshold(rows)
    if row_count <= rows_per_slice:
        return None
    stride = min(SAMPLE_ROWS_PER_SLICE, rows_per_slice)
    sort_key = F.struct(*keys, *order)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    sample = (
        rows.select(*keys, *order)
        .sample(stride / rows_per_slice, seed=0)
        .withColumn("_number", row_number)
    )
    bounds = checkpoint(
        sample.filter(F.col("_number") % stride == 0).agg(
            F.sort_array(F.collect_list(sort_key)).alias("cuts"),
            F.collect_set(key_hash(keys)).alias("hot_keys"),
        )
    )
    bound_count, hot_key_hashes = bounds.select(F.size("cuts"), "hot_keys").first()
    return (
        Cuts(
            bounds.select("cuts").scalar(),
            bound_count,
            sort_key,
            key_hash(keys).isin(hot_key_hashes),
        )
        if bound_count
        else None
    )
