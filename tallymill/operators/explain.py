"""Contribution analysis: attribute the change in a total to a few segments of a cube."""

from dataclasses import dataclass, field
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import null_to_zero, safe_divide, sums

# A segment below this share of the unexplained change is selected only if no segment has a larger share.
MATERIAL_SHARE = 1 / 3


@dataclass
class _Progress:
    """Attribution state for one period. The number of instances is bounded by the date range."""

    total_change: Decimal = Decimal(0)
    open_change: Decimal = Decimal(0)
    open_volume: Decimal = Decimal(0)
    chosen: list[list[str | None]] = field(default_factory=list)

    def is_open(self, tolerance: float) -> bool:
        return abs(float(self.open_change)) > tolerance * abs(float(self.total_change))

    def as_struct(self) -> Column:
        amounts = (
            F.lit(getattr(self, name)).alias(name)
            for name in ("total_change", "open_change", "open_volume")
        )
        return F.struct(
            *amounts, F.lit(self.chosen).cast("array<array<string>>").alias("chosen")
        )


def explain_change(
    cells: DataFrame,
    period_column: str,
    dimensions: list[str],
    max_segments: int,
    tolerance: float = 0.1,
) -> DataFrame:
    """Greedily attribute each period's change to segments, given every cell's ``before`` and ``after`` amounts.

    A segment fixes some of the non-null string ``dimensions`` and leaves the others null. Among the
    segments with a material share of the unexplained change, each iteration selects the one whose
    growth differs most from the other unassigned cells, like a regression tree split. This favors
    the narrow segment where a change occurred over a broader one that contains it. A period is
    finished once its absolute residual is at most ``tolerance`` times its absolute total change.

    Returns the segments, numbered by ``segment_rank``, with the amounts of their assigned cells, plus
    a final ``is_rest`` row for unassigned cells. Every iteration reads ``cells``, so it should be
    materialized. A cell's two amounts may be given in separate rows, with 0 for the other amount.
    """
    before, after = F.col("before"), F.col("after")
    cells = cells.withColumns(
        {
            "change": after - before,
            "volume": F.abs(before) + F.abs(after),
            "segments": _candidate_segments(dimensions),
        }
    )
    totals = cells.groupBy(period_column).agg(*sums("change", "volume")).collect()
    period_states = {
        period: _Progress(change, change, volume) for period, change, volume in totals
    }
    unfinished = {
        period: state
        for period, state in period_states.items()
        if state.is_open(tolerance)
    }
    for _ in range(max_segments):
        if not unfinished:
            break
        best_segments = _best_segments(
            _with_progress(cells, unfinished, period_column), period_column
        ).collect()
        unfinished = {}
        for period, segment, change, volume in best_segments:
            state = period_states[period]
            state.chosen.append(segment)
            state.open_change, state.open_volume = (
                state.open_change - change,
                state.open_volume - volume,
            )
            if state.is_open(tolerance):
                unfinished[period] = state

    matched_ranks = F.transform(
        "segments", lambda segment: F.nullifzero(F.array_position("chosen", segment))
    )
    rank = F.coalesce(F.array_min(matched_ranks), F.size("chosen") + 1).cast("int")
    dimension_values = (
        F.get("segment", index).alias(name) for index, name in enumerate(dimensions)
    )
    return (
        _with_progress(cells, period_states, period_column)
        .withColumn("segment_rank", rank)
        .groupBy(
            period_column,
            "segment_rank",
            F.try_element_at("chosen", "segment_rank").alias("segment"),
        )
        .agg(*sums("before", "after"), F.max("total_change").alias("total_change"))
        .withColumn("is_rest", F.col("segment").isNull())
        .select(
            period_column,
            "segment_rank",
            "is_rest",
            *dimension_values,
            "before",
            "after",
            "total_change"
        )
    )


def _best_segments(cells: DataFrame, period_column: str) -> DataFrame:
    """Return each period's best ``segment`` over its unassigned cells, with its ``change`` and ``volume``."""
    candidates = (
        cells.filter(~F.arrays_overlap("segments", "chosen"))
        .withColumn("segment", F.explode("segments"))
        .groupBy(period_column, "open_change", "open_volume", "segment")
        .agg(*sums("change", "volume"))
    )
    change_share = safe_divide("change", "open_change")
    volume_share = safe_divide("volume", "open_volume")
    contrast = null_to_zero(
        safe_divide(
            change_share - volume_share, F.sqrt(volume_share * (1 - volume_share))
        )
    )
    # Nulls sort first, so ties between segments with the same cells go to the most specific segment.
    sort_keys = (
        F.least(change_share, F.lit(MATERIAL_SHARE)),
        contrast,
        change_share,
        "segment",
    )
    best = (
        candidates.filter(change_share > 0)
        .groupBy(period_column)
        .agg(F.max(F.struct(*sort_keys, "change", "volume")).alias("best"))
    )
    return best.select(period_column, "best.segment", "best.change", "best.volume")


def _with_progress(
    cells: DataFrame, period_states: dict[object, _Progress], period_column: str
) -> DataFrame:
    """Filter ``cells`` to the given periods and add each period's progress fields as columns."""
    cases = (
        F.when(F.col(period_column) == period, state.as_struct())
        for period, state in period_states.items()
    )
    progress = F.coalesce(*cases, _Progress().as_struct())
    return cells.filter(F.col(period_column).isin(list(period_states))).select(
        "*", F.inline(F.array(progress))
    )


def _candidate_segments(dimensions: list[str]) -> Column:
    """Return an array of all segments that a cell belongs to, excluding the grand total."""

    def build_segment(grouping_set: tuple[str, ...]) -> Column:
        return F.array(
            *(
                F.col(name) if name in grouping_set else F.lit(None)
                for name in dimensions
            )
        )

    sizes = range(1, len(dimensions) + 1)
    return F.array(
        *(
            build_segment(grouping_set)
            for size in sizes
            for grouping_set in combinations(dimensions, size)
        )
    )
