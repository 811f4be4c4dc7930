"""Exact top-k maximum inner product search with pivot-based pruning.

Implements LAESA (Micó, Oncina and Vidal, 1994). By the triangle inequality, the distance between two
vectors is at least the difference of their distances to any pivot. The largest such difference is a
lower bound on their distance, which gives an upper bound on their inner product. Candidates are
scored in descending order of that bound until none of the rest can enter the top k. Pruning works
best on clustered vectors and poorly on vectors spread uniformly over many dimensions.

Queries and candidates are both split into blocks, so neither side is broadcast or has to fit in a
task. A tile streams one shard of the candidate blocks against one query block. Each query carries
its top-k state across blocks, so results from one block prune candidates in all later ones.
"""

import io
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.llm.arrays import Ragged
from tallymill.llm.tables import quoted_column
from tallymill.llm.tasks import ColumnBatch, map_batches, map_groups, iter_rows
from tallymill.sources.scratch import stage, staged_row_number

QUERIES_PER_SWEEP = 8
MAX_BLOCKS_PER_TILE = 16
MAX_COMPONENTS_PER_BLOCK = 1 << 21

# Pivot distances are quantised to fit in 16 bits. The maximum possible distance spans this many steps.
DISTANCE_QUANTISATION_STEPS = 32_000

# Bounds are computed in float32, so they are relaxed by a tolerance well above its rounding error.
BOUND_TOLERANCE = 1e-5
MAX_EXACT_FLOAT32_INT = 2.0**24
MAX_SQUARED_NORM = 2.0**62
MIN_SCORE_SENTINEL = -(2**63)


class TopKState(NamedTuple):
    """A query's current top candidates in rank order, and the number of candidates ``scored`` so far."""

    ids: np.ndarray
    scores: np.ndarray
    scored: int

    def floor(self, k: int) -> int:
        """Return the minimum score a candidate needs to enter the top ``k``."""
        return int(self.scores[-1]) if len(self.scores) == k else MIN_SCORE_SENTINEL


class Block(NamedTuple):
    """A block of vectors with their squared norms and quantised pivot distances (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, step: float
    ) -> "Block":
        distances = np.array(
            [np.linalg.norm(vectors - pivot, axis=1) / step for pivot in pivots]
        ).astype(np.int16)
        downcast_vectors = vectors.astype(
            np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
        )
        return cls(
            ids,
            downcast_vectors,
            np.square(vectors, dtype=float).sum(axis=1).astype(np.float32),
            distances,
        )

    @classmethod
    def of_bytes(cls, data: bytes) -> "Block":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or overflows 64 bits."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    pivots: int = 32,
    pivot_sample: int = 2048,
    query_block: int = 16_384,
    candidate_block: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, the id and ``score``.

    Both inputs have an id and an integer vector, and scores are exact. Ties go to the smaller id,
    and a query never matches its own id. ``scored`` counts the candidates that were not pruned in
    the tile that produced the result. Pivots are selected from ``pivot_sample`` candidates. Pivots
    and block sizes affect only performance, never the ranking.

    A row is dropped if its id, its vector or a component is null, or if its squared norm is 2^62 or
    more, where scores could overflow 64 bits. Shorter vectors are zero-padded. Duplicate candidates
    are ranked separately, and queries with the same id share one ranking. Other columns are ignored.
    """
    if min(k, pivots, pivot_sample, query_block, candidate_block) < 1:
        raise ValueError("All sizes must be at least 1")
    queries = stage(_filter_valid_vectors(queries, id_column, vector_column).distinct())
    candidates = stage(_filter_valid_vectors(candidates, id_column, vector_column))
    stats_exprs = (
        F.count_if("asks"),
        F.count_if(~F.col("asks")),
        F.max(F.size("vector")),
        F.max("squared_norm"),
    )
    query_count, candidate_count, dim, max_squared_norm = (
        n or 0
        for n in _union_queries_and_candidates(queries, candidates)
        .agg(*stats_exprs)
        .first()
    )
    sample = (
        candidates.orderBy(F.xxhash64("id"))
        .limit(pivot_sample)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivot_vectors = _select_farthest_pivots(_to_matrix(sample, dim), pivots)
    step = 2 * math.sqrt(max_squared_norm or 1) / DISTANCE_QUANTISATION_STEPS

    spark = queries.sparkSession
    max_block_rows = MAX_COMPONENTS_PER_BLOCK // max(dim, 1) + 1
    num_candidate_blocks = candidate_count // min(candidate_block, max_block_rows) + 1
    num_query_blocks, num_shards = choose_tile_grid(
        query_count // min(query_block, max_block_rows) + 1,
        num_candidate_blocks,
        spark.sparkContext.defaultParallelism,
    )
    packed_queries = _pack_blocks(
        queries, num_query_blocks, num_shards, pivot_vectors, step
    )
    packed_candidates = _pack_blocks(
        candidates, num_candidate_blocks, num_query_blocks, pivot_vectors, step
    )
    tiles = _union_queries_and_candidates(
        packed_queries.selectExpr(
            f"block * {num_shards}L + partner AS tile", "block", "content"
        ),
        packed_candidates.selectExpr(
            f"partner * {num_shards}L + block % {num_shards} AS tile",
            "block",
            "content",
        ),
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for _, rows in groupby(iter_rows(batches), itemgetter("tile")):
            if (first_row := next(rows))["asks"]:
                tile_queries = Block.of_bytes(first_row["content"])
                ids, scores, scored_counts = zip(
                    *search(
                        tile_queries,
                        (Block.of_bytes(row["content"]) for row in rows),
                        k,
                        step,
                    )
                )
                yield {
                    "query_id": tile_queries.ids,
                    "id": list(ids),
                    "score": list(scores),
                    "scored": list(scored_counts),
                }

    # Tiles cost the same, so assign them to tasks round-robin. Spark would size the tasks by the tiles' small byte size.
    num_partitions = min(
        num_query_blocks * num_shards, settings.get_shuffle_partitions(spark)
    )
    partitioned_tiles = tiles.repartitionById(
        num_partitions, (F.col("tile") % num_partitions).cast("int")
    )
    schema = "query_id bigint, id array<bigint>, score array<bigint>, scored int"
    tile_results = map_batches(
        partitioned_tiles.sortWithinPartitions("tile", F.desc("asks"), "block"),
        search_tiles,
        schema,
    )
    matches = tile_results.select(
        "query_id", F.inline(F.arrays_zip("id", "score")), "scored"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = matches.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score", "scored"
    )
    return ranked.filter(F.col("rank") <= k)


def choose_tile_grid(
    min_query_blocks: int, num_candidate_blocks: int, cores: int
) -> tuple[int, int]:
    """Return the number of query blocks and the number of shards to split the candidate blocks into.

    Each side is replicated in the shuffle once per split of the other, so both counts are only as
    large as needed to bound the work per tile and give every core a tile.
    """
    num_shards = max(
        -(-num_candidate_blocks // MAX_BLOCKS_PER_TILE),
        min(-(-cores // min_query_blocks), num_candidate_blocks),
    )
    return max(min_query_blocks, cores // num_shards), num_shards


def search(
    queries: Block, blocks: Iterable[Block], k: int, step: float
) -> list[TopKState]:
    """Return each query's top ``k`` candidates across all blocks, holding one block in memory at a time."""
    states = [TopKState(np.empty(0, np.int64), np.empty(0, np.int64), 0)] * len(
        queries.ids
    )
    for block in blocks:
        max_squared_norm = float(
            max(queries.squared_norms.max(), block.squared_norms.max())
        )
        dtype = (
            np.float32
            if max_squared_norm * (1 + BOUND_TOLERANCE) < MAX_EXACT_FLOAT32_INT
            else np.int64
        )
        candidates = block._replace(vectors=block.vectors.astype(dtype))
        query_args = zip(
            states,
            queries.ids,
            queries.vectors.astype(dtype),
            _score_upper_bounds(queries, block, step),
        )
        states = [_update_top_k(*args, candidates, k) for args in query_args]
    return states


def _update_top_k(
    state: TopKState,
    query_id: int,
    query: np.ndarray,
    upper_bounds: np.ndarray,
    candidates: Block,
    k: int,
) -> TopKState:
    """Score candidates in growing batches, highest upper bound first, until none of the rest can enter the top ``k``."""
    order = _approx_argsort_desc(upper_bounds)
    upper_bounds = upper_bounds.take(order)
    batch_size = 4 * k
    while (is_eligible := upper_bounds >= state.floor(k)).any():
        order = order[is_eligible]
        upper_bounds = upper_bounds[is_eligible]
        batch = order[:batch_size]
        order = order[batch_size:]
        upper_bounds = upper_bounds[batch_size:]
        batch_size = 6 * batch_size
        scores = (candidates.vectors.take(batch, axis=0) @ query).astype(np.int64)
        hit_indices = np.flatnonzero(scores >= state.floor(k))
        hit_indices = hit_indices[candidates.ids[batch[hit_indices]] != query_id]
        ids = np.concatenate([state.ids, candidates.ids[batch[hit_indices]]])
        scores = np.concatenate([state.scores, scores[hit_indices]])
        top_indices = np.lexsort((ids, -scores))[:k]
        state = TopKState(
            ids[top_indices], scores[top_indices], state.scored + len(batch)
        )
    return state


def _approx_argsort_desc(values: np.ndarray) -> np.ndarray:
    """Argsort in descending order, to within 1/60,000 of the value range. The 16-bit keys sort in linear time."""
    gap_to_max = values.max() - values
    return np.argsort(
        (gap_to_max * (60_000 / max(gap_to_max.max(), 1))).astype(np.uint16),
        kind="stable",
    )


def _score_upper_bounds(
    queries: Block, candidates: Block, step: float
) -> Iterator[np.ndarray]:
    """For each query, yield an upper bound on every candidate's score."""
    for start in range(0, len(queries.ids), QUERIES_PER_SWEEP):
        query_slice = slice(start, start + QUERIES_PER_SWEEP)
        squared_norm_sums = (
            queries.squared_norms[query_slice, None] + candidates.squared_norms
        )
        max_diff = np.ones(squared_norm_sums.shape, np.int16)
        diff = np.empty(squared_norm_sums.shape, np.int16)
        for query_distances, candidate_distances in zip(
            queries.distances[:, query_slice, None], candidates.distances
        ):
            np.subtract(query_distances, candidate_distances, out=diff)
            np.maximum(max_diff, np.abs(diff, out=diff), out=max_diff)
        # Both distances were rounded down, so the true difference may be up to one step smaller.
        min_distances = (max_diff - 1) * np.float32(step)
        yield from (
            squared_norm_sums * (1 + BOUND_TOLERANCE) - np.square(min_distances)
        ) / 2


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        quoted_column(id_column).cast("bigint"),
        quoted_column(vector_column).cast("array<bigint>"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norms = vectors.toDF("id", "vector").withColumn("squared_norm", squared_norm)
    return with_norms.filter(
        F.col("id").isNotNull() & (F.col("squared_norm") < MAX_SQUARED_NORM)
    )


def _union_queries_and_candidates(
    queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    return queries.withColumn("asks", F.lit(True)).union(
        candidates.withColumn("asks", F.lit(False))
    )


def _pack_blocks(
    df: DataFrame, num_blocks: int, num_replicas: int, pivots: np.ndarray, step: float
) -> DataFrame:
    """Hash rows into ``num_blocks`` serialised blocks, replicated once per ``partner`` (split of the other side)."""

    def pack_block(batches: Iterator[pa.RecordBatch]) -> ColumnBatch:
        batch = pa.concat_batches(list(batches))
        block = Block.of(
            batch["id"].to_numpy(),
            _to_matrix(batch["vector"], pivots.shape[1]),
            pivots,
            step,
        )
        return {"block": batch["block"][:1], "content": [block.to_bytes()]}

    bucketed = df.select(
        "id",
        "vector",
        F.pmod(F.xxhash64("id", staged_row_number()), F.lit(num_blocks)).alias("block"),
    )
    packed = map_groups(bucketed, "block", pack_block, "block bigint, content binary")
    return packed.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    rows = Ragged.of_lists(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < rows.lengths[:, None]] = rows.values
    return matrix


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, using the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < min(num_pivots, len(sample)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)
