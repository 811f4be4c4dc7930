import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.top_k_search import (
    DISTANCE_QUANTISATION_STEPS,
    Block,
    quantise,
    search,
    choose_tile_grid,
    top_k_by_inner_product,
)
from tests.llm.support import make_df

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def top_k_by_brute_force(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(("largest", "width"), [(2, 3), (60, 2), (10**8, 3), (20, 64)])
def test_top_k_matches_brute_force_with_ties_and_large_values(spark, largest, width):
    vectors = (
        np.random.default_rng(width)
        .integers(-largest, largest + 1, (500, width))
        .tolist()
    )
    rows = list(enumerate(vectors + vectors[:1] * 250 + [[0] * width], -7))
    queries = rows[::10]
    input_dfs = (
        make_df(spark, VECTOR_SCHEMA, input_rows) for input_rows in (queries, rows)
    )
    actual = top_k_by_inner_product(
        *input_dfs, k=5, pivots=6, query_block=30, candidate_block=300
    ).collect()
    assert sorted(row[:4] for row in actual) == list(
        top_k_by_brute_force(queries, rows, 5)
    )


def test_pivots_prune_most_candidates_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.choice([-20, 20], (20, 32))
    points = np.repeat(centres, 100, 0) + rng.integers(-2, 3, (2_000, 32))
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    assert (
        top_k_by_inner_product(vectors_df.filter("vec_id % 50 = 0"), vectors_df)
        .agg(F.avg("scored"))
        .first()[0]
        < 300
    )


def make_blocks(points: np.ndarray, num_blocks: int, step: float) -> list[Block]:
    return [
        Block.of(ids, points[ids], points[:8], step)
        for ids in np.array_split(np.arange(len(points)), num_blocks)
    ]


@pytest.mark.parametrize("steps", [3, 50, DISTANCE_QUANTISATION_STEPS])
def test_top_k_across_blocks_is_exact_regardless_of_distance_quantisation(steps):
    points = np.random.default_rng(steps).integers(-6, 7, (600, 2))
    step = 18 / steps
    blocks = make_blocks(points, 30, step)
    rows = list(enumerate(points.tolist()))
    results = enumerate(search(blocks[0], reversed(blocks), 25, step))
    actual = [
        (query_id, rank, *hit)
        for query_id, top_k in results
        for rank, hit in enumerate(zip(top_k.ids, top_k.scores), 1)
    ]
    assert actual == list(top_k_by_brute_force(rows[:20], rows, 25))


def test_results_from_earlier_blocks_prune_later_candidates():
    points = np.random.default_rng(0).integers(-50, 51, (4_000, 3))
    step = 200 / DISTANCE_QUANTISATION_STEPS
    blocks = make_blocks(points, 40, step)
    num_scored_combined = sum(
        top_k.scored for top_k in search(blocks[0], blocks, 10, step)
    )
    num_scored_separately = sum(
        top_k.scored
        for block in blocks
        for top_k in search(blocks[0], [block], 10, step)
    )
    assert 3 * num_scored_combined < num_scored_separately


@pytest.mark.parametrize(
    ("query_blocks", "candidate_blocks", "grid"),
    [(1, 1, (8, 1)), (1, 25, (1, 8)), (19, 367, (19, 23))],
)
def test_tile_grid_uses_all_cores_without_excess_tiles(
    query_blocks, candidate_blocks, grid
):
    assert choose_tile_grid(query_blocks, candidate_blocks, cores=8) == grid


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [(1, [1.0, -0.01]), (2, [0.5]), (2, [0.5]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = make_df(
        spark,
        "vec_id bigint, embedding array<float>, score int, id int",
        valid_rows + invalid_rows,
    )
    vectors_df = embeddings_df.withColumn("vector", quantise(F.col("embedding"), 64))
    expected_vectors = [(1, [64, -1]), (2, [32]), (2, [32]), (3, [])]
    actual = sorted(
        row[:4] for row in top_k_by_inner_product(vectors_df, vectors_df).collect()
    )
    assert actual == list(
        top_k_by_brute_force(
            [*expected_vectors[:2], expected_vectors[3]], expected_vectors, 20
        )
    )


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_by_inner_product(queries_df, candidates_df).collect() == []
