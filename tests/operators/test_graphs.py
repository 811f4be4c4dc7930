"""Tests for connected components and hierarchy traversal."""

from itertools import pairwise
from random import Random

from tallymill.operators.components import connected_components
from tallymill.operators.hierarchy import ancestor_pairs, find_roots, trace_roots
from tests.support.compare import assert_same_rows, collect_sorted_rows

# A chain of depth 70, a high-degree node, a missing parent, a cycle with descendants, a self-loop and an isolated root.
PARENTS = (
    {n: n - 1 for n in range(1, 71)}
    | dict.fromkeys(range(100, 160), 3)
    | {0: None, 200: 999, 201: 200}
)
PARENTS |= {300: 301, 301: 302, 302: 300, 303: 302, 304: 303, 400: 400, 500: None}


def get_ancestor_path(node):
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path


def make_nodes_df(spark):
    return spark.createDataFrame(list(PARENTS.items()), "id bigint, parent bigint")


def test_chain_and_star_components_are_labeled_with_min_node_id(spark):
    chain = Random(0).sample(range(300), 300)
    spokes = range(1_000, 1_200)
    edges = [
        *pairwise(chain),
        *((2_000, spoke) for spoke in spokes),
        (1_000, 2_000),
        (5_000, 5_000),
        (7, None),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 300), 0
    ) | dict.fromkeys([*spokes[1:], 2_000], 1_000)


def test_roots_depths_and_descendant_counts_match_brute_force(spark):
    paths = {node: get_ancestor_path(node) for node in PARENTS}
    expected = [
        (
            (node, None, None, None)
            if PARENTS[path[-1]] in PARENTS
            else (
                node,
                path[-1],
                len(path) - 1,
                sum(node in other_path[1:] for other_path in paths.values()),
            )
        )
        for node, path in paths.items()
    ]
    assert_same_rows(
        collect_sorted_rows(trace_roots(make_nodes_df(spark), "id", "parent")), expected
    )
    expected_roots = [row[:2] for row in expected if row[1] is not None]
    assert_same_rows(
        collect_sorted_rows(find_roots(make_nodes_df(spark), "id", "parent")),
        expected_roots,
    )


def test_ancestor_pairs_are_unique_with_cycles(spark):
    expected = [
        (node, ancestor) for node in PARENTS for ancestor in get_ancestor_path(node)
    ]
    assert_same_rows(
        collect_sorted_rows(ancestor_pairs(make_nodes_df(spark), "id", "parent")),
        expected,
    )
