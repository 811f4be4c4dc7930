"""Traversal of parent-child hierarchies of any depth, tolerating cycles and missing parents.

Every pass at least doubles the distance traversed, so a chain a million deep takes at most twenty passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import null_to_zero
from tallymill.operators.lookup import lookup_join, estimate_row_bytes
from tallymill.sources.scratch import stage

HOPS_PER_PASS = 3


def find_roots(
    nodes: DataFrame,
    id_column: str,
    parent_column: str,
    label_column: str | None = None,
) -> DataFrame:
    """Return the same ``root`` per node as :func:`trace_roots`, at lower cost. Nodes with no root are omitted.

    A root is identified by its id or, if given, by ``label_column``, which must not be null.
    """
    paths = nodes.select(id_column, label_column or id_column, parent_column).toDF(
        "node", "root", "next"
    )
    node_count, max_label_bytes = paths.agg(
        F.count("*"), null_to_zero(F.max(F.octet_length(F.col("root").cast("string"))))
    ).first()
    size_bytes = node_count * (estimate_row_bytes(3) + max_label_bytes)
    while True:
        next_hops = paths.select("node", "root", "next").toDF(
            "next", "further", "further_next"
        )
        for _ in range(HOPS_PER_PASS):
            paths = lookup_join(
                paths, next_hops, "next", known_bytes=size_bytes
            ).select(
                "node",
                F.coalesce("further", "root").alias("root"),
                F.col("further_next").alias("next"),
                (F.col("next").isNotNull() & F.col("further_next").isNull()).alias(
                    "just_ended"
                ),
            )
        paths = stage(paths)
        # Depths are contiguous: if no path ended on the last hop, all remaining paths lead into cycles.
        if paths.filter("just_ended").isEmpty():
            return paths.filter(F.col("next").isNull()).select(
                F.col("node").alias(id_column), "root"
            )


def trace_roots(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return each node's ``root``, its ``depth`` below that root and its number of ``descendants``.

    A node whose parent is null or missing is a root. All three columns are null for a node that is
    on a cycle or leads into one. Only one row per node is kept; ancestor lists are never materialized.
    """
    edges = _parent_links(nodes, id_column, parent_column)
    size_bytes = edges.count() * estimate_row_bytes(4)
    non_roots = edges.select(
        F.col("node").alias("ancestor"), F.lit(False).alias("rooted")
    )
    paths = lookup_join(edges, non_roots, "ancestor", known_bytes=size_bytes).fillna(
        {"rooted": True}
    )
    paths = stage(paths.withColumn("family", F.lit(1).cast("bigint")))
    max_steps = 1
    # Depths are contiguous: if no path took exactly max_steps to reach its root, the rest never will.
    while not paths.filter(F.col("rooted") & (F.col("steps") == max_steps)).isEmpty():
        paths = stage(_jump_pointers(paths, max_steps, size_bytes))
        max_steps *= 2

    has_root = F.col("rooted")
    non_root_stats = paths.select(
        F.col("node").alias(id_column),
        F.when(has_root, F.col("ancestor")).alias("root"),
        F.when(has_root, F.col("steps")).alias("depth"),
        F.when(has_root, F.col("family") - 1).alias("descendants"),
    )
    tree_sizes = (
        paths.filter(has_root).groupBy(F.col("ancestor").alias(id_column)).count()
    )
    roots = (
        nodes.select(id_column)
        .join(non_root_stats, id_column, "left_anti")
        .join(tree_sizes, id_column, "left")
    )
    return non_root_stats.unionByName(
        roots.select(
            id_column,
            F.col(id_column).alias("root"),
            F.lit(0).alias("depth"),
            null_to_zero("count").alias("descendants"),
        )
    )


def ancestor_pairs(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return the transitive closure: one row per ``node`` and distinct ``ancestor``, including the node itself."""
    pairs = _parent_links(nodes, id_column, parent_column)
    max_steps = 1
    while True:
        pair_count, frontier_count = pairs.agg(
            F.count("*"), F.count_if(F.col("steps") == max_steps)
        ).first()
        if not frontier_count:
            break
        next_hops = pairs.toDF("ancestor", "further", "further_steps")
        frontier = pairs.filter(F.col("steps") == max_steps)
        new_pairs = lookup_join(
            frontier,
            next_hops,
            "ancestor",
            "inner",
            known_bytes=pair_count * estimate_row_bytes(3),
        ).select(
            "node",
            F.col("further").alias("ancestor"),
            (F.col("steps") + F.col("further_steps")).alias("steps"),
        )
        pairs = stage(
            pairs.union(new_pairs)
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        max_steps *= 2
    self_pairs = nodes.select(
        F.col(id_column).alias("node"), F.col(id_column).alias("ancestor")
    )
    return self_pairs.union(
        pairs.filter(F.col("node") != F.col("ancestor")).drop("steps")
    )


def _parent_links(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return ``node``, ``ancestor`` and ``steps`` = 1 for each node whose parent exists."""
    edges = nodes.select(
        F.col(id_column).alias("node"), F.col(parent_column).alias("ancestor")
    ).dropna()
    valid_edges = lookup_join(
        edges, nodes.select(F.col(id_column).alias("ancestor")), "ancestor", "left_semi"
    )
    return stage(
        valid_edges.select("node", "ancestor", F.lit(1).cast("bigint").alias("steps"))
    )


def _jump_pointers(paths: DataFrame, max_steps: int, size_bytes: int) -> DataFrame:
    """Run one round of pointer jumping, extending each unfinished path with its current ancestor's path.

    ``family`` counts the nodes fewer than ``max_steps`` steps below a node, including itself. Adding
    the counts of the nodes exactly ``max_steps`` steps below doubles that distance too.
    """
    next_hops = paths.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("next_ancestor"),
        F.col("steps").alias("next_steps"),
        F.col("rooted").alias("next_rooted"),
    )
    descendant_counts = (
        paths.filter(F.col("steps") == max_steps)
        .groupBy(F.col("ancestor").alias("node"))
        .agg(F.sum("family").alias("handed_up"))
    )
    # Roots have no path row, so a finished path has no next hop and is left unchanged.
    return (
        lookup_join(paths, next_hops, "ancestor", known_bytes=size_bytes)
        .join(descendant_counts, "node", "left")
        .select(
            "node",
            F.coalesce("next_ancestor", "ancestor").alias("ancestor"),
            (F.col("steps") + null_to_zero("next_steps")).alias("steps"),
            F.coalesce("next_rooted", "rooted").alias("rooted"),
            (F.col("family") + null_to_zero("handed_up")).alias("family"),
        )
    )
