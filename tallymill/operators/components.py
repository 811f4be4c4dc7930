"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations is logarithmic in the length of a chain, and the number of edges never grows.
Each step is one aggregation and one lookup join, so no task collects a high-degree node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.lookup import lookup_join, estimate_row_bytes
from tallymill.sources.scratch import checkpoint, short_lived_stages, stage


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node id.

    Node ids are integers. Isolated nodes and the minimum node of each component are omitted.
    """
    canonical_edges = edges.filter(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column), F.least(src_column, dst_column)
    )
    with short_lived_stages():
        canonical_edges = stage(canonical_edges.toDF("high", "low").distinct())
        while True:
            node_count, unconverged_count = _count_unconverged_nodes(canonical_edges)
            if not unconverged_count:
                return checkpoint(canonical_edges.toDF("node", "component"))
            lookup_bytes = node_count * estimate_row_bytes(2)
            canonical_edges = stage(
                _small_star(_large_star(canonical_edges, lookup_bytes), lookup_bytes)
            )


def _count_unconverged_nodes(edges: DataFrame) -> tuple[int, int]:
    """Return the total node count and the number of nodes that are neither the centre nor a leaf of a star."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == "high").alias("is_high")
    )
    return nodes.agg(
        F.count("*"), F.count_if(F.col("is_high") & (F.col("degree") > 1))
    ).first()


def _with_min_neighbour(
    edges: DataFrame, node_column: str, lookup_bytes: int
) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return lookup_join(
        edges,
        min_neighbours.withColumnRenamed("node", node_column),
        node_column,
        known_bytes=lookup_bytes,
    )


def _large_star(edges: DataFrame, lookup_bytes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges, "low", lookup_bytes)
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame, lookup_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high", lookup_bytes)
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )
