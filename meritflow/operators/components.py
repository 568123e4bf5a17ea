"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.operators.joins import lookup_join, measure_table_bytes
from meritflow.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, a member node's id.

    Each iteration maps every node to a representative: the first of itself and its neighbours in a
    pseudo-random order. Self-loops are dropped, so finished components are removed and the rest of
    the graph shrinks by a constant factor on average. Even a long chain takes O(log n) iterations.
    See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
    """
    edges = materialize(edges.select("a", "b").filter("a != b"))
    iterations = []
    while size := measure_table_bytes(edges):
        # Order by id in the first iteration, so stars centred on their lowest id collapse at once.
        priority = f"xxhash64(other, {len(iterations)})" if iterations else "other"
        representatives = materialize(
            edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
            .groupBy("node")
            .agg(F.expr(f"min_by(other, {priority}) AS component"))
        )
        # Upper bound on the size: an edge list has at most twice as many nodes as edges.
        iterations.append((representatives, 2 * size))
        edges = materialize(_contract_edges(edges, representatives, 2 * size))

    labels, size = (
        iterations.pop() if iterations else (edges.toDF("node", "component"), 0)
    )
    for representatives, representatives_size in reversed(iterations):
        lookup_df = labels.toDF("component", "final")
        joined_df = lookup_join(
            representatives, lookup_df, ["component"], "left", known_bytes=size
        )
        labels = joined_df.selectExpr("node", "coalesce(final, component) AS component")
        size = representatives_size
    return labels


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, size: int
) -> DataFrame:
    for col in ("a", "b"):
        edges = lookup_join(
            edges, representatives.toDF(col, f"new_{col}"), [col], known_bytes=size
        )
    endpoint_exprs = ("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
    return edges.filter("new_a != new_b").selectExpr(*endpoint_exprs).distinct()
