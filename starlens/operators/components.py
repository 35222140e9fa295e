"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a path of n edges converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.joins import lookup_join
from starlens.operators.reshape import stack
from starlens.sources.workspace import stage


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component.

    Roots have no output row.
    """
    edges = stage(
        input_edges.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        ).where("node != root")
    )
    while not _is_star_forest(edges):
        edges = stage(_contract_edges(edges))
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star/small-star iteration. Every edge must point to its smaller endpoint."""
    # Large star: redirect each edge to the smallest node that its target points to.
    min_neighbors = _min_neighbor_per_node(edges).withColumnRenamed("node", "root")
    large_star = lookup_join(edges, min_neighbors, "root", spread_by="node").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )
    # Small star: keep each node's edge to its smallest target and link its other targets to that one.
    return (
        lookup_join(
            large_star,
            _min_neighbor_per_node(large_star),
            "node",
            spread_by="root",
            sample_from=edges,
        )
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _min_neighbor_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has no other incident edges."""
    endpoints = edges.select(
        stack(["node", "outgoing"], [("node", "true"), ("root", "false")])
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(outgoing) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
