"""Connected components using a union-find forest sharded across tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.tasks import checkpoint_to_storage
from starlens.operators.reshape import stack

FOREST_SCHEMA = "node long, root long"


def union_find(
    links: DataFrame, links_per_task: int = 500_000, within: str | None = None
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component.

    ``links`` holds undirected edges in the same two columns and is read twice. Roots have no output
    row. Self-loops and edges with a null endpoint are ignored. ``within`` is the staging directory.

    Each shard runs union-find on its edges in memory, producing a star forest. Paths are then
    compressed across shards by pointing each node at its grandparent, and the edges are
    repartitioned. Partitioning by the larger endpoint spreads a huge component over all shards.
    """
    links = links.where("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    n_shards = links.count() // links_per_task + 1
    while True:
        sharded = links.withColumn("shard", F.pmod(F.xxhash64("node"), n_shards))
        forest = checkpoint_to_storage(
            sharded.groupBy("shard").applyInArrow(_union_shard, FOREST_SCHEMA), within
        )
        if n_shards == 1 or _is_flat(forest):
            return forest
        parents = forest.groupBy("node").agg(F.min("root")).toDF("root", "grandparent")
        links = forest.join(
            checkpoint_to_storage(parents, within), "root", "left"
        ).selectExpr("node", "coalesce(grandparent, root) AS root")


def _union_shard(links: pa.Table) -> pa.Table:
    """Run vectorized union-find on one shard, with union by smaller root and full path compression."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    pending_edges = node_indices.reshape(2, -1)
    while pending_edges.size:
        np.minimum.at(parent, pending_edges.max(0), pending_edges.min(0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        pending_edges = parent[pending_edges]
        pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.table({"node": nodes[children], "root": nodes[parent[children]]})


def _is_flat(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    return (
        forest.select(
            stack(["node", "is_child"], [("node", "true"), ("root", "false")])
        )
        .groupBy("node")
        .agg(F.expr("bool_or(is_child) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )
