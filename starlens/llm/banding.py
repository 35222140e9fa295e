"""Connected components of similar texts via LSH banding, without shuffling candidate pairs.

Texts that share a bucket are assigned to a *group*, keyed by one of its members, the *anchor*.
Each group is split into blocks of bounded size, and a pair of blocks forms a *tile*. A task
verifies a tile in memory and emits only the edges that merge components.

1. Assign each text to one group and compare each block only with the group's first block. This
   costs one copy per candidate and merges nearly all similar texts, regardless of group size.
2. Re-anchor buckets that still span several components at their most frequent component. Its
   members (inner blocks) are already connected, so only the remaining (outer) blocks are compared
   with all others. Groups with too many outer blocks repeat step 1; the limit grows each iteration.

The loop ends when every pair that shares a bucket is connected or has been ruled out. Nothing is
capped or sampled, so the result doesn't depend on block sizes or partitioning. Joins on buckets and
anchors read both sides directly from a shuffle, so adaptive query execution can split skewed keys.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.tasks import checkpoint_to_storage
from starlens.llm.union_find import FOREST_SCHEMA, union_find
from starlens.llm.verification import Sketcher, link_tiles

_BLOCK_LIMIT_GROWTH_FACTOR = 16
# Start each text in the group of its smallest bucket anchor. An anchor is also in its own group.
_INITIAL_ANCHORS_SQL = (
    "array_distinct(array(min(anchor), if(max(anchor) = node, node, min(anchor))))"
)


@dataclass(frozen=True)
class BlockSize:
    """Upper bounds on the average block size. A task holds two blocks in memory."""

    texts: int = 512
    text_bytes: int = 2 << 20


def assign_initial_groups(members: DataFrame) -> DataFrame:
    """Return the initial group ``anchors`` for each ``node`` from ``find_shared_buckets``."""
    return (
        members.groupBy("node")
        .agg(F.expr(f"{_INITIAL_ANCHORS_SQL} AS anchors"))
        .hint("shuffle_hash")
    )


def find_similar_components(
    members: DataFrame,
    texts: DataFrame,
    sketcher: Sketcher,
    block: BlockSize,
    scratch: str,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``members`` is the materialized output of ``find_shared_buckets``. ``texts`` is the matching
    output of ``assign_initial_groups`` plus ``signature`` and ``text``, and is scanned once.
    Intermediate tables are written to ``scratch``.
    """
    texts = texts.select("node", "signature", "anchors", "text")
    # Salt by row rather than by node, so that duplicate rows can't overfill a single block.
    salt_expr = "xxhash64(monotonically_increasing_id()) AS draw"
    candidates = checkpoint_to_storage(
        texts.selectExpr("*", "octet_length(text) AS text_bytes", salt_expr), scratch
    )
    compare = partial(
        _compare_within_groups, sketcher=sketcher, block=block, scratch=scratch
    )

    max_outer_blocks = 1
    entries = candidates.selectExpr("*", "node AS label", "explode(anchors) AS anchor")
    edges, _ = compare(entries, max_outer_blocks)
    forest = union_find(edges, within=scratch)
    while (members := _find_unresolved_members(members, forest, scratch)) is not None:
        max_outer_blocks *= _BLOCK_LIMIT_GROWTH_FACTOR
        group_members = members.select("anchor", "node", "label").distinct()
        entries = checkpoint_to_storage(
            group_members.join(candidates.drop("anchors"), "node"), scratch
        )
        edges, pending_anchors = compare(entries, max_outer_blocks)
        forest = union_find(forest.unionByName(edges), within=scratch)
        if pending_anchors.isEmpty():
            break
        members = checkpoint_to_storage(
            members.join(pending_anchors, "anchor", "left_semi"), scratch
        )
    return forest


def _find_unresolved_members(
    members: DataFrame, forest: DataFrame, scratch: str
) -> DataFrame | None:
    """Return members of multi-component buckets with their ``label``, or None if there are none."""
    labelled = members.join(forest, "node", "left").selectExpr(
        "bucket", "node", "coalesce(root, node) AS label"
    )
    buckets = checkpoint_to_storage(
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("min_by(label, struct(-count, label)) AS anchor"),
            F.expr("count(*) AS labels"),
        )
        .where("labels > 1"),
        scratch,
    )
    return (
        None
        if buckets.isEmpty()
        else labelled.join(buckets.hint("shuffle_hash"), "bucket")
    )


def _compare_within_groups(
    entries: DataFrame, reach: int, sketcher: Sketcher, block: BlockSize, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Return the edges within groups and the anchors of groups with over ``reach`` outer blocks."""
    large_groups = checkpoint_to_storage(
        entries.groupBy("anchor")
        .agg(
            _num_blocks("label != anchor", block).alias("outer_blocks"),
            _num_blocks("label = anchor", block).alias("inner_blocks"),
        )
        .where("outer_blocks + inner_blocks > 2")
        .withColumn(
            "leading_blocks", F.expr(f"if(outer_blocks <= {reach}, outer_blocks, 1)")
        ),
        scratch,
    )
    with_block_counts = entries.join(large_groups, "anchor", "left").fillna(
        1, large_groups.columns[1:]
    )
    edges = (
        _replicate_to_tiles(with_block_counts)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(link_tiles, sketcher=sketcher), FOREST_SCHEMA)
    )
    return checkpoint_to_storage(edges), large_groups.where(
        "leading_blocks < outer_blocks"
    ).select("anchor")


def _num_blocks(condition: str, block: BlockSize) -> Column:
    by_count = f"count_if({condition}) / {block.texts}"
    by_bytes = f"sum(if({condition}, least(text_bytes / {block.text_bytes}, 1), 0))"
    return F.expr(f"ceil(greatest({by_count}, {by_bytes}, 1))")


def _replicate_to_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each entry to every tile of its block. Leading blocks pair with all the others."""
    block_expr = "if(label != anchor, pmod(draw, outer_blocks), outer_blocks + pmod(draw, inner_blocks))"
    num_partners = (
        "if(block < leading_blocks, outer_blocks + inner_blocks, leading_blocks)"
    )
    return (
        entries.withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner",
            F.expr(f"explode(array_remove(sequence(0, {num_partners} - 1), block))"),
        )
        .withColumn(
            "tile", F.expr("xxhash64(anchor, least(block, partner), block + partner)")
        )
        .select("tile", "label", "signature", "text")
    )
