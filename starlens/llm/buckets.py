"""Find the LSH band buckets that contain more than one document.

Each document has many band keys, and nearly all are unique across the corpus. To limit shuffle
cost, keys are shuffled only once and packed into arrays instead of one row per key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlens.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    is_run_start,
    mix_bits,
    top_bits,
    to_utf8_bytes,
)
from starlens.llm.verification import Sketcher

_BATCHES_PER_CHUNK = 4


def find_shared_buckets(
    signatures_df: DataFrame, sketcher: Sketcher, keys_per_task: int = 1 << 23
) -> DataFrame:
    """Return ``bucket`` and ``node`` for each ``signature`` band shared with another node.

    ``anchor`` is the smallest node seen in the same bucket within the same task. A node that
    collides with others both before and after the shuffle gets one row for each stage.
    """
    shuffle_partitions = int(
        signatures_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = max(
        shuffle_partitions, signatures_df.count() * sketcher.bands // keys_per_task + 1
    )
    scatter = partial(_scatter_keys, sketcher=sketcher, shards=shards)
    return (
        signatures_df.select("node", "signature")
        .mapInArrow(scatter, "shard int, keys binary, nodes binary")
        .repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(_gather_shared_buckets, "bucket long, node long, anchor long")
    )


def _compute_band_keys(signatures: pa.Array, sketcher: Sketcher) -> np.ndarray:
    registers = (
        to_utf8_bytes(signatures).values.view("<u2").reshape(-1, sketcher.registers)
    )
    keys = np.tile(np.arange(sketcher.bands, dtype=np.uint64), (len(registers), 1))
    for values in sketcher.band_slices(registers):
        keys *= GOLDEN_RATIO_64
        keys += values
    return mix_bits(keys.ravel())


def _sort_and_flag_duplicates(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys and nodes sorted by key, plus a mask of keys that occur more than once."""
    order = keys.argsort()
    keys = keys[order]
    run_starts = is_run_start(keys)
    return keys, nodes[order], ~(run_starts & np.roll(run_starts, -1))


def _scatter_keys(
    batches: Iterator[pa.RecordBatch], sketcher: Sketcher, shards: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate band keys on the map side and route each distinct key to its shard.

    Keys duplicated locally are known to be shared, so all their rows also go to an arbitrary shard.
    This limits skew: a bucket's own shard gets one row per batch, regardless of bucket size.
    """
    for batch in filter(
        len, map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK))
    ):
        band_keys = _compute_band_keys(batch["signature"], sketcher)
        keys, nodes, is_duplicate = _sort_and_flag_duplicates(
            band_keys, np.repeat(batch["node"].to_numpy(), sketcher.bands)
        )
        first_indices = np.flatnonzero(is_run_start(keys))
        shard_ids = top_bits(keys[first_indices], 32) * shards >> 32
        shard_starts = np.flatnonzero(is_run_start(shard_ids))
        output_indices = np.append(first_indices, np.flatnonzero(is_duplicate))
        offsets = np.append(shard_starts, [len(first_indices), len(output_indices)])
        yield pa.record_batch(
            {
                "shard": np.append(
                    shard_ids[shard_starts], int(keys.sum()) % shards
                ).astype(np.int32),
                "keys": RaggedArray(keys[output_indices], offsets)
                .to_binary()
                .cast(pa.binary()),
                "nodes": RaggedArray(nodes[output_indices], offsets)
                .to_binary()
                .cast(pa.binary()),
            }
        )


def _gather_shared_buckets(shard: pa.Table) -> pa.Table:
    packed = (to_utf8_bytes(shard[name].combine_chunks()) for name in ("keys", "nodes"))
    keys, nodes, is_duplicate = _sort_and_flag_duplicates(
        *(column.values.view(np.int64) for column in packed)
    )
    keys = keys[is_duplicate]
    nodes = nodes[is_duplicate]
    run_starts = is_run_start(keys)
    anchors = np.minimum.reduceat(nodes, np.flatnonzero(run_starts))[
        run_starts.cumsum() - 1
    ]
    return pa.table({"bucket": keys, "node": nodes, "anchor": anchors})
