"""Near-duplicate document detection using HyperMinHash.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). Shingle hashes are partitioned
into buckets, and each bucket's minimum is encoded like a small float: its leading-zero count and
the ten bits after the first set bit. These 16-bit registers are used for LSH banding. Their match
rate, corrected for random collisions, estimates Jaccard similarity, and candidate pairs are then
verified against the full shingle sets.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starlens.llm import arrays
from starlens.llm.arrays import RaggedArray
from starlens.llm.banding import (
    BlockSize,
    assign_initial_groups,
    find_similar_components,
)
from starlens.llm.buckets import find_shared_buckets
from starlens.llm.tasks import (
    is_blank,
    checkpoint_to_storage,
    sanitize_utf8,
    with_computed_columns,
    columns_except,
)
from starlens.llm.verification import Sketcher
from starlens.sources.workspace import scratch_folder

_MANTISSA_BITS = 10
# A hash value consists of its hashing round number followed by this many random bits.
_RANDOM_BITS = 40
_EMPTY = np.iinfo(np.int64).max
_HASHES_PER_PASS = 1 << 16


@dataclass(frozen=True)
class HyperMinHash(Sketcher):
    """Word shingle sketcher. The default false negative rate at the threshold is about 10^-6."""

    threshold: float = 0.75
    shingle_size: int = 5
    registers: int = 256
    band_rows: int = 5

    def shingles(self, texts: pa.Array) -> RaggedArray:
        words = arrays.split_words(pc.ascii_lower(texts), arrays.NON_WHITESPACE)
        return arrays.shingles(words.hashes(), self.shingle_size)

    def sketch(self, shingles: RaggedArray) -> np.ndarray:
        """Return one row of registers per shingle set."""
        fractions, exponents = np.frexp(self._bucket_minima(shingles) | 1)
        mantissas = ((2 * fractions - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
        return ((64 - exponents) << _MANTISSA_BITS | mantissas).astype("<u2")

    def _bucket_minima(self, shingles: RaggedArray) -> np.ndarray:
        """Return the minimum hash per bucket for each shingle set.

        A small set leaves buckets empty, and empty bands would match any other small set. The
        sketch is therefore densified by rehashing its shingles until every bucket is filled.
        Earlier rounds take precedence, so the probability that two sets agree in a bucket still
        equals their similarity.
        """
        minima = np.full((len(shingles), self.registers), _EMPTY)
        values = shingles.values
        row_ids = shingles.owners()
        next_round = 0
        while len(values):
            n_rounds = min(_HASHES_PER_PASS // len(values), self.registers) + 1
            rounds = np.arange(next_round, next_round + n_rounds, dtype=np.uint64)[
                :, None
            ]
            hashes = arrays.mix_bits(values + rounds * arrays.GOLDEN_RATIO_64)
            bucket_bits = 64 - _RANDOM_BITS
            buckets = (
                arrays.top_bits(hashes, bucket_bits) * self.registers >> bucket_bits
            )
            ranks = (rounds << _RANDOM_BITS | hashes & ((1 << _RANDOM_BITS) - 1)).view(
                np.int64
            )
            flat_indices = row_ids * self.registers + buckets
            np.minimum.at(minima.ravel(), flat_indices.ravel(), ranks.ravel())
            unfilled = (minima.max(1) == _EMPTY)[row_ids]
            values = values[unfilled]
            row_ids = row_ids[unfilled]
            next_round = next_round + n_rounds
        return minima

    def estimate(
        self, match_rate: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
    ) -> np.ndarray:
        """Estimate similarity, correcting for rounding collisions between exponential minima."""
        precision = 2.0**-_MANTISSA_BITS / (2 * math.log(2))
        collision_rate = precision * sizes_a * sizes_b / np.square(sizes_a + sizes_b)
        return (match_rate - collision_rate) / (1 - collision_rate)

    def describe(self, texts: pa.Array) -> Sequence:
        """Return the size, digest and sketch of each text's shingle set."""
        shingles = self.shingles(texts)
        shingle_sets = [arrays.distinct(row) for row in shingles]
        return (
            [len(shingle_set) for shingle_set in shingle_sets],
            [xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            [row.tobytes() for row in self.sketch(shingles)],
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    sketcher: HyperMinHash = HyperMinHash(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. ``component_id`` is the smallest id in a connected component of similar
    documents, and that document is marked ``kept``. Identical shingle sets are sketched and
    compared only once.

    Rows with no words or a null id match nothing and are kept. Duplicate rows each appear in the
    output. If different texts share an id, their groups may be merged.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    output_schema = "n_shingles long, digest binary, signature binary"
    sketches = with_computed_columns(
        texts, sketcher.describe, output_schema, slice_bytes=1 << 18
    )
    is_comparable = "doc_id IS NOT NULL AND n_shingles > 0"
    with scratch_folder(docs.sparkSession) as scratch:
        sketches = checkpoint_to_storage(sketches, scratch)
        by_shingle_set = sketches.where(is_comparable).groupBy("digest", "signature")
        nodes = checkpoint_to_storage(
            by_shingle_set.agg(F.min("doc_id").alias("node")), scratch
        )
        bucket_members = checkpoint_to_storage(
            find_shared_buckets(nodes, sketcher), scratch
        )
        candidates = checkpoint_to_storage(
            nodes.drop("digest").join(assign_initial_groups(bucket_members), "node"),
            scratch,
        )
        components = find_similar_components(
            bucket_members, _with_text(texts, candidates), sketcher, block, scratch
        )
        component_expr = (
            f"if({is_comparable}, coalesce(root, node), doc_id) AS component_id"
        )
        return checkpoint_to_storage(
            sketches.join(nodes.join(components, "node", "left"), "digest", "left")
            .selectExpr("doc_id", "n_shingles", component_expr)
            .withColumn("kept", F.expr("component_id <=> doc_id"))
        )


def _with_text(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        texts.where(~is_blank(F.col("text")))
        .withColumnRenamed("doc_id", "node")
        .join(candidates.hint("shuffle_hash"), "node")
        .withColumn("text", sanitize_utf8())
    )


def drop_near_duplicates(
    docs: DataFrame,
    sketcher: HyperMinHash = HyperMinHash(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, deduplicated on id and text."""
    duplicates = (
        find_near_duplicate_groups(docs, sketcher, block)
        .where("NOT kept")
        .select("doc_id")
    )
    return (
        docs.join(checkpoint_to_storage(duplicates), "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .select(columns_except(docs, []))
    )
