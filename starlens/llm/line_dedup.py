"""Corpus-wide removal of exact and near-duplicate lines using MinHash over character shingles.

Identical lines are deduplicated with a map-side partial aggregation, so a line that appears in
every document causes no skew. The distinct lines go through LSH banding and verification, and each
connected component keeps the line that occurs first in the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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
    document_join_key,
    checkpoint_to_storage,
    iter_slices,
    sanitize_utf8,
    with_computed_columns,
    columns_except,
)
from starlens.llm.verification import Sketcher
from starlens.operators.reshape import union_all
from starlens.sources.workspace import scratch_folder

# Every character yields a hash that is read once per register, so a slice must fit in CPU cache.
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class LineMinHash(Sketcher):
    """MinHash over character shingles. The defaults give 99.8% recall for pairs at the threshold.

    Shingles much shorter than eight characters make long, unrelated lines appear similar.
    """

    threshold: float = 0.8
    shingle_size: int = 8
    registers: int = 80
    band_rows: int = 5

    def shingles(
        self, texts: pa.Array, dtype: type[np.unsignedinteger] = np.uint64
    ) -> RaggedArray:
        code_points = arrays.to_code_points(
            pc.ascii_lower(pc.ascii_trim_whitespace(texts))
        )
        return arrays.shingles(code_points, self.shingle_size, dtype)

    def sign(self, lines: pa.Array) -> Sequence:
        """Compute each line's signature, XOR-folding minima to 16 bits. Lines must not be blank."""
        shingles = self.shingles(lines, np.uint32)
        seeds = arrays.mix_bits(
            np.arange(1, self.registers + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )
        hashes = shingles.values
        minima = np.empty((self.registers, len(lines)), np.uint32)
        for multiplier, register_minima in zip(seeds.astype(np.uint32) | 1, minima):
            # A product of odd numbers is odd, so each step gives another permutation.
            hashes *= multiplier
            np.minimum.reduceat(hashes, shingles.offsets[:-1], out=register_minima)
        folded = (minima ^ minima >> 16).astype("<u2").T.ravel()
        return [
            RaggedArray(folded, np.arange(len(lines) + 1) * self.registers).to_binary()
        ]


def dedup_lines(
    docs: DataFrame,
    sketcher: LineMinHash = LineMinHash(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Remove lines from ``text`` that are directly or transitively similar to an earlier line.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls first), then by position. Comparison
    ignores surrounding whitespace and ASCII case. Blank lines are always kept. Adds ``n_lines``,
    the number of non-blank input lines, and ``n_removed``.

    A null text stays null, with both counts 0. Rows with the same id and text are treated as one
    document and all get the same result. Different texts with the same id are separate documents.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        lines = checkpoint_to_storage(_get_distinct_lines(docs, sketcher), scratch)
        bucket_members = checkpoint_to_storage(
            find_shared_buckets(lines, sketcher), scratch
        )
        candidates = checkpoint_to_storage(
            lines.drop("signature").join(assign_initial_groups(bucket_members), "node"),
            scratch,
        )
        texts = _with_text(candidates, docs, sketcher)
        components = find_similar_components(
            bucket_members, texts, sketcher, block, scratch
        )
        retained_lines = checkpoint_to_storage(
            _select_retained_lines(lines, candidates, components)
        )
    return _rebuild_documents(docs, retained_lines)


def _select_retained_lines(
    lines: DataFrame, candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the line ``numbers`` to keep per document. Lines in no shared bucket are all kept."""
    canonical = (
        candidates.join(components.hint("shuffle_hash"), "node", "left")
        .groupBy(F.coalesce("root", "node"))
        .agg(F.min("place").alias("place"))
    )
    positions = union_all(
        df.select("place.document", F.col("place.number").alias(name))
        for name, df in {
            "line": lines,
            "rival": candidates,
            "winner": canonical,
        }.items()
    )
    non_candidates = F.array_except(F.collect_list("line"), F.collect_list("rival"))
    # A document's lines are spread across many tasks, so map-side aggregation would not help.
    return (
        positions.repartition("document")
        .groupBy("document")
        .agg(F.concat(non_candidates, F.collect_list("winner")).alias("numbers"))
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _with_signatures(lines: DataFrame, sketcher: LineMinHash) -> DataFrame:
    def sketch(batch: pa.Array) -> Sequence:
        chunks = (
            sketcher.sign(batch[row_slice])
            for row_slice in iter_slices(batch, _SLICE_BYTES)
        )
        return [pa.concat_arrays([signatures for (signatures,) in chunks])]

    return with_computed_columns(
        lines, sketch, "signature binary", F.col("line"), 32 * _SLICE_BYTES
    )


def _get_distinct_lines(docs: DataFrame, sketcher: LineMinHash) -> DataFrame:
    """Return each distinct line's ``node`` id, ``signature`` and first occurrence (``place``)."""
    # Select the join key before posexplode, or the full text would be rehashed for every line.
    lines = (
        docs.select(document_join_key().alias("document"), "text")
        .select(
            "document",
            F.posexplode(_split_lines(sanitize_utf8())).alias("number", "line"),
        )
        .where(~is_blank(F.col("line")))
    )
    return (
        _with_signatures(lines, sketcher)
        .groupBy(F.xxhash64("line"), "signature")
        .agg(F.min(F.struct("document", "number")).alias("place"))
        .select(F.monotonically_increasing_id().alias("node"), "signature", "place")
    )


def _with_text(
    candidates: DataFrame, docs: DataFrame, sketcher: LineMinHash
) -> DataFrame:
    """Return the ``node``, ``anchors``, ``text`` and ``signature`` of each candidate line.

    A signature is nearly as large as its line, so recomputing signatures for the few candidates is
    cheaper than shuffling them for all lines.
    """
    candidates_by_doc = candidates.groupBy("place.document").agg(
        F.collect_list(F.struct("place.number", "node", "anchors")).alias("wanted")
    )
    lines = (
        docs.select(document_join_key().alias("document"), "text")
        .join(candidates_by_doc.hint("shuffle_hash"), "document")
        .select(
            _prevent_inlining(_split_lines(sanitize_utf8())).alias("lines"), "wanted"
        )
        .selectExpr(
            "inline(transform(wanted, w -> struct(w.node, w.anchors, lines[w.number])))"
        )
        .toDF("node", "anchors", "line")
    )
    return _with_signatures(lines, sketcher).withColumnRenamed("line", "text")


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimiser from inlining an expression into a lambda that runs for every line."""
    return F.explode(F.array(expr))


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    lines = F.col("lines")
    retained_indices = F.coalesce("numbers", F.array())
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(is_blank(line), i))
    )
    remaining = F.transform(
        F.sort_array(F.concat(retained_indices, "blanks")), lambda i: lines[i]
    )
    n_lines = F.coalesce(F.array_size(lines) - F.array_size("blanks"), F.lit(0)).cast(
        "long"
    )
    row = F.struct(*columns_except(docs, ["n_lines", "n_removed"]))
    return (
        docs.select(document_join_key().alias("document"), row.alias("row"))
        .join(retained_lines.hint("shuffle_hash"), "document", "left")
        .withColumn(
            "lines", _prevent_inlining(_split_lines(F.col("row.text").cast("string")))
        )
        .withColumn("blanks", _prevent_inlining(blank_indices))
        .select(
            F.inline(
                F.array(F.col("row").withField("text", F.array_join(remaining, "\n")))
            ),
            n_lines.alias("n_lines"),
            (n_lines - F.array_size(retained_indices)).alias("n_removed"),
        )
    )
