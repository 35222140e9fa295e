"""Compute digests of formatted conversations to verify that formatting is lossless."""

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlens.llm.chat_template import parse_turns, unescape
from starlens.llm.tasks import SLICE_BYTES, iter_slices

_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, "
    "formatted_chars long, n_tokens long"
)
_ROWS_PER_BATCH = 10_000


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return one row of digests per conversation from the output of ``format_conversations``.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask.

    A ``whole`` conversation is hashed on the map side, so its text is not shuffled. SHA-256 is
    sequential, so any other conversation streams through a single task, one segment at a time.
    """
    null_digests = F.lit(None).cast(StructType.fromDDL(_DIGEST_SCHEMA)).alias("digests")
    segments_df = formatted_df.select(
        "conv_id", "segment", "whole", "text", "loss_spans", "n_tokens", null_digests
    )
    sorted_df = (
        _map_partitions(segments_df, _digest_unsegmented, segments_df.schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return (
        _map_partitions(
            sorted_df,
            _digest_segmented,
            segments_df.select("conv_id", "digests").schema,
        )
        .select("conv_id", "digests.*")
        .withColumns(
            {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def _map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``transform``, limiting how much ``text`` is held in memory."""
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        buffer, buffered_chars = [], 0
        for row in transform(
            row for sub_batch in sub_batches for row in sub_batch.to_pylist()
        ):
            buffer.append(row)
            buffered_chars += len(row.get("text", ""))
            if buffered_chars >= SLICE_BYTES or len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(transform_partition, schema)


def _digest_unsegmented(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        yield (
            {"conv_id": row["conv_id"], "digests": _compute_digests([row])}
            if row["whole"]
            else row
        )


def _digest_segmented(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        first = next(segments)
        digests = first["digests"] or _compute_digests(chain([first], segments))
        yield {"conv_id": conv_id, "digests": digests}


def _compute_digests(segments: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for segment in segments:
        for role, texts, _ in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{''.join(texts)}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_tokens"] += segment["n_tokens"]
    return totals | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }
