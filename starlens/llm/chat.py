"""Format conversations of typed content parts as training text with a loss mask."""

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlens.llm.chat_template import (
    TURN_END,
    Attachment,
    FlatTurn,
    MediaTokenCosts,
    escape,
    flatten_turn,
)
from starlens.llm.chunks import ChunkEncoder
from starlens.llm.tasks import SLICE_BYTES, share
from starlens.operators.reshape import union_all

PARTS_TYPE = (
    "array<struct<kind: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)

_SEGMENT_SCHEMA = (
    "conv_id long, segment struct<block: long, piece: long>, whole boolean, "
    "n_turns long, text string, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<kind: string, uri: string, position: long, n_tokens: long>>, "
    "n_tokens long"
)
_MARKERS_PER_TURN = 3
_TURNS_PER_BATCH = 1024
_LAST_BLOCK = 2**63 - 1

_Spans = list[tuple[int, int]]


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text")))


@dataclass
class _Segment:
    """Consecutive turns of a conversation, with offsets relative to the start of the segment."""

    texts: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: _Spans = field(default_factory=list)
    attachments: list[Attachment] = field(default_factory=list)
    n_tokens: int = 0
    ends_block: bool = False

    def add(self, turn: FlatTurn, n_tokens: int, loss_spans: _Spans) -> None:
        offset = self.length
        self.loss_spans += [(offset + start, offset + end) for start, end in loss_spans]
        self.attachments += [
            attachment._replace(position=offset + attachment.position)
            for attachment in turn.attachments
        ]
        self.texts.append(turn.text)
        self.length += len(turn.text)
        self.n_tokens += n_tokens

    def columns(self) -> tuple:
        text = "".join(self.texts)
        return len(self.texts), text, self.loss_spans, self.attachments, self.n_tokens


def format_conversations(
    turns: DataFrame,
    encoder: ChunkEncoder,
    costs: MediaTokenCosts = MediaTokenCosts(),
    loss_roles: Collection[str] = ("assistant",),
    learn_to_stop: bool = False,
    segment_turns: int = 1024,
    segment_chars: int = 8 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are dropped.

    ``parts`` has the type ``PARTS_TYPE`` or a subset of its fields. The result has the formatted
    ``text``, its ``n_turns``, half-open ``loss_spans`` over the text of ``loss_roles``, the ordered
    ``attachments``, and ``n_tokens``. The token count includes texts and roles as tokenized by
    ``encoder``, one token per marker, and attachments as expanded by ``costs``. With
    ``learn_to_stop``, the loss mask also covers the end markers of ``loss_roles`` turns.

    A conversation normally produces one row. A new row starts every ``segment_turns`` turn numbers,
    which spreads very long conversations across tasks, and once a row reaches ``segment_chars``.
    Order the rows by ``segment`` to reconstruct the conversation. ``whole`` flags the usual case: a
    single-row conversation whose turn numbers are between 0 and ``segment_turns - 1``.

    Null turn numbers sort last, ties are broken by role and content, and duplicate rows are kept.
    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    """
    shared_encoder = share(turns.sparkSession, encoder)
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    row_type = pa.struct(list(to_arrow_schema(schema)))

    def get_loss_spans(turn: FlatTurn) -> _Spans:
        end_marker_spans = (
            [(len(turn.text) - len(TURN_END), len(turn.text))] if learn_to_stop else []
        )
        return turn.text_spans + end_marker_spans if turn.role in loss_roles else []

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        flat_turns = _flatten_turns(batches, shared_encoder.value, costs)
        for (conv_id, block, is_only_block), block_turns in groupby(
            flat_turns, itemgetter(0)
        ):
            for piece, segment in enumerate(
                _build_segments(block_turns, get_loss_spans, segment_chars)
            ):
                is_whole = is_only_block and piece == 0 and segment.ends_block
                rows.append((conv_id, (block, piece), is_whole, *segment.columns()))
                if (buffered_chars := buffered_chars + segment.length) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return _partition_by_block(turns, segment_turns).mapInArrow(
        format_partition, schema
    )


def _partition_by_block(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Repartition turns by conversation and block, and sort within each partition.

    If a conversation has turns outside block 0, block 0 starts with a sentinel row (``is_turn`` is
    false). This tells its task that the conversation is split, without a join that shuffles the text.
    """
    block_expr = f"bigint(turn) DIV {segment_turns:d} - int(bigint(turn) < 0)"
    keyed_turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce({block_expr}, {_LAST_BLOCK}) AS block",
        "true AS is_turn",
        "turn",
        "make_valid_utf8(string(role)) AS role",
        "parts",
    )
    split_conv_ids = keyed_turns.where("block != 0").select("conv_id").distinct()
    return (
        union_all(
            [
                keyed_turns,
                split_conv_ids.selectExpr("conv_id", "0L AS block", "false AS is_turn"),
            ]
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions(keyed_turns.columns)
        .drop("turn")
    )


def _flatten_turns(
    batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder, costs: MediaTokenCosts
) -> Iterator[tuple[tuple, FlatTurn, int]]:
    """Yield each turn's grouping key, formatted form, and token count including attachments.

    The key is the conversation id, the block, and whether block 0 is the conversation's only block.
    """
    sentinel_key = None
    for batch in batches:
        for offset in range(0, len(batch), _TURNS_PER_BATCH):
            rows = batch.slice(offset, _TURNS_PER_BATCH).to_pylist()
            flat_turns = [
                flatten_turn(row["role"], row["parts"], costs) for row in rows
            ]
            texts = [
                text for turn in flat_turns for text in _extract_role_and_texts(turn)
            ]
            token_counts = iter(
                encoder.encode(pa.array(texts, pa.large_string())).lengths.tolist()
            )
            for row, turn in zip(rows, flat_turns):
                text_tokens = (
                    sum(islice(token_counts, 1 + len(turn.text_spans)))
                    + _MARKERS_PER_TURN
                )
                media_tokens = sum(
                    attachment.n_tokens for attachment in turn.attachments
                )
                key = row["conv_id"], row["block"]
                if row["is_turn"]:
                    yield (
                        *key,
                        row["block"] == 0 and key != sentinel_key,
                    ), turn, text_tokens + media_tokens
                else:
                    sentinel_key = key


def _extract_role_and_texts(turn: FlatTurn) -> list[str]:
    return [
        escape(turn.role),
        *(turn.text[start:end] for start, end in turn.text_spans),
    ]


def _build_segments(
    turns: Iterable[tuple[tuple, FlatTurn, int]],
    get_loss_spans: Callable[[FlatTurn], _Spans],
    max_chars: int,
) -> Iterator[_Segment]:
    segment = _Segment()
    for _, turn, n_tokens in turns:
        if segment.texts and segment.length >= max_chars:
            yield segment
            segment = _Segment()
        segment.add(turn, n_tokens, get_loss_spans(turn))
    segment.ends_block = True
    yield segment
