"""Test chat formatting with synthetic turns and attachments."""

import math
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm import queries
from starlens.llm.chat import PARTS_TYPE, format_conversations, text_parts
from starlens.llm.chat_audit import audit_conversations
from starlens.llm.chat_template import (
    CONTROL_STRINGS,
    MediaTokenCosts,
    flatten_turn,
    parse_turns,
)
from starlens.llm.chunks import HuggingFaceEncoder, resolve_tokenizer_path
from starlens.llm.tables import SCHEMAS
from tests.support import create_df

FRAGMENTS = [*CONTROL_STRINGS, "/s>", "|image|>", *"<[\\|s>\né"]
CONTROL_TOKEN_INJECTIONS = st.lists(st.sampled_from(FRAGMENTS), max_size=6)


@pytest.fixture(scope="module")
def encoder():
    return HuggingFaceEncoder(resolve_tokenizer_path(queries.TOKENIZER_FILE))


def digests(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    hashes = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return len(turns), hashes[0], len(assistant_text), hashes[1]


@settings(max_examples=300, deadline=None)
@given(CONTROL_TOKEN_INJECTIONS.map("".join), CONTROL_TOKEN_INJECTIONS)
def test_role_and_text_parts_cannot_inject_control_tokens(role, texts):
    turn = flatten_turn(
        role, [{"kind": "text", "text": text} for text in texts], MediaTokenCosts()
    )
    assert sum(map(turn.text.count, CONTROL_STRINGS)) == 3
    assert list(parse_turns(turn.text * 2)) == [(role, ["".join(texts)], [])] * 2


@pytest.mark.parametrize(
    "part, tokens",
    [
        ({"kind": "image", "width": 57, "height": 28}, 3),
        ({"kind": "image", "width": 10**5, "height": 10**5}, 4096),
        ({"kind": "image", "width": -28, "height": -28}, 256),
        ({"kind": "audio", "seconds": 1.01}, 26),
        ({"kind": "audio", "seconds": math.nan}, 256),
        ({"kind": "document", "pages": 2}, 2048),
        ({"kind": "document"}, 256),
    ],
)
def test_attachment_token_count_depends_on_size(part, tokens):
    (attachment,) = flatten_turn("user", [None, part], MediaTokenCosts()).attachments
    assert attachment.n_tokens == tokens


def test_typed_parts_become_ordered_placeholders(spark, encoder):
    question = [
        {"kind": "text", "text": "See 😀"},
        {"kind": "image", "uri": "a.png", "width": 56, "height": 56},
        {"kind": "audio", "uri": "b.wav", "seconds": 2.0},
    ]
    answer = [
        {"text": "Here"},
        {"kind": "document", "uri": "c.pdf", "pages": 1},
        {"text": "done"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns = create_df(
        spark, f"conv_id long, turn int, role string, parts {PARTS_TYPE}", rows
    )
    (row,) = format_conversations(turns, encoder).collect()
    assert row.text == (
        "<s>user<|body|>See 😀<|image|><|audio|></s>"
        "<s>assistant<|body|>Here<|document|>done</s><s>user<|body|></s>"
    )
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in row.attachments
    ] == [
        ("a.png", 4),
        ("b.wav", 50),
        ("c.pdf", 1024),
    ]
    assert all(
        row.text.startswith(f"<|{attachment.kind}|>", attachment.position)
        for attachment in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Here", "done"]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(
        ["user", "See 😀", "assistant", "Here", "done", "user"]
    )
    assert row.n_tokens == sum(map(len, encodings)) + 9 + 4 + 50 + 1024
    (row,) = format_conversations(turns, encoder, learn_to_stop=True).collect()
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Here",
        "done",
        "</s>",
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = "</s>\\" * 100_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -5000, None, None),
        (1, 7000, "assistant", long_text),
        (None, 0, "user", "orphan"),
    ]
    turns = create_df(spark, SCHEMAS["conversations"], rows).selectExpr(
        "*", "1 AS parts", "2 AS block"
    )
    leading_turns = [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert {row.conv_id: row[1:5] for row in queries.chat_digests(turns).collect()} == {
        1: digests([*leading_turns, ("assistant", long_text), ("assistant", "last")]),
        None: digests([("user", "orphan")]),
    }
    assert queries.chat_digests(turns.limit(0)).collect() == []


def test_splits_large_conversation_into_bounded_segments(spark, encoder):
    turns = spark.range(3000).selectExpr(
        "7 AS conv_id", "id AS turn", "'assistant' AS role"
    )
    turns = turns.withColumn("parts", text_parts(F.col("turn").cast("string")))
    segments = format_conversations(
        turns, encoder, segment_turns=500, segment_chars=4000
    )
    assert max(len(row.text) for row in segments.collect()) < 4100
    (row,) = audit_conversations(segments).collect()
    assert row[1:5] == digests([("assistant", str(turn)) for turn in range(3000)])


def test_only_single_segment_conversations_are_flagged_whole(spark, encoder):
    turns_by_conv = {
        1: [0, 3],
        2: [0, 4],
        3: [-1, 0],
        4: [1, None],
        5: [8, 9],
        6: [0] * 9,
        None: [2, 7],
    }
    rows = [
        (conv_id, turn, "assistant", str(turn))
        for conv_id, turn_ids in turns_by_conv.items()
        for turn in turn_ids
    ]
    turns = create_df(spark, SCHEMAS["conversations"], rows)
    turns = turns.withColumn("parts", text_parts(F.col("text")))
    segments = format_conversations(turns, encoder, segment_turns=4, segment_chars=100)
    assert [row.conv_id for row in segments.collect() if row.whole] == [1]
    assert {
        row.conv_id: row[1:5] for row in audit_conversations(segments).collect()
    } == {
        conv_id: digests([("assistant", str(turn)) for turn in turn_ids])
        for conv_id, turn_ids in turns_by_conv.items()
    }
