"""Test byte-level BPE against the tiktoken library."""

import base64
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm import queries
from starlens.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from starlens.llm.chunks import resolve_tokenizer_path
from starlens.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    collect_sorted,
)
from tests.support import create_df

PIECES = st.text("aeinst=-é", max_size=30).map(str.encode)


def load_tiktoken_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(resolve_tokenizer_path(queries.RANKS_FILE))


def assert_encoding_matches(codec, reference, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in ids] == [
        reference.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_arbitrary_batches_match_tiktoken(codec, library, texts):
    assert_encoding_matches(codec, library, texts)


@settings(deadline=None)
@given(a=PIECES, b=PIECES, c=PIECES)
def test_join_satisfies_monoid_laws(codec, a, b, c):
    left, middle, right = map(codec.merge, (a, b, c))
    expected = codec.merge(a + b + c)
    assert codec.join(codec.join(left, middle), right) == expected
    assert codec.join(left, codec.join(middle, right)) == expected
    assert codec.join((), expected) == codec.join(expected, ()) == expected


def test_encodes_long_pieces_with_cascading_merges(codec, library):
    letters = "".join(random.Random(1).choices("etaoinsh", k=50_000))
    assert_encoding_matches(
        codec, library, ["a" * 50_001, "b" + "=" * 9_999, " " * 5000, letters]
    )


@pytest.mark.parametrize("seed", range(5))
def test_encodes_with_arbitrary_rank_order_and_single_byte_leaves(tmp_path, seed):
    rng = random.Random(seed)
    merged_tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode(): 0 for _ in range(30)
    }
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    path = tmp_path / "ranks"
    path.write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 80))) for _ in range(300)]
    assert_encoding_matches(
        BytePairCodec(path, leaf_bytes=1), load_tiktoken_encoding(path), texts
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, packed):
    codec.encode(
        pa.array(["a codec that has been used can still be sent to the tasks"])
    )
    docs = documents(spark, EDGE_CASE_TEXTS * 2).selectExpr(
        "*", "'old' AS token_ids", "1 AS decoded"
    )
    result = collect_sorted(
        decode_documents(encode_documents(docs, codec, packed), codec)
    )
    assert [row.decoded for row in result] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS * 2
    ]
    assert encode_documents(docs.limit(0), codec, packed).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, codec):
    rows = [(0, None), (1, [64, None, -1, 50256, 10**9, 65])]
    decoded = decode_documents(
        create_df(spark, "doc_id long, token_ids array<int>", rows), codec
    )
    assert [row.decoded for row in collect_sorted(decoded)] == [b"", b"ab"]


def test_malformed_utf8_is_encoded_as_replacement_characters(spark, codec):
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    encoded = encode_documents(docs, codec, round_trip=True).select("decoded")
    assert encoded.first().decoded == "a�b".encode()


def test_round_trip_query_matches_tiktoken(spark, sample_folder, library):
    expected = []
    for doc in collect_sorted(read_corpus_table(spark, sample_folder, "documents")):
        ids = library.encode_ordinary(doc.text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (doc.text or "").encode()
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        collect_sorted(queries.byte_pair_round_trip(spark, sample_folder)) == expected
    )
