"""Test token files against the tokenizers library and through memory-mapped reads."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from starlens.llm import chunks, queries
from starlens.llm.chunks import HuggingFaceEncoder, resolve_tokenizer_path
from starlens.llm.tables import read_corpus_table
from starlens.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    collect_sorted,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, create_df, settings


def build_reference_encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return HuggingFaceEncoder(resolve_tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return build_reference_encoder(queries.TOKENIZER_FILE)


@examples(max_examples=500, deadline=None)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=4))
def test_chunked_encoding_matches_full_text_encoding(encoder, library, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in token_ids] == list(map(library, texts))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoding_matches_reference_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(chunks, "_CACHED_CHUNKS", 4)
    encoder = HuggingFaceEncoder(resolve_tokenizer_path(name))
    expected = list(map(build_reference_encoder(name), EDGE_CASE_TEXTS))
    for _ in range(2):
        assert [
            row.tolist() for row in encoder.encode(pa.array(EDGE_CASE_TEXTS))
        ] == expected


def test_memory_mapped_shards_form_contiguous_token_stream(
    spark, tmp_path, encoder, library
):
    texts = [generate_text(seed, seed % 30) for seed in range(200)] + [
        generate_text(1, 400_000)
    ]
    output_dir = tmp_path / "with space"
    with settings(spark, LARGE_DATA_CONF):
        write_token_files(documents(spark, texts), str(output_dir), encoder, end_id=2)
    shards = pq.read_table(output_dir / "manifest").sort_by("position").to_pylist()
    stream, start_offsets = [], []
    for shard in shards:
        stream += np.memmap(
            output_dir / f"{shard['shard']}.tokens", "<u2", "r"
        ).tolist()
        offsets = np.memmap(output_dir / f"{shard['shard']}.offsets", "<u8", "r")
        start_offsets += (shard["base"] + offsets[:-1]).tolist()
    expected = [[*library(text), 2] for text in texts]
    assert len(shards) > 4
    assert stream == [token for token_ids in expected for token in token_ids]
    assert start_offsets == list(accumulate(map(len, expected[:-1]), initial=0))

    # Simulate an orphaned shard file left by a task whose executor was lost.
    (output_dir / "000000001-lost.tokens").write_bytes(b"\x01\x02")
    rows = collect_sorted(read_token_files(spark, str(output_dir)))
    assert [(row.start, row.token_ids) for row in rows] == list(
        zip(start_offsets, expected)
    )


def test_round_trips_edge_case_ids_and_detects_truncation(
    spark, tmp_path, encoder, library
):
    sorted_docs = [
        (-(2**62), None),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (2**62 + 1, ""),
        (None, "c"),
    ]
    docs_df = create_df(
        spark, "doc_id long, text string", sorted_docs[::-1]
    ).selectExpr("*", "0 AS start")
    write_token_files(docs_df, str(tmp_path), encoder, end_id=70_000)
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, [*library(text), 70_000]) for doc_id, text in sorted_docs]
    assert [(row.doc_id, row.token_ids) for row in rows] == expected

    next(tmp_path.glob("*.tokens")).write_bytes(b"cut")
    with pytest.raises(PythonException, match="sizes that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_round_trips_and_cannot_be_overwritten(spark, tmp_path, encoder):
    write_token_files(documents(spark, []), str(tmp_path), encoder, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["again"]), str(tmp_path), encoder, end_id=2)


def test_token_file_index_matches_reference(spark, sample_folder, library):
    expected, start = [], 0
    for doc in collect_sorted(read_corpus_table(spark, sample_folder, "documents")):
        token_ids = [*library(doc.text), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((doc.doc_id, start, len(token_ids), checksum))
        start += len(token_ids)
    assert collect_sorted(queries.token_file_index(spark, sample_folder)) == expected
