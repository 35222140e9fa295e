"""Test the array helpers against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm import arrays
from starlens.llm.counting import sparse_counts
from starlens.llm.tasks import iter_slices
from tests.llm.support import (
    EDGE_CASE_TEXT_STRATEGY,
    generate_text,
    split_on_whitespace,
    make_shingles,
)

BATCHES = st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6)


@settings(deadline=None)
@given(BATCHES)
def test_extracts_words_and_code_points_from_sliced_batch(texts):
    batch = pa.array(["skipped", *texts, "skipped"])[1:-1]
    words = arrays.split_words(batch, arrays.NON_WHITESPACE)
    for row, (text, code_points) in enumerate(
        zip(texts, arrays.to_code_points(batch), strict=True)
    ):
        expected = split_on_whitespace(text)
        assert [
            word.decode() for word in words.vocabulary[words.codes[row]]
        ] == expected
        spans = words.spans(row, [(i, i + 1) for i in range(len(expected))])
        assert [text[start:end] for start, end in spans] == expected
        assert "".join(map(chr, code_points)) == (text or "")


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=9), min_size=1, max_size=6), st.integers(1, 5)
)
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    hash_sets = [
        set(row)
        for row in arrays.shingles(arrays.to_code_points(pa.array(texts)), width)
    ]
    shingle_sets = [make_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, shingle_sets)
    )
    assert actual == expected


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
@pytest.mark.parametrize("width", [1, 3, 8])
def test_ngram_hashes_are_consistent_across_buffer_boundaries(
    width, dtype, monkeypatch
):
    monkeypatch.setattr(arrays, "_WORK_BYTES", 40)
    texts = [generate_text(1, 300), "", "ab", generate_text(1, 200), "c"]
    hashes = arrays.hash_ngrams(arrays.to_code_points(pa.array(texts)), width, dtype)
    ngrams = [
        [text[i : i + width] for i in range(len(text) - width + 1)] for text in texts
    ]
    pairs = {
        pair
        for row in zip(ngrams, hashes, strict=True)
        for pair in zip(*row, strict=True)
    }
    assert hashes.values.dtype == dtype
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 7)), min_size=1), st.sampled_from([3, 31, 40]))
def test_sparse_counts(rows, bits):
    features = arrays.from_list_array(pa.array(rows, pa.list_(pa.int64())))
    buckets, counts = sparse_counts(features, bits)
    per_row = zip(buckets, arrays.RaggedArray(counts, buckets.offsets))
    assert [dict(zip(*row)) for row in per_row] == [Counter(row) for row in rows]


def test_slices_cover_every_row_once_with_bounded_size():
    texts = pa.array(["x" * 5000, None, *["y" * 100] * 50, "z" * 5000])
    slices = list(iter_slices(texts, 1000))
    assert np.concatenate(
        [np.arange(53)[row_slice] for row_slice in slices]
    ).tolist() == list(range(53))
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 4
