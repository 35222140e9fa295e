"""Test decontamination against a brute-force n-gram search, using synthetic benchmark items."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm import queries
from starlens.llm.decontamination import (
    REMOVAL_MARKER,
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from starlens.llm.suffix_automaton import SuffixAutomaton
from starlens.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_sorted,
    generate_text,
    make_shingles,
)
from tests.support import create_df, get_physical_plan

BENCHMARK_ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_overlaps(texts, items, thresholds=MatchThresholds()):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in make_shingles(
            words_of(text), thresholds.window(len(words_of(text)))
        ):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    widths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        matched_positions, item_ids = set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    matched_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        yield len(words), len(matched_positions), sorted(item_ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=20))
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in ["", *items])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        match_length for _, match_length in automaton.walk(text.encode())
    ] == expected
    assert len(automaton.links) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(
    "limits, automaton_bytes",
    [
        (MatchThresholds(), 10**6),
        (MatchThresholds(), 300),
        (MatchThresholds(7, item_coverage=0.6), 10**6),
    ],
)
def test_detects_overlapping_long_and_short_items(spark, limits, automaton_bytes):
    rng = random.Random(3)

    def make_random_text(num_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", "_", ".\n"]) for _ in range(num_words)
        )

    items = [(item_id, make_random_text(rng.randint(5, 16))) for item_id in range(30)]
    items += [
        (31, "X"),
        (32, "?!"),
        (33, None),
        (None, "nul"),
        items[0],
        (2, items[1][1]),
    ]
    texts = [
        make_random_text(rng.randint(0, 60)) + rng.choice(items[:30])[1][2:]
        for _ in range(150)
    ]
    texts += EDGE_CASE_TEXTS
    result = find_contamination(
        documents(spark, texts),
        create_df(spark, BENCHMARK_ITEMS_SCHEMA, items),
        limits,
        automaton_bytes,
    )
    actual = [(row.n_words, row.n_hit, row.item_ids) for row in collect_sorted(result)]
    assert actual == list(compute_expected_overlaps(texts, items, limits))


def test_removes_contaminated_spans_and_preserves_clean_documents(spark):
    item = generate_text(1, 25)
    prefix = f"😀 {generate_text(2, 200_000)}. "
    suffix = f"! {generate_text(3, 30)}"
    nine_words = " ".join(item.split()[:9])
    texts = [
        prefix + item.upper() + suffix,
        f"{item} and so on",
        nine_words,
        *EDGE_CASE_TEXTS,
    ]
    benchmark = create_df(spark, BENCHMARK_ITEMS_SCHEMA, [(1, item)])
    result = collect_sorted(decontaminate(documents(spark, texts), benchmark))
    assert [row.text for row in result] == [
        prefix + REMOVAL_MARKER + suffix,
        *texts[2:],
    ]
    assert result[0].spans == [(len(prefix), len(prefix + item))]
    assert result[0].longest_match == 25


def test_span_removal_does_not_create_new_matches(spark):
    benchmark = create_df(
        spark, BENCHMARK_ITEMS_SCHEMA, [(1, "one two three four"), (2, "inner item")]
    )
    cleaned = decontaminate(
        documents(spark, ["one two inner item three four"]), benchmark
    )
    assert find_contamination(cleaned, benchmark).first().n_hit == 0


@pytest.mark.parametrize("automaton_bytes", [10**6, 8])
def test_handles_null_and_duplicate_ids_and_column_name_collisions(
    spark, automaton_bytes
):
    rows = [(None, "a b"), (None, "c"), (1, "a b"), (1, "a b"), (1, "c d c")]
    docs = create_df(spark, "doc_id long, text string", rows)
    docs = docs.selectExpr(
        "*", "'x' AS n_hit", "1 AS row", "2 AS earlier", "3 AS document"
    )
    benchmark = create_df(
        spark, BENCHMARK_ITEMS_SCHEMA, [(1, "a b"), (2, "d"), (3, "c d")]
    )
    result = find_contamination(
        docs, benchmark, automaton_bytes=automaton_bytes
    ).collect()
    assert sorted(row.n_hit for row in result) == [0, 2, 2, 2, 2]
    assert {(row.row, row.earlier, row.document) for row in result} == {(1, 2, 3)}


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, ["a b"]), create_df(spark, BENCHMARK_ITEMS_SCHEMA, [])
        )
        .first()
        .n_hit
        == 0
    )
    assert (
        decontaminate(
            documents(spark, []), create_df(spark, BENCHMARK_ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )


def test_overlap_query_matches_brute_force_without_shuffle(spark, sample_folder):
    docs = collect_sorted(read_corpus_table(spark, sample_folder, "documents"))
    items = read_corpus_table(spark, sample_folder, "benchmark").collect()
    expected = [
        (
            num_words,
            num_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for num_words, num_matched, item_ids in compute_expected_overlaps(
            [doc.text for doc in docs], items
        )
    ]
    result = queries.benchmark_overlap(spark, sample_folder)
    assert [row[1:6] for row in collect_sorted(result)] == expected
    assert "Exchange" not in get_physical_plan(result)
