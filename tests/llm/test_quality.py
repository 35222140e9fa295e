"""Test quality scoring with synthetic low-quality documents."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from starlens.llm import queries
from starlens.llm.quality import fit_quality_model, score_quality
from starlens.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    split_on_whitespace,
)
from tests.support import create_df

HIGH_QUALITY_TEXTS = [generate_text(seed, 60, vocabulary=12) for seed in range(30)]
LOW_QUALITY_TEXTS = [
    generate_text(seed, 60, vocabulary=12).upper().replace(" ", "$$$ ")
    for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    trusted_docs = documents(spark, [*HIGH_QUALITY_TEXTS, None])
    raw_docs = documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    return fit_quality_model(trusted_docs, raw_docs, bits=22, smoothing=1.0)


def plain_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def features(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [*tokens, *pairwise(tokens)]


def test_heuristic_metrics_match_reference(spark, model):
    phrase = generate_text(1, 9)
    texts = EDGE_CASE_TEXTS + [
        "a " * 8,
        "a " * 9,
        "x\n\n \nx\n \nx \n<é|#>\n<é|#>",
        f"{phrase} {generate_text(2, 42)} {phrase}",
        f"{phrase} {generate_text(2, 41)} {phrase}",
        f"{generate_text(3, 150_000)}\n{phrase} one {phrase}",
    ]
    result = collect_sorted(score_quality(documents(spark, texts), model))
    assert [(*row[2:7], row.base_failed) for row in result] == list(
        map(plain_counts, texts)
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_log_ratio_matches_unhashed_multinomials(spark, model):
    trusted_counts = Counter(
        feature for text in HIGH_QUALITY_TEXTS for feature in features(text)
    )
    raw_counts = trusted_counts + Counter(
        feature for text in LOW_QUALITY_TEXTS for feature in features(text)
    )
    prob_floor = 1 / trusted_counts.total()

    def log_ratio(feature):
        return math.log(
            (trusted_counts[feature] * prob_floor + prob_floor)
            / (raw_counts[feature] / raw_counts.total() + prob_floor)
        )

    texts = [generate_text(99, 50, vocabulary=12), LOW_QUALITY_TEXTS[0], "unseen"]
    result = collect_sorted(score_quality(documents(spark, texts), model))
    expected = [
        sum(map(log_ratio, features(text))) / len(features(text)) for text in texts
    ]
    assert [row.log_ratio for row in result] == pytest.approx(expected)
    assert [row.kept for row in result] == [True, False, False]


def test_falls_back_to_heuristics_without_trusted_texts(spark):
    rows = [
        (None, LOW_QUALITY_TEXTS[0], "no"),
        (None, LOW_QUALITY_TEXTS[0], "no"),
        (1, None, "yes"),
    ]
    docs = create_df(spark, "doc_id long, text string, kept string", rows)
    neutral_model = fit_quality_model(docs.limit(0), docs)
    assert [row.kept for row in collect_sorted(score_quality(docs, neutral_model))] == [
        False,
        True,
        True,
    ]
    assert score_quality(docs.limit(0), neutral_model).collect() == []


def test_held_out_accuracy(spark, sample_folder):
    docs = read_corpus_table(spark, sample_folder, "documents")
    labelled = docs.join(read_corpus_table(spark, sample_folder, "labels"), "doc_id")
    fitted_model = fit_quality_model(
        labelled.where("quality = 1 AND doc_id % 2 = 0"), docs
    )
    scored = score_quality(labelled.where("doc_id % 2 = 1"), fitted_model)
    rows = scored.where("NOT base_failed").collect()
    assert sum(row.kept == row.quality for row in rows) > 0.98 * len(rows)
    assert not all(row.kept for row in rows)


def test_query_computes_metrics_for_every_document(spark, sample_folder):
    docs = collect_sorted(read_corpus_table(spark, sample_folder, "documents"))
    result = collect_sorted(queries.quality_verdicts(spark, sample_folder))
    assert [row[:7] for row in result] == [
        (doc.doc_id, *plain_counts(doc.text)) for doc in docs
    ]
