"""Test toxic passage detection. All texts and insults are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm import queries
from starlens.llm.samples import sample_labels
from starlens.llm.tables import read_corpus_table
from starlens.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    generate_text,
)
from tests.support import create_df

INSULTS = ["zurxwyt", "zurxwyts", "qövvy", "wyzzqur"]
LABELS_SCHEMA = "doc_id long, toxic int"
NEUTRAL_WORD = "rrstuv"


def best_first(scores, offset=0):
    """Find maximal segments by brute force, as a reference implementation.

    Take the highest-scoring segment (the shortest on ties), then recurse to its left and right.
    """
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *best_first(scores[:start], offset),
        segment,
        *best_first(scores[end:], offset + end),
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=24))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == best_first(scores)


def make_toxic_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text(seed + part * 1000, 30)} {rng.choice(INSULTS)}"
        for part in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    base_text = f"{make_toxic_text(900)} {NEUTRAL_WORD} {generate_text(901, 60)}"
    texts = [generate_text(seed, 90) for seed in range(400)] + [
        make_toxic_text(seed) for seed in range(400, 460)
    ]
    texts += [replace_random_words(base_text, seed, 1) for seed in range(200)]
    labels = [(doc_id, int(doc_id >= 400)) for doc_id in range(len(texts))]
    labels += [(None, 1), (3, None), (5, 0), (7, 2), (10**6, 1)]
    return fit_toxicity_model(
        documents(spark, texts + EDGE_CASE_TEXTS),
        create_df(spark, LABELS_SCHEMA, labels),
        bits=18,
    )


def test_finds_all_toxic_passages_in_long_document(spark, model):
    passages = ["zurxwyt QÖVVY wyzzqur", "qövvy, zurxwytted zurxwyts"]
    clean_texts = [generate_text(seed, 60_000) for seed in (1001, 1002)]
    text = f"😀 {clean_texts[0]} {passages[0]} {clean_texts[1]} {passages[1]}"
    toxic_row, clean_row = collect_sorted(
        score_toxicity(documents(spark, [text, " ".join(clean_texts)]), model)
    )
    top_passages = sorted(toxic_row.passages, key=lambda passage: passage.e_value)[:2]
    assert {text[passage.start : passage.end] for passage in top_passages} == set(
        passages
    )
    assert (toxic_row.predicted, clean_row.predicted) == (1, 0)


def test_toxic_near_duplicates_do_not_inflate_neutral_word_scores(model):
    neutral_score, insult_score = model.log_odds(
        np.array([NEUTRAL_WORD.encode(), b"wyzzqur"], object)
    )
    assert neutral_score < insult_score / 3


def test_edge_cases_get_minimum_score_and_conflicting_columns_are_replaced(
    spark, model
):
    rows = [(None, text, "old", 1) for text in EDGE_CASE_TEXTS * 2]
    docs_df = create_df(
        spark, "doc_id long, text string, SCORE string, `a.b` int", rows
    )
    result = score_toxicity(docs_df, model).collect()
    assert len(result) == len(rows)
    assert {
        (row.predicted, row.p_value, len(row.passages), row["a.b"]) for row in result
    } == {(0, 1.0, 0, 1)}
    assert all(0 <= row.score < 0.001 for row in result)
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs_df = documents(spark, [make_toxic_text(1)])
    untrained_model = fit_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), bits=10
    )
    assert score_toxicity(docs_df, untrained_model).first().predicted == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = spark.range(500).selectExpr("id AS doc_id", "1 AS toxic")
    samples = [
        set(sample_labels(labels_df.repartition(n), "toxic", 40).collect())
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_held_out_accuracy(spark, sample_folder):
    labels_df = read_corpus_table(spark, sample_folder, "labels")
    rows = (
        queries.toxicity_scores(spark, sample_folder)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in [(0, 0.97), (1, 0.8)]:
        predictions = [
            row.predicted for row in rows if row.held_out and row.toxic == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
