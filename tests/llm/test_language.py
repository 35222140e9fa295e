"""Test language identification with synthetic languages."""

import math
from collections import Counter

import pytest

from starlens.llm import queries
from starlens.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from starlens.llm.tables import read_corpus_table
from tests.llm.support import documents, collect_sorted, generate_text
from tests.support import create_df, get_physical_plan

ALPHABETS = {"aa": "abcdef", "bb": "cdefgé", "cc": "абвгде"}
TRAINING_ROWS = [
    (generate_text(seed, 40, ALPHABETS[lang]), lang)
    for seed, lang in enumerate([*ALPHABETS, "aa"] * 3)
]
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("abc", None), ("123", "digits"), ("", "empty")]
    return fit_language_model(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS + invalid_rows),
        orders=(1, 2),
        bits=20,
    )


def extract_char_ngrams(text):
    return [text[i : i + n] for n in (1, 2) for i in range(len(text) - n + 1)]


def compute_expected_prediction(text):
    joint_scores = {}
    for lang in ALPHABETS:
        lang_texts = [text for text, label in TRAINING_ROWS if label == lang]
        counts = Counter(
            ngram for text in lang_texts for ngram in extract_char_ngrams(text)
        )
        total = counts.total() + 0.1 * 2**20
        log_likelihood = sum(
            math.log((counts[ngram] + 0.1) / total)
            for ngram in extract_char_ngrams(text.lower())
        )
        joint_scores[lang] = math.exp(log_likelihood / 2) * len(lang_texts)
    best_lang = max(joint_scores, key=joint_scores.get)
    return best_lang, pytest.approx(
        joint_scores[best_lang] / sum(joint_scores.values()), rel=1e-4
    )


def test_predictions_match_unhashed_naive_bayes(spark, model):
    texts = ["cd", "fed CED", "g", "É", "ab", "где", "dcfe dd"]
    result = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [(row.lang_pred, row.score) for row in result] == [
        compute_expected_prediction(text) for text in texts
    ]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 20_000, ALPHABETS['aa'])} {generate_text(2, 200_000, ALPHABETS['cc'])}"
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "cc"


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [(None, text, 7) for text in [None, "", "12 ?! 😀", "abab", "abab", "где"]]
    docs = create_df(spark, "doc_id long, text string, lang_pred int", rows)
    result = identify_languages(docs, model).collect()
    actual = Counter((row.lang_pred, row.score > 0) for row in result)
    assert actual == {("und", False): 3, ("aa", True): 2, ("cc", True): 1}
    assert filter_by_language(docs, model).count() == 3
    filtered = filter_by_language(docs, model, ["cc", "und"], min_score=0)
    assert get_physical_plan(filtered).count(") ArrowEvalPython") == 1
    assert [row.text for row in filtered.collect()] == ["где"]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert identify_languages(documents(spark, ["abc"]), empty_model).first()[2:] == (
        "und",
        0.0,
    )
    assert filter_by_language(documents(spark, []), empty_model).collect() == []


def test_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="counters"):
        fit_language_model(
            spark.range(1000).selectExpr("'abc' AS text", "string(id) AS lang")
        )


def test_held_out_accuracy(spark, sample_folder):
    labels = read_corpus_table(spark, sample_folder, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, sample_folder)
        .join(labels, "doc_id")
        .collect()
    )
    held_out_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert 0.2 < len(held_out_correct) / len(rows) < 0.3
    assert sum(held_out_correct) > 0.98 * len(held_out_correct)
