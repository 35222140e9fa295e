"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each word's score is its toxic-versus-clean log-odds minus a fixed penalty, which gives ordinary
text a negative drift. A single linear scan finds all maximal segments (Ruzzo and Tompa, 1999).
In clean text, segment scores follow an extreme-value distribution (Karlin and Altschul, 1990),
which is fitted on held-out clean documents. This adjusts a passage's significance for text length,
so long documents are not penalized for their length and short toxic passages are not diluted.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays
from starlens.llm.arrays import RaggedArray, WordBatch
from starlens.llm.counting import count_buckets, sparse_counts
from starlens.llm.samples import (
    MAX_LABELLED,
    join_sample_texts,
    sample_labels,
    dedup_sample,
)
from starlens.llm.tasks import share, with_computed_columns

_CLEAN, _TOXIC = 0, 1
# Each word's estimate is smoothed toward words with the same byte prefix, such as its inflections.
_STEM_BYTES = (4, 6, None)
_CALIBRATION_FOLDS = 4
# One pseudo-observation with this score keeps the fit defined when clean text has no segments.
_PRIOR_SEGMENT_SCORE = 0.25
_OUTPUT_SCHEMA = (
    "score double, predicted int, p_value double, "
    "passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"
)


class Segment(NamedTuple):
    """A half-open range of a sequence and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A segment, its start and end prefix sums, and the index of the last one with a lower start sum."""

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments of a sequence in order. Runs in linear time."""
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return []
    cumsum = np.concatenate([[0], np.cumsum(scores, dtype=np.float64)])
    candidates: list[_Candidate] = []
    steps = zip(
        positive_idx.tolist(),
        cumsum[positive_idx].tolist(),
        cumsum[positive_idx + 1].tolist(),
    )
    for start, sum_before, sum_after in steps:
        end, lower_idx = start + 1, len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].before >= sum_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].after >= sum_after:
                break
            to_merge = candidates[lower_idx]
            del candidates[lower_idx:]
            start = to_merge.start
            sum_before = to_merge.before
            lower_idx = to_merge.lower
        candidates.append(_Candidate(start, end, sum_before, sum_after, lower_idx))
    return [Segment(seg.start, seg.end, seg.after - seg.before) for seg in candidates]


@dataclass(frozen=True)
class ToxicityModel:
    """Counts per class and hash bucket, plus the null distribution of segment scores.

    A clean text of ``n`` words averages ``rate * n * exp(-decay * s)`` segments scoring over ``s``.
    """

    counts: np.ndarray
    base_share: float
    bits: int
    prior_strength: float
    penalty: float
    rate: float = 1.0
    decay: float = 1.0

    def log_odds(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return each word's posterior log-odds under a Dirichlet prior centred on its stem."""
        toxic_prob = np.full(len(vocabulary), self.base_share)
        for buckets in _stem_buckets(vocabulary, self.bits):
            clean_counts, toxic_counts = self.counts[:, buckets]
            prior_counts = self.prior_strength * toxic_prob
            toxic_prob = (toxic_counts + prior_counts) / (
                toxic_counts + clean_counts + self.prior_strength
            )
        return _logit(toxic_prob) - _logit(self.base_share)

    def segments(self, words: WordBatch) -> list[list[Segment]]:
        """Return the maximal-scoring segments of each text."""
        scores = words.mapped(self.log_odds(words.vocabulary) - self.penalty)
        return [find_maximal_segments(word_scores) for word_scores in scores]

    def judge(self, texts: pa.Array, significance: float) -> Sequence:
        """Compute the output columns of ``score_toxicity`` for a batch of texts."""
        words = _tokenize(texts)
        total_excess, passages = np.zeros(len(texts)), []
        for row, (segments, n_words) in enumerate(
            zip(self.segments(words), words.codes.lengths)
        ):
            log_expected_count = math.log(max(self.rate * n_words, 1))
            significant = [
                seg for seg in segments if self.decay * seg.score > log_expected_count
            ]
            excess_scores = [
                self.decay * seg.score - log_expected_count for seg in significant
            ]
            spans = words.spans(row, [(seg.start, seg.end) for seg in significant])
            # Deduplicate passages, since repeats are not independent observations.
            passage_keys = (
                words.codes[row][seg.start : seg.end].tobytes() for seg in significant
            )
            total_excess[row] = sum(dict(zip(passage_keys, excess_scores)).values())
            passages.append(
                [
                    (*span, seg.score, math.exp(-excess))
                    for span, seg, excess in zip(spans, significant, excess_scores)
                ]
            )
        # Tail bound for the total excess, a sum of Poisson(1) unit exponentials under the null.
        p_values = np.exp(-np.square(np.sqrt(np.maximum(total_excess, 1)) - 1))
        scores = significance / (significance + p_values)
        return scores, (scores >= 0.5).astype(np.int32), p_values, passages


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log(
        np.maximum(1 - probability, np.finfo(float).eps)
    )


def _tokenize(texts: pa.Array) -> WordBatch:
    return arrays.split_words(pc.utf8_lower(texts), arrays.ALPHANUMERIC)


def _stem_buckets(vocabulary: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for level, prefix_length in enumerate(_STEM_BYTES):
        hashes = arrays.hash_strings(
            [word[:prefix_length] for word in vocabulary]
        ) + np.uint64(level)
        yield arrays.top_bits(arrays.mix_bits(hashes), bits)


def _extract_features(texts: pa.Array, bits: int) -> list[RaggedArray]:
    """Return the hash buckets of each text's words and stems. Repeated words count once."""
    words = _tokenize(texts)
    distinct_words, _ = sparse_counts(words.codes, len(words.vocabulary).bit_length())
    levels = _stem_buckets(words.vocabulary, bits)
    return [
        RaggedArray(buckets[distinct_words.values], distinct_words.offsets)
        for buckets in levels
    ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    bits: int = 21,
    prior_strength: float = 10.0,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` documents whose ``toxic`` label is 0 or 1.

    ``prior_strength`` is the weight of a word's prior, in documents. ``penalty`` is subtracted from
    each word's score, in nats. Null labels and texts without words are ignored. If either class
    has no training examples, the model detects no passages.
    """
    binary_labels = labels.where(F.col("toxic").cast("int").isin(_CLEAN, _TOXIC))
    sample = dedup_sample(docs, sample_labels(binary_labels, "toxic", max_labelled))
    is_holdout = (F.col("label") == _CLEAN) & (
        F.pmod(F.hash("doc_id"), _CALIBRATION_FOLDS) == 0
    )
    counts = count_buckets(
        join_sample_texts(docs, sample.where(~is_holdout)),
        partial(_extract_features, bits=bits),
        bits,
        group=F.col("label"),
        groups=2,
    )
    class_totals = counts.sum(1)
    if not class_totals.all():
        return ToxicityModel(
            np.zeros_like(counts, np.uint32), 0.5, bits, prior_strength, penalty
        )
    base_share = class_totals[_TOXIC] / class_totals.sum()
    model = ToxicityModel(
        counts.astype(np.uint32), base_share, bits, prior_strength, penalty
    )
    return _calibrate(model, join_sample_texts(docs, sample.where(is_holdout)))


def _calibrate(model: ToxicityModel, clean_docs: DataFrame) -> ToxicityModel:
    """Fit the rate and the exponential tail of segment scores by maximum likelihood."""
    model_bc = share(clean_docs.sparkSession, model)

    def compute_stats(texts: pa.Array) -> Sequence:
        words = _tokenize(texts)
        segments_by_text = model_bc.value.segments(words)
        score_sums = [
            math.fsum(seg.score for seg in segments) for segments in segments_by_text
        ]
        return (
            words.codes.lengths,
            [len(segments) for segments in segments_by_text],
            score_sums,
        )

    stats_df = with_computed_columns(
        clean_docs, compute_stats, "words long, segments long, scores double"
    )
    totals = stats_df.agg(F.sum("words"), F.sum("segments"), F.sum("scores")).first()
    n_words, n_segments, total_score = (total or 0 for total in totals)
    return replace(
        model,
        rate=(n_segments + 1) / (n_words + 1),
        decay=(n_segments + 1) / (total_score + _PRIOR_SEGMENT_SCORE),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 1e-4
) -> DataFrame:
    """Add ``passages``, their joint ``p_value``, a ``score`` from 0 to 1, and ``predicted``.

    ``passages`` holds the segments whose ``e_value`` (expected count in clean text of the same
    length) is below 1, as half-open ranges of code points. When the p-value is at most
    ``significance``, the score is at least 0.5 and ``predicted`` is 1. Null or empty text gets no
    passages, a p-value of 1 and the minimum score.
    """
    model_bc = share(docs.sparkSession, model)
    return with_computed_columns(
        docs, lambda texts: model_bc.value.judge(texts, significance), _OUTPUT_SCHEMA
    )
