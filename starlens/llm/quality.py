"""Quality filtering based on a text's likelihood ratio between a trusted and a raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). Instead of resampling, each score
is compared with a fixed threshold, so results are deterministic and independent of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays
from starlens.llm.arrays import RaggedArray, WordBatch
from starlens.llm.counting import count_buckets, to_buckets
from starlens.llm.tasks import share, with_computed_columns

# Punctuation runs are separate tokens and case is preserved, as both help detect low-quality text.
_WORDS_AND_PUNCTUATION = bytes(
    map(sum, zip(arrays.NON_WHITESPACE, arrays.ALPHANUMERIC))
)
_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
_REPEAT_WINDOW = 8
_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-probability ratios of the trusted corpus to the raw corpus."""

    log_ratios: np.ndarray
    bits: int

    def mean_log_ratio(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood ratio per n-gram, or 0 if it has no n-grams."""
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for ngrams in _extract_features(texts, self.bits):
            sums += np.bincount(
                ngrams.owners(), self.log_ratios[ngrams.values], len(texts)
            )
            counts += ngrams.lengths
        return sums / np.maximum(counts, 1)


def _extract_features(texts: pa.Array, bits: int) -> list[RaggedArray]:
    tokens = arrays.split_words(texts, _WORDS_AND_PUNCTUATION).hashes()
    return [to_buckets(tokens, bits), to_buckets(arrays.hash_ngrams(tokens, 2), bits)]


def fit_quality_model(
    trusted: DataFrame, raw: DataFrame, bits: int = 16, smoothing: float = 10.0
) -> QualityModel:
    """Fit a model by counting the n-grams of both corpora in ``2 ** bits`` hash buckets.

    The smaller corpus gets ``smoothing`` pseudocounts per bucket and the larger proportionally
    more, so an n-gram unseen in both has a log ratio of 0. If either has no text, all ratios are 0.
    """
    featurize = partial(_extract_features, bits=bits)
    counts = np.concatenate(
        [count_buckets(corpus, featurize, bits) for corpus in (trusted, raw)]
    )
    totals = counts.sum(1, keepdims=True)
    if not totals.all():
        return QualityModel(np.zeros(1 << bits), bits)
    trusted_log_probs, raw_log_probs = np.log(
        counts / totals + smoothing / totals.min()
    )
    return QualityModel(trusted_log_probs - raw_log_probs, bits)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = -0.25,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add text statistics, ``log_ratio`` in nats per n-gram, and the ``kept`` flag.

    Words are split on ASCII whitespace. The statistics count words (``n_words``), their code points
    (``word_chars``), the characters ``#*$%&|<>`` (``n_symbols``), non-blank lines that duplicate an
    earlier line (``n_dup_lines``), and words covered by repeated 8-grams (``n_repeat_words``).
    ``base_failed`` flags documents that are too short or too repetitive. A document is kept if it
    passes those checks and reaches ``threshold``, which by default rejects only text that is
    clearly unlike the trusted corpus. Null or empty texts get 0 for every count and fail.
    """
    model_bc = share(docs.sparkSession, model)

    def compute_metrics(texts: pa.Array) -> Sequence:
        return *_compute_text_stats(texts), model_bc.value.mean_log_ratio(texts)

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_computed_columns(docs, compute_metrics, _OUTPUT_SCHEMA).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= threshold),
        }
    )


def _compute_text_stats(texts: pa.Array) -> Sequence:
    words = arrays.split_words(texts, arrays.NON_WHITESPACE)
    text = words.text
    is_whitespace = arrays.classify_bytes(text, arrays.NON_WHITESPACE) == 0
    return (
        words.codes.lengths,
        text.lengths
        - text.count(is_whitespace | arrays.is_continuation_byte(text.values)),
        text.count(arrays.classify_bytes(text, _SYMBOLS) != 0),
        [_count_duplicate_lines(row.tobytes()) for row in text],
        _find_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _find_repeated_words(words: WordBatch) -> np.ndarray:
    repeat_counts = np.zeros(len(words.codes), np.int64)
    for row, ngrams in enumerate(arrays.hash_ngrams(words.hashes(), _REPEAT_WINDOW)):
        sorted_ngrams = np.sort(ngrams)
        duplicates = sorted_ngrams[~arrays.is_run_start(sorted_ngrams)]
        if len(duplicates):
            gaps = np.diff(np.flatnonzero(np.isin(ngrams, duplicates)))
            repeat_counts[row] = np.minimum(gaps, _REPEAT_WINDOW).sum() + _REPEAT_WINDOW
    return repeat_counts
