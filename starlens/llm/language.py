"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training is a single scan that shuffles only counts. The log-probability matrix has a fixed size
and is broadcast, so prediction is a single scan with no shuffle.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import RaggedArray, to_code_points, hash_ngrams
from starlens.llm.counting import MAX_CELLS, count_buckets, to_buckets, sparse_counts
from starlens.llm.tasks import share, with_computed_columns

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Every character yields several 8-byte hashes, so slices are smaller than for word features.
_SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier. ``log_probabilities`` has shape (languages, n-gram buckets)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    orders: tuple[int, ...]
    bits: int

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, _LETTER)
        ).to_numpy()
        if self.languages and len(valid_rows):
            log_joint = self._log_joint(texts.take(valid_rows))
            labels[valid_rows] = np.array(self.languages, object)[log_joint.argmax(0)]
            scores[valid_rows] = 1 / np.exp(log_joint - log_joint.max(0)).sum(0)
        return labels, scores

    def _log_joint(self, texts: pa.Array) -> np.ndarray:
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for ngrams in _extract_features(texts, self.orders, self.bits):
            buckets, counts = sparse_counts(ngrams, self.bits)
            nonempty = np.flatnonzero(buckets.lengths)
            for log_likelihood, log_probs in zip(
                log_likelihoods, self.log_probabilities
            ):
                terms = log_probs[buckets.values] * counts
                log_likelihood[nonempty] += np.add.reduceat(
                    terms, buckets.offsets[nonempty]
                )
        # All n-gram orders cover the same characters, so average to avoid overconfident posteriors.
        return log_likelihoods / len(self.orders) + self.log_priors[:, None]


def _extract_features(
    texts: pa.Array, orders: Sequence[int], bits: int
) -> Iterator[RaggedArray]:
    code_points = to_code_points(pc.utf8_lower(texts))
    for order in orders:
        yield to_buckets(hash_ngrams(code_points, order), bits)


def fit_language_model(
    labelled_docs: DataFrame,
    orders: Sequence[int] = (1, 2, 3, 4),
    bits: int = 16,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, hashing n-grams to ``bits`` bits.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Sixteen bits support up to 256 languages; exceeding the limit raises ``ValueError``.
    """
    train = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    # One row over the limit is enough to reject a high-cardinality column, such as one of ids.
    lang_counts = (
        train.groupBy("lang").count().orderBy("lang").take((MAX_CELLS >> bits) + 1)
    )
    languages = tuple(row["lang"] for row in lang_counts)
    lang_index = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    featurize = partial(_extract_features, orders=orders, bits=bits)
    counts = count_buckets(
        train, featurize, bits, lang_index, len(languages), _SLICE_BYTES
    )
    smoothed = counts + smoothing
    doc_counts = np.array([row["count"] for row in lang_counts])
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(smoothed / smoothed.sum(1, keepdims=True)).astype(np.float32),
        tuple(orders),
        bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each document's full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first.
    """
    model_bc = share(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double",
        slice_bytes=_SLICE_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Run ``identify_languages`` and keep rows in ``languages`` that score at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Undetermined texts are always dropped.
    """
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    is_accepted = F.col("lang_pred").isin(allowed) & (F.col("score") >= min_score)
    return identify_languages(docs, model).where(is_accepted)
