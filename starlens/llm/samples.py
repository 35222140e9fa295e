"""Size-limited samples of labelled documents for training classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import NON_WHITESPACE, distinct, shingles, split_words
from starlens.llm.tasks import checkpoint_to_storage, with_computed_columns

MAX_LABELLED = 500_000

_WORDS_PER_SHINGLE = 5
_NUM_FINGERPRINTS = 4


def sample_labels(
    labels: DataFrame, label_col: str, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for up to ``max_labelled`` documents, sampled by id hash.

    Rows with a null id or label are skipped. If an id has several labels, the highest is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first to bound the input of the single task that applies the limit.
    return (
        valid_labels.where(
            sample_key <= 2 * max_labelled / max(valid_labels.count(), 1)
        )
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(max_labelled)
    )


def join_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join texts to a size-limited sample, broadcasting the sample to avoid shuffling the texts."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def dedup_sample(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Deduplicate a sample so that a text and its near duplicates count as one training example.

    A document is kept if it has words and has the smallest id for each of its bottom-k hashes.
    """
    hashed = with_computed_columns(
        join_sample_texts(docs, sample), _bottom_k_hashes, "lowest array<long>"
    )
    doc_info = F.struct("doc_id", "label", F.size("lowest").alias("needed"))
    return checkpoint_to_storage(
        hashed.select(doc_info.alias("holder"), F.explode("lowest").alias("hash"))
        .groupBy("hash")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder.doc_id", "holder.label", "holder.needed")
        .count()
        .where("count >= needed")
        .select("doc_id", "label")
    )


def _bottom_k_hashes(texts: pa.Array) -> list[list]:
    shingle_hashes = shingles(
        split_words(texts, NON_WHITESPACE).hashes(), _WORDS_PER_SHINGLE
    )
    return [
        [distinct(row)[:_NUM_FINGERPRINTS].astype("int64") for row in shingle_hashes]
    ]
