"""Corpus pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a session, the output of the previous stage, and the data directory. Every stage
except the last preserves its input columns. This script is part of ``starlens.llm``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.text import quoted
from starlens.llm.byte_pairs import BytePairCodec, encode_documents
from starlens.llm.chunks import resolve_tokenizer_path
from starlens.llm.decontamination import decontaminate
from starlens.llm.language import fit_language_model, filter_by_language
from starlens.llm.line_dedup import dedup_lines
from starlens.llm.near_duplicates import drop_near_duplicates
from starlens.llm.queries import RANKS_FILE
from starlens.llm.tables import read_corpus_table
from starlens.llm.tasks import checkpoint_to_storage
from starlens.session import session_builder


def _packed(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting non-text columns in a struct so they can't be overwritten."""
    passthrough_cols = (quoted(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))


def _restore_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Restore the columns of ``original_df``, recomputing ``n_chars`` from the text."""
    return (
        packed_df.select("others.*", "text")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*map(quoted, original_df.columns))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an uncertain language, and set ``lang`` to the prediction.

    The model is trained on documents that have a ``lang``. If there are none, the result is empty.
    """
    accepted_df = filter_by_language(_packed(docs), fit_language_model(docs))
    relabelled = F.col("others").withField("lang", F.col("lang_pred"))
    return _restore_columns(accepted_df.withColumn("others", relabelled), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop documents whose lines are all removed."""
    deduped_df = dedup_lines(_packed(docs))
    return _restore_columns(
        deduped_df.where("n_removed = 0 OR n_removed < n_lines"), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the benchmark table, and drop mostly contaminated documents."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _restore_columns(decontaminate(_packed(docs), benchmark_df), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and a ``lossless`` flag from a round-trip check."""
    encoded_df = encode_documents(
        docs, BytePairCodec(resolve_tokenizer_path(RANKS_FILE)), round_trip=True
    )
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.withColumn("lossless", F.col("decoded") == original_bytes).drop(
        "text", "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = checkpoint_to_storage(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.folder).write.parquet(args.output)
