"""Queries that run each corpus operator on a data folder's full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.byte_pairs import BytePairCodec, encode_documents
from starlens.llm.chat import format_conversations, text_parts
from starlens.llm.chat_audit import audit_conversations
from starlens.llm.chunks import HuggingFaceEncoder, resolve_tokenizer_path
from starlens.llm.decontamination import find_contamination
from starlens.llm.language import fit_language_model, identify_languages
from starlens.llm.line_dedup import dedup_lines
from starlens.llm.near_duplicates import find_near_duplicate_groups
from starlens.llm.quality import fit_quality_model, score_quality
from starlens.llm.samples import MAX_LABELLED, join_sample_texts, sample_labels
from starlens.llm.secret_scan import PATTERN_KINDS, find_secrets
from starlens.llm.tables import read_corpus_table
from starlens.llm.tasks import sanitize_utf8
from starlens.llm.token_files import read_token_files, write_token_files
from starlens.llm.toxicity import fit_toxicity_model, score_toxicity
from starlens.sources.workspace import new_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 20% of the labels."""
    docs = _read_texts(spark, folder)
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "p_value",
        "passages",
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format plain ``text`` conversations and return audit digests of the formatted output."""
    encoder = HuggingFaceEncoder(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    turns_with_parts = turns.withColumn("parts", text_parts(sanitize_utf8()))
    return audit_conversations(format_conversations(turns_with_parts, encoder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return find_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_file_index(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output = output or new_work_folder(spark, "tokens")
    encoder = HuggingFaceEncoder(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    write_token_files(_read_texts(spark, folder), output, encoder, END_ID)
    return read_token_files(spark, output, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(
    spark: SparkSession, folder: str, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Score each document against a sample of up to ``max_labelled`` high-quality documents."""
    docs = _read_texts(spark, folder)
    positive_labels = read_corpus_table(spark, folder, "labels").where("quality = 1")
    trusted = join_sample_texts(
        docs, sample_labels(positive_labels, "quality", max_labelled)
    )
    return score_quality(docs, fit_quality_model(trusted, docs)).selectExpr(
        "* EXCEPT (text, log_ratio)", "log_ratio"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's benchmark overlap: word counts, spans and matched items."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(_read_texts(spark, folder), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
        "spans",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents, keeping the first occurrence."""
    return dedup_lines(_read_texts(spark, folder))


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = BytePairCodec(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return encode_documents(
        _read_texts(spark, folder), codec, packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(_read_texts(spark, folder))
