"""Schemas and reader for the Parquet tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table using its Parquet schema, which includes the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")
