"""Read Parquet tables from a data folder, each stored as a ``<name>.parquet`` file or folder."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlens.sources.schemas import Table


def read_table(
    spark: SparkSession, folder: str, table: Table, optional: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema, dropping ``optional`` columns its files lack."""
    path = f"{folder}/{table.name}.parquet"
    df = spark.read.schema(table.ddl).parquet(path)
    if not optional:
        return df
    return df.drop(*set(optional).difference(spark.read.parquet(path).columns))


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    # A streaming source path must be a folder or a glob; a glob can also match a single file.
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{escaped_folder}/{{{table.name}.parquet}}")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
