"""Standard CSV (RFC 4180): UTF-8, a header line, and quotes escaped by doubling them."""

from pyspark.sql import DataFrame, SparkSession

from starlens.functions.text import quoted
from starlens.sources.files import Folder
from starlens.sources.schemas import Table

# Multiline CSV files are not splittable on read, so limit their size.
_ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, table: Table, path: str) -> None:
    """Write a table as a new directory of CSV files, each with the table's header."""
    (
        rows.select(*table.columns)
        .toDF(*table.labels)
        .write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        .csv(
            path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def find_csv(folder: Folder, table: Table) -> str | None:
    """Return the path of the table's subdirectory or ``.csv`` file, or None if neither exists."""
    existing_names = filter(folder.exists, [table.name, f"{table.name}.csv"])
    return next((folder / name for name in existing_names), None)


def read_csv(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a CSV table from ``data_dir`` using its schema. Empty strings are read as null.

    A header mismatch or malformed value fails the read instead of producing nulls.
    """
    path = find_csv(Folder(spark, data_dir), table)
    if path is None:
        raise FileNotFoundError(f"{data_dir} holds no table {table.name}")
    schema = ", ".join(
        f"{quoted(label)} {field.type}"
        for label, field in zip(table.labels, table.fields)
    )
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        multiLine=bool(table.text_columns),
        enforceSchema=False,
        mode="FAILFAST",
    ).toDF(*table.columns)
