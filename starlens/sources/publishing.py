"""Replace the tables in an output folder without exposing partial writes."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starlens.concurrency import run_concurrently
from starlens.sources.files import Folder, new_run_id


def publish(
    spark: SparkSession, path: str, writers: Mapping[str, Callable[[str], None]]
) -> None:
    """Write each table to a staging folder, then rename each folder to ``<path>/<name>``.

    Existing output is untouched until every table is written, and a rerun recovers from a failure
    at any point. Replaced tables are kept under ``_previous/<run_id>`` for rollback.
    """
    folder = Folder(spark, path)
    run_id = new_run_id()
    staging_path = folder / f"_staging/{run_id}"
    tasks = {
        name: partial(write, f"{staging_path}/{name}")
        for name, write in writers.items()
    }
    run_concurrently(spark, tasks)
    for name in writers:
        if folder.exists(name):
            folder.rename(name, f"_previous/{run_id}/{name}")
        folder.rename(f"_staging/{run_id}/{name}", name)


def publish_parquet(path: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish each table as ``<path>/<name>.parquet`` and return DataFrames over the new files."""
    spark = next(iter(tables.values())).sparkSession
    publish(
        spark,
        path,
        {f"{name}.parquet": df.write.parquet for name, df in tables.items()},
    )
    return {
        name: spark.read.schema(df.schema).parquet(f"{path}/{name}.parquet")
        for name, df in tables.items()
    }


def publish_table(path: str, name: str, df: DataFrame) -> DataFrame:
    """Publish one table as Parquet and return a DataFrame over the new files."""
    return publish_parquet(path, {name: df})[name]
