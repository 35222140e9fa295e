"""Materialise intermediate results on shared storage so they survive executor loss.

Everything is written under the session's ``spark.checkpoint.dir``. A local session without this
setting uses a temporary folder that is deleted when the process exits.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starlens.sources.files import new_run_id

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_app_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subfolder, configuring it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if folder is None:
            if not re.fullmatch(r"local(-cluster)?(\[.*])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="starlens-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage."""
    return f"{_get_app_checkpoint_folder(spark)}/{purpose}-{new_run_id()}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it when the block exits."""
    folder = new_work_folder(spark, "scratch")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage. Best for narrow rows read in full."""
    _get_app_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet, optionally ``within`` a ``scratch_folder``.

    This costs more than ``checkpoint``, but enables column pruning and gives the planner accurate
    size statistics for choosing broadcast joins.
    """
    path = (
        f"{within}/{new_run_id()}"
        if within
        else new_work_folder(rows.sparkSession, "stage")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_totals(
    rows: DataFrame, aggs: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and compute the named aggregates during the write.

    Spark counts only one attempt per write task, so retries don't affect the totals.
    """
    observation = Observation()
    staged_df = stage(
        rows.observe(observation, *(agg.alias(name) for name, agg in aggs.items()))
    )
    return staged_df, observation.get
