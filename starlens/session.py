"""Spark sessions for the command line, tests and loads. The library itself accepts any session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join to avoid sorting the fact when all dimension partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streams checkpoint every batch, so clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checking a glob path for a streaming sink's metadata log prints a stack trace on every load.
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark renders the plan again after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # A load runs a few hundred distinct stages, exceeding the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Number of small files that can be packed into one split, matching Spark's defaults.
_FILES_PER_SPLIT = 32


def session_builder() -> SparkSession.Builder:
    """Return a builder with the project defaults. Master and resources are left to the caller."""
    return SparkSession.builder.appName("starlens").config(map=_SETTINGS)


def with_small_splits(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Clone the session, capping the input split size at ``split_bytes``.

    Spark sizes scan tasks by bytes on disk. Wide, repetitive rows take about twenty times that
    in the downstream hash table or shuffle buffer. The original session is not modified.
    """
    # Unlike newSession, cloneSession also preserves settings that conf.set cannot modify.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    split_bytes = min(split_bytes, spark._jconf.filesMaxPartitionBytes())
    open_cost = min(
        split_bytes // _FILES_PER_SPLIT, spark._jconf.filesOpenCostInBytes()
    )
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    cloned_session.conf.set("spark.sql.files.openCostInBytes", open_cost)
    return cloned_session
