"""Shared streaming utilities for deduplication and exactly-once batch processing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.operators.columns import nan_to_null
from starlens.sources.store import TableStore, Update

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming query.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; without one,
    it processes the available data and terminates. ``state_partitions`` defaults to the session's
    shuffle partitions and cannot change after the first run, so size it for future state growth.
    """

    interval: str | None = None
    state_partitions: int | None = None


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark logs and reuses on replay."""
    return stream.withColumn("batch_time", F.current_timestamp())


def arrived_now() -> Column:
    """Return an aggregate that is true if all of a group's rows arrived in the current batch."""
    return F.expr("min(batch_time) = max(batch_time) AS arrived_now")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task. An aggregation keeps
    the same state, but combines duplicates map-side before the shuffle.
    """
    return (
        with_batch_time(nan_to_null(stream))
        .groupBy(*stream.columns)
        .agg(arrived_now())
        .where("arrived_now")
        .drop("arrived_now")
    )


def start_store_sink(
    changes: DataFrame,
    store: TableStore,
    process_batch: Callable[[Update, DataFrame], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that commits each batch to the store exactly once, even across restarts."""
    path = store.folder.path

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = TableStore(batch_df.sparkSession, path)
        if target.has_applied("stream", batch_id):
            # The job stopped between our commit and Spark's. Run the batch to update Spark's state.
            batch_df.write.format("noop").mode("append").save()
            return
        with target.update("stream", batch_id) as update:
            process_batch(update, batch_df)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _state_settings(changes.sparkSession, options.state_partitions):
        return (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", store.folder / "_stream")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set defaults for larger-than-memory state. A query copies them at startup."""
    defaults = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    }
    original_conf = {
        name: spark.conf.get(name, None) for name in [*defaults, _PARTITIONS]
    }
    overrides = {
        name: value for name, value in defaults.items() if original_conf[name] is None
    }
    if partitions is not None:
        overrides[_PARTITIONS] = str(partitions)
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])
