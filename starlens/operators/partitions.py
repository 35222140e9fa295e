"""Partition sizing by row count, for high-cardinality aggregations.

Spark sizes tasks by compressed input bytes. That is a poor estimate of how many groups a task must
keep in memory, and it ignores rows added by join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.joins import fits_broadcast

_ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, row_count: int) -> int | None:
    """Return the task count for ``row_count`` rows: at least one per core, or None if one is enough."""
    if row_count <= _ROWS_PER_TASK:
        return None
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(-(-row_count // _ROWS_PER_TASK), num_cores)


def fan_out_join(
    large_df: DataFrame, small_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Inner-join a large table to a small table that has multiple rows per join key.

    The result is partitioned by ``spread_by``, with a partition count proportional to the output
    row count. Both inputs are read twice.
    """
    match_counts = large_df.select(key).join(small_df.groupBy(key).count(), key)
    num_tasks = tasks_for(large_df, match_counts.agg(F.sum("count")).first()[0] or 0)
    if num_tasks is None:
        return large_df.join(small_df, key)
    if fits_broadcast(small_df):
        return large_df.repartition(num_tasks, *spread_by).join(
            F.broadcast(small_df), key
        )
    return large_df.join(small_df, key).repartition(num_tasks, *spread_by)
