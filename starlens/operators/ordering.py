"""Row numbers, running totals and ranks for data too large to sort in a single task.

Rows are range-partitioned into slices of roughly equal size. Each slice is numbered independently,
then offset using a per-slice summary. Range boundaries come from a sample, so the partitioned rows
are checkpointed: the summary and the result must see the same slices, even after an executor is
lost.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.text import quoted
from starlens.operators.joins import join_groups
from starlens.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row position in these low bits and the partition ID above.
_POSITION_BITS = 33


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Prepend a consecutive row number 1..N. The sort order must have no ties."""
    indexed_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    ).selectExpr(
        "* EXCEPT (_place)",
        f"int(shiftright(_place, {_POSITION_BITS})) AS _slice",
        f"(_place & {2**_POSITION_BITS - 1}) + 1 AS _number",
    )
    row_number = F.col("_number")
    # No shuffle follows the range partitioning, so each partition is exactly one slice here.
    if indexed_df.rdd.getNumPartitions() > 1:
        (row_offset,) = _preceding_slice_totals(indexed_df, F.count("*"))
        row_number += row_offset
    return indexed_df.select(row_number.alias(output_col), *map(quoted, df.columns))


def with_running_total(
    df: DataFrame,
    order_by: SortOrder,
    value_col: str,
    row_number_col: str,
    total_col: str,
) -> DataFrame:
    """Add a row number and an inclusive running total of a non-null, exact numeric column."""
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sliced_df = checkpoint(
        _slice(df, order_by).withColumns(
            {
                "_number": F.row_number().over(window),
                "_total": F.sum(value_col).over(window),
            }
        )
    )
    row_offset, total_offset = _preceding_slice_totals(
        sliced_df, F.count("*"), F.sum(value_col)
    )
    return sliced_df.select(
        *map(quoted, df.columns),
        (F.col("_number").cast("bigint") + row_offset).alias(row_number_col),
        (F.col("_total") + total_offset).alias(total_col),
    )


def dense_rank(
    df: DataFrame, value_col: str, group_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add the descending dense rank of a non-null ``value_col`` within each group.

    Large groups and long runs of ties may both span multiple slices.
    """
    order_by = [*group_by, F.desc(value_col), F.xxhash64(*map(quoted, df.columns))]
    slice_keys = ["_slice", *group_by]
    rank_window = Window.partitionBy(*slice_keys).orderBy(F.desc(value_col))
    ranked_df = checkpoint(
        _slice(df, order_by).withColumn("_rank", F.dense_rank().over(rank_window))
    )

    slice_window = Window.partitionBy(*group_by).orderBy("_slice")
    continues_tie = (F.lag("lowest").over(slice_window) == F.col("highest")).cast("int")
    # Only a slice's first group can start in an earlier slice, so each has at most one offset row.
    offsets = (
        ranked_df.groupBy(*slice_keys)
        .agg(
            F.max("_rank").alias("ranks"),
            F.max(value_col).alias("highest"),
            F.min(value_col).alias("lowest"),
        )
        .withColumn("step", F.lag("ranks").over(slice_window) - continues_tie)
        .select(*slice_keys, F.sum("step").over(slice_window).alias("_offset"))
        .where("_offset > 0")
    )
    return join_groups(ranked_df, F.broadcast(offsets), slice_keys, "left").selectExpr(
        *map(quoted, df.columns),
        f"int(_rank + coalesce(_offset, 0)) AS {quoted(rank_col)}",
    )


def top_n_by_dense_rank(
    df: DataFrame, value_col: str, group_by: Sequence[str], rank_col: str, n: int
) -> DataFrame:
    """Return the rows with a dense rank of at most ``n``, including ties.

    For small ``n``, Spark applies a window group limit in each task before the shuffle.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        rank_window = Window.partitionBy(*group_by).orderBy(F.desc(value_col))
        ranked_df = df.withColumn(rank_col, F.dense_rank().over(rank_window))
    else:
        ranked_df = dense_rank(df, value_col, group_by, rank_col)
    return ranked_df.where(f"{quoted(rank_col)} <= {n:d}")


def _slice(df: DataFrame, order_by: SortOrder) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())


def _preceding_slice_totals(sliced_df: DataFrame, *aggregates: Column) -> list[Column]:
    """Return one column per aggregate with its total over all preceding slices.

    The slice count must come from the data: after a window, a partition may hold several slices.
    """
    summary = {
        row[0]: row[1:]
        for row in sliced_df.groupBy("_slice").agg(*aggregates).collect()
    }
    slice_count = max(summary, default=0) + 1
    slice_totals = [
        summary.get(index, [0] * len(aggregates)) for index in range(slice_count)
    ]
    return [
        F.expr(f"array({', '.join(map(str, accumulate(values, initial=0)))})[_slice]")
        for values in zip(*slice_totals)
    ]
