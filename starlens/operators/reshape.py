"""Unions, unpivots and subtotals."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack(column_names: Sequence[str], rows: Iterable[Sequence[str]]) -> Column:
    """Build a ``stack`` generator that expands each input row into ``rows`` of SQL expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return F.expr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(column_names)})"
    )


def rollup_hierarchy(
    df: DataFrame,
    hierarchy: Sequence[str],
    *aggregates: Column,
    first_level: int = 0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate at every level of a hierarchy, separately for each value of ``within``.

    ``level_number`` is the number of hierarchy columns grouped by, which distinguishes a subtotal
    from a null member. Every input row is replicated per level, so pass pre-aggregated data.
    """
    levels = [
        [*within, *hierarchy[:depth]]
        for depth in range(first_level, len(hierarchy) + 1)
    ]
    level_number = F.expr(
        f"{len(hierarchy)} - bit_count(grouping_id()) AS level_number"
    )
    return (
        df.groupingSets(levels, *within, *hierarchy)
        .agg(level_number, *aggregates)
        .selectExpr("level_number", "* EXCEPT (level_number)")
    )
