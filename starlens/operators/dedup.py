"""Deduplication operators.

These use aggregates instead of windows: partial aggregation runs in each task first, so a skewed
key or a large group of duplicates reaches the shuffle as one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.text import quoted
from starlens.operators.columns import nan_to_null


def dedup_exact(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, adding the occurrence count as ``copies``.

    Keeps the minimum ``order_col``. Nulls compare as equal, and NaN is treated as null.
    """
    data_columns = [quoted(name) for name in df.columns if name != order_col]
    return (
        nan_to_null(df)
        .groupBy(*data_columns)
        .agg(F.min(order_col).alias(order_col), F.expr("count(*) AS copies"))
        .selectExpr(quoted(order_col), *data_columns, "copies")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire first row per key, including nulls. Tied rows must be identical."""
    return _pick_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire last row per key, sorting nulls first. Tied rows must be identical."""
    return _pick_per_key(df, keys, order_by, "max_by")


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_fields = ", ".join(quoted(name) for name in df.columns if name not in keys)
    sort_fields = ", ".join(map(quoted, order_by))
    return (
        df.groupBy(*keys)
        .agg(
            F.expr(
                f"{agg_func}(struct({value_fields}), struct({sort_fields})) AS _picked"
            )
        )
        .select(*keys, "_picked.*")
    )
