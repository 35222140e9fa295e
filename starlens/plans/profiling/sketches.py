"""Approximate profiling for large exports. Tasks emit fixed-size sketches, so no rows are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.text import literal, quoted, row_hash
from starlens.operators.columns import nan_to_null
from starlens.operators.reshape import stack

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_distinct_values(df: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per column, and for whole rows as ``*``."""
    hash_exprs = [
        f"nvl2({column}, xxhash64({column}), NULL)"
        for column in map(quoted, df.columns)
    ]
    hash_columns = [f"hash_{position}" for position in range(len(hash_exprs))]
    # Sketch aggregates evaluate their input without codegen, so hash in a separate projection.
    hashed_df = nan_to_null(df).selectExpr(*hash_exprs).toDF(*hash_columns)
    hashed_df = hashed_df.withColumn("row_hash", F.expr(row_hash(hash_columns)))

    agg_exprs, stack_rows = [], []
    for name, hash_column in zip([*df.columns, "*"], hashed_df.columns):
        agg_exprs += [
            f"count({hash_column}) AS filled_{hash_column}",
            f"hll_sketch_estimate(hll_sketch_agg({hash_column}, {SKETCH_BITS})) AS distinct_{hash_column}",
        ]
        stack_rows.append(
            (literal(name), f"filled_{hash_column}", f"distinct_{hash_column}")
        )
    unpivot_expr = stack(
        ["column_name", "filled_rows", "distinct_estimate"], stack_rows
    )
    return hashed_df.selectExpr(*agg_exprs).select(unpivot_expr)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values of integer key columns that occur in at least ``min_share`` of all rows.

    A frequent-items sketch returns at most 2 / min_share candidates per column, with no false
    negatives. A second pass counts only those candidates.
    """
    candidates = df.freqItems(list(columns), min_share / 2).first()
    masked_df = df.selectExpr(*map(_mask_non_candidates, columns, candidates))
    return (
        masked_df.unpivot([], list(columns), "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(F.expr("count(*) AS row_estimate"))
        .withColumn(
            "all_rows", F.expr("sum(row_estimate) OVER (PARTITION BY key_column)")
        )
        .where(f"key_value IS NOT NULL AND row_estimate / all_rows >= {min_share}")
        .drop("all_rows")
    )


def _mask_non_candidates(name: str, keys: Sequence[int | None]) -> str:
    keys_sql = ", ".join(f"{key:d}" for key in keys if key is not None) or "NULL"
    return f"if({quoted(name)} IN ({keys_sql}), {quoted(name)}, NULL) AS {quoted(name)}"
