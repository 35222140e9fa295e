"""Single-column and pairwise profiling for any DataFrame with a flat schema."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from starlens.functions.money import safe_divide
from starlens.functions.text import needs_trim, literal, quoted
from starlens.operators.columns import nan_to_null, trim_text
from starlens.operators.reshape import stack

# The SQL type that each type category is cast to for comparison.
_TYPE_CATEGORIES = {"text": "string", "integer": "bigint", "float": "double"}


def _get_type_category(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return "float" if isinstance(data_type, NumericType) else "text"


def _values_by_type_category(column_name: str, column_category: str) -> list[str]:
    """Return one SQL expression per type category: the column if it matches, otherwise null."""
    return [
        f"{sql_type}({quoted(column_name) if category == column_category else 'NULL'})"
        for category, sql_type in _TYPE_CATEGORIES.items()
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's min, max, and null, exact distinct, padded and non-positive counts.

    All statistics are derived from value counts computed in a single pass.
    """
    column_categories = {
        field.name: _get_type_category(field.dataType) for field in df.schema
    }
    stack_columns = ["position", *(f"as_{category}" for category in _TYPE_CATEGORIES)]
    stack_rows = [
        [str(position), *_values_by_type_category(*column)]
        for position, column in enumerate(column_categories.items())
    ]
    value_counts_df = (
        nan_to_null(df)
        .select(stack(stack_columns, stack_rows))
        .groupBy(*stack_columns)
        .agg(F.expr("count(*) AS n"))
        .withColumn("number", F.expr("coalesce(as_float, as_integer)"))
        .withColumn("padded", needs_trim("as_text"))
        .withColumn("missing", F.expr("as_text IS NULL AND number IS NULL"))
    )
    stats_df = value_counts_df.groupBy("position").agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(n) FILTER (WHERE missing) AS nulls"),
        F.expr("count_if(NOT missing) AS distinct_values"),
        F.expr("min(as_text) AS min_text"),
        F.expr("max(as_text) AS max_text"),
        F.expr("sum(n) FILTER (WHERE padded) AS padded"),
        F.expr("min(number) AS min_number"),
        F.expr("max(number) AS max_number"),
        F.expr("sum(n) FILTER (WHERE number <= 0) AS nonpositive"),
    )
    column_metadata = [
        (str(position), literal(name), literal(category))
        for position, (name, category) in enumerate(column_categories.items())
    ]
    return (
        df.sparkSession.range(1)
        .select(stack(["position", "column_name", "data_type"], column_metadata))
        .join(stats_df, "position", "left")
        .selectExpr(
            "column_name",
            "data_type",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(nulls, 0) AS null_count",
            "coalesce(distinct_values, 0) AS distinct_count",
            "min_text",
            "max_text",
            "if(data_type = 'text', coalesce(padded, 0), NULL) AS padded_count",
            "min_number",
            "max_number",
            "if(data_type = 'text', NULL, coalesce(nonpositive, 0)) AS nonpositive_count",
        )
    )


def profile_null_patterns(
    df: DataFrame, flag_columns: Mapping[str, str], entity_column: str
) -> DataFrame:
    """Count rows and distinct ``entities`` for each combination of null columns.

    ``flag_columns`` maps each output flag to the source column it checks for nulls.
    """
    null_flags = [F.isnull(column).alias(flag) for flag, column in flag_columns.items()]
    total_rows = F.sum("row_count").over(Window.partitionBy())
    return (
        df.groupBy(*null_flags, entity_column)
        .count()
        .groupBy(*flag_columns)
        .agg(
            F.sum("count").alias("row_count"), F.count(entity_column).alias("entities")
        )
        .select(
            *flag_columns,
            "row_count",
            safe_divide("row_count", total_rows).alias("row_share"),
            "entities",
        )
    )


def count_value_frequencies(deduped_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count trimmed categorical values before and after deduplication, using ``copies``."""
    unpivot_expr = stack(
        ["column_name", "member_value"], [(literal(c), quoted(c)) for c in columns]
    )
    total_rows = F.sum("raw_rows").over(Window.partitionBy("column_name"))
    return (
        trim_text(deduped_df, columns)
        .select(unpivot_expr, "copies")
        .groupBy("column_name", "member_value")
        .agg(F.expr("sum(copies) AS raw_rows"), F.expr("count(*) AS distinct_rows"))
        .withColumn("raw_share", safe_divide("raw_rows", total_rows))
    )


def compare_column_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column pair, count the rows where both are non-null and where they are equal.

    Each row is encoded as an equality pattern: for each column, the index of the first column
    with the same value. There are few patterns, so pairs are compared per pattern, not per row.
    """
    sorted_columns = sorted(columns)
    pattern_columns = [f"first_{position}" for position in range(len(sorted_columns))]
    first_match_exprs = []
    for position, name in enumerate(sorted_columns):
        candidates = enumerate(sorted_columns[: position + 1])
        when_clauses = " ".join(
            f"WHEN {quoted(candidate)} THEN {index}" for index, candidate in candidates
        )
        first_match_exprs.append(
            F.expr(
                f"CASE {quoted(name)} {when_clauses} END AS {pattern_columns[position]}"
            )
        )
    # Add a zero-count pattern so every pair is returned even when the input is empty.
    placeholder_df = df.sparkSession.range(1).selectExpr(
        *["NULL"] * len(pattern_columns), "0"
    )
    patterns_df = (
        df.groupBy(*first_match_exprs)
        .agg(F.expr("count(*) AS n"))
        .union(placeholder_df)
    )

    pairs_sql = ", ".join(
        f"({literal(sorted_columns[a])}, {literal(sorted_columns[b])}, {a}, {b})"
        for a, b in combinations(range(len(sorted_columns)), 2)
    )
    return (
        patterns_df.selectExpr(f"array({', '.join(pattern_columns)}) AS firsts", "n")
        .selectExpr("*", f"inline(array({pairs_sql})) AS (column_a, column_b, a, b)")
        .groupBy("column_a", "column_b")
        .agg(
            F.expr(
                "sum(if(firsts[a] IS NULL OR firsts[b] IS NULL, 0, n)) AS filled_rows"
            ),
            F.expr("sum(if(firsts[a] = firsts[b], n, 0)) AS equal_rows"),
            F.expr("sum(n) AS all_rows"),
        )
        .withColumn("match_share", safe_divide("equal_rows", "filled_rows"))
        .selectExpr(
            "* EXCEPT (all_rows)", "equal_rows > 0 AND equal_rows = all_rows AS is_twin"
        )
    )
