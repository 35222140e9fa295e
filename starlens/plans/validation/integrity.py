"""Foreign key and range checks, and the quality gate that blocks loading when they fail."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import total
from starlens.operators.reshape import stack, union_all
from starlens.star import Star

# The amount column of each fact table and the dimensions it references.
AMOUNT_COLUMNS = {"sales": "sales_amount", "forecast": "forecast"}
FACT_DIMENSIONS = {
    "sales": ("product", "customer", "date"),
    "forecast": ("brand", "geography"),
}


class ValidationError(ValueError):
    """Raised when the quality gate fails. ``failures`` maps failed checks to violation counts."""

    def __init__(self, failures: dict[str, int]):
        self.failures = failures
        details = ", ".join(
            f"{check}: {row_count:,} rows" for check, row_count in failures.items()
        )
        super().__init__(f"validation failed ({details})")


def find_orphan_keys(star: Star, fact: str, dimension: str) -> DataFrame:
    """Find foreign keys missing from the dimension, including null, with row counts and amounts.

    The fact is aggregated to one row per key before the join, so hot keys cause no join skew.
    """
    join_key = f"{dimension}_key"
    return (
        star.table(fact)
        .groupBy(join_key)
        .agg(
            F.expr("count(*) AS fact_rows"),
            total(AMOUNT_COLUMNS[fact]).alias("amount"),
            F.expr(f"min({fact}_key) AS first_fact_key"),
        )
        .join(star.table(dimension), join_key, "left_anti")
        .selectExpr(
            f"'{join_key}' AS key_column",
            f"{join_key} AS missing_key",
            f"* EXCEPT ({join_key})",
        )
    )


def find_all_orphan_keys(star: Star) -> DataFrame:
    """Find orphan keys across all five fact-to-dimension relationships."""
    return union_all(
        find_orphan_keys(star, fact, dimension)
        for fact, dimensions in FACT_DIMENSIONS.items()
        for dimension in dimensions
    )


def summarize_checks(violation_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return one row per check. Each input column is named after a check and counts violations."""
    counts_df = union_all(violation_dfs)
    check_names = counts_df.columns
    all_passed_sql = " AND ".join(f"{check} = 0" for check in check_names)
    return (
        counts_df.selectExpr(
            *(f"bigint(coalesce(sum({check}), 0)) AS {check}" for check in check_names)
        )
        .selectExpr("*", f"{all_passed_sql} AS all_passed")
        .select(
            stack(
                ["check_name", "violations", "passed"],
                [(f"'{check}'", check, f"{check} = 0") for check in check_names],
            ),
            "all_passed",
        )
    )


def build_quality_gate_report(star: Star) -> DataFrame:
    """Report the six quality gate checks; ``may_load`` is true only if all pass."""
    return summarize_checks(
        [
            *(
                find_orphan_keys(star, "sales", dimension).selectExpr(
                    f"fact_rows AS orphan_{dimension}"
                )
                for dimension in FACT_DIMENSIONS["sales"]
            ),
            star.forecast.selectExpr(
                *(
                    f"int({dimension}_key IS NULL) AS unmatched_{dimension}"
                    for dimension in FACT_DIMENSIONS["forecast"]
                )
            ),
            star.sales.where("sales_amount <= 0").selectExpr("1 AS nonpositive_amount"),
        ]
    ).withColumnRenamed("all_passed", "may_load")


def get_failed_checks(star: Star) -> dict[str, int]:
    """Return the violation count for each failed quality gate check."""
    failed_checks = build_quality_gate_report(star).where("NOT passed").collect()
    return {check.check_name: check.violations for check in failed_checks}


def enforce_quality_gate(star: Star) -> None:
    """Raise a ``ValidationError`` listing the failed checks if any check fails."""
    if failures := get_failed_checks(star):
        raise ValidationError(failures)
