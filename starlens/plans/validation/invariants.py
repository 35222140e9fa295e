"""Star schema invariants beyond referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import line_amount
from starlens.plans.validation.integrity import summarize_checks
from starlens.star import Star


def build_invariant_report(star: Star) -> DataFrame:
    """Check amounts, key and date gaps, forecast grain and years, and dimension conformance."""
    is_amount_valid = F.coalesce(F.col("sales_amount") == line_amount(), F.lit(False))
    years_df = star.members("date", ["calendar_year"]).toDF("forecast_year")
    return summarize_checks(
        [
            star.sales.select(
                F.count_if(~is_amount_valid).alias("amount_formula"),
                F.expr(
                    "max(sales_key) - min(sales_key) - (count(*) - 1) AS sales_key_gaps"
                ),
            ),
            star.members("date", ["calendar_date"]).selectExpr(
                "datediff(max(calendar_date), min(calendar_date)) + 1 - count(*) AS calendar_gaps"
            ),
            star.forecast.groupBy("forecast_year", "geography_key", "brand_key")
            .count()
            .selectExpr("count - 1 AS forecast_grain"),
            _count_unmatched_rows(
                star.forecast, years_df, "forecast_year", "forecast_year_outside"
            ),
            _count_unmatched_rows(
                star.product, star.brand, "brand", "brand_not_shared"
            ),
            _count_unmatched_rows(
                star.customer, star.geography, "country_region", "country_not_shared"
            ),
        ]
    ).drop("all_passed")


def _count_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, join_key: str, check_name: str
) -> DataFrame:
    return (
        df.where(f"{join_key} IS NOT NULL")
        .groupBy(join_key)
        .count()
        .join(reference_df, join_key, "left_anti")
        .selectExpr(f"count AS {check_name}")
    )
