"""Datasets for the trend, comparison and composition charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import divide_or_zero, total
from starlens.operators.reshape import rollup_hierarchy, union_all
from starlens.plans.measures.sales import pivot_sales_by_year
from starlens.star import Slicers, Star

DATE_HIERARCHY = ("calendar_year", "quarter_number", "month_number", "day_number")


def drill_down_trend(
    star: Star, slicers: Slicers | None = None, depth: int = 4
) -> DataFrame:
    """Roll up dated sales by the first ``depth`` levels of year, quarter, month and day."""
    levels = DATE_HIERARCHY[:depth]
    sales_df = star.sales_by(levels, slicers).where("calendar_year IS NOT NULL")
    return rollup_hierarchy(
        sales_df, levels, total("sales").alias("sales"), first_level=1
    )


def compare_years_by_month(
    star: Star,
    years: Sequence[int],
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return sales by calendar month, pivoted to one column per year."""
    return pivot_sales_by_year(
        star, [*by, "month_number", "month_short"], years, slicers
    )


def compare_years_by_country(
    star: Star, year: int, slicers: Slicers | None = None
) -> DataFrame:
    """Return sales and forecast for ``year``, plus prior-year sales, by customer country.

    Sales ignore the year slicer. The forecast is included only when ``year`` is selected.
    """
    by = ["country_region"]
    sales_df = pivot_sales_by_year(star, by, [year, year - 1], slicers)
    forecast_df = star.forecast_by([*by, "calendar_year"], slicers).where(
        f"calendar_year = {year:d}"
    )
    measure_cols = [f"sales_{year}", f"sales_{year - 1}", "forecast"]
    return (
        union_all([sales_df, forecast_df])
        .groupBy(*by)
        .agg(*(total(c).alias(c) for c in measure_cols))
    )


def category_rollup(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Roll up sales by category and subcategory, including the grand total."""
    levels = ["category", "subcategory"]
    return rollup_hierarchy(
        star.sales_by(levels, slicers), levels, total("sales").alias("sales")
    )


def brand_shares(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Return each brand's sales and its share of the total for the selected brands."""
    brand_sales_df = star.sales_by(["brand"], slicers)
    return brand_sales_df.withColumn(
        "sales_share",
        divide_or_zero("sales", brand_sales_df.agg(F.sum("sales")).scalar()),
    )
