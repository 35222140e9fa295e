"""Measure queries over the star schema stored in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starlens.plans.measures import forecast, sales, year_over_year
from starlens.plans.measures.evaluation import MEASURES, evaluate_measures
from starlens.star import Slicers, read_star

# Default year for the standard reports.
REPORTING_YEAR = 2009


def total_sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by continent, country, state, city and customer, with a grand total."""
    return sales.rollup_sales_by_hierarchy(read_star(spark, folder), "customer")


def total_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by category, subcategory, brand and product, with a grand total."""
    return sales.rollup_sales_by_hierarchy(read_star(spark, folder), "product")


def sales_growth(
    spark: SparkSession, folder: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return yearly sales by country and brand, each row with its group's growth for ``year``."""
    return sales.compute_growth_by_year(
        read_star(spark, folder), ["country_region", "brand"], year
    )


def yoy_difference_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compare yearly, quarterly and monthly sales year over year, by country and brand."""
    return year_over_year.compute_yoy_by_period(
        read_star(spark, folder), ["country_region", "brand"]
    )


def yoy_difference_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily sales to the same date in the prior year, by country."""
    return year_over_year.compute_yoy_by_day(
        read_star(spark, folder), ["country_region"]
    )


def product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank product names by sales within each country and year."""
    return sales.rank_products(
        read_star(spark, folder), ["country_region", "calendar_year"]
    )


def product_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each country's total yearly sales by brand and product."""
    by = ["country_region", "calendar_year", "brand", "product_name"]
    return sales.compute_product_shares(read_star(spark, folder), by)


def forecast_amount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly forecast by category and continent, mapped via brands and countries."""
    return read_star(spark, folder).forecast_by(
        ["category", "continent", "calendar_year"]
    )


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, forecast, variance and accuracy by year, country and brand, with subtotals."""
    return forecast.compare_to_forecast_with_subtotals(read_star(spark, folder))


def state_forecast_accuracy(
    spark: SparkSession, folder: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the forecast measures for ``year``, evaluated as if filtered to each state."""
    star = read_star(spark, folder)
    return forecast.compare_states_to_forecast(star, {"calendar_year": [year]}).drop(
        "difference"
    )


def ad_hoc_measures(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("country_region", "brand", "product_name"),
    slicers: Slicers | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Evaluate measures grouped by any attributes. ``slicers`` defaults to a filter on ``year``."""
    slicers = {"calendar_year": [year]} if slicers is None else slicers
    return evaluate_measures(read_star(spark, folder), measures, by, slicers, year)
