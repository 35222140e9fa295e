"""Analysis queries over the star schema stored in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starlens.plans.analysis import catalogue, customers, estimates, idle_days, planning
from starlens.plans.measures.queries import REPORTING_YEAR
from starlens.star import Slicers, read_star


def top_forecast_brands(
    spark: SparkSession, folder: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return each country's top three brands by forecast, with their sales variance."""
    return planning.top_brands_by_forecast(read_star(spark, folder), year)


def market_priority(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Compare country rankings by sales volume and by forecast."""
    return planning.compare_country_ranks(read_star(spark, folder), slicers)


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage, identifying sales without a forecast and forecasts without sales."""
    return planning.plan_coverage(read_star(spark, folder))


def forecast_allocation(
    spark: SparkSession, folder: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Allocate the forecast for ``year`` to products and months."""
    return planning.allocate_forecast(read_star(spark, folder), year)


def forecast_pacing(
    spark: SparkSession, folder: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute year-to-date forecast attainment per country and brand for each day of ``year``."""
    return planning.pace_against_forecast(read_star(spark, folder), year)


def growth_bridge(
    spark: SparkSession, folder: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Decompose each brand's growth in ``year`` into new and lost products, volume and price."""
    return catalogue.decompose_growth(read_star(spark, folder), year)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each product as A (the first 80% of sales), B (up to 95%) or C."""
    return catalogue.classify_products_abc(read_star(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each quarter's new customers who buy again in later quarters."""
    return customers.quarterly_cohorts(read_star(spark, folder))


def demographic_segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers and sales by education and occupation, including unknown values."""
    return customers.demographic_segments(read_star(spark, folder))


def days_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges with no sales per state, which indicate closures or missing exports."""
    return idle_days.find_sales_gaps(read_star(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each brand's distinct buyers per month, quarter and year."""
    return estimates.active_customers(read_star(spark, folder), ["brand"])


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of line amounts per country and category."""
    return estimates.amount_quantiles(
        read_star(spark, folder), ["country_region", "category"]
    )
