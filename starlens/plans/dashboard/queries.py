"""Dashboard queries over the star schema stored in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starlens.plans.dashboard import cards, charts, customers, products
from starlens.plans.dashboard.refresh import (
    compute_control_totals,
    publish_dashboard,
    refresh_dashboard,
)
from starlens.plans.dashboard.slicers import get_sales_details, get_slicer_options
from starlens.plans.measures.queries import REPORTING_YEAR
from starlens.sources.workspace import new_work_folder
from starlens.star import Slicers, read_star

# Default slicer selection for the detail page.
DEFAULT_SELECTION: Slicers = {
    "country_region": ("Kelvarra", "Dornesk"),
    "state_name": ("Central", "Coastal"),
    "calendar_year": (REPORTING_YEAR,),
    "brand": ("Brevalt", "Quorvane"),
}


def refresh_dashboard_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Publish the eight dashboard tables and return their row counts and control totals."""
    return refresh_dashboard(
        spark, folder, output or new_work_folder(spark, "dashboard"), year
    )


def publish_sliced_dashboard(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    slicers: Slicers = DEFAULT_SELECTION,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Publish the eight dashboard tables for ``slicers`` and return a control total per measure."""
    output = output or new_work_folder(spark, "dashboard")
    return compute_control_totals(
        publish_dashboard(spark, folder, output, year, slicers)
    )


def sliced_sales(
    spark: SparkSession, folder: str, slicers: Slicers = DEFAULT_SELECTION
) -> DataFrame:
    """Return the sales lines for the selected countries, states, years and brands."""
    return get_sales_details(read_star(spark, folder), slicers)


def slicer_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the options for the four slicers, with states listed under their country."""
    return get_slicer_options(read_star(spark, folder))


def kpi_summary(
    spark: SparkSession, folder: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Precompute the five KPIs for every country, brand and year selection."""
    return cards.kpi_grid(read_star(spark, folder), year)


def sliced_kpis(
    spark: SparkSession,
    folder: str,
    slicers: Slicers = DEFAULT_SELECTION,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Return the five KPIs for any selection, including state and multi-value filters."""
    return cards.kpi_cards(read_star(spark, folder), year, slicers)


def sales_trend(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return sales by year, quarter, month and day for drill-down."""
    return charts.drill_down_trend(read_star(spark, folder), slicers)


def monthly_comparison(
    spark: SparkSession,
    folder: str,
    slicers: Slicers | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Return monthly sales by country for ``year`` and the prior year."""
    star = read_star(spark, folder)
    return charts.compare_years_by_month(
        star, [year - 1, year], ["country_region"], slicers
    )


def country_comparison(
    spark: SparkSession,
    folder: str,
    slicers: Slicers | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Return sales and forecast for ``year``, plus prior-year sales, by country."""
    return charts.compare_years_by_country(read_star(spark, folder), year, slicers)


def category_breakdown(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return sales by category and subcategory, with subtotals."""
    return charts.category_rollup(read_star(spark, folder), slicers)


def brand_mix(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return sales and sales share by brand."""
    return charts.brand_shares(read_star(spark, folder), slicers)


def top_products(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the ten best-selling product names and their share of total sales."""
    return products.get_top_products(read_star(spark, folder), slicers)


def cross_filter_products(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the ten best-selling product names for each category and each brand."""
    return products.get_top_products_per_selection(read_star(spark, folder), slicers)


def top_product_monthly_sales(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return monthly sales for the ten best-selling product names."""
    star = read_star(spark, folder)
    return products.get_monthly_product_sales(
        star, products.get_top_products(star, slicers), slicers
    )


def top_customers(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the top ten customers by sales, with their top category and quantity per quarter."""
    return customers.get_top_customers(read_star(spark, folder), slicers)


def cross_filter_customers(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the top ten customers by sales in each category."""
    return customers.get_top_customers_per_category(read_star(spark, folder), slicers)


def customer_purchase_history(
    spark: SparkSession, folder: str, customer_key: int | None = None
) -> DataFrame:
    """Return a customer's purchases, numbered by date. Defaults to the top customer by sales."""
    star = read_star(spark, folder)
    keys = (
        customers.get_top_customer_keys(star, 1)
        if customer_key is None
        else [customer_key]
    )
    return customers.get_purchase_history(star, keys)
