"""Build the star schema tables from the exports in a data directory.

Deduplication never removes a key's first row, so only the sales fact needs that step.
"""

from pyspark.sql import DataFrame, SparkSession

from starlens.plans.cleaning.queries import clean_forecast, clean_sales
from starlens.plans.cleaning.sales import clean_rows
from starlens.plans.modelling import dimensions, facts
from starlens.plans.modelling.assembly import build_forecast_tables
from starlens.sources.schemas import SALES_EXPORT
from starlens.sources.tables import read_table


def _read_lines_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(read_table(spark, data_dir, SALES_EXPORT))


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's first valid sales line."""
    return dimensions.build_product_dimension(
        _read_lines_with_duplicates(spark, data_dir)
    )


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each customer's first valid sales line."""
    return dimensions.build_customer_dimension(
        _read_lines_with_duplicates(spark, data_dir)
    )


def build_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from sales and forecast countries, with continents and keys."""
    sales_df = _read_lines_with_duplicates(spark, data_dir)
    forecast_df = clean_forecast(spark, data_dir)
    return dimensions.build_geography_dimension(sales_df, forecast_df)


def build_dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand dimension from sales and forecast brands, with surrogate keys."""
    sales_df = _read_lines_with_duplicates(spark, data_dir)
    forecast_df = clean_forecast(spark, data_dir)
    return dimensions.build_brand_dimension(sales_df, forecast_df)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering all sales dates and full forecast years."""
    sales_df = _read_lines_with_duplicates(spark, data_dir)
    forecast_df = clean_forecast(spark, data_dir)
    return dimensions.build_date_dimension(sales_df, forecast_df)


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with surrogate keys assigned in source order."""
    return facts.build_sales_fact(clean_sales(spark, data_dir))


def build_fact_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast fact, referencing the conformed geography and brand dimensions."""
    sales_df = _read_lines_with_duplicates(spark, data_dir)
    forecast_df = clean_forecast(spark, data_dir)
    return build_forecast_tables(sales_df, forecast_df)["forecast"]
