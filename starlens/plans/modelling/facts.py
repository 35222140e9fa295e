"""Sales and forecast facts. Surrogate keys start at 1 in source order, regardless of partitioning."""

from pyspark.sql import DataFrame

from starlens.functions.dates import date_key
from starlens.functions.money import line_amount
from starlens.operators.ordering import with_row_number
from starlens.sources.schemas import SOURCE_ORDER
from starlens.sources.workspace import checkpoint


def build_priced_lines(sales_df: DataFrame) -> DataFrame:
    """Select the sales fact columns, keeping source order as the row identifier."""
    return sales_df.select(
        SOURCE_ORDER,
        date_key("order_date").alias("date_key"),
        "product_key",
        "customer_key",
        "quantity",
        "net_price",
        line_amount().alias("sales_amount"),
    )


def build_sales_fact(sales_df: DataFrame) -> DataFrame:
    """Build the sales fact: one row per cleaned sales line, with its date key and amount."""
    # Row numbering reads its input twice, so checkpoint to avoid recomputing deduplication.
    return with_sales_keys(checkpoint(build_priced_lines(sales_df)))


def with_sales_keys(priced_df: DataFrame) -> DataFrame:
    """Replace the source order column with consecutive surrogate keys."""
    return with_row_number(priced_df, [SOURCE_ORDER], "sales_key").drop(SOURCE_ORDER)


def build_forecast_fact(
    forecast: DataFrame, geography: DataFrame, brand: DataFrame
) -> DataFrame:
    """Build the forecast fact by looking up geography and brand keys; unmatched keys are null."""
    joined_df = (
        forecast.join(geography, "country_region", "left")
        .join(brand, "brand", "left")
        .select(SOURCE_ORDER, "forecast_year", "geography_key", "brand_key", "forecast")
    )
    return with_row_number(joined_df, [SOURCE_ORDER], "forecast_key").drop(SOURCE_ORDER)
