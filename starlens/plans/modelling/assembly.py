"""Build star schemas from cleaned exports."""

from pyspark.sql import DataFrame

from starlens.concurrency import run_concurrently
from starlens.plans.modelling.dimensions import (
    build_brand_dimension,
    build_customer_dimension,
    build_date_dimension,
    build_geography_dimension,
    markets,
    build_product_dimension,
)
from starlens.plans.modelling.facts import (
    build_forecast_fact,
    build_priced_lines,
    with_sales_keys,
)
from starlens.sources.schemas import SOURCE_ORDER
from starlens.sources.workspace import checkpoint, stage
from starlens.star import Star

# Sales line columns that `build_planning_star` reads, in addition to `SOURCE_ORDER`.
PLANNING_COLUMNS = (
    "order_date",
    "product_key",
    "brand",
    "customer_key",
    "country_region",
    "quantity",
    "net_price",
)


def build_star(lines: DataFrame, forecast: DataFrame) -> Star:
    """Build all seven tables. The inputs are scanned several times, so stage them first."""
    tables = run_concurrently(
        lines.sparkSession,
        {
            "sales": lambda: with_sales_keys(build_priced_lines(lines)),
            "product": lambda: checkpoint(build_product_dimension(lines)),
            "customer": lambda: checkpoint(build_customer_dimension(lines)),
            "plan": lambda: build_forecast_tables(lines, forecast),
        },
    )
    forecast_tables = tables.pop("plan")
    forecast_tables["date"] = checkpoint(forecast_tables["date"])
    return Star.of(**tables, **forecast_tables)


def build_forecast_tables(
    lines: DataFrame, forecast: DataFrame
) -> dict[str, DataFrame]:
    """Build the ``forecast`` fact table and the three conformed dimensions shared with sales."""
    sales_markets = markets(lines)
    date_bounds = sales_markets.selectExpr(
        "explode(array(first_date, last_date)) AS order_date"
    )
    conformed_dims = run_concurrently(
        lines.sparkSession,
        {
            "geography": lambda: build_geography_dimension(sales_markets, forecast),
            "brand": lambda: build_brand_dimension(sales_markets, forecast),
        },
    )
    return conformed_dims | {
        "date": build_date_dimension(date_bounds, forecast),
        "forecast": build_forecast_fact(forecast, **conformed_dims),
    }


def build_planning_star(lines: DataFrame, forecast: DataFrame) -> Star:
    """Build a minimal star schema for comparing sales to forecast by date, country and brand.

    Query results match ``build_star``, but source positions serve as fact keys and the forecast
    keeps its natural keys, so no surrogate keys need to be generated.
    """
    lines = stage(lines.select(SOURCE_ORDER, *PLANNING_COLUMNS))
    return Star.of(
        date=build_date_dimension(lines, forecast),
        product=build_product_dimension(lines, ["brand"]),
        customer=build_customer_dimension(lines, ["country_region"]),
        sales=build_priced_lines(lines).withColumnRenamed(SOURCE_ORDER, "sales_key"),
        forecast=forecast.withColumnRenamed(SOURCE_ORDER, "forecast_key"),
    )
