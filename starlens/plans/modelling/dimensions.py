"""Build the five dimension tables. Duplicate sales lines do not affect the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.dates import CALENDAR_ATTRIBUTES, calendar_attribute, date_key
from starlens.functions.text import UNKNOWN
from starlens.operators.dedup import first_per_key
from starlens.operators.ordering import with_row_number
from starlens.operators.reshape import union_all
from starlens.sources.schemas import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    SOURCE_ORDER,
)
from starlens.sources.workspace import checkpoint


def build_product_dimension(
    lines: DataFrame, attributes: Sequence[str] = PRODUCT_ATTRIBUTES
) -> DataFrame:
    """Return one row per product, with attributes from its first sales line in source order."""
    return _get_first_attributes(lines, "product_key", attributes)


def build_customer_dimension(
    lines: DataFrame, attributes: Sequence[str] = CUSTOMER_ATTRIBUTES
) -> DataFrame:
    """Return one row per customer, with attributes from their first sales line in source order."""
    return _get_first_attributes(lines, "customer_key", attributes)


def _get_first_attributes(
    lines: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    # Picking a whole row requires a sort, so hash-aggregate to the few distinct variants first.
    variants = _get_first_occurrences(
        lines.where(f"{key} IS NOT NULL"), key, *attributes
    )
    return first_per_key(variants, [key], [SOURCE_ORDER]).drop(SOURCE_ORDER)


def _get_first_occurrences(lines: DataFrame, *columns: str) -> DataFrame:
    return lines.groupBy(*columns).agg(F.min(SOURCE_ORDER).alias(SOURCE_ORDER))


def markets(lines: DataFrame) -> DataFrame:
    """Pre-aggregate sales lines in a single pass for the geography, brand and date dimensions."""
    return checkpoint(
        lines.groupBy("continent", "country_region", "brand").agg(
            F.min(SOURCE_ORDER).alias(SOURCE_ORDER),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def countries(lines: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return each country in either input with its first sales line's continent, or ``Unknown``."""
    sales_countries = _get_first_occurrences(lines, "country_region", "continent")
    return (
        union_all([sales_countries, forecast.select("country_region")])
        .where("country_region IS NOT NULL")
        .groupBy("country_region")
        .agg(
            F.coalesce(F.min_by("continent", SOURCE_ORDER), F.lit(UNKNOWN)).alias(
                "continent"
            )
        )
        .select("continent", "country_region")
    )


def brands(lines: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return the distinct non-null brands across both inputs."""
    return lines.select("brand").union(forecast.select("brand")).dropna().distinct()


def build_geography_dimension(lines: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build the conformed geography dimension, with surrogate keys in country name order."""
    return with_row_number(
        countries(lines, forecast), ["country_region"], "geography_key"
    )


def build_brand_dimension(lines: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build the conformed brand dimension, with surrogate keys in brand name order."""
    return with_row_number(brands(lines, forecast), ["brand"], "brand_key")


def build_calendar_spine(lines: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build a continuous ``calendar_date`` range covering all sales and full forecast years."""
    forecast_bounds = forecast.where("forecast_year BETWEEN 1 AND 9999").selectExpr(
        "explode(array(make_date(forecast_year, 1, 1), make_date(forecast_year, 12, 31)))"
    )
    return generate_date_range(lines.select("order_date").union(forecast_bounds))


def generate_date_range(dates: DataFrame) -> DataFrame:
    """Generate every ``calendar_date`` from the min to the max of a single-column DataFrame."""
    return (
        dates.toDF("known")
        .selectExpr("sequence(unix_date(min(known)), unix_date(max(known))) AS days")
        .selectExpr("explode(days) AS day")
        .selectExpr("date_from_unix_date(day) AS calendar_date")
    )


def build_date_dimension(lines: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build a gap-free date dimension with ``date_key`` and calendar attributes."""
    return build_calendar_spine(lines, forecast).select(
        date_key("calendar_date").alias("date_key"),
        *map(calendar_attribute, CALENDAR_ATTRIBUTES),
    )
