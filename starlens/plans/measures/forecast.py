"""Compare actual sales to the forecast.

The two fact tables have different grains, so they are never joined at row level. Each is first
aggregated to the requested grain, and the aggregates are then combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starlens.functions.money import accuracy, difference, divide_or_zero, total
from starlens.operators.reshape import rollup_hierarchy, union_all
from starlens.star import Slicers, Star


def _sales_and_forecast_aggregates() -> list[Column]:
    return [total("sales").alias("sales"), total("forecast").alias("forecast")]


def combine_sales_and_forecast(
    sales: DataFrame, forecast: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum ``sales`` and ``forecast`` for each group in either input. Null keys form a group."""
    return (
        union_all([sales, forecast]).groupBy(*by).agg(*_sales_and_forecast_aggregates())
    )


def with_forecast_measures(totals: DataFrame) -> DataFrame:
    """Add ``difference``, ``variance_ratio`` and ``accuracy``, computed from each row's totals."""
    return (
        totals.withColumn("difference", difference("sales", "forecast"))
        .withColumn("variance_ratio", divide_or_zero("difference", "forecast"))
        .withColumn("accuracy", accuracy("variance_ratio"))
    )


def compare_to_forecast(
    star: Star, by: Sequence[str], slicers: Slicers | None = None
) -> DataFrame:
    """Return sales, forecast, difference, variance ratio and accuracy per group."""
    totals = combine_sales_and_forecast(
        star.sales_by(by, slicers), star.forecast_by(by, slicers), by
    )
    return with_forecast_measures(totals)


def compare_to_forecast_with_subtotals(
    star: Star, slicers: Slicers | None = None
) -> DataFrame:
    """Roll up the comparison by year, country and brand, where forecasts are additive."""
    grain = ["calendar_year", "country_region", "brand"]
    totals = union_all(
        [star.sales_by(grain, slicers), star.forecast_by(grain, slicers)]
    )
    return with_forecast_measures(
        rollup_hierarchy(
            totals, grain, *_sales_and_forecast_aggregates(), first_level=1
        )
    )


def compare_states_to_forecast(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Compare sales for each state in the customer dimension to its country's total forecast."""
    by = ["country_region", "state_name"]
    sales = star.sales_per_customer(slicers).select(*by, "sales")
    return with_forecast_measures(
        combine_sales_and_forecast(sales, star.forecast_by(by, slicers), by)
    )
