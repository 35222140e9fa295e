"""Forecast ranking, coverage, allocation and pacing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.money import (
    TOTAL_TYPE,
    difference,
    safe_divide,
    zero_if_null,
    divide_or_zero,
    total,
)
from starlens.operators.ordering import top_n_by_dense_rank
from starlens.operators.reshape import union_all
from starlens.sources.workspace import stage
from starlens.star import Slicers, Star

_FORECAST_GRAIN = ["country_region", "brand"]


def _forecast_by_country_brand(star: Star, year: int) -> DataFrame:
    return star.forecast_by(_FORECAST_GRAIN, {"calendar_year": [year]}).drop(
        "forecast_rows"
    )


def top_brands_by_forecast(star: Star, year: int, n: int = 3) -> DataFrame:
    """Return each country's top ``n`` brands by forecast, with their sales variance."""
    outcome = (
        "CASE sign(difference) WHEN 1 THEN 'over' WHEN -1 THEN 'under' ELSE 'equal' END"
    )
    return (
        top_n_by_dense_rank(
            _forecast_by_country_brand(star, year),
            "forecast",
            ["country_region"],
            "forecast_rank",
            n,
        )
        .join(
            star.sales_by(_FORECAST_GRAIN, {"calendar_year": [year]}),
            _FORECAST_GRAIN,
            "left",
        )
        .select(*_FORECAST_GRAIN, "forecast_rank", "forecast", "sales")
        .withColumn("difference", difference("sales", "forecast"))
        .withColumn("outcome", F.expr(outcome))
    )


def compare_country_ranks(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Rank countries by sales line count and by forecast, and flag whether the ranks match."""
    line_counts = (
        star.lines(slicers=slicers)
        .groupBy("customer_key")
        .count()
        .join(star.customer, "customer_key")
        .select("country_region", "count")
    )
    return (
        union_all([line_counts, star.forecast_by(["country_region"], slicers)])
        .where("country_region IS NOT NULL")
        .groupBy("country_region")
        .agg(
            F.expr("coalesce(sum(count), 0) AS line_count"),
            total("forecast").alias("forecast"),
        )
        .selectExpr(
            "*",
            "dense_rank() OVER (ORDER BY line_count DESC) AS line_rank",
            "nvl2(forecast, dense_rank() OVER (ORDER BY forecast DESC), NULL) AS forecast_rank",
        )
        .withColumn("ranks_agree", F.expr("line_rank <=> forecast_rank"))
    )


def plan_coverage(star: Star) -> DataFrame:
    """Aggregate all sales and forecasts by year, country and brand, with a coverage ``status``.

    Unlike the measures, this includes forecasts for brands and countries with no sales.
    """
    grain = ["calendar_year", *_FORECAST_GRAIN]
    status = """
        CASE WHEN calendar_year IS NULL OR country_region IS NULL OR brand IS NULL THEN 'unassigned'
             WHEN forecast_rows = 0 THEN 'sales_only'
             WHEN line_count = 0 THEN 'forecast_only'
             ELSE 'both' END
    """
    return (
        union_all([star.booked().lines(*grain), star.forecast_entries()])
        .groupBy(*grain)
        .agg(
            F.count("sales_amount").alias("line_count"),
            total("sales_amount").alias("sales"),
            F.count("forecast").alias("forecast_rows"),
            total("forecast").alias("forecast"),
        )
        .withColumn("status", F.expr(status))
    )


def allocate_forecast(star: Star, year: int) -> DataFrame:
    """Allocate each country and brand forecast to products and months by prior-year sales share.

    A forecast with no prior-year sales is kept in full on one row with a null product and month.
    """
    grain = [*_FORECAST_GRAIN, "product_key", "month_number"]
    prior_year = star.purchases().condensed(
        *grain, slicers={"calendar_year": [year - 1]}
    )
    prior_totals = prior_year.sales_by(_FORECAST_GRAIN).withColumnRenamed(
        "sales", "cell_basis"
    )
    weight = F.coalesce(safe_divide("basis_sales", "cell_basis"), F.lit(1.0))
    forecast_df = stage(
        _forecast_by_country_brand(star, year).join(
            prior_totals, _FORECAST_GRAIN, "left"
        )
    )
    matched_df = prior_year.sales.withColumnRenamed("sales_amount", "basis_sales").join(
        forecast_df, _FORECAST_GRAIN
    )
    return union_all([matched_df, forecast_df.where("cell_basis IS NULL")]).select(
        *grain, "basis_sales", (F.col("forecast") * weight).alias("allocated")
    )


def pace_against_forecast(star: Star, year: int) -> DataFrame:
    """Compute year-to-date sales as a share of the forecast, per country, brand and day."""
    year_filter = {"calendar_year": [year]}
    days = star.members("date", ["calendar_date"], year_filter).agg(
        F.collect_list("calendar_date")
    )
    daily_sales = star.sales_by([*_FORECAST_GRAIN, "calendar_date"], year_filter)
    ytd_sales = F.sum("day_sales").over(
        Window.partitionBy(*_FORECAST_GRAIN).orderBy("calendar_date")
    )
    return (
        _forecast_by_country_brand(star, year)
        .withColumn("days", days.scalar())
        .withColumn("calendar_date", F.explode("days"))
        .join(daily_sales, [*_FORECAST_GRAIN, "calendar_date"], "left")
        .withColumn("day_sales", zero_if_null("sales"))
        .withColumn("ytd_sales", ytd_sales.cast(TOTAL_TYPE))
        .select(*_FORECAST_GRAIN, "calendar_date", "day_sales", "ytd_sales", "forecast")
        .withColumn("attainment", divide_or_zero("ytd_sales", "forecast"))
    )
