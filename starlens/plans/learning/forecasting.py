"""Monthly sales forecast per country and brand: level x growth x seasonality x trading days.

Most series are too sparse to estimate their own growth and seasonality. Each estimate is therefore
shrunk towards a broader one (series to brand to company), more strongly when it has fewer lines.
"""

from calendar import monthrange
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starlens.functions.money import zero_if_null, total
from starlens.operators.reshape import stack
from starlens.sources.workspace import checkpoint
from starlens.star import Star

_SERIES_KEYS = ["country_region", "brand"]
_MONTH_KEYS = ["calendar_year", "month_number"]
# The line count at which an estimate and its prior have equal weight.
_CREDIBLE_LINES = 200
_SEASONALITY_ITERATIONS = 20


class SeasonalModel(NamedTuple):
    """Seasonality and growth fitted to company-wide monthly totals."""

    # Trading days per (year, month), weighted by the month's seasonal factor.
    exposure: dict[tuple[int, int], float]
    # The logarithm of yearly growth.
    growth: float
    # The last two years with sales, between which growth is measured.
    recent_years: list[int]


def aggregate_daily_sales(star: Star, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``sales``, ``line_count`` and ``extra_aggs`` per country, brand and day with sales."""
    return checkpoint(
        star.booked()
        .lines(*_SERIES_KEYS, "calendar_date")
        .where("calendar_date IS NOT NULL")
        .groupBy(*_SERIES_KEYS, "calendar_date")
        .agg(
            total("sales_amount").alias("sales"),
            F.expr("count(*) AS line_count"),
            *extra_aggs,
        )
    )


def forecast_year(star: Star, year: int) -> DataFrame:
    """Return ``predicted``, ``actual`` and ``prior_year`` sales per series and month of ``year``.

    The model is trained only on lines dated before ``year``.
    """
    daily = aggregate_daily_sales(star).selectExpr(
        "*",
        "year(calendar_date) AS calendar_year",
        "month(calendar_date) AS month_number",
    )
    aggregations = [
        total("sales").alias("sales"),
        F.expr("sum(line_count) AS line_count"),
    ]
    train_filter = f"calendar_year < {year:d}"
    trading_days = F.count_distinct("calendar_date").alias("days")
    company_monthly = (
        daily.where(train_filter).groupBy(*_MONTH_KEYS).agg(*aggregations, trading_days)
    )
    model = _fit_seasonal_model(company_monthly.collect(), year)

    monthly = (
        daily.dropna(subset=_SERIES_KEYS)
        .groupBy(*_SERIES_KEYS, *_MONTH_KEYS)
        .agg(*aggregations)
    )
    periods = [
        (str(y), str(m), f"{weight:e}") for (y, m), weight in model.exposure.items()
    ]
    month_stats = (
        _estimate_series_growth(monthly.where(train_filter), model)
        .select("*", stack([*_MONTH_KEYS, "exposure"], periods))
        .join(monthly, [*_SERIES_KEYS, *_MONTH_KEYS], "left")
        .withColumn(
            "base", F.expr(f"exposure * exp(growth * (calendar_year - {year:d}))")
        )
        .groupBy(*_SERIES_KEYS, "month_number")
        .agg(
            F.expr(
                f"coalesce(double(sum(sales) FILTER (WHERE {train_filter})), 0) AS past_sales"
            ),
            F.expr(f"sum(line_count) FILTER (WHERE {train_filter}) AS past_lines"),
            F.expr(f"sum(base) FILTER (WHERE {train_filter}) AS past_base"),
            F.expr(f"sum(base) FILTER (WHERE NOT {train_filter}) AS coming_base"),
            zero_if_null(total("sales", F.col("calendar_year") == year)).alias(
                "actual"
            ),
            zero_if_null(total("sales", F.col("calendar_year") == year - 1)).alias(
                "prior_year"
            ),
        )
    )
    series_window = Window.partitionBy(*_SERIES_KEYS)
    sales, line_count, base = (
        F.sum(f"past_{name}").over(series_window) for name in ("sales", "lines", "base")
    )
    level = _shrink_estimate(
        F.try_divide("past_sales", "past_base"),
        F.try_divide(sales, base),
        line_count / 12,
    )
    predicted = F.greatest(level * F.col("coming_base"), F.lit(0.0)).alias("predicted")
    return month_stats.select(
        *_SERIES_KEYS, "month_number", predicted, "actual", "prior_year"
    )


def _fit_seasonal_model(monthly_totals: list[Row], year: int) -> SeasonalModel:
    """Fit sales per trading day as the product of a year factor and a month factor."""
    years = sorted({row.calendar_year for row in monthly_totals})
    sales, days = np.zeros((2, len(years), 12))
    for row in monthly_totals:
        index = years.index(row.calendar_year), row.month_number - 1
        sales[index], days[index] = max(float(row.sales), 0.01), row.days

    month_factors, has_sales = np.ones(12), days.any(axis=0)
    for _ in range(_SEASONALITY_ITERATIONS):
        year_factors = sales.sum(axis=1) / (days @ month_factors)
        month_factors = np.divide(
            sales.sum(axis=0), year_factors @ days, out=np.ones(12), where=has_sales
        )

    exposure = {
        (row.calendar_year, row.month_number): row.days
        * month_factors[row.month_number - 1]
        for row in monthly_totals
    }
    trading_day_ratio = days.sum() / max(
        sum(monthrange(*period)[1] for period in exposure), 1
    )
    for month in range(1, 13):
        exposure[year, month] = (
            monthrange(year, month)[1] * trading_day_ratio * month_factors[month - 1]
        )
    growth = (
        np.log(year_factors[-1] / year_factors[-2]) / (years[-1] - years[-2])
        if len(years) > 1
        else 0.0
    )
    return SeasonalModel(exposure, float(growth), years[-2:])


def _estimate_series_growth(history: DataFrame, model: SeasonalModel) -> DataFrame:
    """Estimate the yearly log ``growth`` of each series in ``history``."""
    if len(model.recent_years) < 2:
        return history.selectExpr(*_SERIES_KEYS, "0D AS growth").distinct()
    start_year, end_year = model.recent_years
    aggregations = []
    for suffix, year in (("before", start_year), ("after", end_year)):
        exposure = sum(weight for (y, _), weight in model.exposure.items() if y == year)
        year_filter = f"FILTER (WHERE calendar_year = {year})"
        aggregations += [
            F.expr(f"sum(sales) {year_filter} / {exposure:e} AS rate_{suffix}"),
            F.expr(f"sum(line_count) {year_filter} AS lines_{suffix}"),
        ]

    growth = F.lit(model.growth)
    for partition_keys in ("brand", ", ".join(_SERIES_KEYS)):
        window = f"OVER (PARTITION BY {partition_keys})"
        log_ratio = F.expr(
            f"ln(try_divide(sum(rate_after) {window}, sum(rate_before) {window}))"
        )
        # The precision of the ratio is limited by the year with fewer lines.
        effective_lines = F.expr(
            f"1 / (1 / sum(lines_before) {window} + 1 / sum(lines_after) {window})"
        )
        growth = _shrink_estimate(
            log_ratio / (end_year - start_year), growth, effective_lines
        )
    return (
        history.groupBy(*_SERIES_KEYS)
        .agg(*aggregations)
        .select(*_SERIES_KEYS, growth.alias("growth"))
    )


def _shrink_estimate(estimate: Column, prior: Column, line_count: Column) -> Column:
    adjustment = (estimate - prior) * line_count / (line_count + _CREDIBLE_LINES)
    return prior + F.coalesce(adjustment, F.lit(0.0))
