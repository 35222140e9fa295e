"""Year-over-year sales comparisons.

Dates are shifted instead of using ``lag``, which would pick an older period when the prior one
has no sales. Only day and period lookups are broadcast, and only after a size check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.dates import DAY_ATTRIBUTES, explode_periods
from starlens.functions.money import difference, total
from starlens.operators.joins import broadcast_calendar
from starlens.operators.reshape import stack
from starlens.star import (
    ATTRIBUTES,
    Slicers,
    Star,
    get_dimension_attributes,
    clear_slicers,
)

_PRIOR_YEAR_DATE_EXPR = "add_months(calendar_date, -12)"


def compute_prior_year_sales(
    star: Star, by: Sequence[str], slicers: Slicers | None = None
) -> DataFrame:
    """Compute ``prior_sales``: each group's sales on its selected dates shifted back one year.

    Unless grouping or slicing by a day-level attribute, a month-end date also covers the rest of
    the prior-year month, so February of a leap year is counted in full.
    """
    date_cols = get_dimension_attributes("date", by)
    other_cols = [name for name in by if name not in date_cols]
    range_end = _PRIOR_YEAR_DATE_EXPR
    if DAY_ATTRIBUTES.isdisjoint([*by, *(slicers or {})]):
        range_end = f"if(calendar_date = last_day(calendar_date), last_day({range_end}), {range_end})"
    prior_dates = (
        star.members("date", ["calendar_date", *date_cols], slicers)
        .selectExpr(
            f"explode(sequence({_PRIOR_YEAR_DATE_EXPR}, {range_end})) AS sold_on",
            *date_cols,
        )
        .distinct()
    )
    return (
        star.booked()
        .clustered_for(other_cols, slicers)
        .lines(
            "calendar_date",
            *other_cols,
            slicers=clear_slicers(slicers, ATTRIBUTES["date"]),
        )
        .selectExpr("calendar_date AS sold_on", *other_cols, "sales_amount")
        .join(broadcast_calendar(prior_dates), "sold_on")
        .groupBy(*by)
        .agg(total("sales_amount").alias("prior_sales"))
    )


def compute_yoy_by_period(star: Star, by: Sequence[str]) -> DataFrame:
    """Compare sales for each calendar year, quarter and month to the full prior-year period."""
    monthly = (
        star.booked()
        .lines(*by, "calendar_date")
        .groupBy(*by, F.expr("trunc(calendar_date, 'month') AS sold_in"))
        .agg(total("sales_amount").alias("amount"))
    )
    periods = star.date.select(explode_periods("calendar_date"))
    current_and_prior = stack(
        ["counted_in", "is_prior"],
        [("sold_in", "false"), ("add_months(sold_in, 12)", "true")],
    )
    aligned_sales = (
        monthly.select("*", current_and_prior)
        .select("*", explode_periods("counted_in"))
        .join(broadcast_calendar(periods), periods.columns, "left_semi")
    )
    return _compare_to_prior_year(aligned_sales, [*by, *periods.columns])


def compute_yoy_by_day(star: Star, by: Sequence[str]) -> DataFrame:
    """Compare sales on each date to its ``prior_date``; 29 February maps to 28 February."""
    days = star.members("date", ["calendar_date"]).selectExpr(
        "*", f"{_PRIOR_YEAR_DATE_EXPR} AS prior_date"
    )
    current_and_prior = stack(
        ["sold_on", "is_prior"], [("calendar_date", "false"), ("prior_date", "true")]
    )
    aligned_sales = (
        star.sales_by([*by, "calendar_date"])
        .withColumnsRenamed({"calendar_date": "sold_on", "sales": "amount"})
        .join(broadcast_calendar(days.select("*", current_and_prior)), "sold_on")
    )
    return _compare_to_prior_year(aligned_sales, [*by, *days.columns])


def _compare_to_prior_year(aligned_sales: DataFrame, by: Sequence[str]) -> DataFrame:
    is_prior = F.col("is_prior")
    return (
        aligned_sales.groupBy(*by)
        .agg(
            total("amount", ~is_prior).alias("sales"),
            total("amount", is_prior).alias("prior_sales"),
        )
        .withColumn("difference", difference("sales", "prior_sales"))
    )
