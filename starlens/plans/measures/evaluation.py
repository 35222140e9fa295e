"""Evaluate any subset of the eleven measures with caller-defined grouping columns and slicers."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import accuracy, difference, relative_change
from starlens.operators.joins import join_group_totals
from starlens.operators.reshape import union_all
from starlens.plans.measures.sales import (
    rank_products,
    compute_product_shares,
    pivot_sales_by_year,
)
from starlens.plans.measures.year_over_year import compute_prior_year_sales
from starlens.star import ATTRIBUTES, RequestError, Slicers, Star, clear_slicers


class Measure(NamedTuple):
    """A formula over a group's ``sales`` and the columns of an optional additional input."""

    input: str | None
    formula: Callable[[], Column]


def _variance_ratio() -> Column:
    return relative_change("sales", "forecast")


MEASURES = {
    "total_sales": Measure(None, lambda: F.col("sales")),
    "year_sales": Measure("years", lambda: F.col("year_sales")),
    "base_year_sales": Measure("years", lambda: F.col("base_year_sales")),
    "sales_growth": Measure(
        "years", lambda: relative_change("year_sales", "base_year_sales")
    ),
    "yoy_difference": Measure("prior", lambda: difference("sales", "prior_sales")),
    "product_rank": Measure("rank", lambda: F.col("sales_rank")),
    "product_share": Measure("share", lambda: F.col("sales_share")),
    "forecast_amount": Measure("forecast", lambda: F.col("forecast")),
    "forecast_vs_actual": Measure("forecast", lambda: difference("sales", "forecast")),
    "forecast_variance": Measure("forecast", _variance_ratio),
    "forecast_accuracy": Measure("forecast", lambda: accuracy(_variance_ratio())),
}


def evaluate_measures(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return one column per measure and one row per group that has data for any measure.

    ``year_sales``, ``base_year_sales`` and ``sales_growth`` compare ``year`` with the prior year.
    ``product_rank`` requires ``product_name`` in ``by`` and ranks within the other columns. The
    sales fact table is scanned once, plus once more for ``yoy_difference``.

    Groups without sales still get a forecast, except at the product-by-customer grain, where only
    pairs with sales get one. That case costs one extra scan.
    """
    inputs = _resolve_required_inputs(measures, by, year)
    aggregated, remaining_slicers = star, slicers
    if inputs & {"years", "rank", "share"}:
        # All measures respect customer slicers, so those can be applied once up front.
        remaining_slicers = clear_slicers(slicers, ATTRIBUTES["customer"])
        grain = [
            *by,
            *remaining_slicers,
            *(["calendar_year"] if "years" in inputs else []),
        ]
        aggregated = star.condensed(
            *grain, slicers=clear_slicers(slicers, remaining_slicers)
        )

    # The rank and share results already include each group's sales.
    parts = (
        []
        if inputs & {"rank", "share"}
        else [aggregated.sales_by(by, remaining_slicers)]
    )
    if "rank" in inputs:
        parts.append(
            rank_products(
                aggregated, _exclude_column(by, "product_name"), remaining_slicers
            )
        )
    if "share" in inputs:
        parts.append(compute_product_shares(aggregated, by, remaining_slicers))
    if "prior" in inputs:
        parts.append(compute_prior_year_sales(star, by, slicers))
    if "forecast" in inputs:
        parts.append(star.forecast_by(by, slicers))
    merge = partial(_full_outer_join_all, by=by, tasks=star.tasks_for(by))
    groups = merge(parts)

    if "years" in inputs:
        group_keys = _exclude_column(by, "calendar_year")
        pivoted = pivot_sales_by_year(
            aggregated, group_keys, [year, year - 1], remaining_slicers
        )
        pivoted = pivoted.toDF(*group_keys, "year_sales", "base_year_sales")
        grouped_by_year = "calendar_year" in by
        groups = (
            join_group_totals(groups, pivoted, group_keys)
            if grouped_by_year
            else merge([*parts, pivoted])
        )
    return groups.select(
        *by, *(MEASURES[name].formula().alias(name) for name in measures)
    )


def _resolve_required_inputs(
    measures: Sequence[str], by: Sequence[str], year: int | None
) -> set[str | None]:
    """Validate the request and return the inputs that the measures require."""
    unknown = [name for name in measures if name not in MEASURES]
    if unknown:
        raise RequestError(f"unknown measures: {', '.join(unknown)}")
    inputs = {MEASURES[name].input for name in measures}
    if "rank" in inputs and "product_name" not in by:
        raise RequestError("product_rank needs a grouping by product_name")
    if "years" in inputs and year is None:
        raise RequestError("year_sales, base_year_sales and sales_growth need a year")
    return inputs


def _exclude_column(by: Sequence[str], excluded: str) -> list[str]:
    return [name for name in by if name != excluded]


def _full_outer_join_all(
    parts: Sequence[DataFrame], by: Sequence[str], tasks: int | None
) -> DataFrame:
    """Full outer join DataFrames that each have one row per group, using a single shuffle."""
    df = union_all(parts)
    if tasks:
        # Groups are unique within each part, so map-side aggregation would only waste memory.
        df = df.repartition(tasks, *by)
    return df.groupBy(*by).agg(
        *(F.expr(f"max({c}) AS {c}") for c in df.columns if c not in by)
    )
