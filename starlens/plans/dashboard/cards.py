"""The five KPI cards: total sales, reporting-year sales, growth, forecast and accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import accuracy, relative_change, total
from starlens.operators.joins import fits_broadcast
from starlens.operators.reshape import stack, union_all
from starlens.plans.measures.evaluation import evaluate_measures
from starlens.star import Slicers, Star

_COUNTRIES_PER_LIST = 1024


def kpi_cards(star: Star, year: int, slicers: Slicers | None = None) -> DataFrame:
    """Return the five KPIs as a single row, filtered by the given slicers."""
    measures = [
        "total_sales",
        "year_sales",
        "sales_growth",
        "forecast_amount",
        "forecast_accuracy",
    ]
    cards = evaluate_measures(star, measures, slicers=slicers, year=year)
    return cards.toDF("total_sales", f"sales_{year}", "growth", "forecast", "accuracy")


def kpi_grid(star: Star, year: int) -> DataFrame:
    """Precompute the KPIs for every country, brand and year combination; null means unfiltered.

    The year slicer covers ``year`` and the prior year. Combinations with no data also get a row,
    so the dashboard only needs lookups.
    """
    grain = ["country_region", "brand", "calendar_year"]
    years = (year - 1, year)
    aggregates = [
        total(fact).alias(f"all_{fact}") for fact in ("sales", "forecast")
    ] + [
        total(fact, F.expr(f"calendar_year = {yr:d}")).alias(f"{fact}_{yr}")
        for fact in ("sales", "forecast")
        for yr in years
    ]
    year_options = [
        ("int(NULL)", "all_sales", "all_forecast"),
        *((str(yr), f"sales_{yr}", f"forecast_{yr}") for yr in years),
    ]
    # Rows with a null country or brand count towards the unfiltered totals but can't be selected.
    selectable = F.expr(
        "(grouping(country_region) = 1 OR country_region IS NOT NULL)"
        " AND (grouping(brand) = 1 OR brand IS NOT NULL) AS selectable"
    )
    return (
        union_all(
            [
                star.sales_by(grain),
                star.forecast_by(grain),
                _country_brand_combinations(star),
            ]
        )
        .cube("country_region", "brand")
        .agg(selectable, *aggregates)
        .where("selectable")
        .select("*", stack(["calendar_year", "total_sales", "forecast"], year_options))
        .select(
            *grain,
            "total_sales",
            f"sales_{year}",
            relative_change(f"sales_{year}", f"sales_{year - 1}").alias("growth"),
            "forecast",
            accuracy(relative_change("total_sales", "forecast")).alias("accuracy"),
        )
    )


def _country_brand_combinations(star: Star) -> DataFrame:
    """Return the Cartesian product of brand and country slicer values, including nulls.

    Country is free text, so a large dimension's values are hash-bucketed to bound the array size.
    """
    countries = star.members("customer", ["country_region"])
    num_buckets = (
        1 if fits_broadcast(countries) else countries.count() // _COUNTRIES_PER_LIST + 1
    )
    buckets = countries.groupBy(
        F.pmod(F.hash("country_region"), num_buckets).alias("list")
    ).agg(F.collect_list("country_region").alias("countries"))
    null_brand = star.product.sparkSession.range(1).selectExpr("string(NULL)")
    return (
        star.members("product", ["brand"])
        .union(null_brand)
        .selectExpr("brand", f"explode(sequence(0, {num_buckets - 1})) AS list")
        .join(buckets, "list", "left")
        .selectExpr("brand", "explode_outer(countries) AS country_region")
    )
