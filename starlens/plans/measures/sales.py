"""Sales measures.

Some measures ignore certain slicers, so each takes the star and the slicers rather than a
pre-filtered DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.money import divide_or_zero, relative_change, total
from starlens.operators.joins import join_group_totals
from starlens.operators.ordering import dense_rank
from starlens.operators.reshape import rollup_hierarchy
from starlens.star import (
    Slicers,
    Star,
    apply_slicers,
    get_dimension_attributes,
    clear_slicers,
)

# Drill-down hierarchies for the two dimensions whose cardinality grows with the business.
HIERARCHIES = {
    "product": ("category", "subcategory", "brand", "product_key"),
    "customer": ("continent", "country_region", "state_name", "city", "customer_key"),
}


def year_total(amount_col: str, year: int) -> Column:
    """Sum an amount column for one ``calendar_year``, aliased as ``sales_<year>``."""
    return total(amount_col, F.expr(f"calendar_year = {year:d}")).alias(f"sales_{year}")


def pivot_sales_by_year(
    star: Star, by: Sequence[str], years: Sequence[int], slicers: Slicers | None = None
) -> DataFrame:
    """Pivot sales into ``sales_<year>`` columns. ``years`` overrides any year slicer."""
    year_slicers = {**(slicers or {}), "calendar_year": years}
    amounts = star.amounts(*by, "calendar_year", slicers=year_slicers)
    return amounts.groupBy(*by).agg(
        *(year_total("sales_amount", year) for year in years)
    )


def compute_growth_by_year(
    star: Star, by: Sequence[str], year: int, slicers: Slicers | None = None
) -> DataFrame:
    """Return sales per group and year, with the group's year-over-year growth for ``year``."""
    yearly = star.sales_by(
        [*by, "calendar_year"], clear_slicers(slicers, ["calendar_year"])
    )
    # Window partitions stay small: each group is already aggregated to one row per year.
    window = Window.partitionBy(*by)
    with_growth = yearly.withColumns(
        {
            f"sales_{y}": F.expr(f"max(if(calendar_year = {y:d}, sales, NULL))").over(
                window
            )
            for y in (year - 1, year)
        }
    ).withColumn("growth", relative_change(f"sales_{year}", f"sales_{year - 1}"))
    return apply_slicers(with_growth, slicers)


def rank_products(
    star: Star, partition_by: Sequence[str], slicers: Slicers | None = None
) -> DataFrame:
    """Compute a dense ``sales_rank`` within each group, combining products that share a name."""
    sales = star.sales_by([*partition_by, "product_name"], slicers)
    return dense_rank(sales, "sales", partition_by, "sales_rank")


def compute_product_shares(
    star: Star, by: Sequence[str], slicers: Slicers | None = None
) -> DataFrame:
    """Compute each group's ``sales_share`` of ``base_sales``, its sales across all products.

    The denominator ignores both product slicers and product columns in ``by``.
    """
    product_slicers = get_dimension_attributes("product", slicers or {})
    grain = list(dict.fromkeys([*by, *product_slicers]))
    sales = star.sales_by(grain, clear_slicers(slicers, product_slicers))

    base_keys = [
        name for name in by if name not in get_dimension_attributes("product", by)
    ]
    base = sales.groupBy(*base_keys).agg(total("sales").alias("base_sales"))
    if product_slicers:
        sales = (
            apply_slicers(sales, slicers)
            .groupBy(*by)
            .agg(total("sales").alias("sales"))
        )
    with_base = join_group_totals(sales, base, base_keys)
    return with_base.withColumn("sales_share", divide_or_zero("sales", "base_sales"))


def rollup_sales_by_hierarchy(
    star: Star, dimension: str, slicers: Slicers | None = None
) -> DataFrame:
    """Roll up sales and line counts over the product or customer hierarchy, with a grand total."""
    key = f"{dimension}_key"
    member_totals = (
        star.booked()
        .lines(slicers=slicers)
        .groupBy(F.expr(f"{key} AS fact_key"))
        .agg(total("sales_amount").alias("sales"), F.expr("count(*) AS line_count"))
        .join(star.table(dimension), F.expr(f"fact_key = {key}"), "left")
    )
    return rollup_hierarchy(
        member_totals,
        HIERARCHIES[dimension],
        total("sales").alias("sales"),
        F.expr("sum(line_count) AS line_count"),
    )
