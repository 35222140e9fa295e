"""Rebuild and publish all dashboard tables in one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType

from starlens.concurrency import run_concurrently
from starlens.functions.money import TOTAL_TYPE
from starlens.operators.reshape import stack, union_all
from starlens.plans.dashboard import cards, charts, customers, products
from starlens.plans.dashboard.slicers import get_slicer_options
from starlens.sources.publishing import publish_parquet
from starlens.sources.schemas import PRODUCT_ATTRIBUTES
from starlens.star import ATTRIBUTES, Slicers, Star, read_star, clear_slicers

# Column to sum for each table's control total. Tables not listed use `sales`.
_CONTROL_COLUMNS = {
    "kpi_summary": "total_sales",
    "country_comparison": "sales_{year}",
    "slicer_options": "NULL",
}


def build_dashboard_tables(
    star: Star, year: int, slicers: Slicers | None = None
) -> dict[str, DataFrame]:
    """Build one table per visual. Six of them share two pre-aggregations of the sales fact.

    With ``slicers``, the KPI table has one row. Otherwise it is precomputed for every selection.
    """

    def pre_aggregate(*attributes: str, ignored_slicers: tuple[str, ...]) -> Star:
        # Some measures ignore certain slicers, so each visual applies those slicers itself.
        return star.condensed(
            *attributes,
            *(slicers or {}),
            slicers=clear_slicers(slicers, ignored_slicers),
        )

    grain = "country_region", "brand", *charts.DATE_HIERARCHY
    market_star, product_star, top_customers_df = run_concurrently(
        star.sales.sparkSession,
        {
            "markets": lambda: pre_aggregate(
                *grain, ignored_slicers=("calendar_year",)
            ),
            "catalogue": lambda: pre_aggregate(
                *PRODUCT_ATTRIBUTES, ignored_slicers=ATTRIBUTES["product"]
            ),
            "top_customers": lambda: customers.get_top_customers(star, slicers),
        },
    ).values()
    is_unfiltered = slicers is None
    kpis_df = (
        cards.kpi_grid(market_star, year)
        if is_unfiltered
        else cards.kpi_cards(market_star, year, slicers)
    )
    return {
        "kpi_summary": kpis_df,
        "sales_trend": charts.drill_down_trend(market_star, slicers),
        "country_comparison": charts.compare_years_by_country(
            market_star, year, slicers
        ),
        "top_products": products.get_top_products(product_star, slicers),
        "top_customers": top_customers_df,
        "category_breakdown": charts.category_rollup(product_star, slicers),
        "brand_mix": charts.brand_shares(product_star, slicers),
        "slicer_options": get_slicer_options(star, slicers),
    }


def publish_dashboard(
    spark: SparkSession,
    model_path: str,
    output: str,
    year: int,
    slicers: Slicers | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the dashboard tables in ``output`` and return them as read back from storage.

    The model's files are listed once, so all visuals use a consistent snapshot.
    """
    star = read_star(spark, model_path).pinned()
    return publish_parquet(output, build_dashboard_tables(star, year, slicers))


def refresh_dashboard(
    spark: SparkSession,
    model_path: str,
    output: str,
    year: int,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Publish the dashboard and return each table's row count and control total."""
    control_dfs = []
    for visual, df in publish_dashboard(
        spark, model_path, output, year, slicers
    ).items():
        control_col = _CONTROL_COLUMNS.get(visual, "sales").format(year=year)
        control_dfs.append(
            df.selectExpr(
                f"'{visual}' AS visual",
                "count(*) AS row_count",
                f"CAST(sum({control_col}) AS {TOTAL_TYPE}) AS control_total",
            )
        )
    return union_all(control_dfs)


def compute_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the sum of each fractional or ``members`` column."""
    control_dfs = []
    for visual, df in tables.items():
        measure_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, FractionalType) or field.name == "members"
        ]
        totals_df = df.selectExpr(
            "count(*) AS n", *(f"sum({name}) AS {name}" for name in measure_cols)
        )
        rows = [
            (f"'{visual}'", f"'{name}'", "n", f"double({name})")
            for name in measure_cols
        ]
        output_cols = ["visual", "column_name", "row_count", "control_total"]
        control_dfs.append(totals_df.select(stack(output_cols, rows)))
    return union_all(control_dfs)
