"""The best-selling products. They rank by name, and ties can make a top ten longer than ten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import divide_or_zero, total
from starlens.operators.joins import join_groups
from starlens.operators.ordering import top_n_by_dense_rank
from starlens.plans.measures.sales import compute_product_shares
from starlens.sources.workspace import stage
from starlens.star import Slicers, Star

_CHART_COLUMNS = ["product_name", "sales_rank", "sales", "sales_share"]


def get_top_products(
    star: Star, slicers: Slicers | None = None, n: int = 10
) -> DataFrame:
    """The product names ranked ``n`` or better, with their share of all products' sales."""
    shares = compute_product_shares(star, ["product_name"], slicers)
    return top_n_by_dense_rank(shares, "sales", [], "sales_rank", n).select(
        *_CHART_COLUMNS
    )


def get_top_products_per_selection(
    star: Star,
    slicers: Slicers | None = None,
    n: int = 10,
    attributes: Sequence[str] = ("category", "brand"),
) -> DataFrame:
    """``best_sellers`` after a click on any one value of any of the product attributes."""
    selection = ["selection_type", "selection"]
    selected = (
        compute_product_shares(star, [*attributes, "product_name"], slicers)
        .unpivot(["product_name", "sales", "base_sales"], list(attributes), *selection)
        .where("selection IS NOT NULL")
        .groupBy(*selection, "product_name")
        .agg(total("sales").alias("sales"), F.expr("max(base_sales) AS base_sales"))
        .withColumn("sales_share", divide_or_zero("sales", "base_sales"))
    )
    return top_n_by_dense_rank(selected, "sales", selection, "sales_rank", n).select(
        *selection, *_CHART_COLUMNS
    )


def get_monthly_product_sales(
    star: Star, products: DataFrame, slicers: Slicers | None = None
) -> DataFrame:
    """Sales per ``year_month`` of each ``product_name`` in ``products``."""
    by = ["product_name", "year_month"]
    dated = star.amounts(*by, slicers=slicers).where("year_month IS NOT NULL")
    # Staged, the names have a known size, so that a short list is broadcast.
    names = stage(products.select("product_name"))
    chosen = join_groups(dated, names, ["product_name"], "left_semi")
    return chosen.groupBy(*by).agg(total("sales_amount").alias("sales"))
