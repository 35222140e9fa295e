"""Product ABC classification and brand growth decomposition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import zero_if_null, divide_or_zero, total
from starlens.operators.ordering import with_running_total
from starlens.star import Star

# Components of the sales change for products sold in both years.
_EFFECTS = {
    "volume_effect": "(units_after - units_before) * price_before",
    "price_effect": "(price_after - price_before) * units_after",
}


def decompose_growth(star: Star, year: int) -> DataFrame:
    """Decompose each brand's year-over-year sales change into new, lost, volume and price effects.

    The change equals ``new_sales - lost_sales + volume_effect + price_effect``.
    """
    is_prior_year = f"calendar_year = {year - 1:d}"
    is_current_year = f"calendar_year = {year:d}"
    product_sales = (
        star.purchases()
        .where("quantity > 0")
        .lines("calendar_year", slicers={"calendar_year": [year - 1, year]})
        .groupBy("product_key")
        .agg(
            F.expr(f"sum(sales_amount) FILTER (WHERE {is_prior_year}) AS sales_before"),
            F.expr(
                f"sum(sales_amount) FILTER (WHERE {is_current_year}) AS sales_after"
            ),
            F.expr(f"sum(quantity) FILTER (WHERE {is_prior_year}) AS units_before"),
            F.expr(f"sum(quantity) FILTER (WHERE {is_current_year}) AS units_after"),
        )
        .selectExpr(
            "*",
            "double(sales_before) / units_before AS price_before",
            "double(sales_after) / units_after AS price_after",
        )
    )
    return (
        product_sales.join(star.product, "product_key")
        .groupBy("brand")
        .agg(
            zero_if_null(total("sales_before")).alias(f"sales_{year - 1}"),
            zero_if_null(total("sales_after")).alias(f"sales_{year}"),
            zero_if_null(total("sales_after", F.isnull("sales_before"))).alias(
                "new_sales"
            ),
            zero_if_null(total("sales_before", F.isnull("sales_after"))).alias(
                "lost_sales"
            ),
            *(
                F.expr(f"coalesce(sum({effect}), 0) AS {name}")
                for name, effect in _EFFECTS.items()
            ),
        )
    )


def classify_products_abc(
    star: Star, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative sales share of higher-ranked products."""
    product_sales = (
        star.purchases()
        .sales.groupBy("product_key")
        .agg(total("sales_amount").alias("sales"))
    )
    catalogue = star.product.join(product_sales, "product_key", "left").select(
        "product_key", zero_if_null("sales").alias("sales")
    )
    ranked_df = with_running_total(
        catalogue,
        [F.desc("sales"), "product_key"],
        "sales",
        "sales_position",
        "cumulative",
    )
    # Compare as decimals so that a product exactly on a threshold is classified deterministically.
    abc_class = f"""
        CASE WHEN sales = 0 THEN 'C'
             WHEN (cumulative - sales) * 100 < all_sales * {a_percent:d} THEN 'A'
             WHEN (cumulative - sales) * 100 < all_sales * {b_percent:d} THEN 'B'
             ELSE 'C' END
    """
    return ranked_df.withColumn(
        "all_sales", ranked_df.agg(total("sales")).scalar()
    ).select(
        "product_key",
        "sales",
        "sales_position",
        divide_or_zero("cumulative", "all_sales").alias("cumulative_share"),
        F.expr(abc_class).alias("abc_class"),
    )
