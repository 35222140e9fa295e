"""Options for the four page slicers, and the sales lines that match a selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.reshape import stack, union_all
from starlens.star import Slicers, Star

_SLICER_OPTION_COLUMNS = ["slicer", "parent_country", "choice"]


def get_slicer_options(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Return the country, state, brand and year slicer options with their dimension row counts.

    States are listed once per ``parent_country``, and only for the selected countries.
    Use ``Star.members`` to get the values of any attribute under arbitrary slicers.
    """
    location_exprs = [
        ("'country_region'", "string(NULL)", "country_region"),
        ("'state_name'", "country_region", "state_name"),
    ]
    location_options_df = star.customer.select(
        stack(_SLICER_OPTION_COLUMNS, location_exprs)
    )
    if "country_region" in (slicers or {}):
        is_selected_country = F.col("parent_country").isin(
            list(slicers["country_region"])
        )
        location_options_df = location_options_df.where(
            is_selected_country | (F.col("slicer") != "state_name")
        )
    option_dfs = [
        location_options_df,
        star.product.selectExpr("'brand' AS slicer", "brand AS choice"),
        star.date.selectExpr(
            "'calendar_year' AS slicer", "string(year(calendar_date)) AS choice"
        ),
    ]
    return (
        union_all(option_dfs)
        .where("choice IS NOT NULL")
        .groupBy(*_SLICER_OPTION_COLUMNS)
        .agg(F.expr("count(*) AS members"))
    )


def get_sales_details(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Return the sales rows that match the slicers, with date, product and location attributes."""
    product_cols = ["product_name", "brand", "category"]
    location_cols = ["country_region", "state_name"]
    return star.lines(
        "calendar_date", *product_cols, *location_cols, slicers=slicers
    ).select(
        "sales_key",
        "calendar_date",
        "product_key",
        *product_cols,
        "customer_key",
        *location_cols,
        "quantity",
        "sales_amount",
    )
