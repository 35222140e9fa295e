"""Top customers by sales. Customers are grouped by key because most are named ``Unknown``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.money import total
from starlens.operators.ordering import with_row_number
from starlens.star import Slicers, Star

_QUARTER_QUANTITY_COLUMNS = {quarter: f"quantity_q{quarter}" for quarter in range(1, 5)}
_CUSTOMER_COLUMNS = [
    "customer_key",
    "sales_position",
    "customer_code",
    "customer_name",
    "sales",
]


def top_category() -> Column:
    """Return an aggregate for the top ``category`` by ``sales``, breaking ties by name, nulls last."""
    return F.expr(
        "min_by(category, struct(-sales, category IS NULL, category)) AS top_category"
    )


def get_top_customer_keys(
    star: Star, n: int, slicers: Slicers | None = None
) -> list[int]:
    """Return the keys of the top ``n`` customers by sales, breaking ties by ascending key."""
    top_customers_df = (
        star.sales_per_customer(slicers).orderBy(*_spend_sort_order()).limit(n)
    )
    return [key for (key,) in top_customers_df.select("customer_key").collect()]


def get_top_customers(
    star: Star, slicers: Slicers | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` customers with their top category and quantity per calendar quarter.

    Sales are filtered to these customers before joining the product and date dimensions.
    """
    is_top_customer = F.col("customer_key").isin(
        get_top_customer_keys(star, n, slicers)
    )
    return (
        _spend_per_category(star.where(is_top_customer), slicers)
        .groupBy("customer_key")
        .agg(
            total("sales").alias("sales"),
            top_category(),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in _QUARTER_QUANTITY_COLUMNS.values()
            ),
        )
        .join(star.customer.where(is_top_customer), "customer_key")
        .withColumn(
            "sales_position", F.row_number().over(Window.orderBy(*_spend_sort_order()))
        )
        .select(*_CUSTOMER_COLUMNS, "top_category", *_QUARTER_QUANTITY_COLUMNS.values())
    )


def get_top_customers_per_category(
    star: Star, slicers: Slicers | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` customers in each category, for cross-filtering.

    Each task emits only its local top ``n`` per category, so a skewed category can't overload a task.
    """
    position = F.row_number().over(
        Window.partitionBy("category").orderBy(*_spend_sort_order())
    )
    return (
        _spend_per_category(star, slicers)
        .where("category IS NOT NULL")
        .join(star.customer, "customer_key")
        .withColumn("sales_position", position)
        .where(f"sales_position <= {n:d}")
        .select("category", *_CUSTOMER_COLUMNS, *_QUARTER_QUANTITY_COLUMNS.values())
    )


def get_purchase_history(star: Star, customer_keys: Sequence[int]) -> DataFrame:
    """Return all sales rows for one customer's keys, numbered by date with null dates last.

    One customer may account for much of the fact table, so row numbering is also distributed.
    """
    attribute_cols = ["calendar_date", "product_name", "brand", "category"]
    lines_df = star.where(F.col("customer_key").isin(list(customer_keys))).lines(
        *attribute_cols
    )
    numbered_df = with_row_number(
        lines_df, [F.asc_nulls_last("calendar_date"), "sales_key"], "line_number"
    )
    measure_cols = ["quantity", "net_price", "sales_amount"]
    return numbered_df.select(
        "sales_key", "customer_key", "line_number", *attribute_cols, *measure_cols
    )


def _spend_sort_order() -> list[Column]:
    return [F.desc("sales"), F.asc("customer_key")]


def _spend_per_category(star: Star, slicers: Slicers | None) -> DataFrame:
    return (
        star.booked()
        .lines("category", "quarter_number", slicers=slicers)
        .groupBy("customer_key", "category")
        .agg(
            total("sales_amount").alias("sales"),
            *(
                F.expr(f"sum(if(quarter_number = {quarter}, quantity, 0)) AS {name}")
                for quarter, name in _QUARTER_QUANTITY_COLUMNS.items()
            ),
        )
    )
