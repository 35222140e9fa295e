"""Revenue impact of duplicates, both those removed by cleaning and those that remain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import TOTAL_TYPE, safe_divide, is_positive, line_amount
from starlens.sources.schemas import SOURCE_ORDER


def measure_duplicate_impact(deduped_df: DataFrame) -> DataFrame:
    """Return one row with duplicate counts and revenue before and after deduplication."""
    has_valid_amount = is_positive("quantity") & is_positive("net_price")
    return (
        deduped_df.withColumn(
            "revenue", F.when(has_valid_amount, F.expr("quantity * net_price"))
        )
        .selectExpr(
            "coalesce(sum(copies), 0) AS raw_rows",
            "count(*) AS distinct_rows",
            "coalesce(sum(copies - 1), 0) AS duplicate_rows",
            "try_divide(sum(copies - 1), sum(copies)) AS duplicate_rate",
            "coalesce(max(copies), 0) AS max_copies",
            "coalesce(sum(revenue * copies), 0) AS raw_revenue",
            "coalesce(sum(revenue), 0) AS distinct_revenue",
        )
        .withColumn("inflation", safe_divide("raw_revenue", "distinct_revenue"))
    )


def find_duplicate_lines(sales_df: DataFrame) -> DataFrame:
    """Find groups of identical cleaned sales lines and the excess revenue in each group."""
    excess_amount = (F.col("line_count") - 1) * line_amount()
    return (
        sales_df.groupBy(*(name for name in sales_df.columns if name != SOURCE_ORDER))
        .agg(
            F.min(SOURCE_ORDER).alias("first_order"),
            F.max(SOURCE_ORDER).alias("last_order"),
            F.count("*").alias("line_count"),
        )
        .where("line_count > 1")
        .select(
            "first_order",
            "last_order",
            "line_count",
            "product_key",
            "customer_key",
            "order_date",
            excess_amount.cast(TOTAL_TYPE).alias("excess_amount"),
        )
    )
