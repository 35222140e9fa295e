"""Customer cohort retention and demographic segmentation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.money import safe_divide, zero_if_null, divide_or_zero, total
from starlens.star import Star


def quarterly_cohorts(star: Star) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by first purchase quarter."""
    # Both windows have at most one row per quarter in each partition, regardless of sales volume.
    first_quarter = F.min("quarter").over(Window.partitionBy("customer_key"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_start"))
    return (
        star.purchases()
        .lines("calendar_date")
        .where("calendar_date IS NOT NULL")
        .groupBy("customer_key", F.expr("trunc(calendar_date, 'quarter') AS quarter"))
        .agg(total("sales_amount").alias("sales"))
        .join(star.customer, "customer_key", "left_semi")
        .withColumn("cohort_start", first_quarter)
        .groupBy("cohort_start", "quarter")
        .agg(F.expr("count(*) AS active_customers"), total("sales").alias("sales"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_start",
            F.expr("int(months_between(quarter, cohort_start) / 3) AS quarters_since"),
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            "sales",
        )
    )


def demographic_segments(star: Star) -> DataFrame:
    """Aggregate customers, buyers and sales by education and occupation, with shares per country."""
    customer_spend = (
        star.booked()
        .sales.groupBy("customer_key")
        .agg(total("sales_amount").alias("spend"))
    )
    country_window = Window.partitionBy("country_region")
    return (
        star.customer.join(customer_spend, "customer_key", "left")
        .groupBy("country_region", "education", "occupation")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count(spend) AS buyers"),
            zero_if_null(total("spend")).alias("sales"),
        )
        .withColumns(
            {
                "customer_share": divide_or_zero(
                    "customers", F.sum("customers").over(country_window)
                ),
                "sales_share": divide_or_zero(
                    "sales", F.sum("sales").over(country_window)
                ),
            }
        )
    )
