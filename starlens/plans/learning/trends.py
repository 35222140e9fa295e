"""Least-squares linear regression of each product's monthly sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.dates import month_index
from starlens.functions.money import total
from starlens.star import Star


def fit_product_trends(star: Star) -> DataFrame:
    """Compute ``slope``, ``intercept`` and ``r_squared`` over all calendar months, indexed from 0.

    Months without sales count as 0. They contribute nothing to the regression sums, so they are
    accounted for in the formulas instead of being generated as rows.
    """
    month = month_index("calendar_date")
    first_month, last_month = (
        bound or 0 for bound in star.date.agg(F.min(month), F.max(month)).first()
    )
    n = last_month - first_month + 1
    x_mean = (n - 1) / 2
    x_sum_squares = n * (n * n - 1) / 12

    moments = (
        star.booked()
        .lines("calendar_date")
        .where("calendar_date IS NOT NULL")
        .groupBy("product_key", (month - first_month).alias("x"))
        .agg(total("sales_amount").alias("y"))
        .groupBy("product_key")
        .agg(
            F.expr("int(count(*)) AS active_months"),
            F.expr("double(sum(y)) AS y_sum"),
            # 2 * (x - x_mean) is an integer, which keeps this sum exact.
            F.expr(
                f"double(sum(y * CAST(2 * x - {n - 1} AS decimal(7)))) / 2 AS xy_spread"
            ),
            F.expr("var_pop(y) * count(*) AS active_spread"),
            F.expr(
                f"min(y) = max(y) AND (count(*) = {n} OR max(y) = 0) AS is_constant"
            ),
        )
        .join(star.product, "product_key", "left_semi")
    )
    y_sum_squares = (
        f"active_spread + y_sum * y_sum * ({n} - active_months) / {n} / active_months"
    )
    return moments.withColumn(
        "slope", F.try_divide("xy_spread", F.lit(x_sum_squares))
    ).selectExpr(
        "product_key",
        "active_months",
        "slope",
        f"y_sum / {n} - slope * {x_mean} AS intercept",
        f"if(is_constant, NULL, try_divide(slope * xy_spread, {y_sum_squares})) AS r_squared",
    )
