"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.dates import explode_periods
from starlens.plans.profiling.sketches import SKETCH_BITS
from starlens.star import Star

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def active_customers(star: Star, by: Sequence[str]) -> DataFrame:
    """Estimate distinct buyers per month, quarter and year.

    Monthly HLL sketches are built once from the fact table, then merged into quarters and years.
    """
    return (
        star.where("customer_key IS NOT NULL")
        .lines(*by, "calendar_date")
        .where("calendar_date IS NOT NULL")
        .groupBy(*by, F.expr("trunc(calendar_date, 'month') AS month"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("buyers"),
        )
        .select("*", explode_periods("month"))
        .groupBy(*by, "period_type", "period_start")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS customer_estimate"),
        )
    )


def amount_quantiles(
    star: Star, by: Sequence[str], percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute the exact min/max and approximate ``p<percentile>`` of line amounts per group."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        star.booked()
        .lines(*by)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("min(sales_amount) AS min_amount"),
            F.percentile_approx("sales_amount", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.expr("max(sales_amount) AS max_amount"),
        )
        .selectExpr(
            *by,
            "line_count",
            "min_amount",
            *(
                f"quantiles[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
            "max_amount",
        )
    )
