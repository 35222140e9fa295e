"""Detection of date ranges in which a market had no sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.reshape import union_all
from starlens.star import Star


def find_sales_gaps(
    star: Star, market_cols: Sequence[str] = ("country_region", "state_name")
) -> DataFrame:
    """Find all maximal ranges of consecutive calendar days without sales, per customer market.

    Ranges are derived from the gaps between sales dates, so idle days are never enumerated.
    """
    sales_dates = (
        star.lines("calendar_date", "customer_key", *market_cols)
        .where("calendar_date IS NOT NULL AND customer_key IS NOT NULL")
        .select(*market_cols, "calendar_date")
        .distinct()
    )
    # Each market gets a sentinel row with a null date, which sorts first and yields the gap before
    # the first sale. A null bound means unbounded, and greatest and least ignore it.
    next_sale = F.lead("calendar_date").over(
        Window.partitionBy(*market_cols).orderBy("calendar_date")
    )
    gaps = (
        union_all([sales_dates, star.members("customer", market_cols)])
        .select(
            *market_cols,
            F.expr("calendar_date + 1 AS opens"),
            (next_sale - 1).alias("closes")
        )
        .where("coalesce(opens <= closes, true)")
    )
    return (
        gaps.withColumn("stretches", _contiguous_date_ranges(star).scalar())
        .selectExpr("*", "inline(stretches) AS (starts, ends)")
        .selectExpr(
            *market_cols,
            "greatest(opens, starts) AS first_date",
            "least(closes, ends) AS last_date"
        )
        .withColumn("idle_days", F.expr("datediff(last_date, first_date) + 1"))
        .where("idle_days > 0")
    )


def _contiguous_date_ranges(star: Star) -> DataFrame:
    """Return one row listing the calendar's contiguous date ranges; a gap-free calendar has one."""
    return star.date.selectExpr(
        "array_sort(collect_set(calendar_date)) AS days"
    ).selectExpr(
        "arrays_zip(array_except(days, transform(days, day -> day + 1)),"
        " array_except(days, transform(days, day -> day - 1)))"
    )
