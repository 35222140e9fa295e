"""Detect days whose sales line count suggests a duplicated, partial or missing export.

A faulty export changes the line count, and counts are far less noisy than amounts. Each series has
a factor per weekday and two baselines per day: one from the nearest preceding healthy days and one
from the nearest following ones. Any count between the two is normal, so seasonal shifts raise no
alert. Healthy days are identified iteratively, with long runs of zeros excluded from the start, so
an outage of any length does not lower the baselines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starlens.functions.money import safe_divide, zero_if_null, total
from starlens.functions.text import row_hash
from starlens.operators.joins import join_groups
from starlens.operators.reshape import rollup_hierarchy
from starlens.plans.learning.forecasting import aggregate_daily_sales
from starlens.star import Star

_SERIES_KEYS = ["scope", "country_region", "brand"]
_PASSES = 3
# The median absolute value of a standard normal variable.
_NORMAL_MEDIAN = 0.6745
# Identical hashes cancel under XOR, so a day on which every line appears twice has a parity of 0.
_XOR_CHECKSUM_EXPR = (
    f"bit_xor({row_hash(['product_key', 'customer_key', 'quantity', 'net_price'])})"
)


def detect_sales_anomalies(
    star: Star,
    as_of: date | None = None,
    min_score: float = 4.5,
    partial_threshold: float = 0.7,
    doubled_threshold: float = 1.5,
    baseline_days: int = 28,
    min_paired_lines: int = 6,
) -> DataFrame:
    """Return one row per anomalous day at country-brand, country or company scope.

    Each series is scored on every calendar day from its first sale to ``as_of`` (default: the end
    of the calendar), so ongoing outages are detected. The wider scopes catch faults that are
    undetectable in low-volume series. A baseline is the mean of ``baseline_days`` healthy days.

    A day is flagged if its ratio of actual to expected lines reaches a threshold and it is also
    improbable: either it deviates by at least ``min_score`` standard deviations (a run of empty
    days is scored as a whole), or ``all_paired`` shows that every line has a duplicate. The latter
    requires ``min_paired_lines`` lines, because fewer may match by chance.
    """
    alert = (
        F.when(F.col("line_ratio") == 0, "missing")
        .when(F.col("line_ratio") <= partial_threshold, "partial")
        .when(F.col("line_ratio") >= doubled_threshold, "doubled")
    )
    all_paired = F.expr(f"parity <=> 0 AND line_count >= {min_paired_lines:d}")
    is_significant = (F.abs("score") >= min_score) | (all_paired & (alert == "doubled"))

    daily = _build_dense_daily_series(star, as_of).repartition(*_SERIES_KEYS)
    run_id = F.count_if(F.col("line_count") > 0).over(
        _series_window().orderBy("calendar_date")
    )
    daily = daily.withColumns(
        {"run": run_id, "rough": F.avg("line_count").over(_weekday_window())}
    )
    daily = daily.withColumn("healthy", _sum_over_empty_run("rough") < min_score**2 / 2)
    for _ in range(_PASSES):
        daily = _with_anomaly_score(_with_expected_lines(daily, baseline_days))
        daily = daily.withColumn("alert", F.when(is_significant, alert))
        daily = daily.withColumn("healthy", F.isnull("alert"))
    sales_per_line = safe_divide(
        _sum_if_healthy("sales", _series_window()),
        _sum_if_healthy("line_count", _series_window()),
    )
    return daily.select(
        *_SERIES_KEYS,
        "calendar_date",
        "alert",
        "line_count",
        "expected_lines",
        "sales",
        (F.col("expected_lines") * sales_per_line).alias("expected_sales"),
        "score",
        all_paired.alias("all_paired"),
    ).where("alert IS NOT NULL")


def _series_window(*extra_keys: Column | str) -> WindowSpec:
    """Partition by series and ``extra_keys``. Each partition has at most one row per calendar day."""
    return Window.partitionBy(*_SERIES_KEYS, *extra_keys)


def _weekday_window() -> WindowSpec:
    return _series_window(F.weekday("calendar_date"))


def _sum_if_healthy(value_expr: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.expr(f"sum(if(healthy, {value_expr}, 0))").over(window), F.lit(0)
    )


def _sum_over_empty_run(value_expr: str) -> Column:
    """Sum ``value_expr`` over each run of consecutive empty days; return 0 on other days."""
    run_total = F.expr(f"sum(if(line_count = 0, {value_expr}, 0))").over(
        _series_window("run")
    )
    return F.when(F.col("line_count") == 0, run_total).otherwise(0)


def _with_expected_lines(daily: DataFrame, baseline_days: int) -> DataFrame:
    """Add ``expected_lines`` and ``middle``.

    ``expected_lines`` is the line count clamped between the two baselines, and ``middle`` is the
    pooled baseline.
    """

    def healthy_mean(window: WindowSpec) -> Column:
        return F.expr("avg(if(healthy, line_count, NULL))").over(window)

    # Healthy days get even positions and other days the next odd one, so range frames skip gaps.
    position = 2 * _sum_if_healthy(
        "1", _series_window().orderBy("calendar_date")
    ) + F.expr("int(NOT healthy)")
    daily = daily.withColumns(
        {
            "factor": safe_divide(
                healthy_mean(_weekday_window()), healthy_mean(_series_window())
            ),
            "place": position,
        }
    )
    frame_bounds = {"before": (-2 * baseline_days, -1), "after": (1, 2 * baseline_days)}
    daily = daily.withColumns(
        {
            f"{name}_{side}": _sum_if_healthy(
                value, _series_window().orderBy("place").rangeBetween(*bounds)
            )
            for side, bounds in frame_bounds.items()
            for name, value in {
                "lines": "line_count",
                "weight": "factor",
                "days": "1",
            }.items()
        }
    )
    # Near either end of a series, pad the incomplete window frame with the pooled baseline.
    pooled_baseline = (
        "try_divide(lines_before + lines_after, weight_before + weight_after)"
    )
    before, after = (
        f"factor * try_divide(lines_{side} + ({baseline_days:d} - days_{side}) * {pooled_baseline},"
        f" weight_{side} + {baseline_days:d} - days_{side})"
        for side in frame_bounds
    )
    clamped_count = f"least(greatest(line_count, least({before}, {after})), greatest({before}, {after}))"
    return daily.withColumns(
        {
            "expected_lines": F.expr(clamped_count),
            "middle": F.expr(f"factor * {pooled_baseline}"),
        }
    )


def _deviance_residual(expected: Column) -> Column:
    """Return the Poisson deviance residual, which is near standard normal even for small counts."""
    count = F.col("line_count")
    log_term = F.coalesce(count * F.ln(safe_divide(count, expected)), F.lit(0))
    deviance = 2 * (log_term - count + expected)
    return F.sign(count - expected) * F.sqrt(F.greatest(deviance, F.lit(0)))


def _with_anomaly_score(daily: DataFrame) -> DataFrame:
    """Add ``line_ratio`` and ``score``, the distance from expected in standard deviations."""
    # Real series are overdispersed relative to Poisson, so each is scaled by its own spread.
    abs_residual = F.when(
        F.expr("healthy AND factor > 0"), F.abs(_deviance_residual(F.col("middle")))
    )
    spread = F.greatest(
        F.median(abs_residual).over(_series_window()) / _NORMAL_MEDIAN, F.lit(1.0)
    )
    daily = daily.withColumns(
        {"spread": spread, "in_run": _sum_over_empty_run("expected_lines")}
    )
    return daily.withColumns(
        {
            "line_ratio": safe_divide("line_count", "expected_lines"),
            "score": _deviance_residual(F.greatest("in_run", "expected_lines"))
            / F.col("spread"),
        }
    )


def _build_dense_daily_series(star: Star, as_of: date | None) -> DataFrame:
    """Return one row per series and calendar day since its first sale, filling gaps with zeros."""
    daily = aggregate_daily_sales(star, F.expr(f"{_XOR_CHECKSUM_EXPR} AS parity"))
    aggregations = [
        total("sales").alias("sales"),
        F.expr("sum(line_count) AS line_count"),
        F.expr("bit_xor(parity) AS parity"),
    ]
    observed = rollup_hierarchy(
        daily, _SERIES_KEYS[1:], *aggregations, within=["calendar_date"]
    ).withColumn(
        "scope", F.expr("array('company', 'country', 'country_brand')[level_number]")
    )
    calendar = (
        star.date if as_of is None else star.date.where(F.col("calendar_date") <= as_of)
    )
    return (
        observed.groupBy(*_SERIES_KEYS)
        .agg(F.expr("min(calendar_date) AS first_day"))
        .withColumn("last_day", calendar.agg(F.max("calendar_date")).scalar())
        .selectExpr(
            *_SERIES_KEYS, "sequence(first_day, greatest(first_day, last_day)) AS days"
        )
        .selectExpr(*_SERIES_KEYS, "explode(days) AS calendar_date")
        .join(calendar, "calendar_date", "left_semi")
        .transform(join_groups, observed, [*_SERIES_KEYS, "calendar_date"], "left")
        .withColumns(
            {
                "line_count": F.expr("coalesce(line_count, 0)"),
                "sales": zero_if_null("sales"),
            }
        )
    )
