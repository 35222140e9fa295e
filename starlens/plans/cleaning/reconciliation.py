"""Row count reconciliation between the raw exports and the cleaned data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.reshape import stack
from starlens.plans.cleaning.sales import REJECT_REASONS, reject_reason
from starlens.sources.schemas import DEMOGRAPHICS
from starlens.sources.tables import create_local_dataframe

Counts = Mapping[str, int]

_INPUT_METRICS = {
    "read": "coalesce(sum(copies), 0)",
    "duplicate": "coalesce(sum(copies - 1), 0)",
}
_SALES_METRICS = {
    **_INPUT_METRICS,
    **{reason: f"count_if(reason = '{reason}')" for reason in REJECT_REASONS},
    "kept": "count_if(reason IS NULL)",
    **{
        f"filled_{name}": f"count_if(reason IS NULL AND {name} IS NULL)"
        for name in DEMOGRAPHICS
    },
}
_FORECAST_METRICS = {
    **_INPUT_METRICS,
    "kept": "count(*)",
    "flagged": "count_if(needs_review)",
}


def with_reject_reason(normalized_sales: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the reject reason, or null for valid rows."""
    return normalized_sales.withColumn("reason", reject_reason(F.col("order_date")))


def sales_metrics() -> dict[str, Column]:
    """Return audit aggregates for deduplicated, normalized sales after ``with_reject_reason``."""
    return {metric: F.expr(expr) for metric, expr in _SALES_METRICS.items()}


def forecast_metrics() -> dict[str, Column]:
    """Return audit aggregates for deduplicated, normalized forecast rows."""
    return {metric: F.expr(expr) for metric, expr in _FORECAST_METRICS.items()}


def reconcile_rows(
    normalized_sales: DataFrame,
    normalized_forecast: DataFrame,
    known_counts: Mapping[str, Counts] | None = None,
) -> DataFrame:
    """Compute ``row_count`` per ``dataset`` and ``metric`` from deduplicated, normalized exports.

    Rows read always equal duplicates plus rejects plus rows kept. A dataset isn't rescanned if
    ``known_counts`` holds its metrics from an earlier pass.
    """
    precomputed = known_counts or {}
    return _compute_metrics(
        with_reject_reason(normalized_sales),
        "sales",
        _SALES_METRICS,
        precomputed.get("sales"),
    ).union(
        _compute_metrics(
            normalized_forecast,
            "forecast",
            _FORECAST_METRICS,
            precomputed.get("forecast"),
        )
    )


def _compute_metrics(
    df: DataFrame, dataset: str, metrics: dict[str, str], known_counts: Counts | None
) -> DataFrame:
    if known_counts:
        metric_rows = [(dataset, metric, known_counts[metric]) for metric in metrics]
        ddl = "dataset string, metric string, row_count bigint"
        return create_local_dataframe(df.sparkSession, metric_rows, ddl)
    counts = df.selectExpr(*(f"{expr} AS {metric}" for metric, expr in metrics.items()))
    metric_rows = [(f"'{dataset}'", f"'{metric}'", metric) for metric in metrics]
    return counts.select(stack(["dataset", "metric", "row_count"], metric_rows))
