"""Data quality findings and summary metrics for the exports, each from a single sales scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import safe_divide, line_amount, total
from starlens.operators.columns import parse_dates, trim_text
from starlens.operators.reshape import stack
from starlens.plans.cleaning.sales import REJECT_REASONS, rule_violations
from starlens.sources.schemas import DEMOGRAPHICS, SALES_RECORD

_FORECAST_KEY_COLUMNS = ["country_region", "brand", "forecast_year"]
_DISTINCT_COUNT_COLUMNS = {
    "selling_days": "order_date",
    "products": "product_key",
    "brands": "brand",
    "categories": "category",
    "customers": "customer_key",
    "countries": "country_region",
}


def compute_quality_findings(
    deduped_df: DataFrame, forecast_df: DataFrame
) -> DataFrame:
    """Count rows ``examined`` and ``affected`` per check, given deduplicated raw sales and the forecast."""
    text_bytes = F.octet_length(F.concat_ws("", *SALES_RECORD.text_columns))
    row_checks = {
        "padded_text": F.expr("trimmed_bytes < raw_bytes"),
        "color_is_subcategory": F.expr("color = subcategory"),
        "no_demographics": F.isnull(F.coalesce(*DEMOGRAPHICS)),
        "missing_key": F.expr("product_key IS NULL OR customer_key IS NULL"),
        **rule_violations(F.col("order_date")),
    }
    counts_by_key_df = (
        deduped_df.withColumn("raw_bytes", text_bytes)
        .transform(trim_text)
        .withColumn("trimmed_bytes", text_bytes)
        .transform(parse_dates, "order_date")
        .select(
            "country_region",
            "brand",
            F.year("order_date").alias("forecast_year"),
            "copies",
            *(condition.alias(name) for name, condition in row_checks.items()),
        )
        .groupBy(*_FORECAST_KEY_COLUMNS)
        .agg(
            F.expr("sum(copies) AS raw_rows"),
            F.expr("count(*) AS distinct_rows"),
            F.expr(f"count_if(NOT ({' OR '.join(REJECT_REASONS)})) AS clean_rows"),
            *(F.expr(f"count_if({name}) AS {name}") for name in row_checks),
        )
    )
    forecast_keys_df = forecast_df.selectExpr(
        *_FORECAST_KEY_COLUMNS, "true AS planned"
    ).distinct()
    count_columns = [
        "raw_rows",
        "distinct_rows",
        "clean_rows",
        "unplanned_rows",
        *row_checks,
    ]
    findings = [
        ("'duplicate_rows'", "raw_rows", "raw_rows - distinct_rows"),
        *((f"'{name}'", "distinct_rows", name) for name in row_checks),
        ("'no_forecast'", "clean_rows", "unplanned_rows"),
    ]
    return (
        counts_by_key_df.join(forecast_keys_df, _FORECAST_KEY_COLUMNS, "left")
        .withColumn("unplanned_rows", F.expr("if(planned, 0, clean_rows)"))
        .selectExpr(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns))
        .select(stack(["finding", "examined", "affected"], findings))
        .withColumn("affected_share", safe_divide("affected", "examined"))
    )


def compute_summary_metrics(sales_df: DataFrame) -> DataFrame:
    """Summarize cleaned sales in one row: line count, revenue, date range and distinct counts."""
    distinct_counts = [
        F.expr(f"count(DISTINCT {column}) AS {name}")
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return sales_df.agg(
        F.expr("count(*) AS line_count"),
        total(line_amount()).alias("sales"),
        F.expr("min(order_date) AS first_date"),
        F.expr("max(order_date) AS last_date"),
        *distinct_counts,
    )
