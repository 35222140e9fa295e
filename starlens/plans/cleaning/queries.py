"""Cleaning jobs for the exports in a data folder.

Jobs that write accept an ``output`` folder, which defaults to a new folder on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from starlens.plans.cleaning.forecast import clean_forecast_export, normalize_forecast
from starlens.plans.cleaning.reconciliation import reconcile_rows
from starlens.plans.cleaning.sales import (
    check_color_redundancy,
    clean_sales_export,
    distinct_rows,
    get_rejected_rows,
    tidy,
    drop_color_if_redundant,
)
from starlens.sources.publishing import publish_table
from starlens.sources.schemas import FORECAST_EXPORT, SALES_EXPORT
from starlens.sources.tables import create_local_dataframe, read_table
from starlens.sources.workspace import new_work_folder


def dedup_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact duplicates from the sales export, adding each row's occurrence count."""
    return distinct_rows(read_table(spark, folder, SALES_EXPORT))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated, trimmed, validated and typed lines of the sales export."""
    return clean_sales_export(read_table(spark, folder, SALES_EXPORT))


def clean_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated, trimmed forecast entries, with suspect amounts flagged."""
    return clean_forecast_export(read_table(spark, folder, FORECAST_EXPORT))


def quarantine_sales_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write rejected rows to ``sales_rejects`` and return them with their reject reasons."""
    rejected_df = get_rejected_rows(read_table(spark, folder, SALES_EXPORT))
    published_df = publish_table(
        output or new_work_folder(spark, "quarantine"), "sales_rejects", rejected_df
    )
    return published_df.select(
        "source_order",
        "reason",
        "copies",
        "product_key",
        "customer_key",
        "order_date",
        "quantity",
        "net_price",
    )


def redundant_color_check(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write ``checked_sales``, dropping color if it duplicates subcategory, and return a summary."""
    export = read_table(spark, folder, SALES_EXPORT, optional=["color"])
    output = output or new_work_folder(spark, "color-check")
    published_df = publish_table(
        output, "checked_sales", drop_color_if_redundant(export)
    )
    check = check_color_redundancy(published_df)
    color_dropped = "color" in export.columns and "color" not in published_df.columns
    return create_local_dataframe(
        spark,
        [(check.rows_checked, check.mismatches, color_dropped)],
        "rows_checked bigint, mismatches bigint, color_dropped boolean",
    )


def row_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ``load_audit`` table: rows read, removed, filled and kept for both exports."""
    counts = reconcile_rows(
        tidy(distinct_rows(read_table(spark, folder, SALES_EXPORT))),
        normalize_forecast(distinct_rows(read_table(spark, folder, FORECAST_EXPORT))),
    )
    return publish_table(
        output or new_work_folder(spark, "audit"), "load_audit", counts
    )
