"""Profiling queries for the exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.columns import trim_text
from starlens.operators.reshape import union_all
from starlens.plans.cleaning.queries import (
    clean_forecast,
    clean_sales,
    dedup_sales_export,
)
from starlens.plans.profiling import (
    columns,
    discovery,
    duplicates,
    hierarchies,
    sketches,
)
from starlens.sources.schemas import FORECAST_EXPORT, SALES_EXPORT, SOURCE_ORDER
from starlens.sources.tables import read_table


def data_discovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nine data quality findings, each with the share of rows affected."""
    deduped_df = dedup_sales_export(spark, data_dir)
    forecast_df = clean_forecast(spark, data_dir)
    return discovery.compute_quality_findings(deduped_df, forecast_df)


def export_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales a load would produce: line count, revenue, dates and distinct counts."""
    return discovery.compute_summary_metrics(clean_sales(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales export's duplicate rate and the factor by which revenue is overstated."""
    return duplicates.measure_duplicate_impact(dedup_sales_export(spark, data_dir))


def remaining_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that escaped deduplication due to formatting and may be double-counted."""
    return duplicates.find_duplicate_lines(clean_sales(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls, cardinality, range and padding of every column in both exports."""
    return union_all(
        columns.profile_columns(
            read_table(spark, data_dir, table).drop(SOURCE_ORDER)
        ).select(F.lit(table.name).alias("table_name"), "*")
        for table in (SALES_EXPORT, FORECAST_EXPORT)
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which demographics are null together, to tell a customer segment from random gaps."""
    flag_columns = {
        "name_missing": "customer_name",
        "education_missing": "education",
        "occupation_missing": "occupation",
    }
    patterns_df = columns.profile_null_patterns(
        dedup_sales_export(spark, data_dir), flag_columns, "customer_key"
    )
    return patterns_df.withColumnRenamed("entities", "customers")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per continent, country, brand and category in the sales export."""
    categorical_columns = ["continent", "country_region", "brand", "category"]
    return columns.count_value_frequencies(
        dedup_sales_export(spark, data_dir), categorical_columns
    )


def duplicate_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate of each pair of text columns to detect incorrect source mappings."""
    trimmed_df = trim_text(dedup_sales_export(spark, data_dir))
    return columns.compare_column_pairs(trimmed_df, SALES_EXPORT.text_columns)


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, customers and locations with conflicting attributes in the cleaned sales."""
    return hierarchies.find_hierarchy_conflicts(clean_sales(spark, data_dir))


def approx_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per sales column and for whole rows, without shuffling rows."""
    export_df = read_table(spark, data_dir, SALES_EXPORT)
    return sketches.estimate_distinct_values(export_df.drop(SOURCE_ORDER))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and customers that each account for at least 1% of the raw sales rows."""
    export_df = read_table(spark, data_dir, SALES_EXPORT)
    return sketches.find_heavy_hitters(export_df, ["product_key", "customer_key"])
