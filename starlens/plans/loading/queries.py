"""Load jobs that run on the tables in a data folder.

Jobs that write data accept an ``output`` folder, which defaults to a new one on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from starlens.plans.cleaning.queries import clean_forecast
from starlens.plans.cleaning.sales import clean_sales_export, hash_unused_columns
from starlens.plans.loading import deliveries, json_lines, star_files, warehouse
from starlens.plans.measures.forecast import compare_to_forecast
from starlens.plans.modelling.assembly import PLANNING_COLUMNS, build_planning_star
from starlens.sources.publishing import publish_table
from starlens.sources.schemas import FORECAST_RECORD, MART, SALES_EXPORT, SALES_RECORD
from starlens.sources.tables import read_table
from starlens.sources.workspace import new_work_folder
from starlens.star import read_star, read_star_csv


def exports_to_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales to forecast by country and year, directly from the two raw exports."""
    export = hash_unused_columns(
        read_table(spark, folder, SALES_EXPORT), PLANNING_COLUMNS
    )
    star = build_planning_star(
        clean_sales_export(export), clean_forecast(spark, folder)
    )
    return compare_to_forecast(star, ["country_region", "calendar_year"])


def check_export_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each landed file and its delivery, and write failing paths to ``bad_files``."""
    files = deliveries.inspect_files(deliveries.read_files(spark, folder))
    bad_files = files.where("status != 'ok'").select(
        "file_id", "delivery_id", "file_path", "status"
    )
    publish_table(
        output or new_work_folder(spark, "file-check"), "bad_files", bad_files
    )
    return files.drop("file_path")


def export_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift per dataset: JSON fields that are absent, sporadic or extra."""
    return deliveries.profile_field_usage(deliveries.read_files(spark, folder))


def extract_sales_json(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed raw sales records and their file positions from all valid deliveries."""
    return deliveries.extract_records(
        deliveries.read_files(spark, folder), SALES_RECORD
    )


def extract_forecast_json(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed raw forecast records and their file positions from all valid deliveries."""
    return deliveries.extract_records(
        deliveries.read_files(spark, folder), FORECAST_RECORD
    )


def convert_to_json_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert complete deliveries to typed JSON Lines and report on every landed file."""
    output = output or new_work_folder(spark, "json-lines")
    return json_lines.convert_deliveries(deliveries.read_files(spark, folder), output)


def publish_star_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the stored star schema as CSV, then read it back and profile every column."""
    output = output or new_work_folder(spark, "star-csv")
    star_files.write_star_csv(read_star(spark, folder), output, MART)
    return star_files.profile_star_columns(read_star_csv(spark, output, MART), MART)


def load_warehouse_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the stored star with foreign keys enforced, and count loaded and quarantined rows."""
    output = output or new_work_folder(spark, "warehouse")
    return warehouse.load_warehouse(
        read_star(spark, folder), output, database
    ).summary()
