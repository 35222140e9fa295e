"""Validate and parse landed export files, one per row. Deliveries are loaded all-or-nothing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.json_arrays import parse_records, record_field_names
from starlens.functions.money import divide_or_zero
from starlens.operators.joins import lookup_join
from starlens.operators.reshape import union_all
from starlens.sources.json_exports import cast_record_fields
from starlens.sources.schemas import EXPORT_FILES, FORECAST_RECORD, SALES_RECORD, Table
from starlens.sources.tables import create_local_dataframe, read_table
from starlens.sources.workspace import checkpoint, stage


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed files, repartitioning if the scan has fewer partitions than there are cores.

    Input splits are based on stored size, which understates the work for highly compressed JSON.
    """
    files = read_table(spark, folder, EXPORT_FILES)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, "file_id")
        if files.rdd.getNumPartitions() < parallelism
        else files
    )


def file_status(is_valid: Column) -> Column:
    """Return ``missing`` if ``file_text`` is null, otherwise ``ok`` or ``invalid``."""
    return (
        F.when(F.isnull("file_text"), "missing")
        .when(is_valid, "ok")
        .otherwise("invalid")
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each file's status, record count, distinct field count and delivery validity."""
    file_stats = checkpoint(
        files.withColumn("names", record_field_names("file_text")).select(
            "file_id",
            "delivery_id",
            "file_path",
            file_status(F.isnotnull("names")).alias("status"),
            F.expr("bigint(array_size(names)) AS record_count"),
            F.expr("array_size(array_distinct(flatten(names))) AS field_count"),
        )
    )
    delivery_status = file_stats.groupBy("delivery_id").agg(
        F.expr("every(status = 'ok') AS delivery_ok")
    )
    report = lookup_join(
        file_stats, delivery_status, "delivery_id", spread_by="file_id"
    )
    return report.select(*file_stats.columns, "delivery_ok")


def profile_field_usage(
    files: DataFrame, datasets: Sequence[Table] = (SALES_RECORD, FORECAST_RECORD)
) -> DataFrame:
    """Count the records in valid files that contain each field, with its first and last delivery.

    A load silently reads absent fields as null and skips undeclared ones. This report exposes such
    schema drift: a field renamed upstream appears as one ``sometimes_absent`` and one ``undeclared``.
    """
    # Also count every record under a null field name to get each dataset's total.
    field_counts = checkpoint(
        files.withColumn("names", F.explode(record_field_names("file_text")))
        .withColumn(
            "field_name", F.expr("explode(array_union(names, array(string(NULL))))")
        )
        .groupBy("dataset", "field_name")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(delivery_id) AS first_delivery"),
            F.expr("max(delivery_id) AS last_delivery"),
        )
    )
    totals = field_counts.where("field_name IS NULL").selectExpr(
        "dataset", "records AS all_records"
    )
    declared_fields = create_local_dataframe(
        files.sparkSession,
        [
            (dataset.name, label, True)
            for dataset in datasets
            for label in dataset.labels
        ],
        "dataset string, field_name string, declared boolean",
    )
    status = """
        CASE WHEN declared IS NULL THEN 'undeclared'
             WHEN records = 0 THEN 'always_absent'
             WHEN records < all_records THEN 'sometimes_absent'
             ELSE 'always_present' END
    """
    return (
        union_all([field_counts.where("field_name IS NOT NULL"), declared_fields])
        .groupBy("dataset", "field_name")
        .agg(
            F.expr("bool_or(declared) AS declared"),
            F.expr("coalesce(sum(records), 0) AS records"),
            F.expr("min(first_delivery) AS first_delivery"),
            F.expr("max(last_delivery) AS last_delivery"),
        )
        .join(totals, "dataset", "left")
        .withColumns(
            {
                "record_share": divide_or_zero("records", "all_records"),
                "status": F.expr(status),
            }
        )
        .drop("declared", "all_records")
    )


def parse_files(files: DataFrame, record_schema: Table) -> DataFrame:
    """Parse every file once, and stage the typed records of one dataset instead of the raw text.

    ``is_valid`` indicates whether the row's file is present and valid. A file that yields no
    records produces one row with a null ``record_number``.
    """
    dataset_records = F.when(F.col("dataset") == record_schema.name, F.col("records"))
    return stage(
        files.withColumn("records", parse_records("file_text", record_schema))
        .select(
            "*", F.isnotnull("records").alias("is_valid"), dataset_records.alias("own")
        )
        .select("*", F.posexplode_outer("own").alias("position", "record"))
        .select(
            "file_id",
            "delivery_id",
            "is_valid",
            F.expr("position + 1 AS record_number"),
            *cast_record_fields(record_schema),
        )
    )


def validate_deliveries(parsed_files: DataFrame) -> DataFrame:
    """Return each delivery's record count and whether all its files are present and valid."""
    return parsed_files.groupBy("delivery_id").agg(
        F.expr("every(is_valid) AS delivery_ok"),
        F.expr("count(record_number) AS records"),
    )


def get_valid_delivery_records(parsed_files: DataFrame) -> DataFrame:
    """Return the records of valid deliveries, anti-joining against only the rejected IDs."""
    rejected_ids = stage(
        parsed_files.where("NOT is_valid").select("delivery_id").distinct()
    )
    records = parsed_files.where("record_number IS NOT NULL").drop("is_valid")
    return records.join(rejected_ids, "delivery_id", "left_anti").select(
        records.columns
    )


def extract_records(files: DataFrame, record_schema: Table) -> DataFrame:
    """Extract one dataset's typed raw records from valid deliveries, numbered within each file."""
    return get_valid_delivery_records(parse_files(files, record_schema)).drop(
        "delivery_id"
    )
