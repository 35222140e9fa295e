"""Convert landed JSON arrays to typed JSON Lines, a splittable format for parallel reads."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.json_arrays import parse_records, record_field_names
from starlens.operators.joins import lookup_join
from starlens.operators.reshape import union_all
from starlens.plans.loading.deliveries import file_status
from starlens.sources.json_exports import parse_json_lines, cast_record_fields
from starlens.sources.publishing import publish
from starlens.sources.schemas import FORECAST_RECORD, SALES_RECORD, Field, Table
from starlens.sources.workspace import stage

# Required key columns per dataset; the maximum of the last one is reported as `max_key`.
_REQUIRED_KEYS = {
    SALES_RECORD: ["product_key", "customer_key"],
    FORECAST_RECORD: ["forecast_year"],
}
_LINEAGE_FIELDS = Field("file_id", "bigint", "FileId"), Field(
    "record_number", "int", "RecordNumber"
)


def convert_deliveries(files: DataFrame, output: str) -> DataFrame:
    """Publish ``sales`` and ``forecast`` as JSON Lines and read them back for a per-file report.

    A delivery is ``accepted`` unless one of its files is missing, invalid, or ``incomplete`` (a
    required field is absent from all records); such files are listed in ``bad_files``. Records
    keep their file ID and position and are written in that order, so ``output`` is ready to load.
    """
    spark = files.sparkSession
    files = files.where(
        F.col("dataset").isin([record.name for record in _REQUIRED_KEYS])
    )
    file_statuses = _validate_files(files)
    accepted = files.join(file_statuses.where("accepted"), "file_id", "left_semi")
    writers = {
        record.name: partial(_write_lines, accepted, record)
        for record in _REQUIRED_KEYS
    }
    bad_files = file_statuses.where("status != 'ok'").drop("accepted")
    publish(spark, output, writers | {"bad_files.parquet": bad_files.write.parquet})

    written = union_all(
        parse_json_lines(
            spark, f"{output}/{record.name}", _with_lineage_fields(record)
        ).selectExpr(
            "file_id", f"if({keys[0]} IS NOT NULL, bigint({keys[-1]}), NULL) AS key"
        )
        for record, keys in _REQUIRED_KEYS.items()
    )
    counts = written.groupBy("file_id").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(key) AS keyed_lines"),
        F.expr("max(key) AS max_key"),
    )
    report = file_statuses.drop("file_path").join(counts, "file_id", "left")
    return report.fillna(0, ["line_count", "keyed_lines"])


def _with_lineage_fields(record: Table) -> Table:
    return Table(record.name, *_LINEAGE_FIELDS, *record.fields)


def _missing_required_fields(record: Table) -> Column:
    required = F.lit(sorted(field.label for field in record.required))
    return F.when(
        F.col("dataset") == record.name, F.array_except(required, F.flatten("names"))
    )


def _validate_files(files: DataFrame) -> DataFrame:
    missing_names = F.array_join(
        F.coalesce(*map(_missing_required_fields, _REQUIRED_KEYS)), ","
    )
    missing_fields = F.when(
        F.array_size("names") > 0, F.nullif(missing_names, F.lit(""))
    )
    status = F.when(missing_fields.isNotNull(), "incomplete")
    inspected = stage(
        files.withColumn("names", record_field_names("file_text")).select(
            "file_id",
            "delivery_id",
            "dataset",
            "file_path",
            status.otherwise(file_status(F.isnotnull("names"))).alias("status"),
            missing_fields.alias("missing_fields"),
        )
    )
    deliveries = inspected.groupBy("delivery_id").agg(
        F.expr("every(status = 'ok') AS accepted")
    )
    validated = lookup_join(inspected, deliveries, "delivery_id", spread_by="file_id")
    return stage(validated.select(*inspected.columns, "accepted"))


def _write_lines(files: DataFrame, record: Table, path: str) -> None:
    records = F.posexplode(parse_records("file_text", record)).alias(
        "position", "record"
    )
    (
        files.where(F.col("dataset") == record.name)
        .select("file_id", "file_text")
        .repartitionByRange("file_id")
        .sortWithinPartitions("file_id")
        .select("file_id", records)
        .select("file_id", F.col("position") + 1, *cast_record_fields(record))
        .toDF(*_with_lineage_fields(record).labels)
        .write.json(path, ignoreNullFields=False)
    )
