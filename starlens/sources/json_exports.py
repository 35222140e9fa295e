"""Read JSON exports: files that each hold one array of records, or one record per line.

Spark's JSON source reads an array in a single task and accepts some malformed arrays, so arrays
are instead read as text and split at every closing brace. This works for any size, indentation and
field order, and for flat records each fragment is one record. Only files with a brace inside a
string or with nested objects need a second read, which reassembles records using running totals.
"""

import re
from typing import Literal, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.json_arrays import parse_object, parse_records
from starlens.functions.text import quoted
from starlens.operators.joins import lookup_join
from starlens.operators.ordering import with_running_total
from starlens.sources.schemas import SOURCE_ORDER, Field, Table
from starlens.sources.workspace import stage, stage_with_totals

ExportFormat = Literal["array", "lines"]

_WHITE_SPACE = " \t\r\n"
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst|zstd)$"
# Increases monotonically within a file, as a task reads fewer fragments than its split has bytes.
_FILE_POSITION_EXPR = (
    f"input_file_block_start() + (monotonically_increasing_id() & {2**33 - 1})"
)


class ExportError(ValueError):
    """An export file is missing, empty or invalid."""


class _ParsedExport(NamedTuple):
    """An export's parsed fragments, per-file validation results and aggregate totals."""

    parsed: DataFrame
    files: DataFrame
    totals: Row


def cast_record_fields(record: Table, struct_expr: str = "record") -> list[Column]:
    """Cast a struct of parsed strings to the record's column types; invalid values become null.

    Integers may be formatted as ``12.0`` or ``1e3``, as some tools do for columns containing nulls.
    """
    return [
        _cast_field(f"{struct_expr}.{quoted(field.label)}", field)
        for field in record.fields
    ]


def _cast_field(text: str, field: Field) -> Column:
    cast_expr = f"try_cast({text} AS {field.type})"
    if field.type in ("int", "bigint"):
        decimal_expr = f"try_cast({text} AS decimal(38, 18))"
        cast_expr = f"coalesce({cast_expr}, if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS {field.type}), NULL))"
    return F.expr(f"{cast_expr} AS {field.name}")


def read_json_export(
    spark: SparkSession, path: str, record: Table, export_format: ExportFormat = "array"
) -> DataFrame:
    """Read a file, directory or glob pattern as typed rows, staged on shared storage.

    ``source_order`` orders rows by file path, then by position within the file. Raises
    ``ExportError`` for a missing or invalid file, a zero-byte array file, or required fields that
    are absent from every record.
    """
    n_files = len(_read_export_text(spark, path)._jdf.inputFiles())
    if not n_files:
        raise ExportError(f"no export at {path}")
    if export_format == "lines":
        lines_df = stage(parse_json_lines(spark, path, record))
        parsed_df, files_df, totals = _validate_files(
            lines_df, record, F.expr("every(is_record)")
        )
    else:
        parsed_df, files_df, totals = _read_arrays(spark, path, record)

    if totals.invalid:
        raise _invalid_format_error(totals.invalid, export_format)
    if export_format == "array" and totals.files < n_files:
        raise ExportError(
            f"empty export file: {_find_empty_file(spark, path, files_df)}"
        )
    if totals.records:
        _check_required_fields(spark, path, totals.always_null)

    file_numbers_df = files_df.select("file_path", "file_number")
    records_df = lookup_join(
        parsed_df.where("is_record"), file_numbers_df, "file_path", spread_by="place"
    )
    order_expr = f"(file_number - 1L) * {2**62 // n_files} + place AS {SOURCE_ORDER}"
    return records_df.selectExpr(order_expr, *record.columns)


def parse_json_lines(spark: SparkSession, path: str, record: Table) -> DataFrame:
    """Parse each non-blank line into typed fields, flagging valid records with ``is_record``."""
    records = parse_records("value", record)
    return (
        _pieces(spark, path, "\n")
        .where(F.col("value").rlike(f"[^{_WHITE_SPACE}]"))
        .withColumn("value", F.expr("'[' || value || ']'"))
        .withColumn(
            "records", F.explode(F.array(F.when(F.is_valid_utf8("value"), records)))
        )
        .select(
            "file_path",
            "place",
            F.expr("array_size(records) <=> 1 AS is_record"),
            *cast_record_fields(record, "get(records, 0)"),
        )
    )


def _invalid_format_error(
    file_path: str, export_format: ExportFormat = "array"
) -> ExportError:
    expected = (
        "one JSON object per line"
        if export_format == "lines"
        else "a JSON array of objects"
    )
    return ExportError(f"not {expected}: {file_path}")


def _read_export_text(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.text(path, recursiveFileLookup=True)
    except AnalysisException as error:
        raise ExportError(f"no export at {path}") from error


def _find_empty_file(spark: SparkSession, path: str, files: DataFrame) -> str:
    """Find a zero-byte file using the file listing, since scans silently skip such files."""
    listing_df = spark.createDataFrame(
        zip(_read_export_text(spark, path).inputFiles()), "file_path string"
    )
    return listing_df.join(files, "file_path", "left_anti").first().file_path


def _pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    return spark.read.text(
        path, lineSep=separator, recursiveFileLookup=True
    ).selectExpr(
        "input_file_name() AS file_path",
        "_metadata.file_size",
        f"{_FILE_POSITION_EXPR} AS place",
        "value",
    )


def _check_required_fields(spark: SparkSession, path: str, labels: list[str]) -> None:
    """Check that each all-null required field appears as a JSON key somewhere in the export."""
    if labels:
        presence_checks = (
            F.bool_or(F.col("value").rlike(rf'"{re.escape(name)}"\s*:'))
            for name in labels
        )
        found = _pieces(spark, path, "}").agg(*presence_checks).first()
        if missing := [
            name for name, is_present in zip(labels, found) if not is_present
        ]:
            raise ExportError(f"no record of {path} has {', '.join(missing)}")


def _validate_files(
    parsed_df: DataFrame, record: Table, is_valid: Column
) -> _ParsedExport:
    """Number files in path order; report the first invalid file and all-null required fields."""
    # One complete record proves no required field is all null, avoiding a full scan to count values.
    not_null_conditions = [f"{field.name} IS NOT NULL" for field in record.required]
    complete_df = parsed_df.where(" AND ".join(["is_record", *not_null_conditions]))
    fields_to_check = record.required if complete_df.isEmpty() else []
    counts = {"records": F.count_if("is_record")}
    counts |= {field.name: F.count(field.name) for field in fields_to_check}
    files_df, totals = stage_with_totals(
        parsed_df.groupBy("file_path")
        .agg(
            is_valid.alias("sound"),
            F.max("place").alias("last_place"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn("file_number", F.row_number().over(Window.orderBy("file_path"))),
        {
            "files": F.count("*"),
            "invalid": F.expr("min(if(NOT sound, file_path, NULL))"),
            **{name: F.sum(name) for name in counts},
        },
    )
    always_null = [field.label for field in fields_to_check if not totals[field.name]]
    return _ParsedExport(parsed_df, files_df, Row(**totals, always_null=always_null))


def _read_arrays(spark: SparkSession, path: str, record: Table) -> _ParsedExport:
    # A trailing brace produces no extra fragment, so detect it from the file size.
    has_trailing_brace = F.expr("sum(bytes) = max(file_size)") & ~F.col(
        "file_path"
    ).rlike(_COMPRESSED)
    bracket_check = """max(place) FILTER (WHERE opens) <=> min(place)
        AND min(place) FILTER (WHERE closes) <=> max(place)"""
    is_valid = (
        F.expr(f"every(is_record OR closes) AND {bracket_check}") & ~has_trailing_brace
    )

    fragments_df = _pieces(spark, path, "}")
    first_pass = _validate_files(
        stage(_parse_fragments(fragments_df, record)), record, is_valid
    )
    if not first_pass.totals.invalid:
        return first_pass
    failed_files_df = first_pass.files.where("NOT sound").select(
        "file_path", "last_place"
    )
    reparsed_df = stage(
        _parse_fragments(
            _reassemble_records(stage(fragments_df.join(failed_files_df, "file_path"))),
            record,
        )
    )
    valid_df = first_pass.parsed.join(failed_files_df, "file_path", "left_anti")
    return _validate_files(valid_df.unionByName(reparsed_df), record, is_valid)


def _parse_fragments(fragments_df: DataFrame, record: Table) -> DataFrame:
    """Parse array fragments into typed fields and validation flags.

    A valid fragment is either ``[`` or ``,`` followed by an object without its closing brace, or
    the end of the array.
    """
    prefix = F.translate(F.substring_index("value", "{", 1), _WHITE_SPACE, "")
    object_json = F.expr(
        "if(is_valid_utf8(value), substring(value, brace) || '}', NULL)"
    )
    return (
        fragments_df.withColumns({"lead": prefix, "brace": F.instr("value", "{")})
        .withColumn("record", F.explode(F.array(parse_object(object_json, record))))
        .select(
            "file_path",
            "file_size",
            "place",
            F.expr("octet_length(value) + 1 AS bytes"),
            F.expr("lead IN ('[', '[]') AS opens"),
            F.expr("brace = 0 AND lead IN (']', '[]') AS closes"),
            F.expr(
                "brace > 0 AND lead IN ('[', ',') AND record IS NOT NULL AND record.corrupt IS NULL"
            ).alias("is_record"),
            *cast_record_fields(record),
        )
    )


def _reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Concatenate fragments up to each unquoted brace that closes a top-level record."""

    def with_cumulative_sum(
        df: DataFrame, output_col: str, step_expr: str
    ) -> DataFrame:
        steps_df = df.withColumn("step", F.expr(step_expr))
        return with_running_total(
            steps_df, ["file_path", "place"], "step", "row", output_col
        ).drop("row")

    delimiters_df = fragments_df.withColumn(
        "marks", F.regexp_replace("value", r'(?s)\\.?|[^"{\\]+', "")
    )
    quote_counts_df = with_cumulative_sum(
        delimiters_df, "quotes", "length(replace(marks, '{'))"
    )
    opening_braces = (
        """regexp_replace(repeat('"', (quotes - step) % 2) || marks, '"[{]*"?', '')"""
    )
    closing_count = "int(quotes % 2 = 0 AND place < last_place)"
    depths_df = with_cumulative_sum(
        quote_counts_df, "depth", f"length({opening_braces}) - {closing_count}"
    )
    ends_record = "depth = 0 AND quotes % 2 = 0"
    # Running totals carry across files, so only the first unbalanced file is known to be malformed.
    unbalanced_df = depths_df.where(f"place = last_place AND NOT ({ends_record})").agg(
        F.min("file_path")
    )
    if file_path := unbalanced_df.first()[0]:
        raise _invalid_format_error(file_path)
    return (
        with_cumulative_sum(depths_df, "ended", f"int({ends_record})")
        .groupBy("file_path", "file_size", F.expr("ended - step AS number"))
        .agg(F.expr("sort_array(collect_list(struct(place, value))) AS parts"))
        .selectExpr(
            "*", "parts[0].place AS place", "array_join(parts.value, '}') AS value"
        )
    )
