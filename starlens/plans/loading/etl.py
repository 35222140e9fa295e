"""End-to-end ETL: extract and clean two JSON exports, build and validate the star, write CSV."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from starlens.concurrency import run_concurrently
from starlens.functions.money import TOTAL_TYPE
from starlens.plans.cleaning.forecast import normalize_forecast
from starlens.plans.cleaning.reconciliation import (
    Counts,
    forecast_metrics,
    reconcile_rows,
    sales_metrics,
    with_reject_reason,
)
from starlens.plans.cleaning.sales import (
    REJECT_REASONS,
    check_color_redundancy,
    color_redundancy_counts,
    distinct_rows,
    tidy,
    clean_sales_lines,
)
from starlens.plans.loading.star_files import write_star_csv
from starlens.plans.modelling.assembly import build_star
from starlens.plans.validation.integrity import ValidationError, get_failed_checks
from starlens.plans.validation.totals import compute_table_totals
from starlens.session import with_small_splits
from starlens.sources.files import Folder, new_run_id
from starlens.sources.json_exports import ExportFormat, read_json_export
from starlens.sources.schemas import FORECAST_RECORD, MODEL, SALES_RECORD, Table
from starlens.sources.tables import create_local_dataframe
from starlens.sources.workspace import stage_with_totals
from starlens.star import Star

logger = logging.getLogger(__name__)

# Glob patterns matching each export's files or folders within the input folder.
SALES_FILES = "[Ss]ales*"
FORECAST_FILES = "[Ff]orecast*"

# Keep splits small: each task holds its split's distinct rows in memory while deduplicating.
_SPLIT_BYTES = 16 * 2**20
_WARNING_METRICS = {*REJECT_REASONS, "flagged", "color_mismatch"}
_SUMMARY_SCHEMA = f"table_name string, row_count bigint, column_count int, total {TOTAL_TYPE}, written boolean"


class RunLog:
    """Structured per-stage log of one ETL run. Entries are also sent to the Python logger."""

    def __init__(self) -> None:
        self.lines: list[str] = []

    def add(self, stage_name: str, level: int = logging.INFO, **fields: object) -> None:
        """Record one event."""
        header = {"time": datetime.now(UTC), "level": logging.getLevelName(level)}
        self.lines.append(
            json.dumps({**header, "stage": stage_name, **fields}, default=str)
        )
        logger.log(level, "%s: %s", stage_name, json.dumps(fields, default=str))


@contextmanager
def _open_run_log(spark: SparkSession, output: str) -> Iterator[RunLog]:
    """Yield a run log and write it to ``<output>/_logs`` on exit, even if the run fails."""
    log = RunLog()
    try:
        yield log
    except Exception as error:
        log.add("abort", logging.ERROR, error=str(error))
        raise
    finally:
        Folder(spark, output).write_text(
            f"_logs/{new_run_id()}.jsonl", "\n".join(log.lines) + "\n"
        )


class LoadResult(NamedTuple):
    """Result of an ETL run: a summary row per table and a violation count per failed check."""

    tables: DataFrame
    failures: dict[str, int]


def run_etl(
    spark: SparkSession, source: str, output: str, export_format: ExportFormat = "array"
) -> DataFrame:
    """Load the exports in ``source`` into seven CSV tables in ``output`` and return a summary.

    Raises ``ExportError`` if a file is missing, empty or invalid, or no record has a required
    field, and ``ValidationError`` if validation fails. Both leave existing output untouched.
    """
    result = attempt_etl(spark, source, output, export_format)
    if result.failures:
        raise ValidationError(result.failures)
    return result.tables


def attempt_etl(
    spark: SparkSession, source: str, output: str, export_format: ExportFormat = "array"
) -> LoadResult:
    """Run the ETL like ``run_etl``, but return validation failures instead of raising."""
    with _open_run_log(spark, output) as log:
        log.add("extract", source=source)
        small_split_session = with_small_splits(spark, _SPLIT_BYTES)
        sales, forecast, metrics = _extract(small_split_session, source, export_format)
        _audit_cleaning(log, sales, forecast, metrics)
        star = build_star(clean_sales_lines(sales), forecast)
        steps = {
            "tables": partial(_summarize_tables, log, star),
            "failures": partial(_validate, log, star),
        }
        tables, failures = run_concurrently(spark, steps).values()
        if not failures:
            write_star_csv(star, output)
            log.add(
                "write",
                output=output,
                row_count=sum(table.row_count for table in tables),
            )

    column_counts = {table.name: len(table.columns) for table in MODEL.values()}
    summary = [
        (
            row.table_name,
            row.row_count,
            column_counts[row.table_name],
            row.total,
            not failures,
        )
        for row in tables
    ]
    return LoadResult(create_local_dataframe(spark, summary, _SUMMARY_SCHEMA), failures)


def _extract(
    spark: SparkSession, source: str, export_format: ExportFormat
) -> tuple[DataFrame, DataFrame, dict[str, Counts]]:
    """Parse both exports once, then deduplicate, normalize and stage them, collecting metrics."""

    def read_deduplicated(pattern: str, schema: Table) -> DataFrame:
        return distinct_rows(
            read_json_export(spark, f"{source}/{pattern}", schema, export_format)
        )

    staged = run_concurrently(
        spark,
        {
            "sales": lambda: stage_with_totals(
                with_reject_reason(tidy(read_deduplicated(SALES_FILES, SALES_RECORD))),
                sales_metrics() | color_redundancy_counts(),
            ),
            "forecast": lambda: stage_with_totals(
                normalize_forecast(read_deduplicated(FORECAST_FILES, FORECAST_RECORD)),
                forecast_metrics(),
            ),
        },
    )
    (sales, sales_counts), (forecast, forecast_counts) = staged.values()
    return sales, forecast, {"sales": sales_counts, "forecast": forecast_counts}


def _audit_cleaning(
    log: RunLog, sales: DataFrame, forecast: DataFrame, metrics: dict[str, Counts]
) -> None:
    counts = reconcile_rows(sales, forecast, metrics).collect()
    # Color is not loaded into any table. If it diverges from subcategory, consider modelling it.
    color_metric = (
        "sales",
        "color_mismatch",
        check_color_redundancy(sales, metrics["sales"]).mismatches,
    )
    for dataset, metric, row_count in [*counts, color_metric]:
        level = (
            logging.WARNING
            if row_count and metric in _WARNING_METRICS
            else logging.INFO
        )
        log.add("clean", level, dataset=dataset, metric=metric, row_count=row_count)


def _summarize_tables(log: RunLog, star: Star) -> list[Row]:
    tables = compute_table_totals(star, MODEL).collect()
    for table in tables:
        log.add("model", **table.asDict())
    return tables


def _validate(log: RunLog, star: Star) -> dict[str, int]:
    failures = get_failed_checks(star)
    for check, violations in failures.items():
        log.add("validate", logging.ERROR, check_name=check, violations=violations)
    if not failures:
        log.add("validate", passed=True)
    return failures
