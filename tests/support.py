"""Test helpers for comparing results, collecting stage metrics and overriding Spark config."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from typing import NamedTuple

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starlens.catalog import with_dependencies
from starlens.sources.tables import create_local_dataframe
from tests.datasets import TABLES

# Make small tables use the same execution paths as large ones by disabling automatic broadcast
# joins and shuffle partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StageRowCounts(NamedTuple):
    """File input and shuffle write row counts for a Spark stage."""

    read: int
    shuffled: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageRowCounts]]:
    """Yield a list that is populated on exit with row counts for each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session, Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = status_store.lastStageAttempt(stage_id)
            stages.append(
                StageRowCounts(stage.inputRecords(), stage.shuffleWriteRecords())
            )
    assert stages


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a test DataFrame with three partitions. Single-column rows may be scalars."""
    records = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_local_dataframe(spark, records, schema).repartition(3)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without capturing stdout, which is not thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(with_dependencies(query)).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamp columns cast to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        normalized_columns = [
            (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for column in table.columns
        ]
        table = zip(*(column.to_pylist() for column in normalized_columns))
    return sorted(table, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results match, ignoring row order and floating-point rounding error."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that column names, normalized types and rows match the named SQL file's result."""
    expected = run_sql(data_dir, f"-- uses: {query_name}\nFROM {query_name}")
    actual = df.toArrow()
    assert list(map(_format_field, actual.schema)) == list(
        map(_format_field, expected.schema)
    )
    assert_same_rows(actual, expected)


def _format_field(field: pa.Field) -> str:
    """Format a field's name and type, omitting widths that differ between Spark and DuckDB."""
    dtype = field.type
    if pa.types.is_integer(dtype) or pa.types.is_decimal(dtype):
        return f"{field.name}: exact to {getattr(dtype, 'scale', 0)} places"
    return f"{field.name}: {'timestamp' if pa.types.is_timestamp(dtype) else dtype}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [(value is not None, value) for value in map(_mask_float, row)]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats


def _mask_float(value: object) -> object:
    return None if isinstance(value, float) else value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
