"""Updates to a stored star schema avoid redundant scans. All exports are synthetic."""

import pytest
from pyspark.sql import functions as F

from starlens.functions.text import row_hash
from starlens.operators.joins import find_hot_keys
from starlens.plans.incremental.facts import (
    compute_export_fingerprint,
    stage_sales_export,
)
from starlens.plans.incremental.star_load import apply_exports
from starlens.sources.schemas import FORECAST_EXPORT, MART, SALES_EXPORT
from starlens.sources.store import open_store
from starlens.sources.tables import read_table
from starlens.star import copy_star, read_star
from tests.datasets import write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    settings,
    stages_run,
)

SALES_ROW = {
    "product_key": 1,
    "customer_key": 1,
    "order_date": "3/2/2009",
    "net_price": 4.0,
}


def test_new_and_replayed_exports_are_scanned_once(spark, empty_folder, tmp_path):
    rows = [
        SALES_ROW | {"source_order": i, "quantity": 1.0 + i % 50} for i in range(700)
    ]
    folder = write_tables(tmp_path, {"sales_export": rows})
    sales, forecast = (
        read_table(spark, folder, table) for table in (SALES_EXPORT, FORECAST_EXPORT)
    )
    store = copy_star(open_store(spark, None), empty_folder, MART)
    with stages_run(spark) as initial_stages:
        result = apply_exports(store, sales, forecast)
    with stages_run(spark) as replay_stages:
        assert apply_exports(store, sales, forecast) == result
    assert [stage.shuffled for stage in initial_stages if stage.read == 700] == [50]
    assert [stage.shuffled for stage in replay_stages if stage.read == 700] == [1]

    apply_exports(store, sales.where("quantity <= 10"), forecast)
    assert store.read("fact_sales").count() == 60


def test_staging_returns_export_fingerprint(spark, any_folder):
    df = read_table(spark, any_folder, SALES_EXPORT)
    row_count, digest = df.selectExpr(
        "count(*)", f"hex(bit_xor({row_hash(df.columns)}))"
    ).head()
    staged_df, fingerprint = stage_sales_export(df.repartition(3))
    assert fingerprint == compute_export_fingerprint(df) == f"{row_count}-{digest}"
    assert_matches_sql(staged_df, any_folder, "clean_sales")


def test_fingerprint_includes_rejected_and_duplicate_rows(spark, awkward_folder):
    sales = read_table(spark, awkward_folder, SALES_EXPORT)
    for df in (sales.where("quantity <= 0"), sales.union(sales.where("quantity > 1"))):
        assert stage_sales_export(df)[1] == compute_export_fingerprint(df)


def test_fingerprint_ignores_metrics_that_double_count_a_task(spark, awkward_folder):
    df = read_table(spark, awkward_folder, SALES_EXPORT)
    metrics_with_retry = {"rows": 1, "digest": "0", "tasks": [0, 1, 0]}
    assert compute_export_fingerprint(
        df, metrics_with_retry
    ) == compute_export_fingerprint(df)


def test_large_dimension_joins_share_one_fact_sample(spark, awkward_folder):
    star = read_star(spark, awkward_folder)
    expected = star.lines("city", "brand").toArrow()
    with settings(spark, LARGE_DATA_CONF):
        with stages_run(spark) as stages:
            joined_df = star.lines("city", "brand")
        assert_same_rows(joined_df.select(expected.column_names), expected)
    assert sum(stage.read for stage in stages) == star.sales.count()


def test_shared_sample_finds_hot_keys_per_column(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 5 = 0, 7, id) a", "if(id % 2 = 0, NULL, id) b"
    )
    all_hot_keys = find_hot_keys(df, "a", "b")
    for column, hot_key in {"a": 7, "b": None}.items():
        column_hot_keys = all_hot_keys.where(F.col("_column") == column)
        assert [row.a for row in column_hot_keys.collect()] == [hot_key]
        assert_same_rows(column_hot_keys, find_hot_keys(df, column))
