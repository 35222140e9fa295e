"""Tests for the physical plan properties that jobs need to scale to a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from starlens.catalog import discover_queries
from starlens.operators import joins
from starlens.sources.workspace import (
    CHECKPOINT_SETTING,
    scratch_folder,
    stage,
    new_work_folder,
)
from starlens.star import read_star
from tests.datasets import write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)

QUERIES = discover_queries()


@pytest.fixture
def large_plan(spark, awkward_folder):
    with settings(spark, LARGE_DATA_CONF):
        yield lambda name: get_physical_plan(QUERIES[name](spark, awkward_folder))


def operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_shuffles_once_and_parses_only_distinct_rows(large_plan):
    plan = large_plan("clean_sales")
    nodes = operators(plan)
    assert nodes.count("Exchange") == 1
    assert (
        nodes.index("HashAggregate") < nodes.index("Exchange") < nodes.index("Generate")
    )
    assert plan.count("RLIKE") == 1


def test_dimension_build_prunes_unused_columns(large_plan):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", large_plan("build_dim_product"))
    assert "product_name" in read_schema and "customer" not in read_schema


def test_year_slicer_is_pushed_down_to_fact_scan(large_plan):
    assert "GreaterThanOrEqual(date_key," in large_plan("sliced_sales")


def test_fact_is_aggregated_before_large_dimension_join(large_plan):
    nodes = operators(large_plan("monthly_comparison"))
    assert (
        nodes.index("HashAggregate")
        < nodes.index("Exchange")
        < nodes.index("SortMergeJoin")
    )


def test_fact_is_aggregated_between_large_dimension_joins(large_plan):
    nodes = operators(large_plan("sales_growth"))
    first_join, second_join = (
        i for i, node in enumerate(nodes) if node == "SortMergeJoin"
    )
    assert "HashAggregate" in nodes[first_join:second_join]


def test_hot_keys_are_computed_once_per_star_schema(spark, awkward_folder, monkeypatch):
    calls, original_fn = [], joins.find_hot_keys
    monkeypatch.setattr(
        joins, "find_hot_keys", lambda *args: calls.append(args) or original_fn(*args)
    )
    star = read_star(spark, awkward_folder)
    with settings(spark, LARGE_DATA_CONF):
        star.lines("city")
        star.purchases().sales_by(["country_region", "brand"])
    assert len(calls) == 1


@pytest.mark.parametrize("name", ["extract_sales_json", "extract_forecast_json"])
def test_raw_json_is_dropped_before_validation_anti_join(large_plan, name):
    plan = large_plan(name)
    assert "LeftAnti" in plan and "file_text" not in plan


def test_only_small_dimensions_are_broadcast(spark, awkward_folder):
    assert "SortMergeJoin" not in get_physical_plan(
        QUERIES["sales_growth"](spark, awkward_folder)
    )
    with settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(QUERIES["sales_growth"](spark, awkward_folder))
    assert operators(plan).count("SortMergeJoin") == 2


def test_selective_slicer_enables_broadcast_of_large_dimension(spark, tmp_path):
    customers = [{"customer_key": key, "city": f"City {key}"} for key in range(50_000)]
    sales = [{"sales_key": key, "customer_key": key} for key in range(50_000)]
    tables = {"mart_customer": customers, "mart_sales": sales}
    star = read_star(spark, write_tables(tmp_path, tables))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        assert "SortMergeJoin" in get_physical_plan(star.lines("city"))
        filtered_df = star.lines(slicers={"city": ["City 7"]})
        assert "SortMergeJoin" not in get_physical_plan(filtered_df)
        assert [row.sales_key for row in filtered_df.collect()] == [7]


@pytest.mark.parametrize(
    "name", ["top_products", "cross_filter_products", "cross_filter_customers"]
)
def test_rankings_shuffle_only_top_n_per_partition(large_plan, name):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*, 10, Partial", large_plan(name)
    )


def test_work_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_work_folder(spark, "test")


def test_scratch_folder_cleanup_deletes_only_its_own_tables(spark):
    with scratch_folder(spark) as scratch_dir:
        result_df = stage(stage(spark.range(3), scratch_dir))
    assert not Path(scratch_dir.removeprefix("file:")).exists()
    assert result_df.count() == 3


def test_work_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_work_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "test")


def test_kpi_summary_is_complete_with_multiple_country_batches(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr("starlens.plans.dashboard.cards._COUNTRIES_PER_LIST", 1)
    with settings(spark, LARGE_DATA_CONF):
        kpi_df = QUERIES["kpi_summary"](spark, awkward_folder)
        assert_matches_sql(kpi_df, awkward_folder, "kpi_summary")
