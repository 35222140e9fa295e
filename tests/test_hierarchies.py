"""Test detection of dimension members with conflicting attributes. All rows are synthetic."""

import pytest

from starlens.plans.profiling.hierarchies import find_hierarchy_conflicts
from starlens.sources.schemas import SALES_EXPORT
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    settings,
    stages_run,
)


def create_sales_export_df(spark, records):
    indexed_records = [
        {"source_order": index} | record for index, record in enumerate(records)
    ]
    rows = [tuple(map(record.get, SALES_EXPORT.columns)) for record in indexed_records]
    return create_df(spark, SALES_EXPORT.ddl, rows)


def test_keys_without_conflicts_are_not_shuffled_per_attribute(spark):
    customers = [{"customer_key": key, "city": "Aville"} for key in range(1000)]
    sales_df = create_sales_export_df(
        spark, [*customers, {"customer_key": 7, "city": "Beeton"}]
    )
    with settings(spark, LARGE_DATA_CONF), stages_run(spark) as stages:
        conflicts = find_hierarchy_conflicts(sales_df).toArrow()
    assert_same_rows(conflicts, [("customer_key", "city", "7", 2, "Aville", 1)])
    assert sum(stage.shuffled for stage in stages) < 5 * len(customers)


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_conflict_counts_include_null_keys_null_parents_and_duplicates(spark, changes):
    duplicate = {"source_order": 50, "product_key": 1, "brand": ""}
    records = [
        {"product_key": 1, "customer_key": 1, "city": "Aville", "state_name": "North"},
        {"product_key": 2, "customer_key": 2, "city": "Aville", "state_name": "South"},
        {"city": "Aville", "subcategory": "Lamps", "category": "Home"},
        {"subcategory": "Lamps", "category": "home", "customer_name": "Nobody"},
        {},
        duplicate,
        duplicate,
    ]
    expected = [
        ("product_key", "brand", "1", 2, None, 2),
        ("city", "state_name", "Aville", 3, "North", 2),
        ("subcategory", "category", "Lamps", 2, "Home", 1),
    ]
    with settings(spark, changes):
        assert_same_rows(
            find_hierarchy_conflicts(create_sales_export_df(spark, records)), expected
        )
        assert find_hierarchy_conflicts(create_sales_export_df(spark, [])).isEmpty()
