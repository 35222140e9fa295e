"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starlens.plans.analysis.queries import (
    approx_active_customers,
    approx_amount_quantiles,
)
from starlens.plans.profiling.queries import approx_export_profile, approx_heavy_hitters
from tests.support import assert_same_rows, to_sorted_rows, run_sql


def assert_counts_close(estimated, exact):
    """Assert that the last column is within 5% or 2 of the exact count and all others match."""
    estimated, exact = to_sorted_rows(estimated), to_sorted_rows(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    expected_counts = pytest.approx([row[-1] for row in exact], rel=0.05, abs=2)
    assert [row[-1] for row in estimated] == expected_counts


def test_approx_distinct_counts_are_within_tolerance(spark, any_folder):
    exact_sql = """-- uses: column_profile, duplicate_profile
        SELECT column_name, row_count - null_count, distinct_count FROM column_profile
        WHERE table_name = 'sales_export'
        UNION ALL SELECT '*', raw_rows, distinct_rows FROM duplicate_profile
    """
    assert_counts_close(
        approx_export_profile(spark, any_folder), run_sql(any_folder, exact_sql)
    )


def test_approx_active_customers_are_within_tolerance(spark, any_folder):
    exact_sql = """-- uses: sales_rows
        SELECT brand, unit, date_trunc(unit, calendar_date)::DATE,
               count(*), count(DISTINCT customer_key)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS unit FROM sales_rows)
        WHERE customer_key IS NOT NULL AND calendar_date IS NOT NULL
        GROUP BY ALL
    """
    assert_counts_close(
        approx_active_customers(spark, any_folder), run_sql(any_folder, exact_sql)
    )


def test_heavy_hitters_match_exact_counts(spark, any_folder):
    exact_sql = """
        SELECT name, value, count(*)
        FROM (UNPIVOT (SELECT product_key, customer_key FROM sales_export) ON COLUMNS(*))
        GROUP BY ALL
        HAVING count(*) * 100 >= (SELECT count(*) FROM sales_export)
    """
    assert_same_rows(
        approx_heavy_hitters(spark, any_folder), run_sql(any_folder, exact_sql)
    )


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, any_folder):
    exact_sql = """-- uses: sales_lines
        SELECT country_region, category, list(sales_amount ORDER BY sales_amount)
        FROM sales_lines GROUP BY ALL
    """
    amounts_by_group = {
        row[:2]: row[2] for row in to_sorted_rows(run_sql(any_folder, exact_sql))
    }
    estimated = approx_amount_quantiles(spark, any_folder).collect()
    assert len(estimated) == len(amounts_by_group)
    for row in estimated:
        amounts = amounts_by_group[row[:2]]
        size = len(amounts)
        assert (row.line_count, row.min_amount, row.max_amount) == (
            size,
            amounts[0],
            amounts[-1],
        )
        for percentile in (25, 50, 75, 99):
            value = row[f"p{percentile}"]
            rank = size * percentile / 100
            tolerance = size * 0.005 + 1
            assert value in amounts
            assert bisect_left(amounts, value) <= rank + tolerance
            assert bisect_right(amounts, value) >= rank - tolerance
