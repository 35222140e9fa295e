"""Tests for stores reused across runs: sales restatements and incremental star schema loads."""

from datetime import UTC, datetime

import pytest

from starlens.catalog import discover_queries
from starlens.sources.files import Folder
from starlens.sources.store import TableStore
from starlens.star import RequestError
from tests.datasets import generate_edge_case_tables, make_table_rows, write_tables
from tests.support import assert_matches_sql, assert_same_rows

QUERIES = discover_queries()
AUGUST, OCTOBER = (datetime(2012, month, 5, tzinfo=UTC) for month in (8, 10))


def write_change_feed(path, brands, *messages):
    """Write products and a July order feed from (line ID, arrival time, product, price) tuples."""
    rows = [
        (
            message_id,
            line_id,
            received_at,
            received_at,
            False,
            product,
            1,
            "7/1/2012",
            1.0,
            price,
        )
        for message_id, (line_id, received_at, product, price) in enumerate(messages)
    ]
    products = [{"product_key": key, "brand": brand} for key, brand in brands.items()]
    feed = make_table_rows("order_line_feed", *rows)
    return write_tables(path, {"order_line_feed": feed, "mart_product": products})


def test_restatement_reflects_late_messages_late_products_and_brand_changes(
    spark, tmp_path
):
    restate = QUERIES["restate_monthly_sales"]
    store = str(tmp_path / "store")
    initial = (1, AUGUST, 1, 10.0), (2, AUGUST, 2, 10.0)
    restate(spark, write_change_feed(tmp_path / "first", {1: "Old"}, *initial), store)

    late = (3, AUGUST, 1, 10.0), (2, OCTOBER, 2, 50.0)
    folder = write_change_feed(
        tmp_path / "second", {1: "New", 2: "Late"}, *initial, *late
    )
    expected = [("2012-07", "New", 20, 20, 0), ("2012-07", "Late", 10, 50, 40)]
    assert_same_rows(restate(spark, folder, store), expected)
    with pytest.raises(RequestError, match="2012-09-01"):
        restate(spark, folder, store, cut_off=OCTOBER)


def test_reports_include_appended_sales(spark, tmp_path):
    row = {
        "source_order": 1,
        "order_date": "3/2/2009",
        "quantity": 2.0,
        "net_price": 4.0,
    }
    tables = {
        "mart_date": generate_edge_case_tables(seed=1)["mart_date"],
        "sales_export": [row],
    }
    QUERIES["append_fact_sales"](
        spark, write_tables(tmp_path, tables), f"{tmp_path}/store"
    )
    daily_sales = QUERIES["sales_trend"](spark, f"{tmp_path}/store").where(
        "level_number = 4"
    )
    assert_same_rows(daily_sales, [(4, 2009, 1, 3, 2, 8)])


def test_valid_exports_update_star_atomically_and_exactly_once(
    spark, tmp_path, monkeypatch
):
    def has_amount_and_keys(row):
        has_keys = None not in (row.get("product_key"), row.get("customer_key"))
        return has_keys and all(
            (row[column] or 0) >= 1 for column in ("quantity", "net_price")
        )

    tables = generate_edge_case_tables(seed=1)
    tables["sales_export"] = list(filter(has_amount_and_keys, tables["sales_export"]))
    forecasts = tables["forecast_export"]
    tables["forecast_export"] = [
        row for row in forecasts if row["brand"] and row["country_region"]
    ]
    folder = write_tables(tmp_path, tables)
    store = f"{tmp_path}/store"
    rename = Folder.rename

    def fail_before_second_commit(self, src, dst):
        if dst.endswith("2.json"):
            raise InterruptedError
        rename(self, src, dst)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", fail_before_second_commit)
        QUERIES["incremental_star_load"](spark, folder, store)
    assert_matches_sql(
        QUERIES["forecast_vs_actual"](spark, store), folder, "forecast_vs_actual"
    )

    for _ in range(2):
        report = QUERIES["incremental_star_load"](spark, folder, store)
        assert_matches_sql(report, folder, "incremental_star_load")
    assert report.where("applied AND new_lines > 0").count()
    expected_report = report.drop("line_count", "new_lines", "applied")
    assert_same_rows(QUERIES["forecast_vs_actual"](spark, store), expected_report)
    assert TableStore(spark, store).read("unusable_incoming").count()
