"""Interrupted, repeated and differently batched runs all produce the same tables."""

from pathlib import Path

import pytest

from starlens.catalog import discover_queries
from starlens.plans.incremental import queries as incremental
from starlens.plans.incremental.order_lines import get_active_lines, merge_batch
from starlens.sources.files import Folder
from starlens.sources.publishing import publish, publish_table
from starlens.sources.schemas import ORDER_LINE_FEED
from starlens.sources.store import TableStore
from starlens.sources.tables import read_table, stream_table
from starlens.star import read_star
from starlens.streaming.order_feed import start_top_products_stream
from starlens.streaming.runner import StreamOptions
from tests.datasets import generate_edge_case_tables, write_parquet
from tests.support import assert_matches_sql, assert_same_rows, run_sql

QUERIES = discover_queries()


class SimulatedCrashError(Exception):
    """Simulates a crash of the whole application."""


def stop(*_):
    raise SimulatedCrashError


@pytest.fixture(autouse=True)
def compact_early(monkeypatch):
    monkeypatch.setattr("starlens.sources.store.COMPACT_AFTER", 2)


def test_uncommitted_update_is_not_visible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.initialise({"numbers": spark.range(2)})
    with pytest.raises(SimulatedCrashError), store.update("feed", 0) as update:
        update.replace("numbers", spark.range(5, 9))
        stop()
    assert_same_rows(store.read("numbers"), [(0,), (1,)])
    assert not store.has_applied("feed", 0)


def test_later_concurrent_commit_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.update("slow"), store.update("quick"):
        pass
    assert store.has_applied("quick") and not store.has_applied("slow")


def test_compaction_preserves_rows_and_reduces_folder_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for number in range(7):
        with store.update() as update:
            update.append("numbers", spark.range(number, number + 1, numPartitions=1))
            update.compact("numbers")
    numbers_df = store.read("numbers")
    assert_same_rows(numbers_df, spark.range(7))
    assert len({Path(file).parent for file in numbers_df.inputFiles()}) == 3


def test_failed_publish_preserves_existing_tables(spark, tmp_path):
    publish_table(str(tmp_path), "numbers", spark.range(2))
    writers = {"numbers.parquet": spark.range(9).write.parquet, "other.parquet": stop}
    with pytest.raises(SimulatedCrashError):
        publish(spark, str(tmp_path), writers)
    assert spark.read.parquet(f"{tmp_path}/numbers.parquet").count() == 2
    assert publish_table(str(tmp_path), "numbers", spark.range(3)).count() == 3


def test_rerun_recovers_from_interrupted_swap(spark, tmp_path, monkeypatch):
    publish_table(str(tmp_path), "numbers", spark.range(2))
    rename = Folder.rename
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrashError):
        patch.setattr(Folder, "rename", lambda *args: stop(rename(*args)))
        publish_table(str(tmp_path), "numbers", spark.range(3))
    assert_same_rows(
        publish_table(str(tmp_path), "numbers", spark.range(3)), spark.range(3)
    )


@pytest.mark.parametrize(
    ("name", "about_the_run", "changed"),
    [
        ("upsert_dim_customer", ["merge_action"], "merge_action != 'unchanged'"),
        (
            "merge_forecast_revision",
            ["merge_action", "old_forecast"],
            "old_forecast != forecast",
        ),
        ("extend_conformed_dimensions", ["is_new"], "is_new"),
    ],
)
def test_applying_export_is_idempotent(
    spark, awkward_folder, tmp_path, name, about_the_run, changed
):
    first, second = (
        QUERIES[name](spark, awkward_folder, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second.drop(*about_the_run), first.drop(*about_the_run))
    assert second.where(changed).isEmpty()


def test_merge_handles_out_of_order_messages(spark, awkward_folder, tmp_path):
    store = TableStore(spark, str(tmp_path))
    feed = read_table(spark, awkward_folder, ORDER_LINE_FEED)
    for batch in (
        "message_id >= 250",
        "message_id % 2 = 0",
        "message_id < 300",
        "message_id < 9",
    ):
        merge_batch(store, feed.where(batch))
    assert_matches_sql(
        get_active_lines(store.snapshot()), awkward_folder, "merge_order_lines"
    )

    sql = "-- uses: stream_feed_quality\nSELECT sum(invalid_messages) FROM stream_feed_quality"
    rejected_count_df = store.read("rejected_messages").selectExpr("count(*)")
    assert_same_rows(rejected_count_df, run_sql(awkward_folder, sql))


def test_ranking_reflects_corrections_across_micro_batches(
    spark, awkward_folder, tmp_path
):
    messages = generate_edge_case_tables(seed=1)["order_line_feed"]
    for part in range(5):
        path = tmp_path / "order_line_feed.parquet" / f"{part}.parquet"
        write_parquet(path, "order_line_feed", messages[part::5])
    store = TableStore(spark, str(tmp_path / "store"))
    feed = stream_table(spark, str(tmp_path), ORDER_LINE_FEED, files_per_batch=1)
    start_top_products_stream(
        feed, read_star(spark, awkward_folder).product, store
    ).awaitTermination()
    assert store.has_applied("stream", 4)
    assert_matches_sql(
        store.read("top_products"), awkward_folder, "stream_top_products"
    )


def test_stream_uses_configured_state_partitions(spark, awkward_folder, tmp_path):
    options = StreamOptions(state_partitions=3)
    QUERIES["stream_daily_sales"](spark, awkward_folder, str(tmp_path), options)
    assert {path.name for path in tmp_path.glob("_stream/state/0/[0-9]*")} == {
        "0",
        "1",
        "2",
    }
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_file_stream_tracks_digests_without_state_store(
    spark, awkward_folder, tmp_path
):
    QUERIES["stream_clean_sales"](spark, awkward_folder, str(tmp_path))
    seen_df = TableStore(spark, str(tmp_path)).read("seen_records")
    assert seen_df.columns == ["order_month", "digest"]
    assert not (tmp_path / "_stream/state").exists()


def test_delivery_store_is_compacted(spark, awkward_folder):
    deliveries = incremental.incremental_delivery_load(spark, awkward_folder, runs=2)
    assert len({Path(file).parent for file in deliveries.inputFiles()}) == 1


STREAMED_TABLES = {
    "stream_clean_sales": "export_files",
    "stream_daily_sales": "sales_export",
    "stream_forecast_attainment": "sales_export",
    "stream_top_products": "order_line_feed",
    "stream_feed_quality": "order_line_feed",
}
