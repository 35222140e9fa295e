"""Streaming jobs for raw sales. Each stores a hash of every distinct record for deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.functions.json_arrays import parse_records
from starlens.functions.money import line_amount, zero_if_null, divide_or_zero, total
from starlens.operators.columns import nan_to_null
from starlens.plans.cleaning.sales import clean_rows, hash_unused_columns
from starlens.plans.incremental.deliveries import build_line_tables, get_new_records
from starlens.plans.incremental.facts import aggregate_forecast_entries
from starlens.plans.incremental.totals import add_to_totals
from starlens.plans.loading.deliveries import file_status
from starlens.sources.json_exports import cast_record_fields
from starlens.sources.schemas import SALES_RECORD
from starlens.sources.store import TableStore, Update
from starlens.sources.workspace import checkpoint
from starlens.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    start_store_sink,
)

_FORECAST_KEY_COLUMNS = ["country_region", "brand", "forecast_year"]


def start_sales_ingest_stream(
    files: DataFrame, store: TableStore, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Append new cleaned lines from landing JSON files to ``sales_lines``; record ``bad_files``.

    Deduplication uses the store's digest table, since Spark's state would hold entire records.
    """
    status = file_status(F.isnotnull("records"))
    bad_file = F.struct("file_id", "delivery_id", "file_path", status.alias("status"))
    # Represent a bad file as one row with a null record, so a single pass populates both tables.
    parsed_df = (
        files.where(F.col("dataset") == SALES_RECORD.name)
        .withColumn("records", parse_records("file_text", SALES_RECORD))
        .select(F.when(F.isnull("records"), bad_file).alias("bad_file"), "records")
        .select("bad_file", F.explode_outer("records").alias("record"))
        .select("bad_file", *cast_record_fields(SALES_RECORD))
    )

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        batch_df = checkpoint(nan_to_null(batch_df).distinct())
        new_records = get_new_records(
            update, batch_df.where("bad_file IS NULL").drop("bad_file")
        )
        bad_files = batch_df.where("bad_file IS NOT NULL").select("bad_file.*")
        for name in update.append_all(
            build_line_tables(new_records) | {"bad_files": bad_files}
        ):
            update.compact(name)

    return start_store_sink(parsed_df, store, process_batch, options)


def start_daily_sales_stream(
    export: DataFrame, store: TableStore, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``daily_sales``: line count, quantity and sales per order date and country."""
    keys = ["order_date", "country_region"]

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        add_to_totals(update, "daily_sales", batch_df, keys)

    changes = _deduplicate_lines(export, keys).select(
        *keys, "line_count", "quantity", "sales"
    )
    return start_store_sink(changes, store, process_batch, options)


def start_attainment_stream(
    export: DataFrame,
    forecast: DataFrame,
    store: TableStore,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``attainment``: sales as a share of each forecast, and the date it was reached.

    Late data can change that date, so it is recomputed from stored daily totals after every batch.
    """
    keys = ["country_region", "brand", "order_date"]
    forecast_totals = aggregate_forecast_entries(forecast)

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        daily_sales = add_to_totals(update, "daily_brand_sales", batch_df, keys)
        update.replace("attainment", _compute_attainment(forecast_totals, daily_sales))

    changes = _deduplicate_lines(export, keys).select(*keys, "line_count", "sales")
    return start_store_sink(changes, store, process_batch, options)


def _deduplicate_lines(export: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate and clean sales lines, hashing the columns that the totals don't need."""
    required_cols = [*keys, "quantity", "net_price"]
    lines = clean_rows(
        deduplicate_stream(
            hash_unused_columns(export, required_cols).select("digest", *required_cols)
        )
    )
    return lines.withColumns({"line_count": F.expr("1L"), "sales": line_amount()})


def _compute_attainment(
    forecast_totals: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    cumulative_sales = F.sum("sales").over(
        Window.partitionBy(*_FORECAST_KEY_COLUMNS).orderBy("order_date")
    )
    return (
        forecast_totals.join(
            daily_sales.withColumn("forecast_year", F.year("order_date")),
            _FORECAST_KEY_COLUMNS,
            "left",
        )
        .withColumn("sold_so_far", cumulative_sales)
        .groupBy(*_FORECAST_KEY_COLUMNS, "forecast")
        .agg(
            zero_if_null(total("sales")).alias("sales"),
            F.expr(
                "min(order_date) FILTER (WHERE sold_so_far >= forecast) AS reached_on"
            ),
        )
        .withColumn("attainment", divide_or_zero("sales", "forecast"))
        .select(*_FORECAST_KEY_COLUMNS, "forecast", "sales", "attainment", "reached_on")
    )
