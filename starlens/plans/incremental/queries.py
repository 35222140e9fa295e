"""Incremental jobs over the tables in a data folder.

Each job writes to the store at ``output``, seeding it from the stored star schema where needed.
Pass the same folder again to resume, or omit it to create a new one on shared storage.
A store seeded from a star schema can be passed to any report in place of the data folder.
"""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans.cleaning.queries import clean_forecast, clean_sales
from starlens.plans.cleaning.sales import clean_rows
from starlens.plans.incremental import (
    dimensions,
    facts,
    history,
    order_lines,
    restatement,
)
from starlens.plans.incremental.deliveries import load_deliveries
from starlens.plans.incremental.star_load import apply_exports, build_load_report
from starlens.plans.loading.deliveries import read_files
from starlens.sources.schemas import (
    FORECAST_EXPORT,
    MART,
    ORDER_LINE_FEED,
    SALES_EXPORT,
)
from starlens.sources.store import open_store
from starlens.sources.tables import read_table
from starlens.star import CONFORMED_ATTRIBUTES, copy_star, read_star, read_snapshot_star

# Default cut-off: the time at which monthly sales were last reported.
REPORTING_CUT_OFF = datetime(2012, 9, 1, tzinfo=UTC)


def _compute_split_points(df: DataFrame, expr: str, num_batches: int) -> list[int]:
    """Return quantiles of an integer expression that split ``df`` into roughly equal batches."""
    fractions = [i / num_batches for i in range(1, num_batches)]
    if not fractions:
        return []
    return df.agg(F.percentile_approx(F.expr(expr), fractions, 100)).first()[0] or []


def incremental_delivery_load(
    spark: SparkSession, folder: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Load all deliveries in ``runs`` separate commits and return each delivery's load outcome."""
    store = open_store(spark, output)
    files_df = read_files(spark, folder)
    for max_delivery_id in [
        *_compute_split_points(files_df, "delivery_id", runs),
        None,
    ]:
        load_deliveries(store, files_df, max_delivery_id)
    return store.read("deliveries")


def merge_order_lines(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the full feed in ``batches`` by arrival time and return the active order lines."""
    store = open_store(spark, output)
    feed_df = read_table(spark, folder, ORDER_LINE_FEED)
    arrival_sql = "unix_seconds(received_at)"
    bounds = [
        -(2**63),
        *_compute_split_points(feed_df, arrival_sql, batches),
        2**63 - 1,
    ]
    for lower, upper in pairwise(bounds):
        order_lines.merge_batch(
            store,
            feed_df.where(f"{arrival_sql} > {lower} AND {arrival_sql} <= {upper}"),
        )
    return order_lines.get_active_lines(store.snapshot())


def restate_monthly_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_off: datetime = REPORTING_CUT_OFF,
) -> DataFrame:
    """Return monthly sales by brand as reported at ``cut_off`` and as restated by later messages."""
    store = open_store(spark, output)
    feed_df = read_table(spark, folder, ORDER_LINE_FEED)
    restatement.update_monthly_sales(store, feed_df, cut_off)
    return restatement.build_restatement_report(
        store.snapshot(), read_table(spark, folder, MART["product"])
    )


def incremental_star_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load both exports into the star schema if they pass validation; report sales vs. forecast."""
    store = copy_star(open_store(spark, output), folder, MART)
    export_dfs = (
        read_table(spark, folder, table) for table in (SALES_EXPORT, FORECAST_EXPORT)
    )
    outcome = apply_exports(store, *export_dfs)
    return build_load_report(read_snapshot_star(store.snapshot()), outcome)


def upsert_dim_customer(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert customers from their latest sales lines and return the updated dimension."""
    with copy_star(open_store(spark, output), folder, ["customer"]).update() as update:
        return dimensions.upsert_customers(update, clean_sales(spark, folder))


def extend_conformed_dimensions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add the exports' new brands and countries with new surrogate keys, and return all members."""
    store = copy_star(open_store(spark, output), folder, CONFORMED_ATTRIBUTES)
    lines_df = clean_rows(read_table(spark, folder, SALES_EXPORT))
    return dimensions.extend_shared_dimensions(
        store, lines_df, clean_forecast(spark, folder)
    )


def append_fact_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    export_id: str | None = None,
) -> DataFrame:
    """Append the export idempotently and return the sales fact; ``is_new`` flags the export's rows.

    If the source provides no ``export_id``, the export's content fingerprint is used.
    """
    store = copy_star(open_store(spark, output), folder, ["sales"])
    export_df = read_table(spark, folder, SALES_EXPORT)
    export_id = export_id or facts.compute_export_fingerprint(export_df)
    facts.append_sales(store, export_df, export_id)
    is_new = F.col("export_id").eqNullSafe(export_id)
    return store.read("fact_sales").withColumn("is_new", is_new).drop("export_id")


def merge_forecast_revision(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the forecast export and return the old and new values by country, brand and year."""
    store = open_store(spark, output)
    store.initialise(
        facts.build_initial_forecast_tables(read_star(spark, folder).named_forecast())
    )
    with store.update() as update:
        return facts.merge_forecast(update, clean_forecast(spark, folder))


def customer_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's location history from the sales export, with effective dates."""
    return history.build_location_history(clean_sales(spark, folder))
