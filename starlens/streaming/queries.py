"""Entry points for running streaming jobs on the tables in a data folder.

Each job processes the available files and returns its output table. Pass the same ``output``
folder again to resume from its checkpoint; if omitted, a new folder on shared storage is used.
Use ``options`` to keep the job running instead, or to set its number of state partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from starlens.plans.cleaning.queries import clean_forecast
from starlens.sources.schemas import EXPORT_FILES, MART, ORDER_LINE_FEED, SALES_EXPORT
from starlens.sources.store import open_store
from starlens.sources.tables import read_table, stream_table
from starlens.streaming import order_feed, sales
from starlens.streaming.runner import StreamOptions

_RUN_ONCE_OPTIONS = StreamOptions()


def stream_clean_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = _RUN_ONCE_OPTIONS,
) -> DataFrame:
    """Return the cleaned lines from all valid sales files, deduplicated across files."""
    store = open_store(spark, output)
    files = stream_table(spark, folder, EXPORT_FILES)
    sales.start_sales_ingest_stream(files, store, options).awaitTermination()
    return store.read("sales_lines").select(
        "order_date",
        "product_key",
        "product_name",
        "brand",
        "customer_key",
        "customer_name",
        "country_region",
        "quantity",
        "net_price",
        "sales_amount",
    )


def stream_daily_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = _RUN_ONCE_OPTIONS,
) -> DataFrame:
    """Return sales per order date and country; late lines count towards their order date."""
    store = open_store(spark, output)
    export = stream_table(spark, folder, SALES_EXPORT)
    sales.start_daily_sales_stream(export, store, options).awaitTermination()
    return store.read("daily_sales")


def stream_forecast_attainment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = _RUN_ONCE_OPTIONS,
) -> DataFrame:
    """Return sales as a share of each forecast, and the date the forecast was reached."""
    store = open_store(spark, output)
    export = stream_table(spark, folder, SALES_EXPORT)
    forecast = clean_forecast(spark, folder)
    sales.start_attainment_stream(export, forecast, store, options).awaitTermination()
    return store.read("attainment")


def stream_top_products(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = _RUN_ONCE_OPTIONS,
) -> DataFrame:
    """Return each month's top ten product names by sales, net of corrections and cancellations."""
    store = open_store(spark, output)
    feed = stream_table(spark, folder, ORDER_LINE_FEED)
    product = read_table(spark, folder, MART["product"])
    order_feed.start_top_products_stream(
        feed, product, store, options
    ).awaitTermination()
    return store.read("top_products")


def stream_feed_quality(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = _RUN_ONCE_OPTIONS,
) -> DataFrame:
    """Count messages, redeliveries, cancellations, and late and invalid messages per hour."""
    store = open_store(spark, output)
    feed = stream_table(spark, folder, ORDER_LINE_FEED)
    order_feed.start_feed_quality_stream(feed, store, options).awaitTermination()
    return store.read("feed_quality")
