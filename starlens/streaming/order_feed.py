"""Streaming jobs that consume the order line feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.functions.dates import truncate_to_utc_hour
from starlens.operators.ordering import top_n_by_dense_rank
from starlens.plans.incremental.order_lines import (
    map_to_product_attribute,
    merge_messages,
    message_rejection_reason,
)
from starlens.plans.incremental.totals import sum_changes, compute_net_totals
from starlens.sources.store import TableStore, Update
from starlens.streaming.runner import (
    StreamOptions,
    arrived_now,
    start_store_sink,
    with_batch_time,
)

_LATE_AFTER_HOURS = 24


def start_top_products_stream(
    feed: DataFrame,
    product: DataFrame,
    store: TableStore,
    options: StreamOptions = StreamOptions(),
    n: int = 10,
) -> StreamingQuery:
    """Maintain ``top_products``: the product names in the top ``n`` sales ranks of each month.

    A correction can drop any product from the ranking, so sales for all product names are stored
    as signed deltas. Each batch re-ranks only the affected months.
    """
    keys = ["year_month", "product_name"]

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        deltas = map_to_product_attribute(
            merge_messages(update, batch_df), product, "product_name"
        )
        months = (
            update.append("product_movements", deltas).select("year_month").distinct()
        )
        is_affected = F.col("year_month").isin([month for (month,) in months.collect()])
        update.compact("product_movements", lambda df: sum_changes(df, keys))

        sales = compute_net_totals(
            update.read("product_movements").where(is_affected), keys
        )
        ranking = top_n_by_dense_rank(sales, "sales", ["year_month"], "sales_rank", n)
        ranking = ranking.select(*keys, "sales_rank", "sales")
        if "top_products" in update:
            ranking = ranking.union(update.read("top_products").where(~is_affected))
        update.replace("top_products", ranking)

    return start_store_sink(feed, store, process_batch, options)


def start_feed_quality_stream(
    feed: DataFrame, store: TableStore, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``feed_quality``: message, redelivery and quality issue counts per UTC hour."""
    delay_micros = "unix_micros(received_at) - unix_micros(changed_at)"
    quality_flags = {
        "cancellations": F.col("is_cancelled"),
        "late_messages": F.expr(
            f"{delay_micros} > {_LATE_AFTER_HOURS * 3_600_000_000}"
        ),
        "invalid_messages": message_rejection_reason().isNotNull(),
    }
    message_keys = ["hour_start", "message_id", *quality_flags]
    # A single stateful aggregation both deduplicates messages and counts rows per hour.
    changes = (
        with_batch_time(feed)
        .withColumns(
            {"hour_start": truncate_to_utc_hour("received_at"), **quality_flags}
        )
        .groupingSets([message_keys, ["hour_start"]], *message_keys)
        .agg(arrived_now(), F.expr("count(*) AS rows_so_far"))
        .where("arrived_now OR message_id IS NULL")
        .selectExpr(
            "hour_start",
            "if(message_id IS NULL, rows_so_far, 0) AS all_rows",
            "bigint(message_id IS NOT NULL) AS messages",
            *(f"bigint({name} IS TRUE) AS {name}" for name in quality_flags),
        )
    )

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        if "feed_quality" in update:
            existing_df = update.read("feed_quality")
            existing_counts = existing_df.withColumn(
                "all_rows", F.expr("messages + redeliveries")
            )
            batch_df = batch_df.unionByName(existing_counts.drop("redeliveries"))
        hourly_counts = batch_df.groupBy("hour_start").agg(
            F.expr("sum(messages) AS messages"),
            F.expr("max(all_rows) - sum(messages) AS redeliveries"),
            *(F.expr(f"sum({name}) AS {name}") for name in quality_flags),
        )
        update.replace("feed_quality", hourly_counts)

    return start_store_sink(changes, store, process_batch, options)
