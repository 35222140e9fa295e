"""Maintain the current state of order lines from keyed messages that may arrive out of order.

Each batch appends only newer versions to ``line_versions``, so writes scale with batch size rather
than table size. Cancellations are kept as tombstones so that an older, late-arriving message
cannot restore a cancelled line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import line_amount, total
from starlens.operators.dedup import last_per_key
from starlens.operators.joins import filter_to_key_range
from starlens.operators.reshape import stack
from starlens.plans.cleaning.sales import (
    parse_order_date,
    reject_reason,
    tidy,
    typed_numbers,
)
from starlens.sources.store import Snapshot, TableStore, Update
from starlens.sources.workspace import checkpoint

_VERSIONS_TABLE = "line_versions"
_REJECTS_TABLE = "rejected_messages"

_LINE_COLUMNS = [
    "order_date",
    "product_key",
    "customer_key",
    "quantity",
    "net_price",
    "sales_amount",
]
_ACTIVE_LINE_EXPR = (
    "if(is_cancelled, NULL, struct(order_date, product_key, sales_amount))"
)


def message_rejection_reason() -> Column:
    """Return a raw message's rejection reason, or null if valid. Cancellations skip validation."""
    return F.when(F.expr("is_cancelled IS NOT TRUE"), reject_reason(parse_order_date()))


def merge_batch(store: TableStore, messages_df: DataFrame) -> None:
    """Merge one batch of messages idempotently."""
    with store.update() as update:
        merge_messages(update, messages_df)


def merge_messages(
    update: Update, messages_df: DataFrame, versions: str = _VERSIONS_TABLE
) -> DataFrame:
    """Append newer line versions to the ``versions`` table and quarantine invalid messages.

    Returns signed deltas with columns ``year_month``, ``product_key``, ``line_count`` and
    ``sales``, which add each changed line's new values and retract its previous ones.
    """
    validated_df = messages_df.withColumn("reason", message_rejection_reason())
    if versions in update:
        # Checkpoint the batch because comparing it with existing tables scans it several more times.
        validated_df = checkpoint(validated_df)
    rejects_df = validated_df.where("reason IS NOT NULL").distinct()
    if _REJECTS_TABLE in update:
        existing_rejects_df = filter_to_key_range(
            update.read(_REJECTS_TABLE), validated_df, "message_id"
        )
        rejects_df = rejects_df.join(existing_rejects_df, "message_id", "left_anti")

    valid_df = _get_latest_versions(validated_df.where("reason IS NULL").drop("reason"))
    incoming_df = typed_numbers(tidy(valid_df)).withColumn(
        "sales_amount", line_amount()
    )
    if versions in update:
        batch_keys_df = validated_df.select("order_line_id").distinct()
        candidate_versions_df = filter_to_key_range(
            update.read(versions), validated_df, "order_line_id"
        )
        existing_df = _get_latest_versions(
            candidate_versions_df.join(batch_keys_df, "order_line_id", "left_semi")
        )
    else:
        existing_df = incoming_df.limit(0)
    appended_by_table = update.append_all(
        {
            _REJECTS_TABLE: rejects_df,
            versions: _get_newer_versions(incoming_df, existing_df),
        }
    )
    update.compact(versions, _get_latest_versions)
    update.compact(_REJECTS_TABLE)
    return _compute_sales_deltas(appended_by_table[versions])


def map_to_product_attribute(
    deltas_df: DataFrame, product_df: DataFrame, attribute: str
) -> DataFrame:
    """Sum ``merge_messages`` deltas by month and product, replacing the key with ``attribute``."""
    return (
        deltas_df.groupBy("year_month", "product_key")
        .agg(F.expr("sum(line_count) AS line_count"), total("sales").alias("sales"))
        .join(product_df, "product_key", "left")
        .select("year_month", attribute, "line_count", "sales")
    )


def get_active_lines(snapshot: Snapshot) -> DataFrame:
    """Return the latest valid version of each order line, excluding cancelled lines."""
    latest_df = _get_latest_versions(snapshot.read(_VERSIONS_TABLE).drop("replaced"))
    return latest_df.where("is_cancelled IS NOT TRUE").select(
        "order_line_id", "message_id", *_LINE_COLUMNS
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["order_line_id"], ["changed_at", "message_id"])


def _get_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming versions newer than any existing one, with prior values in ``replaced``."""
    previous_df = existing_df.selectExpr(
        "order_line_id",
        "struct(changed_at, message_id) AS rival",
        f"{_ACTIVE_LINE_EXPR} AS replaced",
    )
    return (
        incoming_df.join(previous_df, "order_line_id", "left")
        .where("rival IS NULL OR struct(changed_at, message_id) > rival")
        .drop("rival")
    )


def _compute_sales_deltas(new_versions_df: DataFrame) -> DataFrame:
    return (
        new_versions_df.select(
            stack(["sign", "line"], [("1", _ACTIVE_LINE_EXPR), ("-1", "replaced")])
        )
        .where("line IS NOT NULL")
        .selectExpr(
            "date_format(line.order_date, 'yyyy-MM') AS year_month",
            "line.product_key",
            "bigint(sign) AS line_count",
            "if(sign > 0, line.sales_amount, -line.sales_amount) AS sales",
        )
    )
