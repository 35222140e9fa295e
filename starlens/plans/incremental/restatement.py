"""Monthly sales per brand, as reported at a cut-off and as restated by all messages.

Each state has its own line versions and totals, so a message is applied to the correct states
regardless of when it arrives. Totals are stored per product and joined to the brand at read time,
so all sales of a late-arriving or rebranded product go to its current brand.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import difference, zero_if_null, total
from starlens.operators.reshape import union_all
from starlens.plans.incremental.order_lines import merge_messages
from starlens.plans.incremental.totals import add_to_totals
from starlens.sources.store import Snapshot, TableStore, Update
from starlens.sources.tables import create_local_dataframe
from starlens.star import RequestError

_STATES = ("reported", "restated")


def update_monthly_sales(
    store: TableStore, messages: DataFrame, cut_off: datetime
) -> None:
    """Apply messages to the reported and restated totals. Rerunning completes an interrupted run.

    The store persists its ``cut_off`` and a different one raises ``RequestError``, because the
    messages needed to recompute the totals may no longer be available.
    """
    requested = cut_off.astimezone(UTC).isoformat()
    snapshot = store.snapshot()
    if (
        "cut_off" in snapshot
        and (stored := snapshot.read("cut_off").first().cut_off) != requested
    ):
        raise RequestError(
            f"this store reports as of {stored}; use a new one for {requested}"
        )
    with store.update() as update:
        if "cut_off" not in update:
            update.replace(
                "cut_off",
                create_local_dataframe(store.spark, [(requested,)], "cut_off string"),
            )
        _apply_messages_to_totals(
            update, "reported", messages.where(F.col("received_at") < cut_off)
        )
    with store.update() as update:
        _apply_messages_to_totals(update, "restated", messages)


def _apply_messages_to_totals(update: Update, state: str, messages: DataFrame) -> None:
    changes = merge_messages(update, messages, f"{state}_versions")
    add_to_totals(update, f"{state}_totals", changes, ["year_month", "product_key"])


def build_restatement_report(snapshot: Snapshot, product: DataFrame) -> DataFrame:
    """Return reported sales, restated sales and their difference per month and brand."""
    state_totals = {
        f"{state}_sales": snapshot.read(f"{state}_totals") for state in _STATES
    }
    return (
        union_all(
            df.withColumnRenamed("sales", name) for name, df in state_totals.items()
        )
        .join(product, "product_key", "left")
        .groupBy("year_month", "brand")
        .agg(*(zero_if_null(total(name)).alias(name) for name in state_totals))
        .withColumn("difference", difference("restated_sales", "reported_sales"))
    )
