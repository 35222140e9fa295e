"""Load overlapping JSON deliveries into one deduplicated sales table.

The store holds ``sales_lines``, ``deliveries`` (load outcomes) and ``seen_records``. There is no
transaction key, so ``seen_records`` identifies each line by a hash of its full raw record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import line_amount, zero_if_null, total
from starlens.functions.text import row_digest
from starlens.operators.dedup import dedup_exact
from starlens.operators.joins import lookup_join, filter_to_key_range
from starlens.operators.reshape import union_all
from starlens.plans.cleaning.sales import tidy, clean_sales_lines
from starlens.plans.loading.deliveries import (
    validate_deliveries,
    parse_files,
    get_valid_delivery_records,
)
from starlens.sources.schemas import SALES_RECORD
from starlens.sources.store import TableStore, Update
from starlens.sources.workspace import checkpoint, stage


def load_deliveries(
    store: TableStore, files_df: DataFrame, max_delivery_id: int | None = None
) -> None:
    """Load unprocessed deliveries, optionally up to and including ``max_delivery_id``.

    Each line is attributed to the first delivery containing it. Lines and outcomes commit atomically.
    """
    if max_delivery_id is not None:
        files_df = files_df.where(F.col("delivery_id") <= max_delivery_id)
    with store.update() as update:
        if "deliveries" in update:
            files_df = _get_pending_files(files_df, update.read("deliveries"))
        parsed_df = parse_files(files_df, SALES_RECORD)
        records_df = get_valid_delivery_records(parsed_df).drop(
            "file_id", "record_number"
        )
        new_records_df = get_new_records(update, dedup_exact(records_df, "delivery_id"))
        tables = build_line_tables(new_records_df)
        outcomes_df = _summarize_delivery_outcomes(
            validate_deliveries(parsed_df), new_records_df, tables["sales_lines"]
        )
        for name in update.append_all(tables | {"deliveries": outcomes_df}):
            update.compact(name)


def get_new_records(update: Update, records_df: DataFrame) -> DataFrame:
    """Hash and normalize already deduplicated raw records, and return those not yet in the store."""
    normalized_df = checkpoint(
        records_df.withColumn("digest", row_digest(SALES_RECORD.columns))
        .transform(tidy)
        .withColumn("order_month", F.trunc("order_date", "month"))
    )
    return (
        _exclude_seen_records(normalized_df, update.read("seen_records"))
        if "seen_records" in update
        else normalized_df
    )


def build_line_tables(new_records_df: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to append to ``seen_records`` and ``sales_lines`` from new records."""
    seen_df = new_records_df.select("order_month", "digest").sortWithinPartitions(
        "order_month"
    )
    lines_df = clean_sales_lines(new_records_df.drop(*seen_df.columns)).withColumn(
        "sales_amount", line_amount()
    )
    return {"seen_records": seen_df, "sales_lines": lines_df}


def _get_pending_files(files_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the files of unprocessed deliveries, resolving ids first to avoid reading old content."""
    join_key = "delivery_id"
    pending_ids_df = stage(
        files_df.select(join_key).distinct().join(processed_df, join_key, "left_anti")
    )
    flagged_ids_df = pending_ids_df.withColumn("is_pending", F.lit(True))
    candidate_files_df = filter_to_key_range(files_df, pending_ids_df, join_key)
    return lookup_join(
        candidate_files_df, flagged_ids_df, join_key, spread_by="file_id"
    ).where("is_pending")


def _exclude_seen_records(records_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Drop records seen before. Duplicates share an order date, so only matching months are scanned."""
    months = [
        month
        for (month,) in records_df.select("order_month").dropna().distinct().collect()
    ]
    pruned_seen_df = seen_df.where(
        F.col("order_month").isin(months) | F.isnull("order_month")
    )
    return checkpoint(records_df.join(pruned_seen_df, "digest", "left_anti"))


def _summarize_delivery_outcomes(
    validation_df: DataFrame, new_records_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    dfs = [
        validation_df,
        new_records_df.selectExpr("delivery_id", "true AS is_fresh"),
        lines_df.selectExpr("delivery_id", "true AS is_line", "sales_amount"),
    ]
    return (
        union_all(dfs)
        .groupBy("delivery_id")
        .agg(
            F.expr("if(every(delivery_ok), 'loaded', 'rejected') AS status"),
            F.expr("sum(if(delivery_ok, records, 0)) AS record_count"),
            F.expr("count(is_line) AS new_lines"),
            F.expr("count(is_fresh) - count(is_line) AS bad_lines"),
            F.expr("sum(if(delivery_ok, records, 0)) - count(is_fresh) AS duplicates"),
            zero_if_null(total("sales_amount")).alias("sales"),
        )
    )
