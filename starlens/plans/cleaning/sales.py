"""Cleaning rules for sales lines.

The export has no transaction key, so rows that match in every column are treated as duplicates.
Deduplication runs first, on the raw values: rows that only become equal after cleaning are
distinct records and are all retained.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.dates import parse_month_day_year
from starlens.functions.money import is_positive
from starlens.functions.text import row_digest, trim_whitespace
from starlens.operators.columns import (
    RedundancyCheck,
    drop_redundant_column,
    fill_unknown,
    filter_positive,
    parse_dates,
    redundancy_counts,
    standardize_types,
    trim_text,
)
from starlens.operators.dedup import dedup_exact
from starlens.sources.schemas import DEMOGRAPHICS, SALES_RECORD, SOURCE_ORDER

REJECT_REASONS = ("bad_date", "bad_quantity", "bad_price")


def distinct_rows(export: DataFrame) -> DataFrame:
    """Deduplicate an export, keeping first occurrences and their counts as ``copies``."""
    return dedup_exact(export, SOURCE_ORDER)


def hash_unused_columns(export: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Replace the data columns needed only for deduplication with a single ``digest`` column."""
    unused_cols = [name for name in SALES_RECORD.columns if name not in required_cols]
    return export.select(row_digest(unused_cols).alias("digest"), "*").drop(
        *unused_cols
    )


def parse_order_date() -> Column:
    """Parse the raw ``order_date`` string as a date, returning null if it is invalid."""
    return parse_month_day_year(trim_whitespace("order_date"))


def rule_violations(order_date: Column) -> dict[str, Column]:
    """Map each reject reason to a condition that is true when a row violates that rule."""
    conditions = (
        order_date.isNull(),
        ~is_positive("quantity"),
        ~is_positive("net_price"),
    )
    return dict(zip(REJECT_REASONS, conditions))


def reject_reason(order_date: Column) -> Column:
    """Return the first validation rule that a row violates, or null for a valid row."""
    return F.coalesce(
        *(
            F.when(violated, name)
            for name, violated in rule_violations(order_date).items()
        )
    )


def tidy(rows: DataFrame) -> DataFrame:
    """Trim all text and parse the date, keeping every row."""
    return rows.transform(trim_text).transform(parse_dates, "order_date")


def typed_numbers(rows: DataFrame) -> DataFrame:
    """Truncate the quantity to an integer and round the price to four decimal places."""
    return standardize_types(rows, ["quantity"], {"net_price": 4})


def clean_sales_lines(normalized_sales: DataFrame) -> DataFrame:
    """Drop invalid rows from normalized sales, fill missing demographics and cast numeric types."""
    return (
        normalized_sales.where("order_date IS NOT NULL")
        .transform(filter_positive, ["quantity", "net_price"])
        .transform(fill_unknown, DEMOGRAPHICS)
        .transform(typed_numbers)
        .drop("color", "copies")
    )


def clean_rows(rows: DataFrame) -> DataFrame:
    """Apply the row-level cleaning rules without deduplicating.

    This needs no shuffle and is sufficient when duplicates can't affect the result: first rows,
    distinct members and date ranges.
    """
    return clean_sales_lines(tidy(rows))


def clean_sales_export(export: DataFrame) -> DataFrame:
    """Deduplicate and clean a raw sales export."""
    return clean_rows(distinct_rows(export))


def get_rejected_rows(export: DataFrame) -> DataFrame:
    """Return the deduplicated raw rows that fail validation, each with its ``reason``."""
    reason = reject_reason(parse_order_date())
    return distinct_rows(export.where(reason.isNotNull())).withColumn("reason", reason)


def color_redundancy_counts() -> dict[str, Column]:
    """Return the aggregates over trimmed rows that ``check_color_redundancy`` uses."""
    return redundancy_counts("color", "subcategory")


def check_color_redundancy(
    trimmed_df: DataFrame, known_counts: Mapping[str, int] | None = None
) -> RedundancyCheck:
    """Check whether ``color`` only duplicates ``subcategory``, as it does when it is mis-mapped."""
    return drop_redundant_column(trimmed_df, "color", "subcategory", known_counts)


def drop_color_if_redundant(export: DataFrame) -> DataFrame:
    """Deduplicate and trim the export, dropping ``color`` if it is redundant.

    Duplicates can't affect the check, so it scans only the two raw columns.
    """
    rows = trim_text(distinct_rows(export))
    return (
        rows.drop("color")
        if check_color_redundancy(trim_text(export)).dropped
        else rows
    )
