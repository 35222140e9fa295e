"""Incrementally update dimension tables from a new export."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.concurrency import run_concurrently
from starlens.functions.dates import date_key
from starlens.functions.text import UNKNOWN
from starlens.operators.dedup import last_per_key
from starlens.operators.ordering import with_row_number
from starlens.operators.reshape import union_all
from starlens.plans.modelling.dimensions import (
    brands,
    countries,
    generate_date_range,
    markets,
)
from starlens.sources.schemas import CUSTOMER_ATTRIBUTES, DEMOGRAPHICS, SOURCE_ORDER
from starlens.sources.store import TableStore, Update
from starlens.star import CONFORMED_ATTRIBUTES


def upsert_customers(update: Update, lines: DataFrame) -> DataFrame:
    """Upsert each customer's attributes into ``dim_customer`` from their latest cleaned line.

    ``Unknown`` never overwrites known demographics. Returns the updated dimension, with
    ``merge_action`` marking each row as inserted, updated or unchanged by this run.
    """
    attributes_sql = ", ".join(CUSTOMER_ATTRIBUTES)
    customer_records_df = lines.where("customer_key IS NOT NULL").selectExpr(
        "customer_key", "order_date", SOURCE_ORDER, f"struct({attributes_sql}) AS new"
    )
    incoming_df = last_per_key(
        customer_records_df, ["customer_key"], ["order_date", SOURCE_ORDER]
    )
    merged_attributes_sql = ", ".join(
        (
            f"coalesce(nullif(new.{name}, '{UNKNOWN}'), old.{name}, new.{name}) AS {name}"
            if name in DEMOGRAPHICS
            else f"new.{name} AS {name}"
        )
        for name in CUSTOMER_ATTRIBUTES
    )
    action_sql = """
        CASE WHEN old IS NULL THEN 'inserted' WHEN old = merged THEN 'unchanged' ELSE 'updated' END
    """
    return update.replace(
        "dim_customer",
        update.read("dim_customer")
        .selectExpr("customer_key", f"struct({attributes_sql}) AS old")
        .join(incoming_df, "customer_key", "full")
        .withColumn(
            "merged", F.expr(f"if(new IS NULL, old, struct({merged_attributes_sql}))")
        )
        .selectExpr("customer_key", "merged.*", f"{action_sql} AS merge_action"),
    )


def add_products(update: Update, products: DataFrame) -> None:
    """Append products with new keys to ``dim_product``, leaving existing rows unchanged."""
    _append_missing(update, "dim_product", products, "product_key")


def extend_calendar(update: Update, calendar: DataFrame) -> None:
    """Append missing dates to ``dim_date`` over the combined range of it and ``calendar``."""
    combined_df = union_all(
        df.select("calendar_date") for df in (update.read("dim_date"), calendar)
    )
    dates_df = generate_date_range(combined_df).select(
        date_key("calendar_date").alias("date_key"), "calendar_date"
    )
    _append_missing(update, "dim_date", dates_df, "date_key")


def _append_missing(update: Update, table: str, df: DataFrame, join_key: str) -> None:
    update.append(table, df.join(update.read(table), join_key, "left_anti"))
    update.compact(table)


def extend_shared_dimensions(
    store: TableStore, lines: DataFrame, forecast_df: DataFrame
) -> DataFrame:
    """Append new brands to ``dim_brand`` and new countries to ``dim_geography``.

    Existing keys never change because facts reference them. Returns the members of both dimensions.
    """
    markets_df = markets(lines)
    members_by_dimension = {
        "brand": brands(markets_df, forecast_df),
        "geography": countries(markets_df, forecast_df),
    }
    with store.update() as update:
        tasks = {
            dim: partial(extend_dimension, update, dim, members_by_dimension[dim])
            for dim in members_by_dimension
        }
        extended_dimensions = run_concurrently(store.spark, tasks)
    return union_all(extended_dimensions.values()).select(
        "dimension_name", "member_key", "member_name", "continent", "is_new"
    )


def offset_surrogate_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key_col: str
) -> DataFrame:
    """Offset 1-based surrogate keys by the maximum existing key."""
    max_key = existing_df.selectExpr(f"coalesce(max({key_col}), 0)").scalar()
    return incoming_df.withColumn(key_col, F.col(key_col) + max_key)


def extend_dimension(update: Update, dimension: str, found: DataFrame) -> DataFrame:
    """Append missing members to a conformed dimension with new surrogate keys; return all members."""
    table = f"dim_{dimension}"
    key_col = f"{dimension}_key"
    name_col = CONFORMED_ATTRIBUTES[dimension]
    existing_df = update.read(table)
    new_members_df = with_row_number(
        found.drop(key_col).join(existing_df, name_col, "left_anti"),
        [name_col],
        key_col,
    )
    inserted_df = update.append(
        table, offset_surrogate_keys(new_members_df, existing_df, key_col)
    )
    update.compact(table)
    return (
        existing_df.selectExpr("*", "false AS is_new")
        .unionByName(inserted_df.selectExpr("*", "true AS is_new"))
        .withColumnsRenamed({key_col: "member_key", name_col: "member_name"})
        .withColumn("dimension_name", F.lit(dimension))
    )
