"""Detect attribute conflicts across sales lines. Dimensions use only each member's first line."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.joins import join_groups
from starlens.operators.reshape import stack
from starlens.sources.schemas import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    SOURCE_ORDER,
)
from starlens.sources.workspace import stage

# Functional dependencies: each child column should determine its parent column.
DEPENDENCIES = (
    *(("product_key", parent) for parent in PRODUCT_ATTRIBUTES),
    *(("customer_key", parent) for parent in CUSTOMER_ATTRIBUTES),
    ("subcategory", "category"),
    ("city", "state_name"),
    ("state_name", "country_region"),
    ("country_region", "continent"),
)
_KEYS = ["product_key", "customer_key"]


def find_hierarchy_conflicts(sales_df: DataFrame) -> DataFrame:
    """Find child values with multiple parents, with the first parent and conflicting line count."""
    child_columns, parent_columns = map(list, zip(*DEPENDENCIES))
    attributes_df = stage(_get_distinct_attributes(sales_df))
    child_parent_df = _unpivot_dependencies(
        _filter_conflicting_keys(attributes_df), _KEYS
    ).union(_unpivot_dependencies(attributes_df, set(child_columns).difference(_KEYS)))
    group_columns = ["child_value", "dependency"]
    return (
        child_parent_df.groupBy(*group_columns, "parent_value")
        .agg(F.expr("sum(n) AS n"), F.expr("min(first_line) AS first_line"))
        .groupBy(*group_columns)
        .agg(
            F.expr("count(*) AS parent_values"),
            F.expr("min_by(parent_value, first_line) AS first_parent"),
            F.expr("sum(n) - min_by(n, first_line) AS other_lines"),
        )
        .where("parent_values > 1")
        .select(
            F.get(F.lit(child_columns), "dependency").alias("child_column"),
            F.get(F.lit(parent_columns), "dependency").alias("parent_column"),
            "child_value",
            "parent_values",
            "first_parent",
            "other_lines",
        )
    )


def _get_distinct_attributes(sales_df: DataFrame) -> DataFrame:
    """Return distinct product and customer attribute sets; the other entity's columns are null."""
    product_columns = ["product_key", *PRODUCT_ATTRIBUTES]
    customer_columns = ["customer_key", *CUSTOMER_ATTRIBUTES]
    return sales_df.groupingSets(
        [product_columns, customer_columns], *product_columns, *customer_columns
    ).agg(F.expr("count(*) AS n"), F.min(SOURCE_ORDER).alias("first_line"))


def _filter_conflicting_keys(attributes_df: DataFrame) -> DataFrame:
    """Keep rows whose key has multiple attribute sets, since only those can conflict.

    A window count would also work, but would send all rows for a hot key to a single task.
    """
    keyed_df = attributes_df.dropna(how="all", subset=_KEYS)
    conflicting_keys_df = stage(
        keyed_df.groupBy(*_KEYS).count().where("count > 1").select(*_KEYS)
    )
    # Stage the result so the join's sort and the downstream aggregation run in separate tasks.
    return stage(join_groups(keyed_df, conflicting_keys_df, _KEYS, "left_semi"))


def _unpivot_dependencies(
    attributes_df: DataFrame, child_columns: Collection[str]
) -> DataFrame:
    """Unpivot each attribute set to a row per dependency of ``child_columns``, dropping null children."""
    stack_rows = [
        (f"string({child})", str(index), parent)
        for index, (child, parent) in enumerate(DEPENDENCIES)
        if child in child_columns
    ]
    return attributes_df.select(
        stack(["child_value", "dependency", "parent_value"], stack_rows),
        "n",
        "first_line",
    ).where("child_value IS NOT NULL")
