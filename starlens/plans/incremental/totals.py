"""Stored totals that are updated incrementally from deltas instead of being recomputed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starlens.functions.money import total
from starlens.sources.store import Update


def sum_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    aggregations = [
        (total if isinstance(field.dataType, DecimalType) else F.sum)(field.name).alias(
            field.name
        )
        for field in changes.schema
        if field.name not in keys
    ]
    return changes.groupBy(*keys).agg(*aggregations)


def compute_net_totals(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the changes per key, dropping groups whose net ``line_count`` is 0."""
    return sum_changes(changes, keys).where("line_count != 0")


def add_to_totals(
    update: Update, table_name: str, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add signed changes to a stored table of totals, and return the updated table."""
    if table_name in update:
        changes = changes.unionByName(update.read(table_name))
    return update.replace(table_name, compute_net_totals(changes, keys))
