"""Load warehouse tables with referential integrity, quarantining fact rows that violate it."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.text import literal, quoted
from starlens.operators.joins import fits_broadcast, lookup_join
from starlens.operators.reshape import union_all
from starlens.plans.validation.integrity import (
    AMOUNT_COLUMNS,
    FACT_DIMENSIONS,
    find_orphan_keys,
)
from starlens.sources.files import Folder
from starlens.sources.publishing import publish_parquet
from starlens.sources.schemas import MART
from starlens.sources.workspace import stage
from starlens.star import Star

_RANGE_RULES = {"sales": {"nonpositive_amount": "sales_amount <= 0"}}


class Warehouse(NamedTuple):
    """The loaded star schema and each fact table's quarantined rows with their ``reasons``."""

    star: Star
    quarantined: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Return loaded and quarantined row counts and amount totals per table."""

        def tag_rows(role: str, df: DataFrame, loaded: bool) -> DataFrame:
            amount = AMOUNT_COLUMNS.get(role, "NULL")
            return df.selectExpr(
                f"'{MART[role].name}' AS table_name",
                f"{loaded} AS loaded",
                f"{amount} AS amount",
            )

        names = ", ".join(literal(table.name) for table in MART.values())
        parts = [
            *(tag_rows(role, self.star.table(role), True) for role in MART),
            *(tag_rows(role, df, False) for role, df in self.quarantined.items()),
            self.star.sales.sparkSession.sql(
                f"SELECT explode(array({names})) AS table_name"
            ),
        ]
        return (
            union_all(parts)
            .groupBy("table_name")
            .agg(
                F.expr("count_if(loaded) AS loaded_rows"),
                F.expr("count_if(NOT loaded) AS quarantined_rows"),
                F.expr("sum(amount) FILTER (WHERE loaded) AS loaded_total"),
                F.expr("sum(amount) FILTER (WHERE NOT loaded) AS quarantined_total"),
            )
        )


def load_warehouse(star: Star, path: str, database: str | None = None) -> Warehouse:
    """Overwrite the seven tables and two quarantine tables in ``path`` and register them for SQL.

    They are registered as external catalog tables if ``database`` is given, and otherwise as
    temporary views named ``warehouse_<table>``.
    """
    validated = {fact: _with_rejection_reasons(star, fact) for fact in FACT_DIMENSIONS}
    valid = {
        fact: df.where("reasons = ''").drop("reasons") for fact, df in validated.items()
    }
    quarantined = {
        f"quarantined_{fact}": df.where("reasons != ''")
        for fact, df in validated.items()
    }
    written = publish_parquet(path, star.replacing(**valid).tables(MART) | quarantined)

    for name, df in written.items():
        if database is None:
            df.createOrReplaceTempView(f"warehouse_{name}")
        else:
            _register_table(df, database, name, f"{path}/{name}.parquet")
    return Warehouse(
        Star.of(**{role: written[table.name] for role, table in MART.items()}),
        {fact: written[f"quarantined_{fact}"] for fact in FACT_DIMENSIONS},
    )


def _with_rejection_reasons(star: Star, fact: str) -> DataFrame:
    """Add ``reasons`` to a fact table: comma-separated rule violations, empty for valid rows."""
    df = star.table(fact)
    for dimension in FACT_DIMENSIONS[fact]:
        df = _flag_orphans(df, star, fact, dimension)
    rules = {
        f"orphan_{dimension}": f"lacks_{dimension}"
        for dimension in FACT_DIMENSIONS[fact]
    }
    rules |= _RANGE_RULES.get(fact, {})
    reasons = ", ".join(
        f"if({condition}, '{reason}', NULL)" for reason, condition in rules.items()
    )
    return df.selectExpr(
        *star.table(fact).columns, f"concat_ws(',', {reasons}) AS reasons"
    )


def _flag_orphans(df: DataFrame, star: Star, fact: str, dimension: str) -> DataFrame:
    """Add ``lacks_<dimension>``. Join the orphan keys if the dimension is too big to broadcast."""
    key = f"{dimension}_key"
    keys = star.table(dimension).select(key)
    is_orphan = "listed IS NULL"
    if not fits_broadcast(keys):
        keys = stage(
            find_orphan_keys(star, fact, dimension).selectExpr(f"missing_key AS {key}")
        )
        is_orphan = f"listed OR {key} IS NULL"
    lookup = keys.withColumn("listed", F.lit(True))
    return (
        lookup_join(
            df, lookup, key, spread_by=f"{fact}_key", sample_from=star.table(fact)
        )
        .withColumn(f"lacks_{dimension}", F.expr(is_orphan))
        .drop("listed")
    )


def _register_table(df: DataFrame, database: str, name: str, path: str) -> None:
    spark = df.sparkSession
    table = f"{quoted(database)}.{quoted(name)}"
    location = f"LOCATION {literal(Folder(spark, path).path)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    columns = df.schema.toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {location}"
    )
    spark.sql(f"ALTER TABLE {table} SET {location}")
    spark.catalog.refreshTable(table)
