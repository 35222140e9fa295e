"""Incrementally update fact tables from a new export."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starlens.functions.money import total
from starlens.functions.text import row_hash
from starlens.plans.cleaning.sales import clean_sales_export
from starlens.plans.incremental.dimensions import offset_surrogate_keys
from starlens.plans.modelling.facts import build_sales_fact
from starlens.sources.store import TableStore, Update
from starlens.sources.workspace import stage_with_totals

_FORECAST_KEY_COLUMNS = ["country_region", "brand", "forecast_year"]
_FORECAST_COLUMNS = [*_FORECAST_KEY_COLUMNS, "forecast"]
_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _FORECAST_COLUMNS)
_IS_FIRST_ROW_IN_PARTITION = (
    "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
)


def compute_export_fingerprint(
    export_df: DataFrame, observed_metrics: dict | None = None
) -> str:
    """Return a content-based id for an export, independent of its path and file layout.

    ``observed_metrics`` from another scan avoid rereading the export. Upstream of a shuffle, Spark
    accumulates metrics from every task attempt, so they are used only if all ``tasks`` ran once.
    """
    is_exact = observed_metrics and len(observed_metrics["tasks"]) == len(
        set(observed_metrics["tasks"])
    )
    metrics = (
        observed_metrics
        if is_exact
        else _with_row_hash(export_df).agg(*_fingerprint_aggregates()).first()
    )
    return f"{metrics['rows']}-{metrics['digest']}"


def _with_row_hash(export_df: DataFrame) -> DataFrame:
    return export_df.withColumn("_hash", F.expr(row_hash(export_df.columns)))


def _fingerprint_aggregates() -> list[Column]:
    return [F.count("*").alias("rows"), F.hex(F.bit_xor("_hash")).alias("digest")]


def stage_sales_export(export_df: DataFrame) -> tuple[DataFrame, str]:
    """Clean and stage a raw export, returning its lines and fingerprint from a single scan."""
    observation = Observation()
    observed_df = (
        _with_row_hash(export_df)
        .withColumn(
            "_task",
            F.expr(f"if({_IS_FIRST_ROW_IN_PARTITION}, spark_partition_id(), NULL)"),
        )
        .observe(
            observation,
            *_fingerprint_aggregates(),
            F.collect_list("_task").alias("tasks"),
        )
        .drop("_hash", "_task")
    )
    lines_df, totals = stage_with_totals(
        clean_sales_export(observed_df), {"lines": F.count("*")}
    )
    # Spark prunes the plan upstream of an empty shuffle, including its observation.
    return lines_df, compute_export_fingerprint(
        export_df, observation.get if totals["lines"] else None
    )


def get_sales_source_name(export_id: str) -> str:
    """Return the source name that a store uses to record an export as loaded."""
    return f"sales export {export_id}"


def append_sales(store: TableStore, export_df: DataFrame, export_id: str) -> None:
    """Append a raw export to ``fact_sales`` unless ``export_id`` has already been loaded.

    Lines have no natural key, so idempotency is enforced per export.
    """
    if not store.has_applied(get_sales_source_name(export_id)):
        with store.update(get_sales_source_name(export_id)) as update:
            append_fact(
                update, build_sales_fact(clean_sales_export(export_df)), export_id
            )


def append_fact(update: Update, fact: DataFrame, export_id: str) -> None:
    """Tag fact rows with ``export_id``, offset their 1-based keys and append to ``fact_sales``."""
    tagged_df = fact.withColumn("export_id", F.lit(export_id))
    update.append(
        "fact_sales",
        offset_surrogate_keys(tagged_df, update.read("fact_sales"), "sales_key"),
    )
    update.compact("fact_sales")


def aggregate_forecast_entries(entries_df: DataFrame) -> DataFrame:
    """Sum ``forecast`` by country, brand and year, excluding entries with a null key or value."""
    return (
        entries_df.where(_IS_COMPLETE)
        .groupBy(*_FORECAST_KEY_COLUMNS)
        .agg(total("forecast").alias("forecast"))
    )


def build_initial_forecast_tables(entries_df: DataFrame) -> dict[str, DataFrame]:
    """Split a star's denormalized forecast into an aggregated table and its incomplete entries."""
    incomplete_df = entries_df.where(f"NOT ({_IS_COMPLETE})")
    return {
        "forecast": aggregate_forecast_entries(entries_df),
        "unusable_stored": incomplete_df,
    }


def merge_forecast(update: Update, entries_df: DataFrame) -> DataFrame:
    """Upsert cleaned entries into the forecast table by country, brand and year.

    Incomplete entries go to ``unusable_incoming``. Returns the updated table, including each row's
    ``old_forecast`` and ``merge_action``.
    """
    action_sql = """
        CASE WHEN old_forecast IS NULL THEN 'inserted'
             WHEN old_forecast = forecast THEN 'unchanged'
             ELSE 'updated' END
    """
    update.replace("unusable_incoming", entries_df.where(f"NOT ({_IS_COMPLETE})"))
    return update.replace(
        "forecast",
        update.read("forecast")
        .selectExpr(*_FORECAST_KEY_COLUMNS, "forecast AS old_forecast")
        .join(aggregate_forecast_entries(entries_df), _FORECAST_KEY_COLUMNS, "full")
        .withColumn("forecast", F.coalesce("forecast", "old_forecast"))
        .withColumn("merge_action", F.expr(action_sql)),
    )
