"""Apply sales and forecast exports to all seven tables of a stored star schema in one version."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.concurrency import run_concurrently
from starlens.functions.money import total
from starlens.operators.ordering import with_row_number
from starlens.operators.reshape import rollup_hierarchy, union_all
from starlens.plans.cleaning.forecast import clean_forecast_export
from starlens.plans.cleaning.sales import clean_sales_export
from starlens.plans.incremental import dimensions, facts
from starlens.plans.measures.forecast import with_forecast_measures
from starlens.plans.modelling.assembly import build_star
from starlens.plans.validation.integrity import get_failed_checks
from starlens.sources.schemas import MODEL
from starlens.sources.store import TableStore, Update
from starlens.sources.workspace import stage
from starlens.star import CONFORMED_ATTRIBUTES, Star, read_snapshot_star

logger = logging.getLogger(__name__)


class StarUpdate(NamedTuple):
    """Result of a load: the sales lines' export ID and the violation count per failed check."""

    export_id: str
    failures: dict[str, int]


def apply_exports(
    store: TableStore, sales: DataFrame, forecast: DataFrame
) -> StarUpdate:
    """Load two raw exports into the store if the star built from them passes the integrity checks.

    Sales are appended, customers and forecast cells are upserted, and missing rows are inserted
    into the other dimensions. Each export is identified by a content fingerprint and applied once.
    """
    forecast_source = f"forecast export {facts.compute_export_fingerprint(forecast)}"
    if store.has_applied(forecast_source):
        # Both exports may already be applied, so check before spending time cleaning the sales.
        export_id = facts.compute_export_fingerprint(sales)
        if store.has_applied(_get_dimension_source_name(export_id)):
            return StarUpdate(export_id, {})
        sales_lines = stage(clean_sales_export(sales))
    else:
        sales_lines, export_id = facts.stage_sales_export(sales)
    sales_source = facts.get_sales_source_name(export_id)
    dimension_source = _get_dimension_source_name(export_id)

    forecast_entries = stage(clean_forecast_export(forecast))
    incoming = build_star(sales_lines, forecast_entries)
    if failures := get_failed_checks(incoming):
        for check, violations in failures.items():
            logger.error("the exports fail %s on %d rows", check, violations)
        return StarUpdate(export_id, failures)

    with store.update() as update:
        steps = {
            role: partial(
                dimensions.extend_dimension, update, role, incoming.table(role)
            )
            for role in CONFORMED_ATTRIBUTES
        }
        steps["date"] = partial(dimensions.extend_calendar, update, incoming.date)
        steps["product"] = partial(dimensions.add_products, update, incoming.product)
        stored_entries = read_snapshot_star(update).named_forecast()
        steps_by_source = {
            sales_source: partial(facts.append_fact, update, incoming.sales, export_id),
            dimension_source: partial(dimensions.upsert_customers, update, sales_lines),
            forecast_source: partial(
                _upsert_forecast, update, stored_entries, forecast_entries
            ),
        }
        pending_steps = {
            source: step
            for source, step in steps_by_source.items()
            if not store.has_applied(source)
        }
        run_concurrently(store.spark, steps | pending_steps)
        if forecast_source in pending_steps:
            _rebuild_forecast_fact(update)
        for source in pending_steps:
            update.mark_applied(source)
    return StarUpdate(export_id, {})


def _get_dimension_source_name(export_id: str) -> str:
    return f"dimensions of {facts.get_sales_source_name(export_id)}"


def _upsert_forecast(update: Update, stored: DataFrame, incoming: DataFrame) -> None:
    initial_tables = facts.build_initial_forecast_tables(stored)
    update.replace("forecast", initial_tables["forecast"])
    update.append("unusable_stored", initial_tables["unusable_stored"])
    facts.merge_forecast(update, incoming)


def _rebuild_forecast_fact(update: Update) -> None:
    """Rebuild the forecast fact from the merged cells, with keys from the updated dimensions."""
    cells = update.read("forecast")
    for role, attribute in CONFORMED_ATTRIBUTES.items():
        min_key = F.min(f"{role}_key").alias(f"{role}_key")
        cells = cells.join(
            update.read(MODEL[role].name).groupBy(attribute).agg(min_key), attribute
        )
    keyed_cells = with_row_number(
        cells, ["forecast_year", *CONFORMED_ATTRIBUTES.values()], "forecast_key"
    )
    columns = (F.col(field.name).cast(field.type) for field in MODEL["forecast"].fields)
    update.replace(MODEL["forecast"].name, keyed_cells.select(*columns))


def build_load_report(star: Star, load_result: StarUpdate) -> DataFrame:
    """Compare sales to forecast with subtotals, and count the lines loaded from the export."""
    grain = ["calendar_year", "country_region", "brand"]
    sales = (
        star.booked()
        .lines(*grain)
        .groupBy(*grain)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("export_id") == load_result.export_id).alias("new_lines"),
            total("sales_amount").alias("sales"),
        )
    )
    totals = rollup_hierarchy(
        union_all([sales, star.forecast_by(grain)]),
        grain,
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("line_count", "new_lines")
        ),
        *(total(name).alias(name) for name in ("sales", "forecast")),
        first_level=1,
    )
    return with_forecast_measures(totals).withColumn(
        "applied", F.lit(not load_result.failures)
    )
