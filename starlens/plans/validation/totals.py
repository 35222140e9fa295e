"""Control totals for reconciling two copies of a star schema."""

from pyspark.sql import DataFrame

from starlens.operators.reshape import union_all
from starlens.plans.validation.integrity import AMOUNT_COLUMNS
from starlens.sources.schemas import Layout
from starlens.star import Star

_CONTROL_AGGREGATES = {
    **{
        fact: [f"sum({amount_column}) AS total"]
        for fact, amount_column in AMOUNT_COLUMNS.items()
    },
    "date": ["min(calendar_date) AS first_date", "max(calendar_date) AS last_date"],
}


def compute_table_totals(star: Star, layout: Layout) -> DataFrame:
    """Compute each table's row count, each fact's total and the range of the date dimension."""
    return union_all(
        star.table(role).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            *_CONTROL_AGGREGATES.get(role, []),
        )
        for role, table in layout.items()
    ).select("table_name", "row_count", "total", "first_date", "last_date")
