"""Raking weights that make customers with known demographics representative of all buyers.

Uses iterative proportional fitting (Deming and Stephan, 1940). Respondents with the same country
and top category always share a weight, so the fit runs on one row per country-category cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import total
from starlens.functions.text import UNKNOWN
from starlens.operators.joins import join_groups
from starlens.plans.dashboard.customers import top_category
from starlens.sources.workspace import checkpoint
from starlens.star import Star

_MARGIN_COLUMNS = ["country_region", "top_category"]
# Up to this many cells are fitted in one partition and broadcast; more are shuffled at each step.
_FEW_CELLS = 100_000


def compute_raking_weights(star: Star, iterations: int = 20) -> DataFrame:
    """Compute each respondent's ``weight``, adjusting to both margins in turn in each iteration."""
    buyers = checkpoint(
        star.booked()
        .lines("category")
        .groupBy("customer_key", "category")
        .agg(total("sales_amount").alias("sales"))
        .groupBy("customer_key")
        .agg(top_category())
        .join(star.customer, "customer_key")
        .selectExpr(
            "customer_key",
            *_MARGIN_COLUMNS,
            f"'{UNKNOWN}' NOT IN (education, occupation) AS responded",
        )
    )
    cells = checkpoint(
        buyers.groupBy(*_MARGIN_COLUMNS).agg(
            F.expr("count(*) AS buyers"), F.expr("count_if(responded) AS respondents")
        )
    )
    if cells.count() <= _FEW_CELLS:
        weights = F.broadcast(
            checkpoint(_fit_weights(cells.repartition(1), iterations))
        )
    else:
        weights = checkpoint(_fit_weights(cells, iterations))
    weighted_respondents = join_groups(
        buyers.where("responded"), weights, _MARGIN_COLUMNS, "inner"
    )
    return weighted_respondents.select("customer_key", *_MARGIN_COLUMNS, "weight")


def _fit_weights(cells: DataFrame, iterations: int) -> DataFrame:
    target_totals = [
        f"sum(buyers) OVER (PARTITION BY {margin}) AS {margin}_buyers"
        for margin in _MARGIN_COLUMNS
    ]
    cells = cells.selectExpr("*", *target_totals, "1D AS weight").where(
        "respondents > 0"
    )
    for margin in _MARGIN_COLUMNS * iterations:
        weighted_total = f"sum(weight * respondents) OVER (PARTITION BY {margin})"
        cells = cells.withColumn(
            "weight", F.expr(f"weight * {margin}_buyers / {weighted_total}")
        )
    return cells
