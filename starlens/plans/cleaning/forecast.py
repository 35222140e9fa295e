"""Cleaning rules for forecast entries."""

from pyspark.sql import DataFrame

from starlens.functions.money import to_amount
from starlens.operators.columns import flag_nonpositive, trim_text
from starlens.plans.cleaning.sales import distinct_rows


def normalize_forecast(df: DataFrame) -> DataFrame:
    """Trim text, round to cents and set ``needs_review`` on non-positive amounts.

    A zero forecast can be intentional, so these entries are flagged rather than dropped.
    """
    return (
        df.transform(trim_text)
        .withColumn("forecast", to_amount("forecast"))
        .transform(flag_nonpositive, "forecast", "needs_review")
    )


def clean_forecast_export(export: DataFrame) -> DataFrame:
    """Deduplicate and normalize a raw forecast export. Only exact duplicates are removed."""
    return normalize_forecast(distinct_rows(export)).drop("copies")
