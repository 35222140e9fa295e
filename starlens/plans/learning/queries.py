"""Queries that fit models to the star schema stored in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starlens.plans.learning import (
    anomalies,
    forecasting,
    identity,
    occupation,
    raking,
    segments,
    trends,
)
from starlens.plans.measures.queries import REPORTING_YEAR
from starlens.sources.schemas import STAGED_SALES
from starlens.sources.tables import read_table
from starlens.star import read_star


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer keys that belong to the same person, with total sales per cluster."""
    return identity.build_identity_clusters(read_star(spark, folder))


def demographic_raking_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weights that make buyers with known demographics representative of all buyers."""
    return raking.compute_raking_weights(read_star(spark, folder))


def learned_sales_forecast(
    spark: SparkSession, folder: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Forecast monthly sales for ``year`` per country and brand, alongside actual sales."""
    return forecasting.forecast_year(read_star(spark, folder), year)


def product_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's linear monthly sales trend and its goodness of fit."""
    return trends.fit_product_trends(read_star(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_star(spark, folder))


def predict_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's occupation from the product categories they buy."""
    return occupation.predict_occupations(read_star(spark, folder))


def sales_anomaly_alerts(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return days with anomalous line counts, each labelled with the likely export fault."""
    return anomalies.detect_sales_anomalies(read_star(spark, folder), as_of)


def staged_sales_alerts(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Detect line count anomalies in ``staged_sales`` before it is loaded into the star schema."""
    star = read_star(spark, folder).replacing(
        sales=read_table(spark, folder, STAGED_SALES)
    )
    return anomalies.detect_sales_anomalies(star, as_of)
