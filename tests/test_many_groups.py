"""Tests that aggregations by product or customer use more partitions as cardinality grows."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.plans.measures.evaluation import MEASURES, evaluate_measures
from starlens.plans.measures.queries import ad_hoc_measures
from starlens.star import read_star
from tests.datasets import write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    settings,
)

ROWS_PER_TASK = "starlens.operators.partitions._ROWS_PER_TASK"
BY = ["country_region", "brand", "product_name"]


@pytest.fixture
def star(spark, tmp_path, monkeypatch):
    """Build 500 products of one brand in 4 countries, with half the sales on the first product."""
    monkeypatch.setattr(ROWS_PER_TASK, 200)
    countries = list(enumerate("ABCD"))
    sale = {"date_key": 1, "sales_amount": Decimal(1)}
    forecast = {"forecast_year": 2009, "brand_key": 1, "forecast": Decimal(10)}
    tables = {
        "mart_date": [{"date_key": 1, "calendar_date": date(2009, 1, 1)}],
        "mart_brand": [{"brand_key": 1, "brand": "X"}],
        "mart_geography": [
            {"geography_key": k, "country_region": c} for k, c in countries
        ],
        "mart_customer": [
            {"customer_key": k, "country_region": c} for k, c in countries
        ],
        "mart_forecast": [
            forecast | {"forecast_key": k, "geography_key": k} for k, _ in countries
        ],
        "mart_product": [
            {"product_key": k, "product_name": str(k), "brand": "X"} for k in range(500)
        ],
        "mart_sales": [
            sale
            | {
                "sales_key": k,
                "product_key": max(k // 4 - 500, 0),
                "customer_key": k % 4,
            }
            for k in range(4000)
        ],
    }
    return read_star(spark, write_tables(tmp_path, tables))


def get_max_partition_rows(df: DataFrame) -> int:
    pandas_df = df.withColumn("task", F.spark_partition_id()).toPandas()
    return pandas_df["task"].value_counts().max()


def test_sales_are_partitioned_evenly_before_aggregating_by_product(star):
    assert get_max_partition_rows(star.amounts(*BY)) <= 400


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_brand_forecast_fans_out_to_products_across_partitions(spark, star, threshold):
    expected = [
        (country, "X", str(key), 10, 1) for country in "ABCD" for key in range(500)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        forecast_df = star.forecast_by(BY)
        assert_same_rows(forecast_df, expected)
        assert get_max_partition_rows(forecast_df) <= 400


def test_merged_measures_are_distributed_across_partitions(star):
    assert (
        get_max_partition_rows(evaluate_measures(star, list(MEASURES), BY, year=2009))
        <= 400
    )


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF])
def test_repartitioning_preserves_measure_values(
    spark, awkward_folder, monkeypatch, changes
):
    monkeypatch.setattr(ROWS_PER_TASK, 20)
    with settings(spark, changes):
        result_df = ad_hoc_measures(spark, awkward_folder)
        assert_matches_sql(result_df, awkward_folder, "ad_hoc_measures")
