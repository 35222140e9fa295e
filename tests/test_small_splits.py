"""The ETL reads exports in small input splits, regardless of the caller's session config."""

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starlens.plans.loading import etl
from starlens.session import with_small_splits
from starlens.sources.schemas import SALES_RECORD
from tests.support import settings

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def test_new_session_inherits_config_without_modifying_original(spark):
    with settings(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo", SPLIT_SETTING: "1m"}
    ):
        new_session = with_small_splits(spark, 4096)
        assert new_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
        assert new_session.conf.get(SPLIT_SETTING) == "4096"
        assert with_small_splits(spark, 2**30).conf.get(SPLIT_SETTING) == str(2**20)
        assert spark.conf.get(SPLIT_SETTING) == "1m"


def test_new_session_inherits_config_not_modifiable_at_runtime(spark, tmp_path):
    options = {"spark.checkpoint.dir": str(tmp_path)}
    session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), options
    )
    assert with_small_splits(session, 4096).conf.get("spark.checkpoint.dir") == str(
        tmp_path
    )


def test_deduplication_input_is_split_across_partitions(spark, tmp_path, monkeypatch):
    base_record = dict.fromkeys(SALES_RECORD.labels, "1") | {"OrderDate": "3/7/2010"}
    records = [base_record | {"ProductKey": i % 500} for i in range(1000)]
    (tmp_path / "sales.json").write_text(json.dumps(records))
    (tmp_path / "forecast.json").write_text("[]")
    partition_sizes = []
    distinct_rows = etl.distinct_rows

    def spy_distinct_rows(df):
        partition_counts = df.groupBy(F.spark_partition_id()).count().collect()
        partition_sizes.extend(size for _, size in partition_counts)
        return distinct_rows(df)

    monkeypatch.setattr(etl, "distinct_rows", spy_distinct_rows)
    monkeypatch.setattr(etl, "_SPLIT_BYTES", 32 * 2**10)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        summary_df = etl.run_etl(spark, str(tmp_path), str(tmp_path / "out"))
    assert summary_df.where("table_name = 'fact_sales'").first().row_count == 500
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) < 700
