"""Tests for the generic operators against brute-force references on skewed data."""

import math
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from starlens.operators.columns import drop_redundant_column, fill_unknown
from starlens.operators.components import connected_components
from starlens.operators.dedup import dedup_exact, first_per_key, last_per_key
from starlens.operators.joins import lookup_join
from starlens.operators.ordering import (
    dense_rank,
    with_row_number,
    with_running_total,
    top_n_by_dense_rank,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, create_df, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def test_dedup_exact_keeps_first_position_and_treats_nan_as_null(spark):
    rows = [
        (5, "a", None),
        (3, "a", math.nan),
        (9, "a ", None),
        (7, None, 1.0),
        (8, None, 1.0),
    ]
    deduped_df = dedup_exact(
        create_df(spark, "position bigint, a string, b double", rows), "position"
    )
    assert_same_rows(
        deduped_df, [(3, "a", None, 2), (9, "a ", None, 1), (7, None, 1.0, 2)]
    )


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = create_df(
        spark,
        "key int, time int, a string",
        [(1, 2, None), (1, 1, "x"), (1, None, "y")],
    )
    assert_same_rows(first_per_key(df, ["key"], ["time"]), [(1, None, "y")])
    assert_same_rows(last_per_key(df, ["key"], ["time"]), [(1, 2, None)])


@pytest.mark.parametrize(
    ("second_row", "mismatches"), [(("b", "b"), 0), (("b", "B"), 1), ((None, None), 1)]
)
def test_redundant_column_is_dropped_only_if_all_values_match(
    spark, second_row, mismatches
):
    df = create_df(spark, "color string, twin string", [("a", "a"), second_row])
    result = drop_redundant_column(df, "color", "twin")
    assert (result.rows_checked, result.mismatches) == (2, mismatches)
    assert result.rows.columns == (["color", "twin"] if mismatches else ["twin"])


def test_missing_columns_are_ignored(spark):
    df = create_df(spark, "twin string", [None])
    assert drop_redundant_column(df, "color", "twin").rows is df
    assert_same_rows(fill_unknown(df, ["education"]), [(None,)])


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    df = spark.range(60_000).selectExpr("id", key_expr)
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = lookup_join(df, lookup_df, "key", spread_by="id")

    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count(*) AS size"),
        F.expr("count_if(doubled <=> if(key < 900, key * 2, NULL)) AS correct"),
    )
    stats = partition_stats_df.collect()
    assert sum(row.size for row in stats) == sum(row.correct for row in stats) == 60_000
    assert max(row.size for row in stats) < 60_000 / 4


def test_row_numbers_and_running_totals_span_range_partitions(spark):
    rng = random.Random(3)
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(10**15), 500)]
    values = {key: rng.choice([0, 1, 1, 5]) for key in keys}
    df = create_df(spark, "key bigint, value bigint", values.items())

    numbered_rows = [
        (number, key, values[key]) for number, key in enumerate(sorted(keys), start=1)
    ]
    assert_same_rows(with_row_number(df, ["key"], "number"), numbered_rows)

    sorted_rows = sorted(values.items(), key=lambda row: (-row[1], row[0]))
    totals = accumulate(value for _, value in sorted_rows)
    expected = [
        (*row, number, next(totals)) for number, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(
        with_running_total(df, [F.desc("value"), "key"], "value", "n", "sum"), expected
    )


@pytest.mark.parametrize("partition_bytes", ["24k", "128k"])
def test_running_totals_are_correct_when_aqe_coalesces_partitions(
    spark, partition_bytes
):
    # Many small blocks compress poorly, so the first shuffle is larger than the window shuffle.
    df = spark.range(0, 6000, 1, 50).selectExpr(
        "id * 7919 % 6000 AS key", "id % 2 AS odd"
    )
    coalesce_conf = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
    }
    expected = [(key, key % 2, key + 1, (key + 1) // 2) for key in range(6000)]
    with settings(spark, coalesce_conf):
        assert_same_rows(with_running_total(df, ["key"], "odd", "n", "sum"), expected)


def test_dense_ranks_span_range_partitions_with_many_ties(spark):
    rng = random.Random(4)
    data = [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", "other", None]),
            rng.choice([20, rng.randrange(40)]),
        )
        for row_id in range(800)
    ]
    expected = [
        (
            row_id,
            group,
            value,
            1 + len({v for _, g, v in data if g == group and v > value}),
        )
        for row_id, group, value in data
    ]
    df = create_df(spark, "id int, segment string, value int", data)
    assert_same_rows(dense_rank(df, "value", ["segment"], "rank"), expected)

    expected_top_n = [row for row in expected if row[-1] <= 3]
    for threshold in ("1000", "1"):
        with settings(
            spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
        ):
            assert_same_rows(
                top_n_by_dense_rank(df, "value", ["segment"], "rank", 3), expected_top_n
            )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(5).sample(range(100), 100)
    hub_edges = [(1000, node) for node in range(500, 900)]
    edges_df = create_df(
        spark,
        "a bigint, b bigint",
        [*pairwise(chain), *hub_edges, *hub_edges, (2000, 2000)],
    )
    expected = [(node, 0) for node in range(1, 100)]
    expected += [(node, 500) for node in [*range(501, 900), 1000]]
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)
