"""Test the sharded union-find."""

import random

import pytest

from starlens.llm.union_find import FOREST_SCHEMA, union_find
from tests.support import create_df


@pytest.mark.parametrize("links_per_task", [10**6, 60])
def test_resolves_chain_and_star_ignoring_duplicates_self_loops_and_nulls(
    spark, links_per_task
):
    chain_nodes = random.Random(1).sample(range(100, 200), 100)
    star_edges = [(2**62, leaf) for leaf in range(-50, 50)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges,
        (300, 300),
        (None, 301),
        (302, 303),
    ]
    forest = union_find(
        create_df(spark, FOREST_SCHEMA, edges), links_per_task
    ).collect()
    expected = dict.fromkeys(range(101, 200), 100) | dict.fromkeys(
        [*range(-49, 50), 2**62], -50
    )
    assert sorted(forest) == sorted((expected | {303: 302}).items())


def test_empty_edge_list_returns_empty_forest(spark):
    assert union_find(create_df(spark, FOREST_SCHEMA, [])).collect() == []
