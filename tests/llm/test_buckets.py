"""Test shared LSH bucket detection against an in-memory index of all bands."""

import random
from collections import defaultdict

import pytest

from starlens.llm.buckets import find_shared_buckets
from starlens.llm.line_dedup import LineMinHash
from tests.support import create_df


@pytest.mark.parametrize("keys_per_task", [10**6, 100])
def test_finds_all_members_of_shared_buckets(spark, keys_per_task):
    rng = random.Random(1)
    bands = [
        [rng.choice([0, rng.randrange(900)]) for _ in range(3)] for _ in range(600)
    ]
    signatures = [
        b"".join(band.to_bytes(4) for band in node_bands) + b"xx"
        for node_bands in bands
    ]
    signatures_df = create_df(
        spark, "node long, signature binary", enumerate(signatures)
    )

    expected = defaultdict(set)
    actual = defaultdict(set)
    for node, node_bands in enumerate(bands):
        for bucket in enumerate(node_bands):
            expected[bucket].add(node)
    rows = find_shared_buckets(
        signatures_df, LineMinHash(registers=7, band_rows=2), keys_per_task
    ).collect()
    for row in rows:
        actual[row.bucket].add(row.node)
    shared_buckets = [nodes for nodes in expected.values() if len(nodes) > 1]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, shared_buckets))
    assert all(
        row.anchor in actual[row.bucket] and row.anchor <= row.node for row in rows
    )
