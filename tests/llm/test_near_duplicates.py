"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from starlens.llm import queries
from starlens.llm.arrays import RaggedArray, lengths_to_offsets
from starlens.llm.banding import BlockSize
from starlens.llm.near_duplicates import (
    HyperMinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starlens.llm.tables import read_corpus_table
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, create_df, settings


def cluster_documents_brute_force(docs):
    shingle_sets = {
        doc_id: set(
            map(
                hash,
                support.make_shingles(
                    support.split_on_whitespace(support.ascii_lower(text)), 5
                ),
            )
        )
        for doc_id, text in docs
    }
    roots = support.brute_force_connected_components(shingle_sets, 75)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def simulate_register_matches(num_shared, num_exclusive, trials=400):
    """Return a register match mask for random set pairs with the given shared and exclusive sizes."""
    rng = np.random.default_rng(num_shared)
    members = rng.integers(
        0, 2**64, (trials, num_shared + 2 * num_exclusive), np.uint64
    )
    sides = members[:, : num_shared + num_exclusive], members[:, num_exclusive:]
    offsets = lengths_to_offsets([num_shared + num_exclusive] * trials)
    left, right = (
        HyperMinHash().sketch(RaggedArray(side.ravel(), offsets)) for side in sides
    )
    return left == right


@pytest.mark.parametrize("own", [1, 10, 500])
def test_jaccard_estimate_and_lsh_recall_at_threshold_across_set_sizes(own):
    matches = simulate_register_matches(6 * own, own)
    estimates = HyperMinHash().estimate(
        matches.mean(1), np.full(len(matches), 7 * own), 7 * own
    )
    assert estimates.mean() == pytest.approx(0.75, abs=0.005) and estimates.std() < 0.03
    assert matches[:, :255].reshape(-1, 51, 5).all(2).any(1).all()
    assert HyperMinHash().recall(0.75) > 0.999998


def test_estimate_corrects_for_random_collisions():
    collision_rate = simulate_register_matches(0, 300, trials=4000).mean()
    assert collision_rate > 1e-4
    assert abs(HyperMinHash().estimate(collision_rate, 300, 300)) < collision_rate / 4


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    long_text = generate_text(1, 150_000)
    texts = [" ".join(words[:count]) for count in (104, 79, 61, 46, 137, 182)]
    texts += [
        "Few WORDS",
        "few\twords ",
        "few words too",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    texts += EDGE_CASE_TEXTS * 2
    result = collect_sorted(find_near_duplicate_groups(documents(spark, texts)))
    assert result == cluster_documents_brute_force(enumerate(texts))
    assert [row.component_id for row in result[:6]] == [0, 0, 0, 3, 0, 5]


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(texts=4)], ids=["one block", "many"]
)
def test_finds_all_near_duplicates_in_skewed_buckets(spark, block):
    rng = random.Random(5)
    base_text = generate_text(1, 120)
    passage = generate_text(2, 60)
    texts = [base_text] * 50 + [
        replace_random_words(base_text, seed, rng.randint(1, 5)) for seed in range(150)
    ]
    # These share a passage and many buckets, but only pairs with equal seed // 2 are near-duplicates.
    texts += [
        f"{passage} {generate_text(seed // 2, 14)} {seed % 2}" for seed in range(40)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(8, 20))}"
        for seed in range(100, 400)
    ]
    rng.shuffle(texts)
    with settings(spark, LARGE_DATA_CONF):
        result = collect_sorted(
            find_near_duplicate_groups(documents(spark, texts), block=block)
        )
    assert result == cluster_documents_brute_force(enumerate(texts))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (-7, text),
        (-7, text),
        (9, replace_random_words(text, 1, 1)),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS kept", "2 AS node"
    )
    result = collect_sorted(drop_near_duplicates(docs))
    assert result == [
        (-7, text, 1, 2),
        (3, None, 1, 2),
        (4, None, 1, 2),
        (None, text, 1, 2),
    ]


def test_handles_blank_and_non_blank_rows_with_same_id(spark):
    text = generate_text(1, 200)
    rows = [(1, text), (1, None), (2, " "), (2, replace_random_words(text, 1, 1))]
    result = find_near_duplicate_groups(
        create_df(spark, "doc_id long, text string", rows)
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_shingles > 0, row.component_id) for row in result
    )
    assert actual == [(1, False, 1), (1, True, 1), (2, False, 2), (2, True, 1)]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_components_query_matches_brute_force(spark, sample_folder):
    docs = collect_sorted(
        read_corpus_table(spark, sample_folder, "documents").select("doc_id", "text")
    )
    assert collect_sorted(
        queries.near_duplicate_components(spark, sample_folder)
    ) == cluster_documents_brute_force(docs)
