"""Test line deduplication against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa

from starlens.llm import queries
from starlens.llm.banding import BlockSize
from starlens.llm.line_dedup import LineMinHash, _get_distinct_lines, dedup_lines
from starlens.llm.tables import read_corpus_table
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    generate_text,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
)


def shingles(line):
    return support.make_shingles(support.ascii_lower(line).strip(" \t\r\v\f"), 8)


def deduplicate_lines_brute_force(texts):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    shingle_sets = {
        (doc_id, i): shingles(line)
        for doc_id, lines in enumerate(lines_by_doc)
        for i, line in enumerate(lines)
    }
    roots = support.brute_force_connected_components(shingle_sets, 80)
    for doc_id, (text, lines) in enumerate(zip(texts, lines_by_doc)):
        retained_lines = [
            line for i, line in enumerate(lines) if roots[doc_id, i] == (doc_id, i)
        ]
        num_non_blank = sum(bool(shingles(line)) for line in lines)
        yield doc_id, text and "\n".join(retained_lines), num_non_blank, len(
            lines
        ) - len(retained_lines)


def test_keeps_first_line_of_each_component(spark):
    rng = random.Random(2)
    base_lines = [generate_text(seed, 50) for seed in range(3)]

    def make_random_line():
        seed = rng.randrange(10**6)
        variant = replace_random_words(
            rng.choice(base_lines), seed, rng.choice([0, 1, 1, 6])
        )
        short_lines = ["Menu", " MENU\r", "", " \t", "É", "é"]
        return rng.choice([variant, variant, generate_text(seed, 12), *short_lines])

    texts = [
        "\n".join(make_random_line() for _ in range(rng.randint(1, 8)))
        for _ in range(120)
    ] + EDGE_CASE_TEXTS
    with settings(spark, LARGE_DATA_CONF):
        result = collect_sorted(
            dedup_lines(documents(spark, texts), block=BlockSize(texts=8))
        )
    assert result == list(deduplicate_lines_brute_force(texts))


def test_lsh_banding_recall_at_threshold():
    rng, minhash = random.Random(1), LineMinHash()
    lines = ["".join(rng.choices("abcdefgh", k=107)) for _ in range(2000)]
    (signatures,) = minhash.sign(pa.array(lines + [line[:87] for line in lines]))
    full_bands, truncated_bands = np.frombuffer(
        b"".join(signatures.to_pylist()), "<u2"
    ).reshape(2, 2000, 16, 5)
    assert abs((full_bands == truncated_bands).mean() - 0.8) < 0.005
    assert (full_bands == truncated_bands).all(2).any(1).mean() > 0.994


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = generate_text(1, 100_000)
    short_lines = [f"{i * 7919:x}" for i in range(30_000)]
    texts = [
        long_line,
        f"own\n{replace_random_words(long_line, 1, 100)}",
        "\n".join(short_lines + short_lines[::-1]),
    ]
    result = collect_sorted(dedup_lines(documents(spark, texts)))
    assert [row.text for row in result] == [long_line, "own", "\n".join(short_lines)]


def test_hashes_text_before_exploding_into_lines(spark, tmp_path):
    path = str(tmp_path / "documents")
    documents(spark, ["a\nb"]).write.parquet(path)
    plan = get_physical_plan(
        _get_distinct_lines(spark.read.parquet(path), LineMinHash())
    )
    per_document_plan, per_line_plan = plan.split("posexplode(")
    assert "xxhash64(text" in per_document_plan
    assert "xxhash64(text" not in per_line_plan


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [(None, "a\nb"), (1, "b\nc"), (1, "b\nc"), (1, "d\na"), (2, "c\nd")]
    docs = create_df(spark, "doc_id long, text string", rows)
    result = dedup_lines(
        docs.selectExpr("*", "7 AS lines", "'x' AS n_removed", "8 AS document")
    )
    assert result.columns == [
        "doc_id",
        "text",
        "lines",
        "document",
        "n_lines",
        "n_removed",
    ]
    expected = [(None, "a\nb", 0), (1, "c", 1), (1, "c", 1), (1, "d", 1), (2, "", 2)]
    assert_same_rows(
        result,
        [
            (doc_id, text, 7, 8, 2, num_removed)
            for doc_id, text, num_removed in expected
        ],
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_removes_duplicates_and_retains_most_distinct_lines(spark, sample_folder):
    docs = read_corpus_table(spark, sample_folder, "documents").collect()
    result = queries.deduplicated_lines(spark, sample_folder).collect()
    input_lines, output_lines = (
        [line for row in rows for line in (row.text or "").split("\n") if line.strip()]
        for rows in (docs, result)
    )
    assert len(result) == len(docs)
    assert (
        len(output_lines)
        == len(set(output_lines) & set(input_lines))
        > 0.9 * len(set(input_lines))
    )
    assert sum(row.n_removed for row in result) == len(input_lines) - len(output_lines)
