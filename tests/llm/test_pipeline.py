"""Test the corpus pipeline on synthetic documents, with one case targeting each stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from starlens.llm.arrays import from_list_array
from starlens.llm.byte_pairs import BytePairCodec
from starlens.llm.chunks import resolve_tokenizer_path
from starlens.llm.decontamination import REMOVAL_MARKER
from starlens.llm.queries import RANKS_FILE
from starlens.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, generate_text
from tests.support import create_df

ITEM = generate_text(100, 20)
FOOTER = generate_text(101, 10)


def write_corpus(spark, path, rows):
    create_df(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{path}/documents.parquet"
    )
    create_df(spark, SCHEMAS["benchmark"], [(1, ITEM)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, tmp_path):
    bodies = [generate_text(seed, 80) for seed in range(3)]
    cyrillic_text = generate_text(9, 80, "абвгде")
    cases = [
        (f"{bodies[0]}\n{FOOTER}", "aa"),
        ("12345 !!!", "aa"),
        (f"{bodies[1]}\n{FOOTER}.", "aa"),
        (FOOTER, "aa"),
        # This duplicate has different line breaks, so line deduplication does not catch it.
        (
            "\n".join(
                " ".join(bodies[1].split()[i : i + 20]) for i in range(0, 80, 20)
            ),
            "aa",
        ),
        (f"{bodies[2]} {ITEM}", None),
        (cyrillic_text, "bb"),
        (None, None),
    ]
    rows = [(doc_id, text, lang, "web", 0) for doc_id, (text, lang) in enumerate(cases)]
    result = collect_sorted(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows + rows[:1]))
    )

    expected = [cases[0][0], bodies[1], f"{bodies[2]} {REMOVAL_MARKER}", cyrillic_text]
    ids = from_list_array(pa.array([row.token_ids for row in result]))
    decoded = BytePairCodec(resolve_tokenizer_path(RANKS_FILE)).decode(ids).to_pylist()
    assert [text.decode() for text in decoded] == expected
    assert {row.doc_id: row.lang for row in result} == {
        0: "aa",
        2: "aa",
        5: "aa",
        6: "bb",
    }
    assert [(row.n_chars, row.lossless) for row in result] == [
        (len(text), True) for text in expected
    ]


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_input_columns_despite_name_collisions(
    spark, tmp_path, name, apply_stage
):
    rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    rows += [(1, FOOTER, "aa", "web", 0)] * 2
    extra_cols = ["score", "n_lines", "kept", "spans", "others"]
    docs = create_df(spark, SCHEMAS["documents"], rows).selectExpr(
        "*", *(f"7 AS {c}" for c in extra_cols)
    )
    result = apply_stage(spark, docs, write_corpus(spark, tmp_path, []))
    assert result.dtypes == docs.dtypes
    assert {row[5:] for row in result.collect()} == {(7,) * len(extra_cols)}


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
