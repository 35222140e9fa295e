"""Test reading JSON array and JSON Lines files. All malformed files are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from starlens.sources.json_exports import ExportError, read_json_export
from starlens.sources.schemas import FORECAST_RECORD, Field, Table
from tests.support import settings

# String values that resemble JSON record boundaries.
EDGE_CASE_STRINGS = [
    '},{"CountryRegion"',
    "x},{",
    '}, {"CountryRegion": 1}]',
    "[é😀\\",
    "plain",
]
RECORDS = [
    {
        "CountryRegion": EDGE_CASE_STRINGS[year % 5],
        "Brand": EDGE_CASE_STRINGS[year % 3],
        "Forecast": year / 8,
        "Year": year,
    }
    for year in range(400)
]
RECORDS[7] = dict(reversed(RECORDS[7].items()))
RECORDS[9] |= {"Extra": {"nested": [{"a": 1}, {"a": 2}]}}
RECORDS[11] |= {"Extra": []}
RECORDS[13] |= {"Extra": [{"a": 1}]}
RECORDS[15] |= {"Previous": [{"CountryRegion": "A"}, {"CountryRegion": "B"}]}
FLAT_RECORDS = [
    {"CountryRegion": "Mu", "Brand": None, "Forecast": 1.5, "Year": n}
    for n in range(600)
]

LAYOUTS = {
    "compact": json.dumps(RECORDS, separators=(",", ":"), ensure_ascii=False),
    "indented": json.dumps(RECORDS, indent=2).replace("\n", "\r\n") + "\r\n",
}
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "2001"}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def read_in_order(spark, path, export_format="array"):
    df = read_json_export(spark, str(path), FORECAST_RECORD, export_format)
    return sorted(df.withColumn("task", F.spark_partition_id()).collect())


@pytest.mark.parametrize("text", LAYOUTS.values(), ids=LAYOUTS)
def test_large_array_is_split_across_partitions_and_preserves_order(
    spark, tmp_path, text
):
    (tmp_path / "forecast.json").write_bytes(text.encode())
    with settings(spark, SMALL_SPLITS_CONF | MANY_PARTITIONS_CONF):
        rows = read_in_order(spark, tmp_path)
    expected = [
        tuple(record[label] for label in FORECAST_RECORD.labels) for record in RECORDS
    ]
    assert [row[1:-1] for row in rows] == expected
    assert len({row.source_order for row in rows}) == len(rows)
    assert len({row.task for row in rows}) > 10


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_files_are_ordered_by_path_not_size(spark, tmp_path, threshold):
    records_by_file = {
        "a b": RECORDS[:1],
        "b": [],
        "c": RECORDS[1:90],
        "d/e": RECORDS[90:100],
    }
    (tmp_path / "d").mkdir()
    for name, records in records_by_file.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(records))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        rows = read_in_order(spark, tmp_path)
    assert [row.forecast_year for row in rows] == list(range(100))


def test_files_with_different_layouts_are_each_split_across_partitions(spark, tmp_path):
    reordered = [dict(reversed(record.items())) for record in FLAT_RECORDS[400:]]
    (tmp_path / "a.json").write_text(json.dumps(FLAT_RECORDS[:200], indent=2))
    (tmp_path / "b.json").write_text(
        json.dumps(FLAT_RECORDS[200:400], separators=(",", ":"))
    )
    (tmp_path / "c.json").write_text(json.dumps(reordered))
    with settings(spark, SMALL_SPLITS_CONF):
        rows = read_in_order(spark, tmp_path)
    assert [row.forecast_year for row in rows] == list(range(600))
    assert all(
        len({row.task for row in rows[start : start + 200]}) > 5
        for start in (0, 200, 400)
    )


@pytest.mark.parametrize("export_format", ["array", "lines"])
def test_integers_parse_without_precision_loss_in_any_notation(
    spark, tmp_path, export_format
):
    expected = {
        "12.0": 12,
        "1e3": 1000,
        "2009.0": 2009,
        str(2**62 + 1): 2**62 + 1,
        "12.5": None,
    }
    expected |= {f"{2**53 + 1}.0": 2**53 + 1, "-4.611686018427387905e18": -(2**62) - 1}
    records = [f'{{"Key": {text}}}' for text in expected]
    text = "\n".join(records) if export_format == "lines" else f"[{','.join(records)}]"
    (tmp_path / "keys.json").write_text(text)
    table = Table("keys", Field("key", "bigint", "Key"))
    df = read_json_export(spark, str(tmp_path), table, export_format)
    assert [row.key for row in sorted(df.collect())] == list(expected.values())


def test_json_lines_requires_one_object_per_line(spark, tmp_path):
    lines = [json.dumps(record) for record in RECORDS]
    (tmp_path / "a.jsonl").write_text("\r\n".join([*lines, "", " "]))
    rows = read_in_order(spark, tmp_path, "lines")
    assert [row.forecast_year for row in rows] == list(range(400))
    (tmp_path / "b.jsonl").write_text(f"{lines[0]},{lines[1]}")
    with pytest.raises(ExportError, match=r"per line: \S+b\.jsonl"):
        read_in_order(spark, tmp_path, "lines")


VALID_JSON = json.dumps([{"Year": 1}, {"Year": 2}])
MALFORMED_JSON_CASES = {
    "empty": "",
    "cut off after a value": VALID_JSON[:-2],
    "cut off after a record": VALID_JSON[:-1],
    "not opened": VALID_JSON[1:],
    "trailing comma": VALID_JSON[:-1] + ",]",
    "two arrays": VALID_JSON + VALID_JSON,
    "closed too early": VALID_JSON + '}, {"Year": 3}]',
    "stray brace": VALID_JSON + "}",
    "open string": VALID_JSON[:-2] + ', "Brand": "x}]',
    "error message": "502 Bad Gateway",
}


@pytest.mark.parametrize(
    "text", MALFORMED_JSON_CASES.values(), ids=MALFORMED_JSON_CASES
)
def test_malformed_json_error_includes_file_name(spark, tmp_path, text):
    (tmp_path / "sound.json").write_text(VALID_JSON)
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(ExportError, match=r"broken\.json"):
        read_in_order(spark, tmp_path)


def test_rejects_non_utf8_file(spark, tmp_path):
    (tmp_path / "latin.json").write_bytes('[{"Brand": "Café"}]'.encode("latin-1"))
    with pytest.raises(ExportError, match=r"latin\.json"):
        read_in_order(spark, tmp_path)


def test_missing_export_raises_error(spark, tmp_path):
    for path in (tmp_path, tmp_path / "nothing.json"):
        with pytest.raises(ExportError, match="no export"):
            read_in_order(spark, path)
