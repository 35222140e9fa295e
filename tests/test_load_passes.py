"""Test that the ETL collects row counts during staging. All exports are synthetic."""

import json

import pytest

from starlens.plans.loading.etl import attempt_etl
from starlens.sources import json_exports, workspace
from starlens.sources.json_exports import ExportError, read_json_export
from starlens.sources.schemas import FORECAST_RECORD, SALES_RECORD
from tests.support import assert_same_rows, get_physical_plan, run_sql, stages_run

FORECAST_ROW = {"CountryRegion": "Mu", "Brand": "Zeta", "Forecast": 40, "Year": 2009}


def test_deduplicated_rows_are_scanned_only_to_build_tables(spark, tmp_path):
    base_record = dict.fromkeys(SALES_RECORD.labels, "1") | {"OrderDate": "3/7/2010"}
    records = [base_record | {"Quantity": 1 + i % 500} for i in range(1000)]
    (tmp_path / "sales.json").write_text(json.dumps(records))
    (tmp_path / "forecast.json").write_text("[]")
    with stages_run(spark) as stages:
        assert not attempt_etl(spark, str(tmp_path), str(tmp_path / "out")).failures
    # Expect one scan each for products, customers and markets, plus two for row numbering.
    assert sum(stage.read == 500 for stage in stages) == 5


@pytest.mark.parametrize("export_format", ["array", "lines"])
def test_file_validation_prunes_data_columns(
    spark, tmp_path, monkeypatch, export_format
):
    plans, original_stage = [], workspace.stage
    for module in (workspace, json_exports):
        monkeypatch.setattr(
            module,
            "stage",
            lambda df: plans.append(get_physical_plan(df)) or original_stage(df),
        )
    (tmp_path / "plan.json").write_text(
        json.dumps([FORECAST_ROW] if export_format == "array" else FORECAST_ROW)
    )
    read_json_export(spark, str(tmp_path), FORECAST_RECORD, export_format)
    (validation_plan,) = (plan for plan in plans if "Scan parquet" in plan)
    assert "country_region" not in validation_plan


def test_required_field_may_appear_in_any_flat_or_nested_file(spark, tmp_path):
    def write_export(file_name, missing_field, **extra_fields):
        record = {
            label: value
            for label, value in FORECAST_ROW.items()
            if label != missing_field
        }
        (tmp_path / file_name).write_text(json.dumps([extra_fields | record]))

    write_export("a.json", "Year")
    write_export("b.json", "Brand", Extra={"a": 1})
    assert read_json_export(spark, str(tmp_path), FORECAST_RECORD).count() == 2
    write_export("b.json", "Brand")
    assert read_json_export(spark, str(tmp_path), FORECAST_RECORD).count() == 2
    write_export("b.json", "Year", Extra={"a": 1})
    with pytest.raises(ExportError, match="has Year$"):
        read_json_export(spark, str(tmp_path), FORECAST_RECORD)


@pytest.mark.parametrize("data", ["awkward_folder", "empty_folder"])
def test_logged_counts_reconcile_for_nulls_duplicates_and_empty_exports(
    spark, tmp_path, request, data
):
    data_dir = request.getfixturevalue(data)
    for schema in (SALES_RECORD, FORECAST_RECORD):
        rows = run_sql(
            data_dir, f"FROM {schema.name}_export ORDER BY source_order"
        ).to_pylist()
        records = [
            {field.label: row[field.name] for field in schema.fields} for row in rows
        ]
        # Standard JSON can only represent NaN and infinity as strings.
        json_safe_records = json.loads(json.dumps(records), parse_constant=str)
        (tmp_path / f"{schema.name}.json").write_text(json.dumps(json_safe_records))
    attempt_etl(spark, str(tmp_path), str(tmp_path / "out"))
    (log_path,) = tmp_path.glob("out/_logs/*.jsonl")
    log = list(map(json.loads, log_path.read_text().splitlines()))

    audit_counts = [
        (e["dataset"], e["metric"], e["row_count"])
        for e in log
        if e["stage"] == "clean"
    ]
    expected_sql = """-- uses: row_reconciliation, redundant_color_check
        FROM row_reconciliation
        UNION ALL SELECT 'sales', 'color_mismatch', mismatches FROM redundant_color_check"""
    assert_same_rows(audit_counts, run_sql(data_dir, expected_sql))

    (date_entry,) = (entry for entry in log if entry.get("table_name") == "dim_date")
    expected_sql = """-- uses: build_dim_date
        SELECT count(*), min(calendar_date)::TEXT, max(calendar_date)::TEXT FROM build_dim_date"""
    date_stats = (
        date_entry["row_count"],
        date_entry["first_date"],
        date_entry["last_date"],
    )
    assert_same_rows([date_stats], run_sql(data_dir, expected_sql))
