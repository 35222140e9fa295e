"""Tests for the JSON-to-CSV load command and the other jobs that write tables."""

import csv
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starlens.cli import main
from starlens.plans.cleaning.queries import (
    quarantine_sales_rejects,
    redundant_color_check,
)
from starlens.plans.dashboard.refresh import refresh_dashboard
from starlens.plans.loading.queries import (
    check_export_files,
    convert_to_json_lines,
    load_warehouse_tables,
)
from starlens.plans.loading.star_files import import_star, write_star_csv
from starlens.plans.validation.integrity import get_failed_checks
from starlens.sources.csv_tables import read_csv, write_csv
from starlens.sources.schemas import MART, SALES_EXPORT
from starlens.star import read_star
from tests.datasets import make_table_rows, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    run_sql,
    settings,
)

PRODUCT_FIELDS = {
    "ProductKey": 2,
    "Product Name": 'Lamp, 12"',
    "Brand": "Zeta",
    "Category": "Home",
}
PRODUCT_FIELDS |= {"Subcategory": "Light", "Color": "Light"}
CUSTOMER_FIELDS = {
    "CustomerKey": 5,
    "Customer Code": "007",
    "Continent": "North",
    "CountryRegion": "Mu",
}
CUSTOMER_FIELDS |= dict.fromkeys(["Name", "Education", "Occupation", "City", "State"])
SALES_ROW = (
    PRODUCT_FIELDS
    | CUSTOMER_FIELDS
    | {"OrderDate": "12/30/2008", "Quantity": 2, "Net Price": 10.00004}
)
SALES = [
    SALES_ROW,
    SALES_ROW | {"OrderDate": "2/30/2009"},
    SALES_ROW,
    SALES_ROW | {"OrderDate": "1/5/2009", "Name": "Named later", "Quantity": 3.9},
    SALES_ROW | {"Brand": " Zeta\t"},
    SALES_ROW | {"Quantity": -1},
]
FORECAST_ROW = {"CountryRegion": "Mu", "Brand": "Zeta", "Forecast": 40, "Year": 2009}
FORECAST = [
    FORECAST_ROW,
    FORECAST_ROW | {"CountryRegion": "Atlantis", "Brand": "Alpha", "Forecast": 0},
    FORECAST_ROW,
]


def write_exports(folder: Path, sales: list[dict]) -> str:
    (folder / "Sales.json").write_text(json.dumps(sales, indent=2))
    (folder / "forecast.json").write_text(json.dumps(FORECAST))
    return str(folder)


def read_csv_folder(folder: Path) -> tuple[list[str], list[tuple]]:
    """Read a table with Python's csv module and return its header and sorted rows."""
    rows = []
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        rows += map(tuple, records)
    return header, sorted(rows)


def read_latest_log(model_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for line in max(model_dir.glob("_logs/*.jsonl")).read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("model")
    assert (
        main(
            ["load", write_exports(tmp_path_factory.mktemp("raw"), SALES), str(folder)]
        )
        == 0
    )
    return folder


def test_load_writes_all_fact_and_dimension_tables(model):
    def read_lines(table_name):
        header, rows = read_csv_folder(model / table_name)
        return ["|".join(row) for row in [header, *rows]]

    assert read_lines("fact_sales") == [
        "SalesKey|DateKey|ProductKey|CustomerKey|Quantity|NetPrice|SalesAmount",
        "1|20081230|2|5|2|10.0|20.00",
        "2|20090105|2|5|3|10.0|30.00",
        "3|20081230|2|5|2|10.0|20.00",
    ]
    assert read_lines("fact_forecast") == [
        "ForecastKey|Year|GeographyKey|BrandKey|Forecast",
        "1|2009|2|2|40.00",
        "2|2009|1|1|0.00",
    ]
    assert read_lines("dim_product") == [
        "ProductKey|ProductName|Brand|Category|Subcategory",
        '2|Lamp, 12"|Zeta|Home|Light',
    ]
    assert read_lines("dim_customer") == [
        "CustomerKey|CustomerCode|Name|Education|Occupation|Continent|City|State|CountryRegion",
        "5|007|Unknown|Unknown|Unknown|North|||Mu",
    ]
    assert read_lines("dim_brand") == ["BrandKey|Brand", "1|Alpha", "2|Zeta"]
    assert read_lines("dim_geography")[1:] == ["1|Unknown|Atlantis", "2|North|Mu"]
    _, first_day, *later_days = read_lines("dim_date")
    assert (
        first_day
        == "20081230|2008-12-30|2008|4|Q4 2008|12|December|Dec|2008-12|30|Tuesday|2|false"
    )
    assert len(later_days) == 366


def test_run_log_accounts_for_every_row(model):
    entries = list(
        map(json.loads, min(model.glob("_logs/*.jsonl")).read_text().splitlines())
    )
    sales_counts = {
        e["metric"]: e["row_count"] for e in entries if e.get("dataset") == "sales"
    }
    expected = {"read": 6, "duplicate": 1, "bad_date": 1, "bad_quantity": 1, "kept": 3}
    assert expected.items() <= sales_counts.items()
    warnings = {entry["metric"] for entry in entries if entry["level"] == "WARNING"}
    assert warnings == {"bad_date", "bad_quantity", "flagged"}


def test_failed_validation_reports_all_failures_and_preserves_existing_output(
    model, tmp_path, capsys
):
    before = read_csv_folder(model / "fact_sales")
    sales = [SALES_ROW | {"ProductKey": None}, SALES_ROW | {"Quantity": 0.5}]
    assert main(["load", write_exports(tmp_path, sales), str(model)]) == 1
    assert (
        "orphan_product: 1 rows, nonpositive_amount: 1 rows" in capsys.readouterr().err
    )
    assert read_csv_folder(model / "fact_sales") == before
    log = read_latest_log(model)
    errors = [entry["check_name"] for entry in log if entry["level"] == "ERROR"]
    assert errors == ["orphan_product", "nonpositive_amount"]
    assert "write" not in {entry["stage"] for entry in log}


def test_invalid_file_aborts_load(spark, tmp_path, capsys):
    source = write_exports(tmp_path, SALES)
    # Simulate a truncated file.
    (tmp_path / "Sales-2.json").write_text('[{"ProductKey": 1')
    assert main(["load", source, str(tmp_path / "model")]) == 1
    assert "Sales-2.json" in capsys.readouterr().err
    assert [path.name for path in (tmp_path / "model").iterdir()] == ["_logs"]
    assert read_latest_log(tmp_path / "model")[-1]["stage"] == "abort"


def test_renamed_field_aborts_load_and_preserves_existing_output(
    model, tmp_path, capsys
):
    before = read_csv_folder(model / "fact_sales")
    renamed = {
        name.replace("Net Price", "NetPrice"): value
        for name, value in SALES_ROW.items()
    }
    assert main(["load", write_exports(tmp_path, [renamed]), str(model)]) == 1
    assert capsys.readouterr().err.endswith("has Net Price\n")
    assert read_csv_folder(model / "fact_sales") == before


def test_converted_json_lines_load_matches_json_array_load(spark, model, tmp_path):
    deliveries = [
        (1, "sales", SALES[:3]),
        (1, "sales", SALES[3:]),
        (1, "forecast", [entry | {"Year": 2009.0} for entry in FORECAST]),
        (2, "sales", [SALES_ROW | {"Quantity": 99}]),
        (2, "forecast", [{"Brand": None, "year": 2009, "Forecast": 1}]),
    ]
    files = [
        (file_id, delivery_id, dataset, f"{file_id}.json", None, json.dumps(records))
        for file_id, (delivery_id, dataset, records) in enumerate(deliveries)
    ]
    folder = write_tables(
        tmp_path, {"export_files": make_table_rows("export_files", *files[::-1])}
    )
    assert_same_rows(
        convert_to_json_lines(spark, folder, f"{folder}/lines").drop(
            "delivery_id", "dataset"
        ),
        [
            (0, "ok", None, True, 3, 3, 5),
            (1, "ok", None, True, 3, 3, 5),
            (2, "ok", None, True, 3, 3, 2009),
            (3, "ok", None, False, 0, 0, None),
            (4, "incomplete", "CountryRegion,Year", False, 0, 0, None),
        ],
    )
    assert (
        main(["load", f"{folder}/lines", f"{folder}/model", "--format", "lines"]) == 0
    )
    for table in ("fact_sales", "fact_forecast", "dim_customer"):
        assert read_csv_folder(tmp_path / "model" / table) == read_csv_folder(
            model / table
        )


def test_year_slicer_is_pushed_down_to_parquet_scan_after_load(spark, model):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(
            read_star(spark, str(model)).sales_by([], {"calendar_year": [2009]})
        )
    assert "Scan parquet" in plan and "GreaterThanOrEqual(date_key,20090101)" in plan


def test_slicers_apply_across_dashboard_visuals(spark, model, tmp_path):
    options = [
        "--year",
        "2009",
        "--slice",
        "calendar_year=2008",
        "--slice",
        "brand=Zeta",
    ]
    assert main(["dashboard", str(model), str(tmp_path), *options]) == 0
    expected = {
        "kpi_summary": (40, 30, -0.25, None, 1.0),
        "country_comparison": ("Mu", 30, 40, None),
        "brand_mix": ("Zeta", 40, 1.0),
    }
    for visual, row in expected.items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{visual}.parquet"), [row])


def test_reports_run_on_load_output(spark, model, tmp_path):
    measures = ["total_sales", "forecast_accuracy"]
    options = [
        "--by",
        "brand",
        "--slice",
        "calendar_year=2009",
        "--save",
        f"{tmp_path}/measures",
    ]
    assert main(["measure", str(model), *measures, *options]) == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/measures"), [("Zeta", 30, 0.75)])

    options = ["--slice", "calendar_year=2008", "--save", f"{tmp_path}/brands"]
    assert main(["run", "brand_mix", str(model), *options]) == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/brands"), [("Zeta", 40, 1.0)])


def test_imported_tables_are_queryable_by_name(spark, model):
    import_star(spark, str(model))
    query = "SELECT customer_code, sum(sales_amount) FROM fact_sales NATURAL JOIN dim_customer"
    assert_same_rows(spark.sql(f"{query} GROUP BY ALL"), [("007", 70)])


def test_validation_result_sets_exit_code(model, awkward_folder):
    assert main(["validate", str(model)]) == 0
    assert main(["validate", awkward_folder]) == 1


def test_unknown_attribute_prints_one_line_error(model, capsys):
    assert main(["measure", str(model), "total_sales", "--by", "colour"]) == 1
    assert capsys.readouterr().err == "starlens: unknown attributes: colour\n"


def test_every_listed_query_is_documented(capsys):
    assert main(["list"]) == 0
    query_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert "top_products" in query_names
    assert query_names == set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE))


def test_query_rejects_unsupported_options(capsys):
    with pytest.raises(SystemExit):
        main(["run", "clean_sales", "anywhere", "--year", "2009"])
    assert "clean_sales takes no year" in capsys.readouterr().err


def test_standard_csv_reader_returns_stored_values(spark, awkward_folder, tmp_path):
    for _ in range(2):
        write_star_csv(read_star(spark, awkward_folder), str(tmp_path), MART)
    header, rows = read_csv_folder(tmp_path / "mart_product")
    assert header == MART["product"].columns
    expected = run_sql(
        awkward_folder, "SELECT coalesce(COLUMNS(*)::TEXT, '') FROM mart_product"
    )
    assert_same_rows(rows, expected)


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        '"',
        '""',
        '"a"',
        '\\"',
        "a\\",
        "\r",
        "a\r\nb",
        "\n",
        " ",
        "\t,",
        "#",
        "null",
        "\\N",
    ]
    texts += ["\ufeffé", "😀" * 9000]
    rows = list(enumerate(texts))
    write_csv(
        create_df(spark, MART["brand"].ddl, rows),
        MART["brand"],
        f"{tmp_path}/mart_brand",
    )
    assert_same_rows(read_csv(spark, str(tmp_path), MART["brand"]), rows)
    _, written_rows = read_csv_folder(tmp_path / "mart_brand")
    assert_same_rows(written_rows, [(str(key), text) for key, text in rows])


def test_warehouse_tables_pass_validation_and_are_overwritten(
    spark, awkward_folder, tmp_path
):
    for _ in range(2):
        summary_df = load_warehouse_tables(
            spark, awkward_folder, str(tmp_path), database="shop"
        )
    assert_matches_sql(summary_df, awkward_folder, "load_warehouse_tables")
    assert get_failed_checks(read_star(spark, str(tmp_path))) == {}
    valid_df = spark.table("shop.mart_sales")
    quarantined_df = spark.table("shop.quarantined_sales")
    assert valid_df.count() + quarantined_df.where("reasons != ''").count() == 900


def test_dashboard_tables_match_reference_sql(spark, awkward_folder, tmp_path):
    for control_row in refresh_dashboard(
        spark, awkward_folder, str(tmp_path), 2009
    ).collect():
        visual_df = spark.read.parquet(f"{tmp_path}/{control_row.visual}.parquet")
        assert_matches_sql(visual_df, awkward_folder, control_row.visual)


@pytest.mark.parametrize(
    ("columns", "dropped"),
    [("* EXCLUDE (color)", False), ("* REPLACE ('x' AS color)", True)],
)
def test_output_omits_missing_or_redundant_color_column(
    spark, awkward_folder, tmp_path, columns, dropped
):
    export_sql = f"SELECT {columns} FROM (SELECT * REPLACE (' x' AS subcategory) FROM sales_export)"
    pq.write_table(
        run_sql(awkward_folder, export_sql), tmp_path / "sales_export.parquet"
    )
    result = redundant_color_check(spark, str(tmp_path), str(tmp_path)).first()
    output_df = spark.read.parquet(f"{tmp_path}/checked_sales.parquet")
    assert tuple(result) == (output_df.count(), 0, dropped)
    assert "color" not in output_df.columns


def test_rejected_rows_and_bad_file_paths_are_written(spark, awkward_folder, tmp_path):
    quarantine_sales_rejects(spark, awkward_folder, str(tmp_path))
    rejects_df = spark.read.parquet(f"{tmp_path}/sales_rejects.parquet")
    assert rejects_df.columns == [*SALES_EXPORT.columns, "copies", "reason"]

    check_export_files(spark, awkward_folder, str(tmp_path))
    paths_df = spark.read.parquet(f"{tmp_path}/bad_files.parquet").select("file_path")
    assert_same_rows(paths_df, [(f"inbox/{file_id}.json",) for file_id in range(9)])
