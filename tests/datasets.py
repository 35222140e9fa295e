"""Test data generators. All names and corrupted values are synthetic."""

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starlens.sources import schemas

Rows = list[dict]

TABLES = {
    table.name: table
    for table in [
        schemas.SALES_EXPORT,
        schemas.FORECAST_EXPORT,
        schemas.EXPORT_FILES,
        schemas.ORDER_LINE_FEED,
        schemas.STAGED_SALES,
        *schemas.MART.values(),
    ]
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

_COUNTRIES = ["Kelvarra", "Kelvarra", "Dornesk", "kelvarra", "Ūrenzi", "", None]
_BRANDS = [
    "Brevalt",
    "Brevalt",
    "Quorvane",
    "brevalt",
    'O\'Hara, "Jr"',
    "😀",
    "￮",
    "",
    None,
]
_STATES = ["Central", "Coastal", "", None]
_CATEGORIES = ["Tools", "tools", "Äpfel", "", None]
_NAMES = [
    *"ABCDEFGHIJKLMNO",
    "a",
    " A ",
    "two\r\nlines",
    "one\nmore",
    "back\\",
    '12" x',
    "",
    None,
]
_PROFILES = ["Unknown", "Unknown", "Office", "Care", "Trades", ""]
_PADS = ["", "", "", "", "", " ", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\x1f", "\x85"]
_PADS += ["\N{ZERO WIDTH SPACE}"]
_DATES = [
    "1/2/2010",
    "01/02/2010",
    "2/29/2012",
    "12/31/2010",
    "7/4/2011",
    "11/30/2009",
    "8/1/2012",
]
_BAD_DATES = [
    "2/29/2011",
    "13/1/2010",
    "1/1/10",
    "2010-01-02",
    "1/2/2010 0:00",
    "001/2/2010",
]
_BAD_DATES += ["0/1/2010", "1/1/0000", "1/ 2/2010", "١/٢/٢٠١٠", "", None]
_BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0]
_BAD_FILES = [None, "", "{}", '[{"Brand": "x"', '[{"Brand": "x"},]']
_BAD_FILES += ["[] []", "[1]", "[null]", "oops"]


def write_parquet(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to one Parquet file using the table's schema; missing columns are null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in TABLES[table_name].fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write every table to a data folder; tables not provided are written empty."""
    for name in TABLES:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_table_rows(table_name: str, *rows: Sequence) -> Rows:
    """Build row dicts by mapping positional values to the table's leading columns."""
    return [dict(zip(TABLES[table_name].columns, row)) for row in rows]


def make_calendar_rows(start: date, end: date) -> Rows:
    """Build a date dimension row for every day from ``start`` to ``end``, inclusive."""
    days = [start + timedelta(offset) for offset in range((end - start).days + 1)]
    return make_table_rows("mart_date", *((int(f"{day:%Y%m%d}"), day) for day in days))


def as_json(rows: Rows, schema: schemas.Table, **json_options) -> str:
    """Serialise rows to the JSON export format."""
    return json.dumps(
        [
            {f.label: row[f.name] for f in schema.fields if f.name in row}
            for row in rows
        ],
        **json_options,
    )


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate all tables from small pools of edge-case values to make collisions frequent."""
    rng = random.Random(seed)
    records = _generate_sales_records(rng)
    source_orders = rng.sample(range(-50, 2**40, 2**28), 600)
    return {
        "sales_export": [
            rng.choice(records) | {"source_order": order} for order in source_orders
        ],
        "forecast_export": [
            _generate_forecast_record(rng) | {"source_order": n}
            for n in source_orders[:150]
        ],
        "export_files": _generate_export_files(rng, records),
        "order_line_feed": _generate_order_line_feed(rng),
        **_generate_dimensions(rng),
        **_generate_facts(rng),
    }


def _random_padded_value(
    rng: random.Random, values: Sequence[str | None]
) -> str | None:
    text = rng.choice(values)
    if text is None or rng.random() < 0.7:
        return text
    return rng.choice(_PADS) + text + rng.choice(_PADS)


def _choose_value_pool(
    rng: random.Random, valid: Sequence, invalid: Sequence
) -> Sequence:
    return valid if rng.random() < 0.88 else invalid


def _generate_transaction(rng: random.Random) -> dict:
    prices = [0.125, 1.015, 0.545, 10.0, 10.0, 0.004, 19.99995, 0.00004]
    return {
        "product_key": rng.choice([*range(1, 45), None]),
        "customer_key": rng.choice(
            [*range(50, 70), 2**62, 2**62 + 1, 7, 7, 7, 7, None]
        ),
        "order_date": _random_padded_value(
            rng, _choose_value_pool(rng, _DATES, _BAD_DATES)
        ),
        "quantity": rng.choice(
            _choose_value_pool(rng, [1.0, 1.0, 2.0, 2.9, 0.5], _BAD_NUMBERS)
        ),
        "net_price": rng.choice(_choose_value_pool(rng, prices, _BAD_NUMBERS)),
    }


def _generate_sales_records(rng: random.Random) -> Rows:
    value_pools = dict.fromkeys(schemas.SALES_RECORD.text_columns, _CATEGORIES)
    value_pools |= dict.fromkeys(schemas.DEMOGRAPHICS, [*_PROFILES, None, None, None])
    value_pools |= {
        "product_name": _NAMES,
        "brand": _BRANDS,
        "country_region": _COUNTRIES,
    }
    records = [
        {
            name: _random_padded_value(rng, values)
            for name, values in value_pools.items()
        }
        | _generate_transaction(rng)
        for _ in range(150)
    ]
    variants = [{"color": "Red"}, {"quantity": None}, {"quantity": math.nan}]
    variants += [{"net_price": 0.0}, {"net_price": -0.0}]
    return [
        {},
        *records,
        *(record | variant for record in records[:12] for variant in variants),
    ]


def _generate_forecast_record(rng: random.Random) -> dict:
    return {
        "country_region": _random_padded_value(rng, [*_COUNTRIES, "Atlantis"]),
        "brand": _random_padded_value(rng, [*_BRANDS, "Planned only"]),
        "forecast": rng.choice([10.0, 10.0, 10.0, 25.125, 0.004, 500.0, *_BAD_NUMBERS]),
        "forecast_year": rng.choice(
            [2009, 2010, 2010, 2010, 2011, 2013, 0, 10_000, None]
        ),
    }


def _generate_export_files(rng: random.Random, records: Rows) -> Rows:
    def drop_non_finite(record: dict) -> dict:
        return {
            k: v
            for k, v in record.items()
            if not isinstance(v, float) or math.isfinite(v)
        }

    files = []
    for file_id in range(120):
        dataset = rng.choice(["sales", "sales", "sales", "forecast", "Sales"])
        json_options = {
            "indent": rng.choice([None, 2]),
            "ensure_ascii": rng.random() < 0.5,
        }
        if file_id < len(_BAD_FILES):
            text = _BAD_FILES[file_id]
        elif dataset == "forecast":
            text = as_json(
                [drop_non_finite(_generate_forecast_record(rng))],
                schemas.FORECAST_RECORD,
                **json_options,
            )
        else:
            sample = rng.choices(records, k=rng.randrange(9))
            text = (
                as_json(
                    list(map(drop_non_finite, sample)),
                    schemas.SALES_RECORD,
                    **json_options,
                )
                + "\n"
            )
        landed_at = datetime(2012, 1, 1, tzinfo=UTC) + timedelta(
            hours=rng.randrange(999)
        )
        files.append(
            (
                file_id,
                rng.randrange(40),
                dataset,
                f"inbox/{file_id}.json",
                landed_at,
                text,
            )
        )
    rng.shuffle(files)
    return make_table_rows("export_files", *files)


def _generate_order_line_feed(rng: random.Random) -> Rows:
    cutoff = datetime(2012, 9, 1, tzinfo=UTC)
    timestamps = [cutoff + timedelta(hours=hours) for hours in (-49, -24, -0.5, 0, 24)]
    messages = [
        {
            "message_id": message_id,
            "order_line_id": rng.choice([*range(150), *[0] * 30]),
            "changed_at": rng.choice([*timestamps, None]),
            "received_at": rng.choice(timestamps)
            + timedelta(microseconds=rng.choice([-1, 0, 1])),
            "is_cancelled": rng.choice([False, False, False, None, True]),
        }
        | _generate_transaction(rng)
        for message_id in range(400)
    ]
    return rng.choices(messages, k=600)


def _generate_dimensions(rng: random.Random) -> dict[str, Rows]:
    choice = rng.choice
    products = [
        (key, choice(_NAMES), choice(_BRANDS), choice(_CATEGORIES), choice(_CATEGORIES))
        for key in range(40)
    ]
    codes = [*(f"{code:04d}" for code in range(80)), "", "", "Unknown", "Unknown", None]
    customers = [
        (
            key,
            choice(codes),
            *rng.choices(_PROFILES, k=3),
            *rng.choices(_STATES, k=3),
            choice(_COUNTRIES),
        )
        for key in range(60)
    ]
    countries = [(key, "North", name) for key, name in enumerate(["Mu", *_COUNTRIES])]
    days = make_calendar_rows(date(2007, 11, 20), date(2009, 8, 10))
    return {
        "mart_product": make_table_rows("mart_product", *products),
        "mart_customer": make_table_rows("mart_customer", *customers),
        # The date dimension has gaps, and one date is duplicated under a second key.
        "mart_date": [day for day in days if day["date_key"] % 100 != 13]
        + make_table_rows("mart_date", (5, date(2009, 2, 28))),
        "mart_brand": make_table_rows(
            "mart_brand", *enumerate([*_BRANDS[:-3], "Retired"])
        ),
        "mart_geography": make_table_rows("mart_geography", *countries),
    }


def _generate_facts(rng: random.Random) -> dict[str, Rows]:
    choice = rng.choice
    amounts = [*map(Decimal, ["10", "10", "10", "20", "0.12", "-10", "0"]), None]
    date_keys = [
        20071231,
        20080101,
        20080228,
        20080229,
        20080301,
        20080313,
        20080820,
        20081231,
    ]
    date_keys += [
        20090101,
        20090228,
        20090301,
        20090302,
        20090314,
        20090810,
        20091111,
        5,
    ]
    sales = [
        (
            key,
            choice(date_keys),
            choice([*range(2, 43), None]),
            choice([*range(3, 63), *[7] * 30, None]),
            choice([1, 1, 2, 0, -1]),
            choice([10.0, 10.0, 10.0, 0.125, 1e-7, *_BAD_NUMBERS]),
            choice(amounts),
        )
        for key in rng.sample(range(-10, 2**40), 900)
    ]
    years = [2008, 2009, 2009, 2010]
    forecast = [
        (
            key,
            choice(years),
            choice([*range(9), None]),
            choice([*range(8), None]),
            amount,
        )
        for key, amount in enumerate(rng.choices(amounts, k=250))
    ]
    return {
        "mart_sales": make_table_rows("mart_sales", *sales),
        "mart_forecast": make_table_rows("mart_forecast", *forecast),
    }
