"""Small test cases with manually derived expected results and column types."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from starlens.catalog import discover_queries
from starlens.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tests.datasets import make_table_rows, write_tables
from tests.support import assert_same_rows

DAYS = [
    date(2008, 1, 1),
    date(2008, 1, 2),
    date(2008, 1, 3),
    date(2008, 5, 1),
    date(2009, 2, 1),
]
JAN_1, JAN_2, JAN_3, MAY, NEXT_FEBRUARY = DAYS
MORNING, EVENING = (datetime(2012, 7, 1, hour, tzinfo=UTC) for hour in (8, 20))
UNKNOWN = ("Unknown",) * 3

# Columns: date key, product key, customer key, quantity, amount.
SALES = [
    (20080101, 1, 10, 2, 20),
    (20080501, 2, 10, 1, 10),
    (20080501, 1, 11, 1, 10),
    (20090201, 1, 10, 4, 50),
    (20090201, 3, 11, 1, 10),
]
# Columns: order line ID, change timestamp, cancellation flag, order date, quantity, price.
MESSAGES = [
    (1, EVENING, False, "7/2/2012", 2.9, 0.0625),
    (1, MORNING, False, "7/1/2012", 1.0, 5.0),
    (2, MORNING, False, "7/1/2012", 1.0, 5.0),
    (2, MORNING, True, None, None, None),
    (3, None, True, None, None, None),
    (3, MORNING, None, "7/3/2012", 1.0, 7.0),
    (3, EVENING, False, "2/30/2012", 1.0, 9.0),
]
# Columns: source order, customer key, order date, customer name, city.
EXPORT = [
    (1, 10, "2/1/2010", None, "Port"),
    (2, 10, "1/1/2010", "Earlier", "Hill"),
    (3, 13, "1/1/2010", "First", None),
    (4, 13, "1/1/2010", "Second", None),
]
TABLES = {
    "mart_date": [(int(f"{day:%Y%m%d}"), day) for day in DAYS],
    "mart_product": [
        (1, "Lamp", "A", "Home"),
        (2, "Saw", "A", "Tools"),
        (3, "Hose", "A", "Garden"),
        (4, "Unsold", "B", "Home"),
    ],
    "mart_customer": [
        (10, "010", "Ada", "College", "Clerk", "North", "Hill", "East", "Mu"),
        (11, "011", *UNKNOWN, "North", "Bay", "West", "Mu"),
    ],
    "mart_brand": [(1, "A"), (2, "B")],
    "mart_geography": [(1, "North", "Mu")],
    "mart_forecast": [(1, 2009, 1, 1, Decimal(100)), (2, 2009, 1, 2, Decimal(7))],
    "mart_sales": [
        (key, *row[:4], None, Decimal(row[4])) for key, row in enumerate(SALES)
    ],
    "order_line_feed": [
        (message_id, line_id, changed_at, EVENING, is_cancelled, 1, 10, *values)
        for message_id, (line_id, changed_at, is_cancelled, *values) in enumerate(
            MESSAGES
        )
    ],
}

EXPECTED = {
    # Customer 11 spent 10 in each of two categories; the tie is broken alphabetically.
    "top_customers": (
        ["bigint", "int", "string", "string", TOTAL_TYPE, "string", *["bigint"] * 4],
        (10, 1, "010", "Ada", 80, "Home", 6, 1, 0, 0),
        (11, 2, "011", "Unknown", 20, "Garden", 1, 1, 0, 0),
    ),
    # Lamp sales went from 3 units at 10.00 to 4 at 12.50. The hose sold only in 2009 (new),
    # and the saw only in 2008 (lost).
    "growth_bridge": (
        ["string", *[TOTAL_TYPE] * 4, "double", "double"],
        ("A", 40, 60, 10, 10, 10.0, 10.0),
    ),
    # The cumulative sales share before the saw is exactly 80%, so it falls in class B.
    "product_abc_classes": (
        ["bigint", TOTAL_TYPE, "bigint", "double", "string"],
        (1, 80, 1, 0.8, "A"),
        (2, 10, 2, 0.9, "B"),
        (3, 10, 3, 1.0, "B"),
        (4, 0, 4, 1.0, "C"),
    ),
    "forecast_allocation": (
        ["string", "string", "bigint", "int", TOTAL_TYPE, "double"],
        ("Mu", "A", 1, 1, 20, 50.0),
        ("Mu", "A", 1, 5, 10, 25.0),
        ("Mu", "A", 2, 5, 10, 25.0),
        ("Mu", "B", None, None, None, 7.0),
    ),
    "customer_retention": (
        ["date", "int", "bigint", "bigint", "double", TOTAL_TYPE],
        (JAN_1, 0, 1, 1, 1.0, 20),
        (JAN_1, 1, 1, 1, 1.0, 10),
        (JAN_1, 4, 1, 1, 1.0, 50),
        (date(2008, 4, 1), 0, 1, 1, 1.0, 10),
        (date(2008, 4, 1), 3, 1, 1, 1.0, 10),
    ),
    "days_without_sales": (
        ["string", "string", "date", "date", "int"],
        ("Mu", "East", JAN_2, JAN_3, 2),
        ("Mu", "West", JAN_1, JAN_3, 3),
    ),
    # 2 x 0.0625 rounds half-even to 0.12. Line 2's cancellation wins the timestamp tie,
    # and line 3 is reactivated.
    "merge_order_lines": (
        [
            "bigint",
            "bigint",
            "date",
            "bigint",
            "bigint",
            "bigint",
            "double",
            AMOUNT_TYPE,
        ],
        (1, 0, date(2012, 7, 2), 1, 10, 2, 0.0625, Decimal("0.12")),
        (3, 5, date(2012, 7, 3), 1, 10, 1, 7.0, 7),
    ),
    "upsert_dim_customer": (
        ["bigint", *["string"] * 9],
        (10, None, "Ada", "College", "Clerk", None, "Port", None, None, "updated"),
        (11, "011", *UNKNOWN, "North", "Bay", "West", "Mu", "unchanged"),
        (13, None, "Second", "Unknown", "Unknown", None, None, None, None, "inserted"),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    columns = "source_order", "customer_key", "order_date", "customer_name", "city"
    export_rows = [
        dict(zip(columns, row), quantity=1.0, net_price=1.0) for row in EXPORT
    ]
    tables = {name: make_table_rows(name, *rows) for name, rows in TABLES.items()}
    return write_tables(
        tmp_path_factory.mktemp("worked"), tables | {"sales_export": export_rows}
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows_and_types(spark, folder, name):
    expected_types, *expected_rows = EXPECTED[name]
    result = discover_queries()[name](spark, folder)
    assert [dtype for _, dtype in result.dtypes] == expected_types
    assert_same_rows(result, expected_rows)
