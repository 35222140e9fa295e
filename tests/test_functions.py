"""Test column expressions against Python's trimming, date parsing, rounding and JSON parsing."""

import json
import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlens.functions.dates import parse_month_day_year
from starlens.functions.json_arrays import parse_records, record_field_names
from starlens.functions.money import (
    accuracy,
    relative_change,
    round_half_even,
    to_amount,
)
from starlens.functions.text import (
    WHITESPACE_CHARS,
    needs_trim,
    row_digest,
    trim_whitespace,
)
from starlens.sources.schemas import SALES_RECORD
from tests.support import create_df, settings

fast_hypothesis_settings = hypothesis_settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def applied(spark, data_type, values, expression):
    """Evaluate an expression on column ``x`` and return a mapping of input value to result."""
    return dict(
        create_df(spark, f"x {data_type}", values).select("x", expression).collect()
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.text(WHITESPACE_CHARS + "a~!é\x00\x7f😀\N{ZERO WIDTH SPACE}", max_size=5),
        min_size=40,
    )
)
def test_trimming_matches_python_strip(spark, texts):
    texts = [*texts, *(f"{pad}a{pad}b{pad}" for pad in WHITESPACE_CHARS)]
    assert applied(spark, "string", texts, trim_whitespace("x")) == {
        text: text.strip() for text in texts
    }
    trim_flags = applied(spark, "string", texts, needs_trim("x"))
    assert trim_flags == {text: text != text.strip() for text in texts}


@fast_hypothesis_settings
@given(st.lists(st.integers(0, 10**9), min_size=40))
def test_rounding_matches_numpy(spark, numbers):
    prices = [number * 5 / 10**5 for number in numbers]
    rounded = applied(spark, "double", prices, round_half_even("x", 4))
    assert rounded == {price: np.round(price, 4) for price in prices}


def test_amounts_round_half_to_even_as_doubles(spark):
    expected = {0.125: Decimal("0.12"), 1.015: Decimal("1.01"), 0.545: Decimal("0.55")}
    expected |= {-0.135: Decimal("-0.14"), math.inf: None, 1e300: None, None: None}
    assert applied(spark, "double", expected, to_amount("x")) == expected


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parses_only_valid_month_day_year_dates(spark, policy):
    valid = {"1/2/2008": date(2008, 1, 2), "02/29/2008": date(2008, 2, 29)}
    valid |= {"12/31/9999": date(9999, 12, 31), "1/1/0001": date(1, 1, 1)}
    invalid = ["2/29/2009", "13/1/2008", "1/1/08", "2008-01-01", "", None]
    invalid += ["1/1/2008 0:00", "1/1/2008\n"]
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        parsed = applied(
            spark, "string", [*valid, *invalid], parse_month_day_year(F.col("x"))
        )
    assert parsed == valid | dict.fromkeys(invalid)


def test_relative_change_and_accuracy_handle_nulls_and_zero_base(spark):
    cases = [(150, 100), (None, 100), (150, None), (150, 0), (None, None), (300, 100)]
    change = relative_change("value", "base")
    result_df = create_df(spark, "value int, base int", cases).select(
        "*", change, accuracy(change)
    )
    assert {row[:2]: row[2:] for row in result_df.collect()} == {
        (150, 100): (0.5, 0.5),
        (None, 100): (-1.0, 0.0),
        (150, None): (0.0, 1.0),
        (150, 0): (0.0, 1.0),
        (None, None): (None, 1.0),
        (300, 100): (2.0, -1.0),
    }


def test_row_digest_distinguishes_nulls_empty_strings_and_column_positions(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","b":"', None),
    ]
    digests_df = create_df(spark, "a string, b string", rows * 2).select(
        row_digest(["a", "b"])
    )
    assert digests_df.distinct().count() == len(rows)


def test_json_parsing_requires_single_well_formed_array_of_objects(spark):
    valid = ["[]", " [ ]\r\n", "[{}]", '[{"a": null}, {"b": [1, {"c": 2}], "A": "]}"}]']
    valid += ['[{"_seal": 1, "corrupt": "x"}]']
    # Synthetic examples of malformed files.
    invalid = [
        "",
        " ",
        "null",
        "{}",
        "[{}",
        "[{},]",
        '[{"a": 1,}]',
        "[{}] x",
        "[{}],[{}]",
        "[{}]]}",
    ]
    invalid += [
        "[1]",
        "[null]",
        "[[{}]]",
        '[""]',
        "[{'a': 1}]",
        "[{a: 1}]",
        '[{"a": NaN}]',
    ]
    invalid += [
        '[{"a": 01}]',
        '[{"a": "\\x"}]',
        '[{"a": "two\nlines"}]',
        "[{} /* note */]",
        '""',
    ]

    counts = applied(
        spark, "string", valid + invalid, F.array_size(parse_records("x", SALES_RECORD))
    )
    assert counts == {text: len(json.loads(text)) for text in valid} | dict.fromkeys(
        invalid
    )
    field_names = applied(spark, "string", valid + invalid, record_field_names("x"))
    assert field_names == {
        text: list(map(list, json.loads(text))) for text in valid
    } | dict.fromkeys(invalid)
