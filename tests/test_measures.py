"""Tests for measures on a star schema small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from starlens.plans.dashboard.products import get_top_products
from starlens.plans.measures.evaluation import evaluate_measures
from starlens.star import RequestError, intersect_slicers, read_star
from tests.datasets import make_calendar_rows, make_table_rows, write_tables
from tests.support import assert_same_rows

YEAR_2009_FILTER = {"calendar_year": [2009]}

PRODUCTS = [(1, "Alpha", "A", "X"), (2, "Alpha", "A", "Y"), (3, "Beta", "B", "X")]
PRODUCTS += [(4, "Gamma", "B", "X")]
CUSTOMERS = [(1, "US", "WA"), (2, "US", "CA"), (3, "DE", "BY")]
# (date_key, product_key, customer_key, sales_amount)
SALES = [
    (20080229, 1, 1, 100),
    (20080601, 3, 3, 100),
    (20090228, 1, 1, 100),
    (20090301, 2, 2, 50),
    (20090601, 3, 3, 150),
    (20090701, 4, 1, 100),
]
COUNTRIES = ["US", "DE", "FR"]
BRANDS = ["A", "B", "Z"]
# No customer is in FR and no product has brand Z, so measures exclude those rows and total 320.
FORECAST = [("US", "A", 200), ("US", "B", 50), ("DE", "A", 30), ("DE", "B", 40)]
FORECAST += [("FR", "A", 75), ("US", "Z", 10)]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    sales = [(key, *row[:3], 1, None, Decimal(row[3])) for key, row in enumerate(SALES)]
    forecast = [
        (key, 2009, COUNTRIES.index(country), BRANDS.index(brand), Decimal(amount))
        for key, (country, brand, amount) in enumerate(FORECAST)
    ]
    countries = [(key, "Earth", name) for key, name in enumerate(COUNTRIES)]
    tables = {
        "mart_date": make_calendar_rows(date(2008, 1, 1), date(2009, 12, 31)),
        "mart_product": make_table_rows("mart_product", *PRODUCTS),
        "mart_customer": [
            {"customer_key": key, "country_region": country, "state_name": state}
            for key, country, state in CUSTOMERS
        ],
        "mart_brand": make_table_rows("mart_brand", *enumerate(BRANDS)),
        "mart_geography": make_table_rows("mart_geography", *countries),
        "mart_sales": make_table_rows("mart_sales", *sales),
        "mart_forecast": make_table_rows("mart_forecast", *forecast),
    }
    return read_star(spark, write_tables(tmp_path_factory.mktemp("star"), tables))


TOTALS = {
    "no slicer": (
        {},
        {
            "total_sales": 600,
            "sales_growth": 1.0,
            "yoy_difference": 400,
            "forecast_amount": 320,
        },
    ),
    "growth ignores the year slicer": (
        YEAR_2009_FILTER,
        {"sales_growth": 1.0, "yoy_difference": 200, "forecast_variance": 0.25},
    ),
    "a leap February counts in full, and a month sees its year's forecast": (
        YEAR_2009_FILTER | {"month_number": [2]},
        {"yoy_difference": 0, "forecast_amount": 320},
    ),
    "a state sees its country's forecast": (
        YEAR_2009_FILTER | {"state_name": ["CA"]},
        {"total_sales": 50, "forecast_amount": 250, "forecast_accuracy": 0.2},
    ),
    "a category sees its brands' forecast": (
        YEAR_2009_FILTER | {"category": ["Y"]},
        {"total_sales": 50, "forecast_amount": 230},
    ),
    "accuracy can be negative": (
        YEAR_2009_FILTER | {"country_region": ["DE"]},
        {"forecast_vs_actual": 80, "forecast_accuracy": -1 / 7},
    ),
    "a year without a forecast can't miss it": (
        {"calendar_year": [2008]},
        {"forecast_amount": None, "forecast_vs_actual": 200, "forecast_accuracy": 1.0},
    ),
    "nothing is selected": ({"brand": []}, {"total_sales": None, "sales_growth": None}),
}


@pytest.mark.parametrize(("slicers", "expected"), TOTALS.values(), ids=TOTALS)
def test_totals_with_slicers(star, slicers, expected):
    result_df = evaluate_measures(star, list(expected), slicers=slicers, year=2009)
    assert_same_rows(result_df, [tuple(expected.values())])


def test_product_rank_groups_by_name_and_ranks_ties_equally(star):
    ranks_df = evaluate_measures(
        star, ["product_rank"], ["product_name"], YEAR_2009_FILTER
    )
    assert_same_rows(ranks_df, [("Alpha", 1), ("Beta", 1), ("Gamma", 2)])


def test_brand_cross_filter_does_not_change_share_denominator(star):
    result_df = get_top_products(
        star,
        intersect_slicers(
            YEAR_2009_FILTER | {"brand": ["A", "B"]}, {"brand": ["B", "Z"]}
        ),
    )
    assert_same_rows(result_df, [("Beta", 1, 150, 0.375), ("Gamma", 2, 100, 0.25)])


def test_fixed_year_measures_ignore_year_grouping(star):
    measures = ["total_sales", "year_sales", "base_year_sales"]
    result_df = evaluate_measures(star, measures, ["calendar_year"], year=2009)
    assert_same_rows(result_df, [(2008, 200, 400, 200), (2009, 400, 400, 200)])


@pytest.mark.parametrize(
    ("request_", "complaint"),
    [
        ({"measures": ["profit"]}, "unknown measures"),
        ({"measures": ["total_sales"], "by": ["colour"]}, "unknown attributes"),
        (
            {"measures": ["total_sales"], "slicers": {"colour": ["red"]}},
            "unknown attributes",
        ),
        ({"measures": ["product_rank"], "by": ["brand"]}, "product_name"),
        ({"measures": ["sales_growth"]}, "need a year"),
    ],
)
def test_invalid_requests_raise_request_error(star, request_, complaint):
    with pytest.raises(RequestError, match=complaint):
        evaluate_measures(star, **request_)
