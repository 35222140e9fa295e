"""Test all measures against a row-by-row reference, using unusual groupings and slicers."""

from calendar import monthrange
from datetime import date

import pytest

from starlens.functions.dates import DAY_ATTRIBUTES
from starlens.plans.measures.evaluation import MEASURES, evaluate_measures
from starlens.star import ATTRIBUTES, read_star, clear_slicers
from tests.datasets import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

YEAR = 2009
TABLES = generate_edge_case_tables(seed=1)


def index_dimension(dimension: str) -> dict:
    return {row[f"{dimension}_key"]: row for row in TABLES[f"mart_{dimension}"]}


def get_date_attributes(day: date) -> dict:
    return {
        "calendar_date": day,
        "calendar_year": day.year,
        "quarter_number": (day.month + 2) // 3,
        "month_number": day.month,
        "is_weekend": day.weekday() >= 5,
    }


DIMENSIONS = {
    "date": {
        key: get_date_attributes(row["calendar_date"])
        for key, row in index_dimension("date").items()
    },
    "product": index_dimension("product"),
    "customer": index_dimension("customer"),
}
SALES_ROWS = [
    {"amount": row["sales_amount"]}
    | DIMENSIONS["date"].get(row["date_key"], {})
    | DIMENSIONS["product"].get(row["product_key"], {})
    | DIMENSIONS["customer"].get(row["customer_key"], {})
    for row in TABLES["mart_sales"]
    if row["sales_amount"] is not None
]
FORECAST_ROWS = [
    {"amount": row["forecast"], "calendar_year": row["forecast_year"]}
    | index_dimension("brand").get(row["brand_key"], {})
    | index_dimension("geography").get(row["geography_key"], {})
    for row in TABLES["mart_forecast"]
    if row["forecast"] is not None
]


def filter_rows(rows, filters):
    return [
        row for row in rows if all(row.get(name) in filters[name] for name in filters)
    ]


def sum_amounts(rows, filters):
    amounts = [row["amount"] for row in filter_rows(rows, filters)]
    return sum(amounts) if amounts else None


def get_visible_values(dimension, attribute, filters):
    dim_filters = {
        name: values
        for name, values in filters.items()
        if name in ATTRIBUTES[dimension]
    }
    return {
        row[attribute]
        for row in filter_rows(DIMENSIONS[dimension].values(), dim_filters)
    } - {None}


def subtract_nullable(left, right):
    return None if left is None and right is None else (left or 0) - (right or 0)


def over(numerator, denominator):
    return (
        None
        if numerator is None
        else float(numerator / denominator) if denominator else 0.0
    )


def shift_filters_to_prior_year(filters):
    prior_year_dates = set()
    for day in get_visible_values("date", "calendar_date", filters):
        days_in_month = monthrange(day.year - 1, day.month)[1]
        prior_year_dates.add(date(day.year - 1, day.month, min(day.day, days_in_month)))
        if day.day == monthrange(day.year, day.month)[1] and DAY_ATTRIBUTES.isdisjoint(
            filters
        ):
            prior_year_dates.add(date(day.year - 1, day.month, days_in_month))
    return clear_slicers(filters, ATTRIBUTES["date"]) | {
        "calendar_date": prior_year_dates
    }


def rank(sales, filters, slicers):
    peer_rows = filter_rows(
        filter_rows(SALES_ROWS, slicers), clear_slicers(filters, ["product_name"])
    )
    product_names = {row.get("product_name") for row in peer_rows}
    totals = {
        sum_amounts(peer_rows, {"product_name": [name]}) for name in product_names
    }
    return 1 + sum(total > sales for total in totals)


def compute_expected_measures(group, slicers):
    filters = slicers | {name: [value] for name, value in group.items()}
    sales = sum_amounts(SALES_ROWS, filters)
    year_sales, base_year_sales = (
        sum_amounts(SALES_ROWS, filters | {"calendar_year": [year]})
        for year in (YEAR, YEAR - 1)
    )
    forecast = sum_amounts(
        FORECAST_ROWS,
        {
            "calendar_year": get_visible_values("date", "calendar_year", filters),
            "brand": get_visible_values("product", "brand", filters),
            "country_region": get_visible_values("customer", "country_region", filters),
        },
    )
    variance = over(subtract_nullable(sales, forecast), forecast)
    return {
        "total_sales": sales,
        "year_sales": year_sales,
        "base_year_sales": base_year_sales,
        "sales_growth": over(
            subtract_nullable(year_sales, base_year_sales), base_year_sales
        ),
        "yoy_difference": subtract_nullable(
            sales, sum_amounts(SALES_ROWS, shift_filters_to_prior_year(filters))
        ),
        "product_rank": None if sales is None else rank(sales, filters, slicers),
        "product_share": over(
            sales,
            sum_amounts(SALES_ROWS, clear_slicers(filters, ATTRIBUTES["product"])),
        ),
        "forecast_amount": forecast,
        "forecast_vs_actual": subtract_nullable(sales, forecast),
        "forecast_variance": variance,
        "forecast_accuracy": 1.0 - abs(variance or 0),
    }


REQUESTS = {
    "nothing": ([], {}),
    "periods": (["calendar_year", "month_number"], {"brand": ["Brevalt", ""]}),
    "single days": (
        ["calendar_date"],
        {"calendar_year": [2009], "month_number": [2, 3]},
    ),
    "weekends": (["is_weekend", "category"], {"quarter_number": [1]}),
    "unmatched customers": (["customer_key"], {"calendar_year": [2008]}),
    "unmatched products": (["product_key", "product_name"], {"customer_key": [7, 61]}),
    "chosen names": (["product_name", "state_name"], {"product_name": [*"ABCDEFG"]}),
    "ranks by year": (["calendar_year", "product_name"], {"occupation": ["Unknown"]}),
    "sliced axis": (
        ["country_region"],
        {"country_region": ["Kelvarra"], "category": ["Tools"]},
    ),
}


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF], ids=["small", "as if large"])
@pytest.mark.parametrize(("by", "slicers"), REQUESTS.values(), ids=REQUESTS)
def test_measures_match_reference(spark, awkward_folder, by, slicers, changes):
    measures = [
        name for name in MEASURES if name != "product_rank" or "product_name" in by
    ]
    with settings(spark, changes):
        rows = evaluate_measures(
            read_star(spark, awkward_folder), measures, by, slicers, YEAR
        ).collect()

    groups = {row[: len(by)] for row in rows}
    assert groups >= {
        tuple(map(sale.get, by)) for sale in filter_rows(SALES_ROWS, slicers)
    }
    expected = [
        (
            *group,
            *map(
                compute_expected_measures(dict(zip(by, group)), slicers).get, measures
            ),
        )
        for group in groups
    ]
    assert_same_rows(map(tuple, rows), expected)


@pytest.mark.parametrize(
    "by",
    [
        ["product_key", "customer_key"],
        ["brand", "product_name", "city", "month_number"],
    ],
)
def test_forecast_by_product_and_customer_only_includes_pairs_with_sales(
    spark, awkward_folder, by
):
    measures = ["total_sales", "forecast_amount"]
    groups_with_sales = {tuple(map(sale.get, by)) for sale in SALES_ROWS}
    expected = [
        (
            *group,
            *map(compute_expected_measures(dict(zip(by, group)), {}).get, measures),
        )
        for group in groups_with_sales
    ]
    assert_same_rows(
        evaluate_measures(read_star(spark, awkward_folder), measures, by), expected
    )
