"""Tests for fitted models using brute-force references, holdout data and injected anomalies."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starlens.plans.learning import queries
from starlens.plans.learning.occupation import predict_occupations
from starlens.star import RequestError, read_star
from tests.datasets import (
    generate_edge_case_tables,
    make_calendar_rows,
    make_table_rows,
    write_tables,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    settings,
)


def records(folder, statement):
    return run_sql(folder, f"-- uses: sales_lines\n{statement}").to_pylist()


def test_identity_clusters_match_brute_force_set_merging(spark, any_folder):
    customers = records(any_folder, "FROM mart_customer")
    clusters = {row["customer_key"]: {row["customer_key"]} for row in customers}
    first_key_by_identifier = {}
    for row in customers:
        name_and_location = row["customer_name"], row["city"], row["country_region"]
        for identifier in [(row["customer_code"],), name_and_location]:
            if {None, "", "Unknown"}.isdisjoint(identifier):
                first_key = first_key_by_identifier.setdefault(
                    identifier, row["customer_key"]
                )
                merged = clusters[first_key] | clusters[row["customer_key"]]
                clusters.update(dict.fromkeys(merged, merged))
    spend = Counter()
    for sale in records(
        any_folder, "SELECT customer_key, sales_amount FROM sales_lines"
    ):
        spend[sale["customer_key"]] += sale["sales_amount"]

    expected = [
        (key, min(members), len(members), sum(spend[member] for member in members))
        for key, members in clusters.items()
    ]
    assert_same_rows(queries.customer_identity_clusters(spark, any_folder), expected)


def test_raking_weights_match_per_customer_fit(spark, any_folder):
    buyers = records(
        any_folder,
        """
        SELECT DISTINCT ON (customer_key) customer_key, country_region, category,
               'Unknown' NOT IN (education, occupation) AS responded, sum(sales_amount) AS sales
        FROM sales_lines WHERE has_customer GROUP BY ALL ORDER BY sales DESC, category NULLS LAST
        """,
    )
    respondents = [buyer | {"weight": 1.0} for buyer in buyers if buyer["responded"]]
    for margin in ["country_region", "category"] * 20:
        target_totals = Counter(buyer[margin] for buyer in buyers)
        weighted_totals = Counter()
        for row in respondents:
            weighted_totals[row[margin]] += row["weight"]
        for row in respondents:
            row["weight"] *= target_totals[row[margin]] / weighted_totals[row[margin]]

    columns = ["customer_key", "country_region", "category", "weight"]
    expected = [tuple(row[name] for name in columns) for row in respondents]
    assert_same_rows(queries.demographic_raking_weights(spark, any_folder), expected)


def test_raking_weights_are_unchanged_when_cells_are_shuffled(
    spark, awkward_folder, monkeypatch
):
    expected = to_sorted_rows(queries.demographic_raking_weights(spark, awkward_folder))
    monkeypatch.setattr("starlens.plans.learning.raking._FEW_CELLS", 0)
    assert_same_rows(
        queries.demographic_raking_weights(spark, awkward_folder), expected
    )


def test_product_trends_match_least_squares_on_zero_filled_series(spark, any_folder):
    month_expr = "year(calendar_date) * 12 + month(calendar_date) AS month"
    months = [
        row["month"]
        for row in records(any_folder, f"SELECT {month_expr} FROM mart_date")
    ]
    sales_by_product = defaultdict(dict)
    for row in records(
        any_folder,
        f"""SELECT product_key, {month_expr}, sum(sales_amount)::DOUBLE AS sales FROM sales_lines
            WHERE has_product AND calendar_date IS NOT NULL GROUP BY ALL""",
    ):
        sales_by_product[row["product_key"]][row["month"]] = row["sales"]

    expected = []
    for key, sales in sales_by_product.items():
        y = [sales.get(month, 0.0) for month in range(min(months), max(months) + 1)]
        x = range(len(y))
        r_squared = np.corrcoef(x, y)[0, 1] ** 2 if np.ptp(y) else None
        expected.append((key, len(sales), *np.polyfit(x, y, 1), r_squared))
    assert_same_rows(queries.product_trend_fit(spark, any_folder), expected)


def test_segments_are_compact_and_rfm_features_are_correct(spark, any_folder):
    rfm_sql = """-- uses: sales_lines
        SELECT customer_key, max(max(calendar_date)) OVER () - max(calendar_date),
               count(DISTINCT calendar_date), sum(sales_amount)
        FROM sales_lines WHERE has_customer AND calendar_date IS NOT NULL AND sales_amount > 0
        GROUP BY customer_key
    """
    rows = to_sorted_rows(queries.customer_segments(spark, any_folder))
    assert_same_rows([row[:-1] for row in rows], run_sql(any_folder, rfm_sql))
    if not rows:
        return

    _, recency, frequency, spend, labels = np.array(rows, dtype=float).T
    features = np.column_stack([recency, np.log(frequency), np.log(spend)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assignments = labels.astype(int) - 1
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert (
        squared_distances[range(len(rows)), assignments].sum()
        <= (features**2).sum() / 2
    )


def test_single_buyer_is_assigned_a_segment(spark, tmp_path):
    tables = {
        "mart_date": make_calendar_rows(date(2009, 1, 1), date(2009, 1, 1)),
        "mart_customer": [{"customer_key": 1}],
        "mart_sales": make_table_rows(
            "mart_sales", (1, 20090101, 1, 1, 1, 5.0, Decimal(5))
        ),
    }
    segments_df = queries.customer_segments(spark, write_tables(tmp_path, tables))
    assert_same_rows(segments_df, [(1, 0, 1, 5, 1)])


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    rows = queries.learned_sales_forecast(spark, sample_folder).collect()
    predicted, actual, prior_year = np.array([row[-3:] for row in rows], dtype=float).T
    assert ((predicted - actual) ** 2).sum() < ((prior_year - actual) ** 2).sum()


def test_forecast_covers_every_country_brand_pair_with_history(spark, any_folder):
    sales_expr = (
        "coalesce(sum(sales_amount) FILTER (date_key // 100 = {} * 100 + month), 0)"
    )
    expected_sql = f"""-- uses: sales_lines
        SELECT country_region, brand, month, {sales_expr.format(2009)}, {sales_expr.format(2008)}
        FROM (SELECT * REPLACE (strftime(calendar_date, '%Y%m%d')::INT AS date_key),
                     unnest(range(1, 13)) AS month
              FROM sales_lines)
        WHERE country_region IS NOT NULL AND brand IS NOT NULL
        GROUP BY ALL HAVING min(calendar_year) < 2009
    """
    rows = to_sorted_rows(queries.learned_sales_forecast(spark, any_folder))
    assert_same_rows(
        [(*row[:3], *row[4:]) for row in rows], run_sql(any_folder, expected_sql)
    )
    assert all(0 <= row[3] < np.inf for row in rows)


def test_future_sales_do_not_leak_into_forecast(spark, awkward_folder, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    train_date_keys = {
        day["date_key"]
        for day in tables["mart_date"]
        if day["calendar_date"].year < 2009
    }
    tables["mart_sales"] = [
        sale for sale in tables["mart_sales"] if sale["date_key"] in train_date_keys
    ]
    with_future_df, without_future_df = (
        queries.learned_sales_forecast(spark, folder).drop("actual")
        for folder in (awkward_folder, write_tables(tmp_path, tables))
    )
    assert_same_rows(with_future_df, without_future_df)


def test_occupation_model_beats_majority_class_baseline_on_holdout(
    spark, sample_folder
):
    rows = queries.predict_occupation(spark, sample_folder).collect()
    train_label_counts = Counter(
        row.occupation for row in rows if row.customer_role == "train"
    )
    holdout_rows = [row for row in rows if row.customer_role == "holdout"]
    ((majority_class, _),) = train_label_counts.most_common(1)
    model_correct = sum(
        row.occupation == row.predicted_occupation for row in holdout_rows
    )
    baseline_correct = sum(row.occupation == majority_class for row in holdout_rows)
    assert {row.predicted_occupation for row in rows} <= train_label_counts.keys()
    assert (model_correct - baseline_correct) / len(holdout_rows) >= 0.1


def test_holdout_labels_do_not_leak_into_occupation_model(
    spark, awkward_folder, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    for customer in tables["mart_customer"]:
        if customer["customer_key"] % 5 == 0 and customer["occupation"] != "Unknown":
            customer["occupation"] = "Changed"
    original_rows = to_sorted_rows(
        queries.predict_occupation(spark, awkward_folder).drop("occupation")
    )
    with settings(spark, LARGE_DATA_CONF):
        relabeled_df = queries.predict_occupation(spark, write_tables(tmp_path, tables))
        assert_same_rows(relabeled_df.drop("occupation"), original_rows)
    assert len(original_rows) == len(tables["mart_customer"])
    assert all(row[-1] is not None for row in original_rows)


def test_prediction_is_null_without_known_occupations(spark, tmp_path):
    tables = {"mart_customer": [{"customer_key": 1, "occupation": "Unknown"}]}
    predictions_df = queries.predict_occupation(spark, write_tables(tmp_path, tables))
    assert_same_rows(predictions_df, [(1, "Unknown", "unknown", None)])


def test_exceeding_max_occupations_raises_request_error(spark, tmp_path):
    customers = [{"customer_key": key, "occupation": f"Job {key}"} for key in (1, 2, 3)]
    star = read_star(spark, write_tables(tmp_path, {"mart_customer": customers}))
    with pytest.raises(RequestError, match="3 occupations"):
        predict_occupations(star, max_occupations=2)
    assert predict_occupations(star, max_occupations=3).count() == 3


def make_consecutive_faults(
    start_date: date, num_days: int, alert: str, factor: float
) -> dict:
    """Map each date in the range to (alert, factor), skipping Sundays, when shops are closed."""
    dates = (start_date + timedelta(offset) for offset in range(num_days))
    return {day: (alert, factor) for day in dates if day.weekday() != 6}


FAULTS = {
    "single days": {
        date(2009, 1, 14): ("doubled", 2.0),
        date(2009, 2, 10): ("partial", 0.3),
        date(2009, 3, 19): ("missing", 0.0),
    },
    "a month and the last days": make_consecutive_faults(
        date(2009, 2, 1), 28, "missing", 0
    )
    | make_consecutive_faults(date(2009, 4, 21), 10, "missing", 0),
    "most of a month": make_consecutive_faults(date(2009, 3, 1), 20, "missing", 0),
    "a doubled week": make_consecutive_faults(date(2009, 2, 9), 7, "doubled", 2.2),
}


@pytest.mark.parametrize("faults", FAULTS.values(), ids=FAULTS)
def test_alerts_detect_injected_anomalies_without_false_positives(
    spark, tmp_path, faults
):
    rng = random.Random(6)
    days = make_calendar_rows(date(2009, 1, 1), date(2009, 4, 30))
    sales = []
    for day in days:
        calendar_date = day["calendar_date"]
        # Sales rise month by month, and the shops close on Sundays.
        baseline_count = (
            0
            if calendar_date.weekday() == 6
            else rng.gauss(60 + 10 * calendar_date.month, 7)
        )
        for product_key, factor in [
            (1, faults.get(calendar_date, (None, 1.0))[1]),
            (None, 1.0),
        ]:
            sale = day["date_key"], product_key, 1, 1, 5.0, Decimal(5)
            sales += [sale] * round(baseline_count * factor)
    tables = {
        "mart_date": days,
        "mart_product": [{"product_key": 1, "brand": "A"}],
        "mart_customer": [{"customer_key": 1, "country_region": "Mu"}],
        "mart_sales": make_table_rows(
            "mart_sales", *((key, *sale) for key, sale in enumerate(sales))
        ),
    }
    alerts = queries.sales_anomaly_alerts(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert {alert.calendar_date for alert in alerts} == faults.keys()
    assert {
        (a.brand, a.calendar_date, a.alert)
        for a in alerts
        if a.scope == "country_brand"
    } == {("A", calendar_date, alert) for calendar_date, (alert, _) in faults.items()}


def test_staged_sales_are_checked_through_cutoff_date(spark, tmp_path):
    days = make_calendar_rows(date(2009, 1, 1), date(2009, 12, 31))
    sales = [
        (n, day["date_key"], 1, 1, n, 5.0, Decimal(5))
        for day in days[:31]
        for n in range(30)
    ]
    tables = {
        "mart_date": days,
        "staged_sales": make_table_rows("staged_sales", *sales),
    }
    alerts_df = queries.staged_sales_alerts(
        spark, write_tables(tmp_path, tables), date(2009, 2, 2)
    )
    actual = {(alert.calendar_date.day, alert.alert) for alert in alerts_df.collect()}
    assert actual == {(1, "missing"), (2, "missing")}


def test_alerts_distinguish_duplicate_load_from_sales_spike_in_small_market(
    spark, tmp_path
):
    days = make_calendar_rows(date(2009, 1, 1), date(2009, 2, 28))
    quantities = {20090114: [1, 2, 3, 4] * 2, 20090210: range(1, 9)}
    sales = [
        (day["date_key"], 1, 1, quantity, 5.0, Decimal(5 * quantity))
        for day in days
        for quantity in quantities.get(day["date_key"], [1, 2, 3, 4])
    ]
    fact_rows = make_table_rows(
        "mart_sales", *((key, *sale) for key, sale in enumerate(sales))
    )
    folder = write_tables(tmp_path, {"mart_date": days, "mart_sales": fact_rows})
    alerts_df = queries.sales_anomaly_alerts(spark, folder).select(
        "calendar_date", "alert"
    )
    assert_same_rows(alerts_df.distinct(), [(date(2009, 1, 14), "doubled")])


@pytest.mark.parametrize("fixture", ["awkward_folder", "empty_folder"])
def test_alerts_are_unique_per_series_and_date(spark, request, fixture):
    alerts = queries.sales_anomaly_alerts(
        spark, request.getfixturevalue(fixture)
    ).collect()
    assert len({alert[:4] for alert in alerts}) == len(alerts)
