"""Tests that evaluate the ML models on held-out data or against an independent reference fit."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from starwright.equivalent_sql import load_sql_by_job
from starwright.learning.categories import learn_product_category, predict_categories
from starwright.learning.forecast import forecast_next_year
from starwright.learning.segments import assign_segments, learn_customer_segments
from starwright.learning.shipping import learn_shipping_days, predict_shipping_days
from tests.support import assert_matches_sql, create_df, run_sql

SQL_BY_JOB = load_sql_by_job()

DELAYS_SQL = f"""
    SELECT order_num, product_key, order_date,
        if(ship_date - order_date BETWEEN 0 AND 60, ship_date - order_date, NULL) AS actual_days
    FROM ({SQL_BY_JOB["silver_sales"]})
"""


@pytest.fixture(params=["awkward_sources", "empty_sources"])
def odd_sources(request):
    return request.getfixturevalue(request.param)


def test_segments_are_compact_and_non_empty(spark, medium_sources):
    result = np.array(learn_customer_segments(spark, medium_sources).collect())
    features, segments = np.log1p(result[:, 1:4]), result[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None, :] - centroids[None, :, :]) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_segmentation_recovers_well_separated_clusters(spark):
    centers = [
        (5, 40, 9000.0),
        (5, 1, 10.0),
        (900, 40, 9000.0),
        (900, 1, 10.0),
        (70, 8, 300.0),
    ]
    rfm_rows = [
        (n, centers[n % 5][0], centers[n % 5][1], centers[n % 5][2] + n / 50)
        for n in range(150)
    ]
    schema = (
        "customer_id int, recency_days int, order_count bigint, sales_amount double"
    )
    result = assign_segments(create_df(spark, schema, rfm_rows), 5).collect()
    assert len({(row.customer_id % 5, row.segment) for row in result}) == 5
    assert len({row.segment for row in result}) == 5


def test_assigns_segment_to_every_purchasing_customer(spark, odd_sources):
    result = learn_customer_segments(spark, odd_sources)
    assert {row.segment for row in result.collect()} <= set(range(5))
    rfm_sql = f"""
        SELECT customer_id, DATE '2025-04-01' - max(order_date) AS recency_days,
            count(DISTINCT order_id) AS order_count, sum(amount) AS sales_amount
        FROM ({SQL_BY_JOB["order_lines"]})
        WHERE customer_id IS NOT NULL AND amount > 0 AND order_date < DATE '2025-04-01'
        GROUP BY customer_id
    """
    assert_matches_sql(result.drop("segment"), odd_sources, rfm_sql)


def test_category_holdout_accuracy_beats_majority_class_baseline(spark, medium_sources):
    rows = learn_product_category(spark, medium_sources).collect()
    train_counts = Counter(row.category for row in rows if row.data_role == "train")
    test_rows = [row for row in rows if row.data_role == "test"]
    ((majority_class, _),) = train_counts.most_common(1)

    assert {row.predicted_category for row in rows} <= train_counts.keys()
    accuracy = np.mean([row.predicted_category == row.category for row in test_rows])
    assert accuracy >= 0.4 + np.mean(
        [row.category == majority_class for row in test_rows]
    )


def test_assigns_data_split_and_prediction_to_every_product(shuffling, odd_sources):
    splits_sql = f"""
        SELECT product_number, category,
            CASE WHEN category IS NULL THEN 'unlabelled' WHEN product_key % 5 = 0 THEN 'test'
                ELSE 'train' END AS data_role
        FROM ({SQL_BY_JOB["catalog_dim_products"]})
    """
    result = learn_product_category(shuffling, odd_sources)
    assert_matches_sql(result.drop("predicted_category"), odd_sources, splits_sql)
    assert result.filter("predicted_category IS NULL").isEmpty()


def test_category_prediction_depends_only_on_name_tokens(spark):
    train_rows = [
        ("red kettle", "Kitchen"),
        ("red hoe", "Garden"),
        ("red rake", "Garden"),
    ]
    train_df = create_df(spark, "product_name string, category string", train_rows * 3)
    test_rows = [
        ("a", " RED Kettle "),
        ("b", "red kettle"),
        ("c", "hoe"),
        ("d", None),
        ("e", "lamp"),
    ]
    test_df = create_df(spark, "product_number string, product_name string", test_rows)
    result = predict_categories(test_df, train_df).orderBy("product_number").collect()
    assert [row.predicted_category for row in result] == ["Kitchen"] * 2 + [
        "Garden"
    ] * 3


def test_shipping_model_beats_mean_baseline_on_holdout(spark, medium_sources):
    mean_sql = f"SELECT avg(actual_days) FROM ({DELAYS_SQL}) WHERE order_date < DATE '2024-07-01'"
    _, [(train_mean,)] = run_sql(medium_sources, mean_sql)
    result = learn_shipping_days(spark, medium_sources).dropna(subset=["actual_days"])
    actual, predicted = np.array(
        result.select("actual_days", "predicted_days").collect()
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.8 * np.linalg.norm(
        actual - train_mean
    )


def test_shipping_effects_are_additive_for_unseen_feature_combinations(spark):
    schema = "id int, category string, month int, quantity_band int, actual_days int"
    train_rows = [
        (0, "Small", 1, 1, 2),
        (0, "Bulky", 1, 1, 9),
        (0, "Small", 12, 1, 5),
    ] * 20
    train_rows += [(0, None, 1, 1, 4), (0, "Bulky", 12, 1, None)]
    test_rows = [
        (1, "Bulky", 12, 1, None),
        (2, None, 1, 1, None),
        (3, "New", None, None, None),
    ]
    result = predict_shipping_days(
        create_df(spark, schema, train_rows), create_df(spark, schema, test_rows)
    )
    days = dict(result.select("id", "predicted_days").collect())
    assert (days[1], days[2]) == pytest.approx((12, 4), abs=0.1) and 0 <= days[3] <= 60


def test_predicts_shipping_days_for_every_holdout_line(shuffling, odd_sources):
    result = learn_shipping_days(shuffling, odd_sources)
    holdout_sql = f"FROM ({DELAYS_SQL}) WHERE order_date >= DATE '2024-07-01'"
    assert_matches_sql(result.drop("predicted_days"), odd_sources, holdout_sql)
    assert all(0 <= row.predicted_days <= 60 for row in result.collect())


@pytest.mark.parametrize("months", [17, 36])
def test_forecast_matches_least_squares_fit(spark, months):
    amounts = np.random.default_rng(5).normal(100, 40, months) + 3 * np.arange(months)
    amounts[4] = 0
    history = [
        (None, date(2022 + n // 12, n % 12 + 1, 1), amount)
        for n, amount in enumerate(amounts)
        if amount
    ]
    month_indices = np.arange(months + 12)
    design = np.column_stack([month_indices, np.eye(12)[month_indices % 12]])
    coeffs = np.linalg.lstsq(design[:months], amounts, rcond=None)[0]

    monthly_df = create_df(
        spark, "series string, order_month date, sales_amount double", history
    )
    result = forecast_next_year(monthly_df, "series", date(2022, 1, 1), months)
    forecast = result.orderBy("forecast_month").collect()
    assert [row.forecast_amount for row in forecast] == pytest.approx(
        design[months:] @ coeffs
    )
    assert [row.monthly_trend for row in forecast] == pytest.approx([coeffs[0]] * 12)
