"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from starwright.equivalent_sql import load_sql_by_job
from starwright.reports import estimates
from tests.support import run_sql

ORDER_LINES_SQL = load_sql_by_job()["order_lines"]


@pytest.fixture(params=["medium_sources", "awkward_sources", "empty_sources"])
def sources(request):
    return request.getfixturevalue(request.param)


def query_exact_values(source_dir, columns):
    return run_sql(source_dir, f"SELECT {columns} FROM ({ORDER_LINES_SQL})")[1]


def test_distinct_counts_are_within_five_percent(spark, sources):
    keys_by_period = defaultdict(list)
    for order_date, *keys in query_exact_values(
        sources, "order_date, customer_id, order_id"
    ):
        for period in (
            (f"{order_date:%Y-%m}", f"{order_date:%Y}", "all") if order_date else ()
        ):
            keys_by_period[period].append(keys)

    result = estimates.approx_distinct_buyers(spark, sources).collect()
    assert sorted(row.period for row in result) == sorted(keys_by_period)
    for period, line_count, *approx_counts in result:
        assert line_count == len(keys_by_period[period])
        for estimate, values in zip(
            approx_counts, zip(*keys_by_period[period], strict=True), strict=True
        ):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_quantiles_are_order_values_within_rank_tolerance(spark, sources):
    order_totals = Counter()
    dates_by_order = defaultdict(list)
    for order_id, order_date, amount in query_exact_values(
        sources, "order_id, order_date, amount"
    ):
        order_totals[order_id] += amount
        if order_id and order_date:
            dates_by_order[order_id].append(order_date)
    values_by_month = defaultdict(list)
    for order_id, order_dates in dates_by_order.items():
        values_by_month[min(order_dates).replace(day=1)].append(order_totals[order_id])

    result = estimates.approx_order_value_quantiles(spark, sources).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (month, percentile)
        for month in values_by_month
        for percentile in (25, 50, 75, 90, 99)
    )
    for month, percentile, count, value in result:
        values = sorted(values_by_month[month])
        assert count == len(values) and value in values
        target_rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_finds_all_hot_keys_and_excludes_rare_keys(spark, sources):
    lines = query_exact_values(sources, "customer_id::VARCHAR, product_key, order_num")
    key_columns = ("sls_cust_id", "sls_prd_key", "sls_ord_num")
    column_value_pairs = (
        pair for row in lines for pair in zip(key_columns, row, strict=True)
    )
    counts = Counter(pair for pair in column_value_pairs if pair[1] is not None)

    result = estimates.approx_hot_join_keys(spark, sources).collect()
    assert {key for key, n in counts.items() if n >= 0.005 * len(lines)} <= {
        r[:2] for r in result
    }
    for column, value, estimate, total in result:
        assert total == len(lines) and counts[column, value] >= 0.0025 * total
        assert abs(estimate - counts[column, value]) <= math.ceil(0.001 * total)


def test_finds_borderline_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000, numPartitions=20).selectExpr(
        "if(id % 200 = 0, -1, id) AS key"
    )
    ((_, value, estimate, _),) = estimates.frequent_values(df, 0.004).collect()
    assert value == "-1" and abs(estimate - 2000) <= 400


def test_low_frequency_threshold_returns_all_values_or_raises(spark):
    df = spark.range(16_000).selectExpr("id % 8000 AS value")
    assert estimates.frequent_values(df, share=1 / 10_000).count() == 8000
    with pytest.raises(ValueError, match="share must be"):
        estimates.frequent_values(df, share=1e-6)
