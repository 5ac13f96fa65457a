"""Tests for physical plans: column pruning, predicate pushdown, scan counts and shuffles."""

import re
from datetime import date, datetime
from unittest.mock import Mock

import pytest

from starwright.incremental.deliveries import split_at_cutoff
from starwright.jobs import all_jobs
from starwright.operators import skew
from starwright.plans import gold
from starwright.plans.customers import current_customers
from starwright.plans.silver import build_silver, clean_sales
from starwright.quality.checks import build_check_report
from starwright.quality.suites import CheckedTables, silver_checks
from starwright.reports.lines import dated_lines
from starwright.sources.lake import Lake
from starwright.sources.tables import SourceTables
from tests.support import get_executed_plan


@pytest.fixture
def sources(shuffling, awkward_sources):
    shuffling.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return SourceTables(shuffling, awkward_sources)


def test_clean_sales_avoids_shuffle_and_prunes_columns(sources):
    plan = get_executed_plan(
        clean_sales(sources["crm_sales_details"]).select("order_num", "order_date")
    )
    assert "Exchange" not in plan
    assert "ReadSchema: struct<sls_ord_num:string,sls_order_dt:int>" in plan


def test_date_filters_are_pushed_down(sources):
    lines_df = dated_lines(sources, date(2023, 1, 1), date(2023, 12, 31))
    assert "GreaterThanOrEqual(sls_order_dt,20230101)" in get_executed_plan(lines_df)
    _, batch_df = split_at_cutoff(sources["crm_sales_details"], datetime(2024, 7, 1))
    assert "GreaterThanOrEqual(arrived_at,2024-07-01" in get_executed_plan(batch_df)


def test_row_level_checks_on_same_table_share_one_scan(sources):
    checks = [check for check in silver_checks() if check.table == "crm_sales_details"]
    assert len(checks) == 3
    assert (
        get_executed_plan(build_check_report(checks, CheckedTables(sources))).count(
            "FileScan"
        )
        == 1
    )


def test_current_customers_shuffles_each_source_once(sources):
    assert get_executed_plan(current_customers(sources)).count("Exchange") == 3


def test_top_products_applies_window_group_limit_before_shuffle(sources):
    plan = get_executed_plan(
        all_jobs()["report_top_products"](sources.spark, sources.folder)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_build_fact_checks_lines_for_skew_once_and_salts_only_required_columns(
    sources, monkeypatch
):
    silver = build_silver(sources)
    dimensions = gold.load_dimensions(silver, Lake(sources.spark))
    # Empty the bridge tables so their hot order keys don't force a second materialize and skew check.
    silver |= {
        d.bridge: silver[d.bridge].limit(0)
        for d in gold.DIMENSIONS.values()
        if d.bridge
    }
    dimensions = {name: df.limit(0) for name, df in dimensions.items()} | {
        "dim_products": dimensions["dim_products"]
    }
    monkeypatch.setattr(skew, "_search", search_spy := Mock(wraps=skew._search))
    plan = get_executed_plan(gold.build_fact(silver, dimensions, details=()))
    search_args = [call.args for call in search_spy.mock_calls]
    sales_keys = [
        keys for df, keys in search_args if "sales_details" in str(df.inputFiles())
    ]
    assert sales_keys == [("order_num", "customer_id", "product_key")]
    assert "_salt" in plan
    assert (
        "ReadSchema: struct<sls_ord_num:string,sls_prd_key:string,sls_cust_id:bigint>"
        in plan
    )
