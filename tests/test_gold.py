"""Tests for the Gold star schema: surrogate keys, duplicate-key fan-out and resumable loads."""

from collections import Counter
from pathlib import Path

import pytest

from starwright.equivalent_sql import load_sql_by_job
from starwright.plans import gold
from starwright.plans.resume import (
    COMPLETION_MARKER,
    LoadAttempt,
    resume_load,
    flag_orphan_keys,
)
from starwright.plans.silver import build_silver
from starwright.sources.lake import GOLD, SILVER
from starwright.sources.tables import SourceTables
from tests.shop import BASE_TIMESTAMP, build_valid_tables, line, product
from tests.support import assert_matches_sql, bag, get_parquet_mtimes, write_sources

SQL_BY_JOB = load_sql_by_job()


@pytest.fixture
def shop(spark, tmp_path):
    return SourceTables(
        spark, write_sources(tmp_path / "sources", build_valid_tables())
    )


@pytest.mark.parametrize("name", gold.DIMENSIONS)
def test_assigns_unique_surrogate_key_to_each_silver_row(
    shuffling, awkward_sources, lake, name
):
    dimension = gold.DIMENSIONS[name]
    dimension_df = getattr(gold, f"gold_{name}")(shuffling, awkward_sources, lake.root)

    keys = [key for (key,) in dimension_df.select(dimension.surrogate).collect()]
    assert len(set(keys)) == len(keys) and min(keys) >= 1
    assert bag(dimension_df) == bag(lake.read(GOLD, name))
    attributes_df = dimension_df.drop(dimension.surrogate)
    query = f"SELECT {', '.join(attributes_df.columns)} FROM ({SQL_BY_JOB['silver_' + dimension.entity]})"
    assert_matches_sql(attributes_df, awkward_sources, query)


def test_fact_dimension_lookups_match_sql_joins(either_plan, awkward_sources):
    fact_df = gold.gold_fact_sales(either_plan, awkward_sources)
    actual_df = fact_df.drop(
        *(dimension.fact_key for dimension in gold.DIMENSIONS.values())
    )
    query = f"SELECT {', '.join(actual_df.columns)} FROM ({SQL_BY_JOB['joined_star']})"
    assert_matches_sql(actual_df, awkward_sources, query)


def test_fact_fans_out_on_duplicate_keys_and_keeps_unmatched_rows(spark, tmp_path):
    tables = build_valid_tables()
    tables["crm_prd_info"].append(product(3, "KT-PN-2"))
    tables["marketing_salesperson_sales"].append(("R404", "SO1", BASE_TIMESTAMP))
    tables["crm_sales_details"].append(line(None, "XX-XX-1", 404, quantity=1, price=1))

    fact_df = gold.gold_fact_sales(spark, write_sources(tmp_path, tables))
    id_columns = ("customer_id", "product_id", "salesperson_id", "discount_id")
    assert bag(fact_df.select("order_num", *id_columns, "sales_amount")) == Counter(
        [
            ("SO1", 1, 1, "R1", None, 10.0),
            ("SO1", 1, 1, None, None, 10.0),
            ("SO1", 1, 2, "R1", None, 21.0),
            ("SO1", 1, 2, None, None, 21.0),
            ("SO1", 1, 3, "R1", None, 21.0),
            ("SO1", 1, 3, None, None, 21.0),
            ("SO2", 2, 1, None, "D1", 4.0),
            (None, None, None, None, None, 1.0),
        ]
    )


def test_flags_orphan_foreign_keys(shop, lake):
    star_tables = dict(gold.load_gold(build_silver(shop), lake))
    assert bag(flag_orphan_keys(star_tables).select("dangling")) == {(False,): 3}
    star_tables["dim_customers"] = star_tables["dim_customers"].filter(
        "customer_id = 1"
    )
    assert bag(flag_orphan_keys(star_tables).select("dangling")) == {
        (False,): 2,
        (True,): 1,
    }


def test_resume_rebuilds_incomplete_table_and_downstream_tables(shop, lake):
    LoadAttempt(lake, "monday").run(shop)
    Path(lake.path(SILVER, "products"), COMPLETION_MARKER).unlink()

    report = {
        row.table_name: row for row in resume_load(shop, lake, "monday").collect()
    }
    rebuilt_tables = {table for table, row in report.items() if row.attempt == 2}
    assert rebuilt_tables == {"products", "dim_products", "fact_sales"}
    assert (report["fact_sales"].row_count, report["fact_sales"].dangling_rows) == (
        3,
        0,
    )

    mtimes_before = get_parquet_mtimes(lake.root)
    LoadAttempt(lake, "monday").run(shop)
    assert get_parquet_mtimes(lake.root) == mtimes_before
    LoadAttempt(lake, "tuesday").run(shop)
    assert not get_parquet_mtimes(lake.root).keys() & mtimes_before.keys()
