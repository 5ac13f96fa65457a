"""Tests that incremental loads are idempotent and leave unaffected data untouched."""

import re
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from starwright.incremental.customers import (
    customer_dim_upsert,
    get_customer_table,
    upsert_customers,
)
from starwright.incremental.deliveries import LoadLog
from starwright.incremental.keys import extend_key_map
from starwright.incremental.late_customers import LINES, load_batch
from starwright.incremental.sales import (
    MONTHLY_FACT,
    REJECTS,
    fact_month_refresh,
    merge_corrections,
    get_sales_table,
)
from starwright.plans.catalog import CATALOG, catalog_fact_sales
from starwright.sources.lake import GOLD, SILVER, without_technical_columns
from tests.shop import build_valid_tables, customer, line
from tests.support import (
    bag,
    get_parquet_mtimes,
    create_df,
    create_source_df,
    write_sources,
)

EARLY = datetime(2023, 1, 1)
LATE = datetime(2025, 1, 1)


def test_existing_ids_keep_surrogate_keys(spark, lake):
    def load(*ids):
        ids_df = create_df(spark, "id int", [(n,) for n in ids])
        return bag(
            extend_key_map(lake, "keys", ids_df, "id", "key").select("id", "key")
        )

    assert load(50, 30) == Counter([(30, 1), (50, 2)])
    for _ in range(2):
        assert load(50, 10, 40) == Counter([(30, 1), (50, 2), (10, 3), (40, 4)])
    assert load(20) == Counter([(30, 1), (50, 2), (10, 3), (40, 4), (20, 5)])


def test_customer_upsert_replaces_entire_row_and_ignores_stale_records(spark, lake):
    table = get_customer_table(lake)

    def upsert(*records):
        upsert_customers(table, create_source_df(spark, "crm_cust_info", records))
        return bag(table.read().select("customer_id", "first_name", "marital_status"))

    upsert(customer(1), customer(2, first_name="bo"))
    batch = [
        customer(1, first_name=None, status="m", at=LATE),
        customer(3),
        customer(None),
    ]
    expected = Counter([(1, None, "M"), (2, "Bo", "S"), (3, "Ann", "S")])
    assert upsert(*batch) == expected
    assert upsert(*batch) == expected
    assert upsert(customer(2, first_name="outdated", at=EARLY)) == expected


def test_customer_dim_upsert_is_idempotent(spark, tmp_path, lake):
    records = [
        customer(1),
        customer(2),
        customer(2, status="M", at=LATE),
        customer(3, at=LATE),
    ]
    sources = write_sources(tmp_path / "sources", {"crm_cust_info": records})
    first, second = (customer_dim_upsert(spark, sources, lake.root) for _ in range(2))
    assert bag(first.drop("change_type")) == bag(second.drop("change_type"))
    assert [row.change_type for row in sorted(first.collect())] == [
        "kept",
        "updated",
        "inserted",
    ]
    assert [row.change_type for row in sorted(second.collect())] == ["kept"] + [
        "unchanged"
    ] * 2


def test_correction_can_move_line_to_another_month_partition(spark, lake):
    def merge(load_id, *lines):
        merge_corrections(
            lake, create_source_df(spark, "crm_sales_details", lines), load_id
        )
        return get_sales_table(lake).read()

    files_before = merge(1, line("SO1"), line("SO2", ordered=20240301)).inputFiles()
    batch = [
        line(" SO1", ordered=20240210, quantity=9, at=LATE),
        line(""),
        line(product=None),
    ]
    for _ in range(2):
        merged_df = merge(2, *batch)
        assert bag(merged_df.select("order_num", "order_date", "quantity")) == Counter(
            [("SO1", date(2024, 2, 10), 9), ("SO2", date(2024, 3, 1), 2)]
        )
        assert lake.read(SILVER, REJECTS).count() == 2
    assert len(set(files_before) & set(merged_df.inputFiles())) == 1


def test_small_upsert_into_large_table_writes_only_changed_rows(spark, lake):
    def generate_customers(count, **overrides):
        df = create_source_df(spark, "crm_cust_info", [customer(**overrides)])
        return df.withColumn(
            "cst_id", explode(sequence(lit(1), lit(count).cast("long")))
        )

    table = get_customer_table(lake)
    upsert_customers(table, generate_customers(30_000))
    mtimes_before = get_parquet_mtimes(lake.root)
    upsert_customers(table, generate_customers(20, status="M", at=LATE))
    new_files = get_parquet_mtimes(lake.root).keys() - mtimes_before.keys()
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 20
    assert bag(table.read().select("marital_status")) == {("S",): 29_980, ("M",): 20}


def test_incremental_refresh_with_advancing_cutoff_matches_full_rebuild(
    spark, tmp_path, lake
):
    tables = build_valid_tables()

    def refresh(cutoff, *lines):
        tables["crm_sales_details"] += lines
        before = get_parquet_mtimes(lake.root)
        sources = write_sources(tmp_path / "sources", tables)
        report = fact_month_refresh(spark, sources, lake.root, cutoff)
        fact_df = lake.read(CATALOG, MONTHLY_FACT).drop("order_month")
        assert bag(without_technical_columns(fact_df)) == bag(
            catalog_fact_sales(spark, sources)
        )
        changed_files = dict(before.items() ^ get_parquet_mtimes(lake.root).items())
        rewritten_months = set(
            re.findall("order_month=(....-..)", str(list(changed_files)))
        )
        return rewritten_months, sum(row.added_lines for row in report.collect())

    july_1 = datetime(2024, 7, 1)
    october_1 = datetime(2024, 10, 1)
    assert refresh(july_1, line(ordered=0, at=july_1)) == ({"2024-01", "2024-02"}, 1)
    assert refresh(october_1) == (set(), 0)
    assert refresh(october_1, line(ordered=20240220, at=LATE)) == ({"2024-02"}, 1)
    assert refresh(LATE, line("back-dated", at=EARLY)) == ({"2024-01", "2024-02"}, 1)


def test_failed_load_is_retried_with_original_cutoff(spark, lake):
    def raise_timeout(load):
        raise TimeoutError

    log = LoadLog(lake, "lines")
    cutoff = datetime(2024, 7, 1)
    lines = create_source_df(
        spark, "crm_sales_details", [line(at=EARLY), line(), line(at=LATE)]
    )
    with pytest.raises(TimeoutError):
        log.carry_out(log.pending([lines], [cutoff])[0], raise_timeout)
    loads = log.pending([lines], [EARLY])
    assert [(load.number, load.start, load.rows_so_far) for load in loads] == [
        (1, None, 2),
        (2, cutoff, 3),
    ]


def test_late_arriving_customer_updates_placeholder_and_keeps_surrogate_key(
    spark, lake
):
    def load(load_id, records, buyer_ids):
        crm_df = create_source_df(spark, "crm_cust_info", records)
        lines = create_source_df(
            spark, "crm_sales_details", [line(customer=n) for n in buyer_ids]
        )
        dim_df, stored_lines = load_batch(lake, crm_df, lines, load_id)
        return {row.customer_id: row for row in dim_df.collect()}, stored_lines

    first, _ = load(1, [customer(1)], [1, 7, 7, None])
    assert {n: row.is_placeholder for n, row in first.items()} == {1: False, 7: True}
    line_mtimes = get_parquet_mtimes(lake.path(GOLD, LINES))

    for _ in range(2):
        second, lines = load(2, [customer(7, first_name="late")], [7, 8])
    assert (second[7].first_name, second[7].is_placeholder) == ("Late", False)
    assert second[7].customer_sk == first[7].customer_sk
    assert line_mtimes.items() <= get_parquet_mtimes(lake.path(GOLD, LINES)).items()
    lines_per_key = {
        (second[n].customer_sk,): count for n, count in {1: 1, 7: 3, 8: 1}.items()
    }
    assert bag(lines.select("customer_sk")) == {**lines_per_key, (None,): 1}
