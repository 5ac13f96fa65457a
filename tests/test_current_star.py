"""Idempotency and crash recovery tests for incremental star schema loads, publishing and erasure."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from starwright.incremental.star import CurrentStarSchema
from starwright.plans.erasure import customer_erasure
from starwright.plans.gold import FACT, read_star
from starwright.sources.lake import SILVER, Lake
from starwright.sources.tables import SourceTables
from tests.shop import build_valid_tables, customer, line, product
from tests.support import bag, get_parquet_mtimes, write_sources

SUMMER = datetime(2024, 8, 1)
WINTER = datetime(2025, 2, 1)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def stop(*_):
    raise Stopped


@pytest.fixture(scope="module")
def current(spark, tmp_path_factory):
    """Run three incremental loads: insert rows, delete some, then reinsert them after a crash."""
    current_star = CurrentStarSchema(Lake(spark, tmp_path_factory.mktemp("lake")))
    tables = build_valid_tables()

    def append_and_load(**new_rows) -> list[int]:
        tables.update(
            {name: tables.get(name, []) + rows for name, rows in new_rows.items()}
        )
        sources = SourceTables(
            spark, write_sources(tmp_path_factory.mktemp("sources"), tables)
        )
        return list(current_star.loads(sources, cut_offs=[]))

    assert append_and_load(crm_sales_details=[line("SO3", "KT-PN-9", customer=9)]) == [
        1
    ]
    assert append_and_load(
        crm_cust_deletions=[(1, SUMMER)],
        crm_sales_cancellations=[(" SO2", None, SUMMER)],
        crm_cust_info=[customer(9, at=SUMMER)],
    ) == [1, 2]
    with pytest.MonkeyPatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(current_star, "_fact_rows", stop)
        append_and_load(
            crm_cust_info=[customer(1, at=WINTER)],
            crm_sales_details=[line("SO2", at=WINTER)],
        )
    assert bag(current_star.read()["dim_customers"].select("customer_id")) == Counter(
        [(2,), (9,)]
    )
    assert append_and_load(crm_prd_info=[product(9, "KT-PN-9")]) == [1, 2, 3]
    mtimes_before = get_parquet_mtimes(current_star.lake.root)
    assert (
        append_and_load() == [1, 2, 3]
        and get_parquet_mtimes(current_star.lake.root) == mtimes_before
    )
    return current_star


def test_surrogate_keys_are_stable_across_delete_and_reinsert(current):
    snapshots = [current.read(load_no) for load_no in (1, 2, 3)]
    key_maps = [
        dict(s["dim_customers"].select("customer_id", "customer_key").collect())
        for s in snapshots
    ]
    assert [sorted(key_map) for key_map in key_maps] == [[1, 2], [2, 9], [1, 2, 9]]
    assert key_maps[2] == key_maps[0] | key_maps[1]
    ann_key, bo_key, late_arriving_key = (
        key_maps[2][customer_id] for customer_id in (1, 2, 9)
    )
    columns = ("order_number", "customer_key", "isnull(product_key)")
    assert [bag(snapshot[FACT].selectExpr(*columns)) for snapshot in snapshots] == [
        {("SO1", ann_key, False): 2, ("SO2", bo_key, False): 1, ("SO3", None, True): 1},
        {("SO1", None, False): 2, ("SO3", late_arriving_key, True): 1},
        {
            ("SO1", ann_key, False): 2,
            ("SO2", ann_key, False): 1,
            ("SO3", late_arriving_key, False): 1,
        },
    ]


def test_resumed_erasure_preserves_sales_and_removes_pii(
    spark, tmp_path, lake, monkeypatch
):
    tables = build_valid_tables() | {"crm_cust_deletions": [(2, SUMMER)]}
    source_dir = write_sources(tmp_path / "sources", tables)
    original_replace = Lake.replace

    def crash_on_sales_overwrite(self, layer, table, rows, *partition_by):
        if (layer, table) == (SILVER, "sales") and self.has(layer, table):
            stop(original_replace(self, layer, table, rows.limit(0)))
        return original_replace(self, layer, table, rows, *partition_by)

    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(Lake, "replace", crash_on_sales_overwrite)
        customer_erasure(spark, source_dir, lake.root)
    resumed_df = customer_erasure(spark, source_dir, lake.root).dropna()
    assert bag(resumed_df.select("row_count", "amount_total")) == {(3, 35.0): 3}
    assert read_star(lake)[FACT].filter("customer_key IS NULL").count() == 1
    stored_rows = [
        pq.ParquetFile(path).read().to_pylist()
        for path in get_parquet_mtimes(lake.root)
    ]
    assert (
        "'C1'" in str(stored_rows)
        and "'C2'" not in str(stored_rows)
        and "Nordia" not in str(stored_rows)
    )
