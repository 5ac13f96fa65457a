"""Streaming jobs process each row exactly once, even after a crash between write and commit."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest

from starwright.incremental.customers import get_customer_table
from starwright.operators.skew import HotKeys
from starwright.plans.bronze import bronze_table_path, ingest_folder
from starwright.plans.catalog import CATALOG
from starwright.sources.lake import BRONZE, GOLD, SILVER, SOURCE_FILE, Lake
from starwright.sources.tables import LANDING_TABLE, SourceTables
from starwright.sources.versioned import VersionedTable
from starwright.streaming import assignments, customers, files, quality, running, sales
from starwright.streaming.running import Inbox
from tests.shop import (
    BASE_TIMESTAMP,
    to_csv_extracts,
    build_valid_tables,
    customer,
    line,
)
from tests.support import bag, create_df, create_source_df, write_files, write_sources

MONTHS_LATER = BASE_TIMESTAMP + timedelta(days=200)


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash right after a batch is written."""
    last_commit = max(
        Path(lake.root).glob("_checkpoints/*/commits/[0-9]*"), key=lambda p: int(p.name)
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def run_with_crashes(lake, table, start_query, *batches):
    """Run the query on each batch, then simulate a crash and check that the batch is replayed."""
    inbox = Inbox(lake, table)
    for batch_id, rows in enumerate(batches):
        inbox.deliver(f"delivery_{batch_id}", create_source_df(lake.spark, table, rows))
        start_query(inbox.stream()).awaitTermination()
        delete_last_commit(lake)
        restarted_query = start_query(inbox.stream())
        restarted_query.awaitTermination()
        assert restarted_query.recentProgress[0]["batchId"] == batch_id


@pytest.mark.parametrize("threshold", ["10m", "4k"], ids=["small table", "large table"])
def test_silver_sales_drops_late_duplicates_and_keeps_corrections(
    spark, tmp_path, threshold
):
    lake = Lake(spark.newSession(), tmp_path)
    lake.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    undated_line = line("SO2", customer=None, ordered=0)
    run_with_crashes(
        lake,
        "crm_sales_details",
        lambda stream_df: sales.start_silver_sales(stream_df, lake),
        [line(), line(), undated_line],
        [line(" SO1 ", at=MONTHS_LATER), line(quantity=3), undated_line],
    )
    stored_df = lake.read(SILVER, sales.DISTINCT_SALES).select("order_num", "quantity")
    assert bag(stored_df) == Counter([("SO1", 2), ("SO1", 3), ("SO2", 2)])


def test_each_line_becomes_one_fact_row(spark, lake):
    dimension_keys = {
        "dim_customers": create_df(
            spark, "customer_id bigint, customer_key bigint", [(1, 11)]
        ),
        "dim_products": create_df(
            spark, "product_number string, product_key bigint", [("A", 22)]
        ),
    }
    run_with_crashes(
        lake,
        "crm_sales_details",
        lambda stream_df: sales.start_fact_sales(stream_df, dimension_keys, lake),
        [line(product="A"), line(product="unknown")],
        [line(product="A"), line(product="A", customer=None)],
    )
    stored_df = lake.read(CATALOG, sales.FACT).select("customer_key", "product_key")
    assert bag(stored_df) == {(11, 22): 2, (11, None): 1, (None, 22): 1}


def test_late_line_updates_daily_sales_exactly_once(spark, lake):
    categories_df = create_df(
        spark, "product_key string, category string", [("KT-PN-1", "Kitchen")]
    )
    run_with_crashes(
        lake,
        "crm_sales_details",
        lambda stream_df: sales.start_daily_sales(stream_df, categories_df, lake),
        [line(), line(product="unknown", ordered=0)],
        [line(at=MONTHS_LATER)],
    )
    assert bag(sales.get_daily_sales_table(lake).read()) == Counter(
        [(date(2024, 1, 1), "Kitchen", 2, 1, 20.0), (None, None, 1, 0, 10.0)]
    )


def test_out_of_order_customer_record_updates_only_first_seen_at(lake):
    run_with_crashes(
        lake,
        "crm_cust_info",
        lambda stream_df: customers.start_customer_upsert(stream_df, lake),
        [customer(first_name="new", at=MONTHS_LATER)],
        [customer(first_name="old"), customer(None)],
    )
    stored_df = (
        get_customer_table(lake)
        .read()
        .select("first_name", "first_seen_at", "updated_at")
    )
    assert bag(stored_df) == Counter([("New", BASE_TIMESTAMP, MONTHS_LATER)])


def test_quality_monitor_counts_out_of_order_rows(lake):
    run_with_crashes(
        lake,
        "crm_sales_details",
        lambda stream_df: quality.start_quality_monitor(stream_df, lake),
        [line(), line(at=MONTHS_LATER)],
        [line(ordered=20240230, quantity=0)],
    )
    assert bag(VersionedTable(lake, GOLD, quality.MONITOR_TABLE).read()) == Counter(
        [
            (BASE_TIMESTAMP.date(), 2, 1, 0, 0, 1, 0.5),
            (MONTHS_LATER.date(), 1, 0, 0, 0, 0, 0.0),
        ]
    )


def test_bronze_ingest_loads_each_path_once_and_allows_new_columns(spark, lake):
    first_file = ("a/source_erp/loc_info.csv", "cid\nA1\nA2\n", BASE_TIMESTAMP)
    run_with_crashes(
        lake,
        LANDING_TABLE,
        lambda stream_df: files.start_bronze_ingest(stream_df, lake),
        [
            first_file,
            ("b/source_erp/loc_info.csv", "cid,CID\n1,2\n", BASE_TIMESTAMP),
            ("x.txt", "", BASE_TIMESTAMP),
        ],
        [
            first_file,
            ("c/source_erp/loc_info.csv", "CNTRY,cid\nNordia,A3\n", BASE_TIMESTAMP),
        ],
    )
    log_df = lake.read(BRONZE, files.LOAD_LOG).selectExpr(
        "left(file_path, 1)", "status", "row_count"
    )
    assert bag(log_df) == Counter(
        [("a", "loaded", 2), ("b", "refused", 0), ("c", "loaded", 1)]
    )
    assert (
        bag(lake.read(BRONZE, "erp/loc_info").select(SOURCE_FILE))[first_file[:1]] == 2
    )
    locations_df = SourceTables(spark, lake.root)["erp_loc_info"].select("cid", "cntry")
    assert bag(locations_df) == Counter([("A1", None), ("A2", None), ("A3", "Nordia")])


def test_watched_folder_is_ingested_into_bronze(spark, tmp_path, lake):
    for subdir in ("a", "b"):
        input_dir = write_files(
            tmp_path / "in", {f"{subdir}/source_crm/ids.csv": f"id\n{subdir}\n"}
        )
        files.start_bronze_ingest(
            files.watch_folder(spark, input_dir), lake
        ).awaitTermination()
    assert bag(lake.read(BRONZE, "crm/ids").select("id")) == Counter([("a",), ("b",)])


def create_match_runner(spark, tmp_path, **options):
    """Return a matcher and a function that feeds it lines and assignments and reads its output."""
    matcher = assignments.AssignmentMatcher(Lake(spark, tmp_path / "lake"), **options)
    inboxes = [Inbox(matcher.lake, table) for table in assignments.MATCHED_TABLES]
    delivery_ids = count()

    def run_batch(*rows_per_table):
        for inbox, rows in zip(inboxes, rows_per_table, strict=True):
            inbox.deliver(
                str(next(delivery_ids)), create_source_df(spark, inbox.table, rows)
            )
        matcher.start(*(inbox.stream() for inbox in inboxes)).awaitTermination()
        return bag(matcher.read().select("order_num", "salesperson_id"))

    return matcher, run_batch


def test_unmatched_lines_are_emitted_after_join_window_expires(either_plan, tmp_path):
    matcher, run_batch = create_match_runner(either_plan, tmp_path)
    window = timedelta(hours=72)
    past_window = timedelta(hours=72, microseconds=1)
    lines = [line("SO1"), line("SO1", "KT-PN-2"), line("SO2"), line(None)]
    early_assignments = [
        ("R1", " SO1", BASE_TIMESTAMP - window),
        ("R2", "SO2", BASE_TIMESTAMP - past_window),
    ]
    assert run_batch(lines, early_assignments) == {("SO1", "R1"): 2}

    delete_last_commit(matcher.lake)
    late_assignments = [
        ("R3", "SO1", BASE_TIMESTAMP + window),
        ("R4", "SO2", BASE_TIMESTAMP + past_window),
        ("R5", None, BASE_TIMESTAMP),
    ]
    next_batch = (
        [line("SO8", at=MONTHS_LATER)],
        [*late_assignments, ("R6", "SO9", MONTHS_LATER)],
    )
    expected = {("SO1", "R1"): 2, ("SO1", "R3"): 2, ("SO2", None): 1, (None, None): 1}
    assert run_batch(*next_batch) == expected


def test_matcher_accepts_late_rows_and_can_reopen_after_close(spark, tmp_path):
    matcher, run_batch = create_match_runner(spark, tmp_path, disorder=timedelta(0))
    assignment_rows = [("R1", "SO1", BASE_TIMESTAMP), ("R2", "SO2", MONTHS_LATER)]
    assert run_batch([line("SO8", at=MONTHS_LATER)], assignment_rows) == {}
    matcher.close()
    assert bag(matcher.read().select("order_num", "salesperson_id")) == {
        ("SO8", None): 1
    }
    actual = run_batch([line("SO1"), line("SO3")], [("R8", "SO8", MONTHS_LATER)])
    assert actual == Counter([("SO1", "R1"), ("SO3", None), ("SO8", "R8")])


def test_skewed_order_key_in_bridge_table_is_salted(shuffling, tmp_path, monkeypatch):
    salt_calls, original_salt = [], HotKeys.salt
    monkeypatch.setattr(
        HotKeys,
        "salt",
        lambda hot_keys, df: salt_calls.append(hot_keys) or original_salt(hot_keys, df),
    )
    _, run_batch = create_match_runner(shuffling, tmp_path)
    lines = [line(f"SO{n}") for n in range(200)]
    assert run_batch(lines, [("R1", "SO7", BASE_TIMESTAMP)] * 300) == {
        ("SO7", "R1"): 300
    }
    assert any(
        key.endswith(" SO7") for hot_keys in salt_calls for key in hot_keys.pieces
    )


def test_join_window_length_is_constant_before_epoch_and_across_dst(
    shuffling, tmp_path
):
    timestamps = [datetime(1900, 1, 1), datetime(1969, 12, 30), datetime(2024, 3, 9)]
    lines = [line(f"SO{ts.year}", at=ts) for ts in timestamps] + [
        line("SO2", at=datetime(2024, 11, 2))
    ]
    assignment_rows = [
        ("R1", f"SO{ts.year}", ts + timedelta(hours=72)) for ts in timestamps
    ]
    assignment_rows.append(("R2", "SO2", datetime(2024, 11, 5, 0, 1)))
    source_dir = write_sources(
        tmp_path, dict(zip(assignments.MATCHED_TABLES, (lines, assignment_rows)))
    )
    result_df = assignments.stream_order_salesperson_match(shuffling, source_dir)
    expected = [*((f"SO{ts.year}", "R1") for ts in timestamps), ("SO2", None)]
    assert bag(result_df.select("order_num", "salesperson_id")) == Counter(expected)


def test_reruns_ingest_new_rows_from_inbox_and_source(spark, tmp_path, lake):
    tables = build_valid_tables()

    def append_and_run(*new_lines):
        tables["crm_sales_details"] += new_lines
        source_dir = write_sources(tmp_path / "sources", tables)
        return sales.stream_fact_sales(spark, source_dir, lake.root).count()

    assert append_and_run() == 3
    incoming_df = create_source_df(spark, "crm_sales_details", [line("SO3")])
    Inbox(lake, "crm_sales_details").deliver("today", incoming_df)
    assert append_and_run() == 4
    assert append_and_run(line("SO4", at=MONTHS_LATER)) == 5
    assert append_and_run(line("back-dated"), line()) == 7


def test_backfill_rows_read_is_independent_of_step_count(spark, tmp_path, monkeypatch):
    lines = [line(at=BASE_TIMESTAMP + timedelta(hours=n * 37 % 90)) for n in range(90)]
    source_df = create_source_df(spark, "crm_sales_details", lines)
    mock_job = Mock()

    def count_rows_read(num_steps):
        rows_read = spark.sparkContext.accumulator(0)

        def count_batch_rows(batches):
            return (rows_read.add(len(batch)) or batch for batch in batches)

        monkeypatch.setattr(running, "FEWEST_STEPS", num_steps)
        history = {
            "crm_sales_details": source_df.mapInArrow(
                count_batch_rows, source_df.schema
            )
        }
        running.backfill(Lake(spark, tmp_path / str(num_steps)), history, mock_job)
        return rows_read.value

    assert count_rows_read(3) == count_rows_read(30) and mock_job.call_count == 33


def test_batch_and_streaming_ingest_match_on_edge_case_files(spark, tmp_path, lake):
    content = 'id,_source_system,_SOURCE_FILE\n1,own,"a ""b"", c"\n\t\n2,,\n'
    paths = ["_d/source_crm/a.csv", ".d/source_crm/a.csv", "d/e/f/source_crm/_b.csv"]
    landing = {LANDING_TABLE: [(path, content, BASE_TIMESTAMP) for path in paths]}
    log_df = files.stream_bronze_ingest(
        spark, write_sources(tmp_path / "t", landing), lake.root
    )
    assert bag(log_df.select("status", "row_count")) == {("loaded", 2): 3}
    batch_lake = Lake(spark, tmp_path / "batch")
    ingest_folder(
        spark,
        write_files(tmp_path / "in", dict.fromkeys(paths, content)),
        batch_lake.root,
    )

    columns = ("id", "__source_system", "__source_file", "_source_system")
    expected_rows = [("1", "own", 'a "b", c', "crm"), ("2", None, None, "crm")]
    for target_lake in (lake, batch_lake):
        for table_name, file_count in (("a", 2), ("_b", 1)):
            stored_df = target_lake.read(BRONZE, bronze_table_path("crm", table_name))
            assert bag(stored_df.select(*columns)) == Counter(
                expected_rows * file_count
            )


def test_backfill_from_bronze_extracts_preserves_fractional_amounts(
    spark, tmp_path, lake
):
    extracts = to_csv_extracts({"crm_sales_details": [line(quantity=3, price=2.5)]})
    ingest_folder(spark, write_files(tmp_path / "in", extracts), lake.root)
    assert (
        sales.stream_silver_sales(spark, lake.root, lake.root).first().sales_amount
        == 7.5
    )
