"""Tests for lake storage, versioned tables, scratch storage and source tables."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, uuid

from starwright.session import run_concurrently, session_settings
from starwright.sources import files, scratch, versioned
from starwright.sources.lake import SILVER, Lake
from starwright.sources.tables import (
    MissingSourceError,
    SourceTables,
    conform_to_schema,
)
from starwright.sources.versioned import MergeRule, VersionedTable
from tests.support import bag, get_parquet_mtimes, create_df


def test_replace_overwrites_all_existing_rows(spark, lake):
    lake.replace(SILVER, "numbers", spark.range(100))
    assert bag(lake.replace(SILVER, "numbers", spark.range(2))) == Counter([(0,), (1,)])


@pytest.mark.parametrize("partition_by", [None, "parity"])
def test_repeated_load_overwrites_only_its_own_files(spark, lake, partition_by):
    df = spark.range(6).withColumn("parity", col("id") % 2)
    lake.add_load(SILVER, "numbers", df.filter("id < 4"), 1, partition_by)
    first_load_mtimes = get_parquet_mtimes(lake.root)
    for _ in range(2):
        lake.add_load(SILVER, "numbers", df.filter("id >= 4"), 2, partition_by)
    assert bag(lake.read_loads(SILVER, "numbers", df.schema).select(df.columns)) == bag(
        df
    )
    assert first_load_mtimes.items() <= get_parquet_mtimes(lake.root).items()


def test_full_load_table_rejects_incremental_load(spark, lake):
    lake.replace(SILVER, "numbers", spark.range(3))
    with pytest.raises(ValueError, match="loaded in full"):
        lake.add_load(SILVER, "numbers", spark.range(3), 1)


def add_up(rows):
    return rows.groupBy("id").agg(
        F.max("month").alias("month"), F.sum("amount").alias("amount")
    )


def merge(table, *rows, **options):
    table.merge(
        create_df(table.spark, "id int, month int, amount bigint", rows), **options
    )


class TestVersionedTable:
    @pytest.fixture(params=["folded at once", "small deltas", "large deltas"])
    def table(self, request, spark, tmp_path, monkeypatch):
        if request.param != "folded at once":
            monkeypatch.setattr(versioned, "FOLD_AT_SHARE", 100)
        if request.param == "small deltas":
            monkeypatch.setattr(
                versioned, "is_small", lambda df: "/delta/" in str(df.inputFiles())
            )
        rule = MergeRule(["id"], add_up, col("month"))
        table = VersionedTable(Lake(spark, tmp_path / "lake"), SILVER, "totals", rule)
        assert table.read() is None
        merge(table, (1, 1, 10), (2, 2, 20), (None, 2, 30), batch_id=0)
        return table

    def test_only_affected_partitions_are_rewritten(self, table):
        before = table.read()
        merge(table, (None, 2, 5))
        assert bag(table.read()) == Counter([(1, 1, 10), (2, 2, 20), (None, 2, 35)])
        table.fold()
        assert bag(table.read()) == Counter([(1, 1, 10), (2, 2, 20), (None, 2, 35)])
        assert len(set(before.inputFiles()) & set(table.read().inputFiles())) == 1
        assert (
            bag(before)
            == bag(table.read(1))
            == Counter([(1, 1, 10), (2, 2, 20), (None, 2, 30)])
        )
        superseded = [f"{table.path}/version=1/part=2", f"{table.path}/version=2/delta"]
        assert table.superseded_folders() == superseded

    def test_row_can_move_and_leave_old_partition_empty(self, table):
        merge(table, (1, 3, 1))
        table.fold()
        assert bag(table.read()) == Counter([(1, 3, 11), (2, 2, 20), (None, 2, 30)])

    def test_replayed_batch_is_skipped(self, table, monkeypatch):
        monkeypatch.setattr(versioned, "MOST_DELTAS", 2)
        for batch_id in (1, 1, 2, 2):
            merge(table, (1, 1, 1), batch_id=batch_id)
        assert bag(table.read()) == Counter([(1, 1, 12), (2, 2, 20), (None, 2, 30)])

    def test_failed_or_uncommitted_merge_leaves_table_unchanged(
        self, table, monkeypatch
    ):
        failing_df = table.read().withColumn(
            "amount", raise_error("on purpose").cast("bigint")
        )
        with pytest.raises(PySparkException, match="on purpose"):
            table.merge(failing_df)
        with monkeypatch.context() as commit_patch:
            commit_patch.setattr(files, "write_record", lambda *_: None)
            merge(table, (9, 9, 9))
        assert bag(table.read()) == Counter([(1, 1, 10), (2, 2, 20), (None, 2, 30)])
        merge(table, (1, 1, 1))
        assert bag(table.read()) == Counter([(1, 1, 11), (2, 2, 20), (None, 2, 30)])


def test_write_record_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    assert files.read_record(spark, path) is None
    files.write_record(spark, path, {"by": "first"})
    with pytest.raises(FileExistsError):
        files.write_record(spark, path, {"by": "second"})
    assert files.read_record(spark, path) == {"by": "first"}


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(5).select(uuid().alias("token")))
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert bag(materialized_df) == bag(materialized_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.without.value")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="every executor can reach"):
        scratch.create_scratch_folder(spark)


def test_conform_to_schema_casts_strings_to_declared_types(spark):
    columns = (
        "prd_id",
        "prd_key",
        "prd_nm",
        "prd_cost",
        "prd_line",
        "prd_start_dt",
        "prd_end_dt",
    )
    schema = ", ".join(f"{name} string" for name in (*columns, "_source_system"))
    df = create_df(
        spark, schema, [(" 7 ", "007", " Pan", "2.5", None, "2020-1-2", "never", "crm")]
    )
    expected = (7, "007", " Pan", 2.5, None, date(2020, 1, 2), None)
    assert bag(conform_to_schema(df, "crm_prd_info")) == Counter([expected])


def test_money_values_parse_to_finite_number_or_null(spark):
    cases = {
        " 12 ": 12.0,
        "1e2": 100.0,
        **dict.fromkeys(["NaN", "12d", "Infinity", "1e999"]),
    }
    schema = "discount_id string, description string, percent string, active string"
    df = create_df(
        spark, schema, [(raw_value, None, raw_value, None) for raw_value in cases]
    )
    conformed_df = conform_to_schema(df, "marketing_discount_info").select(
        "discount_id", "percent"
    )
    assert dict(conformed_df.collect()) == cases


def test_source_validation_reports_missing_tables_and_columns(spark, tmp_path: Path):
    create_df(spark, "cid string", [("A1",)]).write.parquet(
        str(tmp_path / "erp_cust_info.parquet")
    )
    with pytest.raises(
        MissingSourceError, match="erp_cust_info lacks the columns bdate, gen"
    ):
        SourceTables(spark, tmp_path).verified("erp_cust_info")
    with pytest.raises(MissingSourceError, match="crm_prd_info is missing"):
        SourceTables(spark, tmp_path).verified("crm_prd_info")


def test_session_settings_are_restored_on_exit(spark):
    session = spark.newSession()
    original_value = session.conf.get("spark.sql.shuffle.partitions")
    with session_settings(
        session, {"spark.sql.shuffle.partitions": "99", "own.setting": "1"}
    ):
        assert session.conf.get("spark.sql.shuffle.partitions") == "99"
    assert session.conf.get("spark.sql.shuffle.partitions") == original_value
    assert session.conf.get("own.setting", None) is None


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed_counts = []

    def job(divisor):
        completed_counts.append(spark.range(12 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 1, 2])
    assert sorted(completed_counts) == [6, 12]
