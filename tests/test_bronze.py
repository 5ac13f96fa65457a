"""Tests for ingesting CSV directories into Bronze tables. The malformed files are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import isnull, spark_partition_id

from starwright.plans.bronze import (
    REFUSED_FILES,
    bronze_table_path,
    ingest_folder,
    load_bronze,
)
from starwright.sources.csv_folder import CsvFolder
from starwright.sources.file_tree import FileTree
from starwright.sources.lake import BRONZE, INGEST_TIME, SOURCE_SYSTEM, Lake
from tests.awkward import FILES
from tests.support import bag, write_files


@pytest.mark.parametrize("reader", ["tasks", "bulk export", "only Spark"])
def test_unions_files_by_column_name(either_plan, tmp_path, monkeypatch, reader):
    if reader == "tasks":
        monkeypatch.delattr(CsvFolder, "_load")
    if reader == "only Spark":
        monkeypatch.setattr(FileTree, "at", lambda *_: None)
    lake = Lake(either_plan, tmp_path / "lake")
    input_dir = write_files(tmp_path / "in", FILES)
    bronze_tables = load_bronze(
        CsvFolder(either_plan, input_dir, multipart=reader == "bulk export"), lake
    )

    assert {(t.system, t.name): t.file_count for t in bronze_tables} == {
        ("crm", "sales_details"): 4,
        ("erp", "loc_info"): 1,
        ("erp", "types"): 1,
    }
    sales_df = lake.read(BRONZE, "crm/sales_details")
    assert bag(sales_df.select("sls_ord_num", "sls_sales", "sls_price", "note")) == {
        ("SO1", "30", "10", None): 2501,
        ("SO2", None, None, None): 1,
        (" SO3 ", "1,5", "1e2", None): 1,
        ("SO4", None, ".5", "a,b"): 1,
        (None, None, None, None): 1,
    }
    assert bag(sales_df.select(SOURCE_SYSTEM, isnull(INGEST_TIME))) == {
        ("crm", False): 2505
    }
    rejected_files = lake.read(BRONZE, REFUSED_FILES).collect()
    assert {row.file_path.split("/")[-3]: row.refusal for row in rejected_files} == {
        "e": "empty file",
        "f": "repeated column name",
        "g": "empty column name",
    }


def test_splits_large_files_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    contents = {
        "a/source_erp/pairs.csv": "x,y\n" + "".join(f"{n},{-n}\n" for n in range(2000)),
        "b/source_erp/pairs.csv": "y,x\n" + "".join(f"{-n},{n}\n" for n in range(2000)),
    }
    (df,) = CsvFolder(session, write_files(tmp_path, contents)).read_tables().values()
    assert df.select(spark_partition_id()).distinct().count() > 10
    assert bag(df) == {(str(n), str(-n)): 2 for n in range(2000)}


def test_compacts_small_files(spark, tmp_path, lake):
    contents = {f"drop_{n}/source_crm/ids.csv": f"id\n{n}\n" for n in range(150)}
    (bronze_df,) = load_bronze(
        CsvFolder(spark, write_files(tmp_path / "in", contents)), lake
    ).values()
    assert bronze_df.count() == 150
    assert len(bronze_df.inputFiles()) <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("drop", ["today", "_today"])
def test_reads_multipart_extracts_with_multiline_values(spark, tmp_path, drop):
    contents = {
        f"{drop}/source_crm/notes.csv/_temporary/part-0.csv": "id,note\n1,half written",
        f"{drop}/source_crm/notes.csv/part-0.csv": 'id,note\n1,"two\nlines"\n',
        f"{drop}/source_crm/notes.csv/part-1.csv": 'id,note\n2,"a ""quote"""\n',
    }
    csv_folder = CsvFolder(
        spark, write_files(tmp_path, contents), multipart=True, multi_line=True
    )
    (df,) = csv_folder.read_tables().values()
    assert bag(df) == Counter([("1", "two\nlines"), ("2", 'a "quote"')])


def test_infers_column_types(spark, tmp_path, lake):
    path = "é/source_erp/types.csv"
    input_dir = write_files(tmp_path / "in", {path: FILES[path]})
    inventory_df = ingest_folder(spark, input_dir, lake.root, infer_types=True)
    assert dict(inventory_df.select("column_name", "stored_type").collect()) == {
        "a.b": "int",
        "big": "bigint",
        "day": "date",
        "time": "timestamp_ntz",
        "flag": "boolean",
        "nothing": "string",
    }
    assert set(
        bag(lake.read(BRONZE, "erp/types").drop(INGEST_TIME, SOURCE_SYSTEM))
    ) == {
        (-1, 3000000000, date(2024, 2, 29), datetime(2024, 1, 1), True, None),
        (2, 1, date(2023, 1, 1), datetime(2024, 1, 1, 10), False, None),
    }


def test_type_inference_is_lossless(spark, tmp_path, lake):
    values = (
        "007",
        "1234567890123456789012345",
        "1e999",
        "0.12345678901234567",
        "9007199254740993",
    )
    content = f"a,b,c,d,e,f\n{','.join(values)},0.50\n1,1,1,1,1.5,0\n"
    input_dir = write_files(tmp_path / "in", {"source_erp/codes.csv": content})
    ingest_folder(spark, input_dir, lake.root, infer_types=True)
    assert (*values, 0.5) in bag(lake.read(BRONZE, "erp/codes").select(*"abcdef"))


def test_directory_without_source_files_loads_nothing(spark, tmp_path):
    assert ingest_folder(
        spark, write_files(tmp_path, {"notes/readme.txt": "hello"})
    ).isEmpty()


@pytest.mark.parametrize("name", ["", ".", "..", "_hidden", "a*", "{a,b}", "x=1"])
def test_table_path_sanitizes_unsafe_names(name):
    system, table_dir = bronze_table_path("crm", name).split("/")
    assert system == "crm"
    assert table_dir[0] not in "._" and not set(table_dir) & set("*{}=")
