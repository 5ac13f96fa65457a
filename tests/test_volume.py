"""Tests for shuffle volume, write volume and per-task data size. All test data is synthetic."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starwright.incremental import sales
from starwright.incremental.star import CurrentStarSchema
from starwright.learning.categories import predict_categories
from starwright.operators import sieve, sizing
from starwright.plans import gold
from starwright.plans.erasure import customer_erasure
from starwright.plans.silver import build_silver
from starwright.reports import products as product_reports
from starwright.sources import files, versioned
from starwright.sources.lake import SILVER, Lake
from starwright.sources.tables import SourceTables
from tests.shop import BASE_TIMESTAMP, build_valid_tables, line
from tests.support import (
    bag,
    get_parquet_mtimes,
    create_df,
    get_executed_plan,
    write_sources,
)


def test_merge_on_read_with_large_delta_combines_only_candidate_rows(
    shuffling, tmp_path
):
    combine_inputs = []

    def get_max_per_id(df):
        combine_inputs.append(df)
        return df.groupBy("id").agg(F.max("value").alias("value"))

    def create_numbers_df(num_rows, value):
        return shuffling.range(num_rows).selectExpr(
            "nullif(id, 0) AS id", f"{value} AS value"
        )

    rule = versioned.MergeRule(["id"], get_max_per_id)
    table = versioned.VersionedTable(Lake(shuffling, tmp_path), SILVER, "numbers", rule)
    table.merge(create_numbers_df(50_000, 1))
    table.merge(create_numbers_df(200, 2))
    assert bag(table.read().groupBy("value").count()) == {(1, 49_800): 1, (2, 200): 1}
    assert combine_inputs[-1].count() < 2_500


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_WORDS", 2)
    df = spark.range(1000)
    keys_df = spark.range(0, 1000, 20).selectExpr("int(id) AS id")
    candidates, non_candidates = map(bag, sieve.split_candidates(df, keys_df))
    assert bag(keys_df) <= candidates and candidates + non_candidates == bag(df)


def test_shuffle_partitions_scale_with_input_size_and_reset_on_exit(shuffling):
    for num_rows, expected_partitions in {
        10: "8",
        50 << 20: "50",
        500 << 20: "500",
    }.items():
        with sizing.scaled_partition_sizes(shuffling.range(num_rows)):
            assert (
                shuffling.conf.get("spark.sql.shuffle.partitions")
                == expected_partitions
            )
    assert shuffling.conf.get("spark.sql.shuffle.partitions") == "8"


def get_shuffled_columns(df):
    """Return the (name, type) pair of every column that passes through a shuffle exchange."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns |= {
                (f.name(), f.dataType().typeName()) for f in node.schema().fields()
            }
    return columns


def test_incremental_load_does_not_shuffle_line_detail_columns(
    shuffling, tmp_path, monkeypatch
):
    tables = build_valid_tables()
    merge_inputs = {}
    original_merge = versioned.VersionedTable.merge
    tables["crm_sales_details"].append(line("SO2", customer=404, quantity=9))

    def spy_merge(self, updates_df, **options):
        merge_inputs[self.path.rpartition("/")[2]] = updates_df
        original_merge(self, updates_df, **options)

    monkeypatch.setattr(versioned.VersionedTable, "merge", spy_merge)
    star = CurrentStarSchema(Lake(shuffling, tmp_path / "lake"))
    list(
        star.loads(
            SourceTables(shuffling, write_sources(tmp_path / "sources", tables)), []
        )
    )
    assert ("sales_amount", "double") not in get_shuffled_columns(
        merge_inputs["fact_sales"]
    )
    fact_df = star.read()["fact_sales"].selectExpr("quantity", "isnull(customer_key)")
    assert bag(fact_df) == {(2, False): 1, (3, False): 1, (9, True): 1}


def test_erasure_resumes_interrupted_move_without_rewrite_or_data_loss(
    shuffling, tmp_path, monkeypatch
):
    source_dir = write_sources(
        tmp_path / "in",
        build_valid_tables() | {"crm_cust_deletions": [(2, BASE_TIMESTAMP)]},
    )
    lake = Lake(shuffling, tmp_path / "lake")
    moved_paths = []
    original_move = files.move

    def move_then_fail(spark, path, new_path):
        original_move(spark, path, new_path)
        if new_path.startswith(lake.path(SILVER, "sales")):
            moved_paths.append(new_path)
            raise TimeoutError

    with monkeypatch.context() as patcher, pytest.raises(TimeoutError):
        patcher.setattr(files, "move", move_then_fail)
        customer_erasure(shuffling, source_dir, lake.root)
    resumed_df = customer_erasure(shuffling, source_dir, lake.root).dropna()
    assert bag(resumed_df.select("row_count", "amount_total")) == {(3, 35.0): 3}
    assert bag(lake.read(SILVER, "sales").select("customer_id")) == {
        (1,): 2,
        (None,): 1,
    }
    assert moved_paths[0] in get_parquet_mtimes(lake.root)
    assert "'C2'" not in str(
        [pq.read_table(path).to_pylist() for path in get_parquet_mtimes(lake.root)]
    )


def test_category_vote_aggregation_uses_multiple_partitions_for_large_input(spark):
    labelled_df = create_df(
        spark, "product_name string, category string", [("pan", "K"), ("hoe", "G")]
    )
    products_df = spark.range(120_000).selectExpr(
        "id AS product_number", "'red pan' AS product_name"
    )
    result_df = predict_categories(products_df, labelled_df)
    assert re.search(
        r"hashpartitioning\(product_number#\w+, 3\)", get_executed_plan(result_df)
    )
    assert bag(result_df.groupBy("predicted_category").count()) == {("K", 120_000): 1}


def test_month_refresh_scales_shuffle_partitions_with_input_size(
    spark, tmp_path, monkeypatch
):
    source_dir = write_sources(tmp_path, build_valid_tables())
    partition_counts = set()
    original_refresh = sales.refresh_fact

    def spy_refresh(*args):
        partition_counts.add(spark.conf.get("spark.sql.shuffle.partitions"))
        original_refresh(*args)

    stored_bytes = (tmp_path / "crm_sales_details.parquet").stat().st_size
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_PARTITION", stored_bytes / 4.5)
    monkeypatch.setattr(sales, "refresh_fact", spy_refresh)
    assert bag(sales.fact_month_refresh(spark, source_dir).select("line_count")) == {
        (2,): 1,
        (1,): 1,
    }
    assert partition_counts == {"5"}


def test_product_pairs_scale_shuffle_partitions_with_input_size(spark, monkeypatch):
    partition_counts = []
    original_frequent_pairs = product_reports.frequent_pairs

    def spy_frequent_pairs(*args):
        partition_counts.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return original_frequent_pairs(*args)

    monkeypatch.setattr(sizing, "STORED_BYTES_PER_PARTITION", 800)
    monkeypatch.setattr(product_reports, "frequent_pairs", spy_frequent_pairs)
    for num_orders in (50, 150):
        lines_df = spark.range(2 * num_orders).selectExpr(
            "string(id DIV 2)", "string(id % 2)"
        )
        pairs_df = product_reports.bought_together(
            lines_df.toDF("order_num", "product_key"), 3
        )
        assert bag(pairs_df) == {("0", "1", num_orders, num_orders, num_orders, 1.0): 1}
    assert partition_counts == ["4", "12"]


def test_fact_shuffles_dates_as_integers_and_is_stored_with_zstd(shuffling, tmp_path):
    silver = build_silver(
        SourceTables(shuffling, write_sources(tmp_path / "in", build_valid_tables()))
    )
    lake = Lake(shuffling, tmp_path / "lake")
    star = gold.load_gold(silver, lake)
    assert ("due_date", "integer") in get_shuffled_columns(
        gold.build_fact(silver, star)
    )
    assert ("due_date", "date") in star[gold.FACT].dtypes
    non_empty_files = [
        file
        for file in map(pq.read_metadata, get_parquet_mtimes(lake.root))
        if file.num_rows
    ]
    assert {file.row_group(0).column(0).compression for file in non_empty_files} == {
        "ZSTD"
    }


def test_fact_materializes_id_columns_only_for_large_dimensions(
    spark, tmp_path, monkeypatch
):
    id_columns = set()
    original_materialize = gold.materialize

    def spy_materialize(df, *args):
        id_columns.update(name for name in df.columns if name.endswith("_id"))
        return original_materialize(df, *args)

    monkeypatch.setattr(gold, "is_small", lambda df: "customer_sk" not in df.columns)
    monkeypatch.setattr(gold, "materialize", spy_materialize)
    fact_df = gold.gold_fact_sales(spark, write_sources(tmp_path, build_valid_tables()))
    assert id_columns == {"customer_id"}
    assert bag(fact_df.select(fact_df.columns[-4:])) == Counter(
        [(1, 1, "R1", None), (1, 2, "R1", None), (2, 1, None, "D1")]
    )
