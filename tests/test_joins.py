"""Tests that the join operators match a plain left join and distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    create_map,
    greatest,
    lit,
    parse_json,
    spark_partition_id,
    struct,
)

from starwright.operators.joins import (
    fan_out_join,
    flag_missing_keys,
    lookup_join,
    except_distinct,
)
from starwright.operators.skew import find_hot_keys, is_small
from tests.support import bag, create_df, get_executed_plan


def generate_skewed_rows(hot_key, hot_row_count, other_keys):
    keys = [hot_key] * hot_row_count + list(other_keys)
    return [(key, index) for index, key in enumerate(keys)]


def reference_left_join(left, right):
    def find_matches(key):
        return [
            value for right_key, value in right if key is not None and key == right_key
        ] or [None]

    return [(*row, value) for row in left for value in find_matches(row[0])]


def get_max_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_finds_hot_keys_including_null(shuffling):
    df = create_df(
        shuffling,
        "key int, a int",
        generate_skewed_rows(7, 300, [None] * 200 + list(range(100, 500))),
    )
    assert set(find_hot_keys(df, "key").pieces) == {7, None}


def test_hot_key_detection_scans_input_once(shuffling):
    rows_read = shuffling.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = shuffling.range(300_000).select(greatest("id", lit(100_000)).alias("key"))
    assert set(find_hot_keys(df.mapInArrow(count_rows, df.schema), "key").pieces) == {
        100_000
    }
    assert rows_read.value == 300_000


@pytest.mark.parametrize(
    "rows", [generate_skewed_rows(0, 0, range(500)), []], ids=["even", "empty"]
)
def test_finds_no_hot_keys_in_uniform_or_empty_input(shuffling, rows):
    assert not find_hot_keys(create_df(shuffling, "key int, a int", rows), "key")


def test_broadcasts_only_tables_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    df, small, large = (session.range(size) for size in (10_000, 100, 1000))
    assert is_small(small) and not is_small(large)
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(df, small.withColumn("b", -small.id), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(df, large.withColumn("b", -large.id), "id")
    )


@pytest.mark.parametrize("hot_key", [1, 999, None], ids=["known", "unknown", "null"])
def test_lookup_join_matches_left_join(either_plan, hot_key):
    left = generate_skewed_rows(hot_key, 100, [*range(200), None])
    right = generate_skewed_rows(None, 1, range(0, 150))
    result = lookup_join(
        create_df(either_plan, "key int, a int", left),
        create_df(either_plan, "key int, b int", right),
        "key",
    )
    assert bag(result) == Counter(reference_left_join(left, right))


@pytest.mark.parametrize("hot_key", [1, None])
def test_lookup_join_distributes_hot_key_across_partitions(shuffling, hot_key):
    left_df = create_df(
        shuffling, "key int, a int", generate_skewed_rows(hot_key, 3000, range(3000))
    )
    right_df = create_df(
        shuffling, "key int, b int", generate_skewed_rows(0, 0, range(3000))
    )
    assert get_max_partition_share(left_df.join(right_df, "key", "left")) > 0.5
    assert get_max_partition_share(lookup_join(left_df, right_df, "key")) < 0.25


@pytest.mark.parametrize(
    "hot_keys", [(1, 2, 3), (1, 1, 3), (1, 1, 1), (None, None, 500)], ids=str
)
def test_fan_out_join_matches_left_joins_with_skew_on_any_side(either_plan, hot_keys):
    left = generate_skewed_rows(hot_keys[0], 30, [*range(60), None])
    first = generate_skewed_rows(hot_keys[1], 12, range(2, 30))
    second = generate_skewed_rows(hot_keys[2], 9, range(20, 40))
    right_dfs = [
        create_df(either_plan, "key int, b int", first),
        create_df(either_plan, "key int, c int", second),
    ]
    result = fan_out_join(
        create_df(either_plan, "key int, a int", left), {"key": right_dfs}
    )
    assert bag(result) == Counter(
        reference_left_join(reference_left_join(left, first), second)
    )


def test_fan_out_join_mitigates_right_side_skew(shuffling):
    left_df = create_df(
        shuffling, "key int, a int", generate_skewed_rows(0, 0, range(2000))
    )
    right_df = create_df(
        shuffling, "key int, b int", generate_skewed_rows(1, 2000, range(2000))
    )
    assert get_max_partition_share(fan_out_join(left_df, {"key": [right_df]})) < 0.25


def test_fan_out_join_mitigates_skew_from_earlier_join(shuffling):
    left_df = create_df(
        shuffling, "key int, a int", generate_skewed_rows(0, 0, range(2000))
    )
    first_df = create_df(
        shuffling, "key int, b int", generate_skewed_rows(1, 2000, range(2000))
    )
    second_df = create_df(
        shuffling, "a int, c int", generate_skewed_rows(0, 0, range(2000))
    )
    result = fan_out_join(left_df, {"key": [first_df], "a": [second_df]})
    assert result.count() == 4000 and get_max_partition_share(result) < 0.25


def test_fan_out_join_shuffles_each_side_once(shuffling):
    left_df, first_df, second_df = (
        create_df(
            shuffling,
            f"key int, {name} int",
            generate_skewed_rows(hot_key, 50, range(100)),
        )
        for hot_key, name in enumerate("abc")
    )
    assert (
        get_executed_plan(fan_out_join(left_df, {"key": [first_df, second_df]})).count(
            "Exchange"
        )
        == 3
    )


def test_except_distinct_deduplicates_and_is_null_safe(spark):
    left_df = create_df(
        spark, "a int, b int", [(1, None), (1, 1), (1, 1), (None, None), (2, 2)]
    )
    right_df = create_df(spark, "a int, b int", [(1, None), (2, 2), (2, 2), (3, 3)])
    assert bag(except_distinct(left_df, right_df)) == Counter([(1, 1), (None, None)])


@pytest.mark.parametrize("known_count", [5, 2000], ids=["fewer known", "more known"])
def test_flag_missing_keys_returns_each_row_once(either_plan, known_count):
    rows = generate_skewed_rows(-1, 50, [None, 0, 0, 3, 4, 5, 6])
    known_keys = [(None,), (0,), *((key,) for key in range(known_count))]
    result = flag_missing_keys(
        create_df(either_plan, "key int, a int", rows),
        {"key": create_df(either_plan, "id int", known_keys)},
    )
    assert result.columns == ["key", "a", "missing_key"]
    assert bag(result) == Counter(
        (*row, row[0] not in range(known_count)) for row in rows
    )


def test_flag_missing_keys_avoids_shuffle_when_few_keys_are_missing(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    flagged_df = flag_missing_keys(
        session.range(50_000), {"id": session.range(3, 50_000)}
    )
    assert "hashpartitioning" not in get_executed_plan(flagged_df)
    assert bag(flagged_df.filter("missing_id").select("id")) == Counter(
        [(0,), (1,), (2,)]
    )


def test_salting_supports_map_and_variant_columns(shuffling):
    left = generate_skewed_rows(7, 300, range(50))
    right = [(7, -7), (8, -8)]
    complex_cols = {"tags": struct(create_map("a", "a")), "json": parse_json(lit("1"))}
    left_df = create_df(shuffling, "key int, a int", left).withColumns(complex_cols)
    result = lookup_join(
        left_df, create_df(shuffling, "key int, b int", right), "key"
    ).drop(*complex_cols)
    assert bag(result) == Counter(reference_left_join(left, right))
    assert get_max_partition_share(result) < 0.5
