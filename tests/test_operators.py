"""Tests that compare operators with brute-force reference implementations. See also test_joins."""

from collections import Counter, defaultdict
from itertools import combinations, groupby
from random import Random

import pytest

from starwright.operators.clusters import connected_components
from starwright.operators.numbering import assign_dense_keys, rank_descending
from starwright.operators.pairs import frequent_pairs
from starwright.operators.versions import as_of_join, build_scd2_history
from starwright.operators.winners import greatest_per_key
from tests.support import bag, create_df, get_executed_plan


@pytest.mark.parametrize("partitions", [1, 13])
def test_dense_keys_follow_code_point_order_regardless_of_partitioning(
    either_plan, partitions
):
    values = [f"k{n}" for n in range(300)] + ["", "Z", "a", "é", "\uffff", "\U0001f600"]
    df = create_df(
        either_plan, "code string", [(v,) for v in [*values, *values[:50], None]]
    )
    keys_df = assign_dense_keys(df.repartition(partitions), "key", first=10)
    assert bag(keys_df) == Counter(enumerate(sorted(values), start=10))


def test_dense_keys_are_empty_for_all_null_input(either_plan):
    assert assign_dense_keys(
        create_df(either_plan, "code string", [(None,)]), "key"
    ).isEmpty()


def test_ties_share_rank_across_partitions(shuffling):
    amounts = [0.0] * 200 + [float(n // 3 - 20) for n in range(200)]
    df = create_df(shuffling, "id int, amount double", list(enumerate(amounts)))
    expected = [
        (i, a, 1 + sum(other > a for other in amounts)) for i, a in enumerate(amounts)
    ]
    assert bag(rank_descending(df, "amount", "id", "rank")) == Counter(expected)


def test_greatest_per_key_returns_entire_row_and_sorts_nulls_lowest(spark):
    rows = [
        (1, 5, "a"),
        (1, 6, None),
        (2, None, "z"),
        (2, 0, None),
        (2, 0, ""),
        (None, 9, "x"),
    ]
    result = greatest_per_key(
        create_df(spark, "k int, a int, b string", rows), ["k"], ["a", "b"], "n"
    )
    assert bag(result) == Counter([(1, 6, None, 2), (2, 0, "", 3)])


def test_as_of_join_matches_latest_effective_version(either_plan):
    rng = Random(1)
    keys = [0] * 10 + [*range(20), None]
    rows = [(rng.choice(keys), rng.choice([*range(30), None])) for _ in range(500)]
    starts = {(rng.choice(keys[:-4] + [None]), rng.randrange(5, 25)) for _ in range(60)}
    versions = [
        (key, since, f"{key} from {since}") for key, since in [*starts, (0, None)]
    ]

    def find_effective_version(key, day):
        candidates = [
            v[1:] for v in versions if None not in (key, day, v[1]) and v[0] == key
        ]
        return max((v for v in candidates if v[0] <= day), default=(None, None))

    result = as_of_join(
        create_df(either_plan, "key int, day int", rows),
        create_df(either_plan, "key int, since int, label string", versions),
        "key",
        at="day",
        since="since",
    )
    assert bag(result) == Counter((*row, *find_effective_version(*row)) for row in rows)


def test_as_of_join_avoids_range_join_for_key_with_many_versions(spark):
    df = spark.range(100).selectExpr("0 AS key", "id AS day")
    versions_df = spark.range(0, 100, 2).selectExpr("0 AS key", "id AS since")
    result = as_of_join(df, versions_df, "key", at="day", since="since")
    assert "Join" not in get_executed_plan(result)
    assert bag(result) == Counter((0, day, day - day % 2) for day in range(100))


@pytest.mark.parametrize("change_rate", [0.0, 0.01, 0.6])
def test_scd2_history_handles_key_spanning_partitions(shuffling, change_rate):
    rng, states = Random(2), []
    for key, count in enumerate([3, 600, 1, 2, 150, 5]):
        value = None
        for time in range(count):
            value = rng.choice([None, "", "a"]) if rng.random() < change_rate else value
            states.append((key, time, value))

    expected = []
    for key, key_states in groupby(states, lambda state: state[0]):
        changes = [next(run) for _, run in groupby(key_states, lambda state: state[2])]
        end_times = [time for _, time, _ in changes[1:]] + [None]
        for version, ((_, start, value), end) in enumerate(
            zip(changes, end_times, strict=True), 1
        ):
            expected.append((key, version, value, start, end, end is None))

    df = create_df(shuffling, "key int, time int, value string", states)
    assert bag(build_scd2_history(df, "key", "time", ["value"])) == Counter(expected)


def test_connected_components_handles_chains_stars_and_cycles(either_plan):
    rng = Random(3)
    chain = rng.sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:], strict=False), *((250, n) for n in range(200, 300))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7), (8, None)]

    roots = {node: node for edge in edges for node in edge if node is not None}
    for _ in chain:
        for a, b in edges[:-1]:
            roots[a] = roots[b] = min(roots[a], roots[b])

    result = connected_components(create_df(either_plan, "a int, b int", edges))
    assert bag(result) == Counter(item for item in roots.items() if item[0] != item[1])


@pytest.mark.parametrize("min_baskets, tile_size", [(1, 4), (2, 4), (3, 4), (3, 256)])
def test_frequent_pairs_counts_baskets_of_all_sizes(spark, min_baskets, tile_size):
    rng = Random(4)
    sizes = [40, 30, 30, 12, 9, 5] + [rng.randint(1, 4) for _ in range(80)]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    pair_counts = defaultdict(int)
    for basket in baskets:
        for pair in combinations(basket, 2):
            pair_counts[pair] += 1

    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = frequent_pairs(
        create_df(spark, "basket int, item int", items), min_baskets, tile_size
    )
    assert bag(result) == Counter(
        (*p, n) for p, n in pair_counts.items() if n >= min_baskets
    )


def test_frequent_pairs_counts_large_basket_without_generating_all_pairs(spark):
    # Generating every pair in this basket would produce 20 billion rows.
    large_df = spark.range(200_000).selectExpr("0 AS basket", "int(id) AS item")
    small_df = create_df(
        spark, "basket int, item int", [(1, 5), (1, 9), (2, 5), (2, 9), (2, 11)]
    )
    assert bag(frequent_pairs(large_df.union(small_df), 3)) == Counter([(5, 9, 3)])
