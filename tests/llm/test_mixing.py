"""Tests that temperature-based mixing respects the target entropy, epoch limit and source quotas."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starwright.llm.mixing import (
    MixtureConfig,
    choose_exponent,
    mix_sources,
    plan_mixture,
)
from starwright.llm.queries import source_mixture
from tests.llm.corpora import read_corpus_rows, add_conflicting_columns
from tests.support import bag, create_df, get_executed_plan

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["web"] * 900 + ["books"] * 80 + [""] * 10 + [None] * 10
ROWS = [(i, "word " * (i % 19), source) for i, source in enumerate(SOURCES)]


def compute_sampling_weights(sizes: list[int], exponent: float) -> list[float]:
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def assert_quotas_met(rows, plan, budget: int | None = None) -> None:
    doc_tokens = {doc_id: len((text or "").split()) + 1 for doc_id, text, _ in rows}
    source_tokens = Counter()
    sampled_tokens = Counter()
    for doc_id, _, source in rows:
        source_tokens[source] += doc_tokens[doc_id]
    for row in plan:
        sampled_tokens[row.source] += doc_tokens[row.doc_id]
    sample_counts = Counter(row.doc_id for row in plan)
    for source, weight in zip(
        source_tokens,
        compute_sampling_weights(list(source_tokens.values()), plan[0].exponent),
        strict=True,
    ):
        quota = weight * (budget or source_tokens.total())
        doc_ids = [doc_id for doc_id, _, doc_source in rows if doc_source == source]
        assert (
            abs(sampled_tokens[source] - quota)
            <= max(map(doc_tokens.get, doc_ids)) / 2 + 1
        )
        assert {
            sample_counts[doc_id] - int(quota / source_tokens[source])
            for doc_id in doc_ids
        } <= {0, 1}


def test_exponent_meets_the_target_entropy():
    exponent = choose_exponent(
        {9000: 1, 500: 2}, 10_000, MixtureConfig(target_bits=1.2, max_epochs=99)
    )
    entropy = -sum(
        weight * math.log2(weight)
        for weight in compute_sampling_weights([9000, 500, 500], exponent)
    )
    assert entropy == pytest.approx(1.2)


def test_max_epochs_limits_upsampling():
    exponent = choose_exponent(
        {9900: 1, 100: 1}, 10_000, MixtureConfig(target_bits=1, max_epochs=3)
    )
    assert compute_sampling_weights([9900, 100], exponent)[1] * 10_000 == pytest.approx(
        300
    )


def test_infeasible_targets_clamp_or_raise():
    sizes = {900: 1, 100: 1}
    assert choose_exponent(sizes, 1000, MixtureConfig(target_bits=0)) == 1
    assert choose_exponent(sizes, 100, MixtureConfig(target_bits=9)) == pytest.approx(0)
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(sizes, 4001, MixtureConfig())


@pytest.mark.parametrize("budget", [None, 2000, 25_000])
def test_sources_meet_their_quotas_in_whole_epochs(spark, budget):
    plan_df = plan_mixture(
        add_conflicting_columns(create_df(spark, SCHEMA, ROWS)), MixtureConfig(budget)
    )
    plan = plan_df.collect()
    assert_quotas_met(ROWS, plan, budget)
    assert max(row.epoch for row in plan) <= 3 and all(
        0 <= row.position < 1 for row in plan
    )
    assert "Python" not in get_executed_plan(
        plan_df
    ) and "Arrow" not in get_executed_plan(plan_df)


def test_each_epoch_reshuffles_the_same_blocks(spark):
    docs_df = create_df(spark, SCHEMA, ROWS[:400]).withColumn("size", lit(5))
    plan = (
        plan_mixture(docs_df, MixtureConfig(4000, token_column="size"))
        .orderBy("position")
        .collect()
    )
    first, second = (
        [row.block for row in plan if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second) and len(first) == 400
    assert first == sorted(first, key=first.index)


def test_plan_depends_on_seed_but_not_partitioning_or_row_order(spark, shuffling):
    plan = bag(plan_mixture(create_df(spark, SCHEMA, ROWS)))
    assert plan == bag(
        plan_mixture(create_df(shuffling, SCHEMA, ROWS[::-1]).repartition(5))
    )
    assert plan != bag(
        plan_mixture(create_df(spark, SCHEMA, ROWS), MixtureConfig(seed=1))
    )


def test_mixing_follows_plan_and_preserves_columns(either_plan):
    edge_case_rows = [
        (None, "no id", None),
        (2000, None, ""),
        (2001, "long " * 100_000, "web"),
    ]
    docs_df = add_conflicting_columns(
        create_df(either_plan, SCHEMA, [*ROWS, *edge_case_rows, ROWS[-1]])
    )
    mixed_df = mix_sources(docs_df)
    sample_counts = bag(plan_mixture(docs_df).select("doc_id"))
    sample_counts[ROWS[-1][:1]] *= 2
    assert (
        mixed_df.columns == docs_df.columns
        and bag(mixed_df.select("doc_id")) == sample_counts
    )
    assert sample_counts[None,] > 1


@pytest.mark.parametrize("budget", [12, 25_000])
def test_mixing_avoids_hash_partitioning(spark, budget):
    docs_df = create_df(spark, SCHEMA, ROWS)
    config = MixtureConfig(budget, seed=7)
    mixed_df = mix_sources(docs_df, config)
    assert bag(mixed_df.select("doc_id")) == bag(
        plan_mixture(docs_df, config).select("doc_id")
    )
    assert "hashpartitioning" not in get_executed_plan(mixed_df)


def test_empty_table(spark):
    assert mix_sources(
        create_df(spark, SCHEMA, []), MixtureConfig(budget_tokens=10)
    ).isEmpty()


def test_query_meets_its_quotas(spark, medium_sources):
    rows = read_corpus_rows(medium_sources, "documents", "doc_id", "text", "source")
    assert_quotas_met(rows, source_mixture(spark, medium_sources).collect())
