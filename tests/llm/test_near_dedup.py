"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.chosen_path import ChosenPathForest
from starwright.llm.near_dedup import SimilarityConfig, find_near_duplicates
from starwright.llm.queries import near_duplicates
from starwright.llm.shingles import ShingleSets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    brute_force_near_duplicates,
    generate_words,
    shingle_set,
    read_corpus_rows,
)
from tests.support import bag, create_no_broadcast_session


def test_shingle_sets_and_overlaps_match_reference():
    words = generate_words(1, 60)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "a b c",
        "A\nB  c",
        "a b c " * 4,
        "É b",
        "é b",
    ]
    texts += [replace_random_words(words, edits, edits) for edits in range(6)]
    sets = ShingleSets.of(pa.array(texts), 5)
    indices = np.arange(len(texts))
    expected_sets = list(map(shingle_set, texts))
    assert sets.sizes.tolist() == list(map(len, expected_sets))
    overlaps = sets.overlaps(indices, indices)
    fingerprints = sets.fingerprints()
    for i, j in zip(*np.nonzero(indices[:, None] != indices), strict=True):
        assert overlaps[i, j] == len(expected_sets[i] & expected_sets[j])
        assert (fingerprints[i] == fingerprints[j]).all() == (
            expected_sets[i] == expected_sets[j]
        )


def test_sketch_agreement_matches_binomial_mean_and_std():
    texts = [
        " ".join(generate_words(seed, 104)[:size])
        for seed in range(400)
        for size in (104, 84)
    ]
    sketches = ShingleSets.of(pa.array(texts), 5).sketches()
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.15)


def test_higher_recall_uses_more_trees_and_lower_agreement_threshold():
    low_recall = ChosenPathForest(0.8, 0.9, 64)
    high_recall = ChosenPathForest(0.8, 0.999, 64)
    assert (
        low_recall.trees < high_recall.trees
        and low_recall.least_agreement > high_recall.least_agreement
    )
    with pytest.raises(ValueError):
        ChosenPathForest(0.8, 1.0, 64)


def test_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    long_doc_words = generate_words(0, 150_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Few words", "few\tWORDS"]
    texts += [
        replace_random_words(long_doc_words, 0, 0),
        replace_random_words(long_doc_words, 99, 1),
    ]
    # Of the first text's 100 shingles, the second text has the first 80 and the third the last 79.
    for words in (generate_words(seed, 104) for seed in range(1, 101)):
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    rows = [*enumerate(texts), (500, "said once"), (500, "said once")]
    result_df = find_near_duplicates(documents(spark, [*rows, (None, "said once")]))
    assert bag(result_df) == Counter(brute_force_near_duplicates(rows, "0.8"))


def test_large_clusters_chains_and_shared_passages_match_brute_force(spark):
    tight_base = generate_words(1, 300)
    loose_base = generate_words(2, 200)
    passage = generate_words(3, 70)
    chain_words = generate_words(4, 500)
    texts = [replace_random_words(tight_base, 1, seed) for seed in range(150)]
    texts += [
        replace_random_words(loose_base, 2 + seed % 4, seed) for seed in range(120)
    ]
    texts += [" ".join(passage + generate_words(100 + seed, 30)) for seed in range(200)]
    texts += [
        " ".join(passage + generate_words(100 + seed, 30)[:-3])
        for seed in range(0, 200, 10)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 15)]
    rows = [
        (index * 7919 % 1009, text)
        for index, text in enumerate(texts + [texts[0]] * 100)
    ]
    session = create_no_broadcast_session(spark, partitions=2)
    result_df = find_near_duplicates(
        documents(session, rows), SimilarityConfig(leaf_size=16)
    )
    assert bag(result_df) == Counter(brute_force_near_duplicates(rows, "0.8"))


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_sources):
    expected = brute_force_near_duplicates(
        read_corpus_rows(medium_sources, "documents", "doc_id", "text"), "0.85"
    )
    assert bag(near_duplicates(spark, medium_sources)) == Counter(expected)
