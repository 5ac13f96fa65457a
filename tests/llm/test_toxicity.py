"""Tests for toxicity features and model accuracy on held-out texts. All insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.queries import toxicity_scores
from starwright.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity
from starwright.llm.toxicity_features import FEATURES, extract_dense_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    read_corpus_rows,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["grolk", "snarv", "blorg", "zibbet"]
NEUTRAL_WORDS = generate_words(0, 400)


def generate_text(seed: int, toxic: bool, length: int = 60) -> str:
    rng = np.random.default_rng(seed)
    words = [*rng.choice(NEUTRAL_WORDS, length), *rng.choice(TOXIC_WORDS, 2 * toxic)]
    return " ".join(rng.permutation(words))


@pytest.fixture(scope="module")
def model(spark):
    """Train on 900 texts plus a cluster of near-duplicates of one toxic text with rare words."""
    texts = [generate_text(i, i % 6 == 0) for i in range(900)]
    texts += [
        replace_random_words(generate_words(1, 40), 1, seed) + " grolk"
        for seed in range(60)
    ]
    labels = [(i, int(i % 6 == 0 or i >= 900)) for i in range(960)]
    texts += [
        f"{word} {generate_text(i, False)}"
        for i, word in enumerate(generate_words(1, 40))
    ]
    labels += [
        *((i, 0) for i in range(960, 1000)),
        (1, None),
        (None, 1),
        (0, 1),
        (5000, 1),
    ]
    return train_toxicity_model(
        documents(spark, enumerate(texts)),
        create_df(spark, LABELS_SCHEMA, labels),
        trees=5,
    )


def test_features_match_hand_computed_values():
    texts = ["YOU are a Grolk!! grolk, 1d10t", "", "grolk", "you"]
    features = extract_dense_features(pa.array(texts), {"grolk": 3})
    rows = [dict(zip(FEATURES, row, strict=True)) for row in features]
    assert rows[0] == pytest.approx(
        {
            "log_words": np.log(7),
            "lexicon_density": 1,
            "lexicon_evidence": 3,
            "strongest_word": 3,
            "insult_density": 1 / 6,
            "second_person_rate": 1 / 6,
            "second_person_proximity": 1 / 3,
            "capitalised_rate": 1 / 6,
            "all_capitals_rate": 1 / 6,
            "punctuation_rate": 3 / 6,
            "exclamation_rate": 2 / 6,
            "disguised_rate": 1 / 6,
            "disguised_insult_density": 1 / 6,
        }
    )
    assert not any(rows[1].values()) and rows[2]["second_person_proximity"] == 0


def test_stem_match_requires_distinct_variants_and_min_density():
    texts = [
        "Grolkish, grolked",
        "grolkish grolkish",
        "grolkish grolked" + " and" * 800,
    ]
    assert extract_dense_features(pa.array(texts), {"grolk ": 2})[:, 0].tolist() == [
        2,
        0,
        0,
    ]


def test_stem_match_in_long_text_depends_on_frequency():
    def build_text(*insults: str, times: int) -> str:
        return " ".join([*insults * times, *["and"] * (20_000 - len(insults) * times)])

    texts = [
        build_text("grolkish", "Grolked!", times=times) for times in (2000, 25, 24)
    ]
    texts.append(build_text("grolkish", times=4000))
    assert extract_dense_features(pa.array(texts), {"grolk ": 2})[:, 0].tolist() == [
        2,
        2,
        0,
        0,
    ]


def test_lexicon_contains_toxic_words_but_not_cooccurring_words(model):
    assert sorted(model.lexicon) == sorted(TOXIC_WORDS)


def test_calibration_is_non_decreasing(model):
    assert (np.diff(model.calibration.predictions.toArray()) >= 0).all()


def test_scores_and_filters_unseen_and_edge_case_texts(spark, model):
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(7001, False),
        generate_text(7002, False, 800_000),
    ]
    toxic = [generate_text(7003, True), clean[-1] + " snarv blorg"]
    toxic += [clean[-2] + " GR0LK! z.i.b.b.e.t"]
    docs_df = documents(
        spark, [*enumerate(clean + toxic), (None, "twice"), (None, "twice")]
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert [score >= 0.5 for score in scores] == [False] * len(clean) + [True] * 3 + [
        False
    ] * 2
    assert all(0 <= score <= 1 for score in scores)
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.count() == len(clean) + 2
    )


def test_empty_or_single_class_labels_and_empty_input(spark, model):
    docs_df = documents(spark, [(1, "fine")])
    for labels in ([], [(1, 0)]):
        untrained = train_toxicity_model(
            docs_df, create_df(spark, LABELS_SCHEMA, labels)
        )
        assert score_toxicity(docs_df, untrained).collect() == [(1, 0.0)]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_accuracy_on_held_out_labels(spark, medium_sources):
    labels = dict(read_corpus_rows(medium_sources, "labels", "doc_id", "toxic"))
    scored = [
        r
        for r in toxicity_scores(spark, medium_sources).collect()
        if r.doc_id in labels
    ]
    outcomes = [(labels[row.doc_id], row.predicted) for row in scored if row.held_out]
    assert np.mean([label == predicted for label, predicted in outcomes]) >= 0.95
    assert np.mean([predicted for label, predicted in outcomes if label]) >= 0.75
