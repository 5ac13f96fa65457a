"""Tests for language identification against a reference PPM coder and held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import language
from starwright.llm.language import identify_languages, train_language_model
from starwright.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_corpus_rows,
    add_conflicting_columns,
)
from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "The cat sat on the mat with the other cat.", "en"),
    (2, "What is there to think about this weather?", "en"),
    (3, "Die Katze saß auf der Matte und schlief über Nacht.", "de"),
    (3, "Die Katze saß auf der Matte und schlief über Nacht.", "de"),
    (None, "Schönes Wetter ist nicht zu verachten.", "de"),
    (5, "zzzz zzzz", None),
    (6, None, "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        add_conflicting_columns(create_df(spark, SCHEMA, TRAINING_ROWS)), order=3
    )


def compute_reference_ppm_bits(
    training_texts: list[str], text: str, order: int
) -> float:
    """Return the text's code length in bits using textbook PPM method C with exclusion."""

    def get_context_pairs(text: str):
        padded = b"\xff" * order + text.lower().encode()
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_pairs(sample)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("piece_bytes", [7, 1000])
def test_code_lengths_match_reference_regardless_of_chunk_size(
    model, monkeypatch, piece_bytes
):
    monkeypatch.setattr(language, "_PIECE_BYTES", piece_bytes)
    texts = ["the other mat", "", "Über die Katze", "q漢字 xyz", "t"]
    expected = [
        [
            compute_reference_ppm_bits(
                [t for _, t, label in TRAINING_ROWS if label == lang], text, 3
            )
            for lang in model.trees
        ]
        for text in texts
    ]
    assert list(model.trees) == ["de", "en"]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_trees_are_still_probability_distributions(spark):
    pruned = train_language_model(
        create_df(spark, SCHEMA, TRAINING_ROWS), order=3, max_grams=90
    )
    assert sum(len(tree.grams) for tree in pruned.trees.values()) == 90
    windows = (int.from_bytes(b"the", "big") << 8) + np.arange(255)
    for tree in pruned.trees.values():
        assert 0.99 < np.exp2(-tree.code_lengths(windows, 3)).sum() <= 1


def test_low_resource_language_keeps_budget_share_and_all_unigrams(spark):
    training_df = create_df(
        spark, SCHEMA, [(1, TRAINING_ROWS[0][1] * 50, "en"), (2, "über nacht", "de")]
    )
    for budget, num_higher_order in ((1, 0), (45, 10)):
        trees = train_language_model(training_df, max_grams=budget).trees
        sizes = {lang: len(tree.grams) for lang, tree in trees.items()}
        assert sizes == {"de": 11 + num_higher_order, "en": 14 + num_higher_order}


def test_keeps_all_ngrams_without_budget(spark):
    # Random letters simulate a language with a very large number of n-grams.
    noise = (
        np.random.default_rng(0).integers(97, 123, 400_000, np.uint8).tobytes().decode()
    )
    german_row = (2, "über nacht", "de")
    trees = train_language_model(
        create_df(spark, SCHEMA, [(1, noise * 2, "xx"), german_row])
    ).trees
    german_only_trees = train_language_model(
        create_df(spark, SCHEMA, [german_row])
    ).trees
    assert len(trees["xx"].grams) > 600_000
    assert trees["de"].grams.tolist() == german_only_trees["de"].grams.tolist()


def test_edge_case_texts(spark, model):
    long_text = "the cat " * 20 + "die katze schlief über nacht " * 200_000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "THE OTHER CAT", long_text]),
        (None, "the"),
        (None, "the"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.doc_id for row in predictions if row.lang_pred == "und"] == [0, 1, 2, 4]
    assert [row.lang_pred for row in predictions[-4:]] == ["en", "de", "en", "en"]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )


def test_empty_training_data_and_empty_input(spark, model):
    untrained = train_language_model(create_df(spark, SCHEMA, []))
    assert identify_languages(documents(spark, [(1, "a")]), untrained).first()[:3] == (
        1,
        "und",
        0,
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, SCHEMA, [(1, "same text", "nl"), (2, "same text", "af")])
    )
    assert identify_languages(documents(spark, [(1, "same")]), tied_model).first()[
        1:3
    ] == ("af", 0.5)


def test_held_out_accuracy(spark, medium_sources):
    labels = dict(read_corpus_rows(medium_sources, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, medium_sources).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and np.mean(is_correct) > 0.97
