"""Tests that each pipeline stage correctly processes the output of the previous stage."""

import pytest

import corpus_pipeline
from starwright.llm import selection
from starwright.llm.queries import read_table
from tests.llm.corpora import documents, brute_force_near_duplicates, read_corpus_rows
from tests.support import create_df


def test_stages_are_applied_in_order(spark, medium_sources, monkeypatch):
    stage_inputs = {}

    def capture_input(name, stage):
        def run(spark, docs_df, sf_dir):
            stage_inputs[name] = docs_df
            return stage(spark, docs_df, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [capture_input(*s) for s in corpus_pipeline.STAGES]
    )
    packed_df = corpus_pipeline.run(spark, medium_sources)
    expected_dtypes = read_table(spark, medium_sources, "documents").dtypes
    assert all(docs_df.dtypes == expected_dtypes for docs_df in stage_inputs.values())
    raw, clean, exact_deduped, near_deduped, mixed = (
        [(row.doc_id, row.text) for row in docs_df.collect()]
        for docs_df in stage_inputs.values()
    )

    labels = read_corpus_rows(medium_sources, "labels", "doc_id", "toxic")
    clean_by_id = dict(clean)
    assert sum(
        bool(toxic) == (doc_id in clean_by_id) for doc_id, toxic in labels
    ) < 0.03 * len(labels)
    normalized = [
        sorted("".join(text.split()) for _, text in docs)
        for docs in (clean, exact_deduped)
    ]
    assert sorted(set(normalized[0])) == normalized[1]
    assert dict(near_deduped).keys() == {
        row[0] for row in brute_force_near_duplicates(exact_deduped, "0.8") if row[3]
    }
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(clean) < set(raw)
    packed_doc_ids = [row.doc_id for row in packed_df.filter("piece = 0").collect()]
    assert sorted(packed_doc_ids) == sorted(doc_id for doc_id, _ in mixed)


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_filter_keeps_same_documents_with_and_without_broadcast(
    shuffling, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_NUMBERS", broadcast_ids)
    docs_df = documents(
        shuffling, [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (4, "d"), (4, "d")]
    )
    keep_flags = [(1, True), (2, False), (3, True), (3, True), (4, False), (4, False)]
    filtered_df = selection.filter_kept_documents(
        docs_df, create_df(shuffling, "doc_id bigint, kept boolean", keep_flags)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 3]
