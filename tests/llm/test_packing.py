"""Tests that sequence packing preserves all tokens, respects capacity and is near-optimal."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from starwright.llm.packing_plan import (
    pack_best_fit_decreasing,
    fit_pattern_counts,
    list_patterns,
    plan_slots,
)
from starwright.llm.queries import packed_documents
from starwright.llm.tokenizing import TOKEN_ID_DTYPE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_corpus_rows,
    add_conflicting_columns,
)
from tests.support import create_df


def count_sequences(placements, capacity: int) -> int:
    """Count the sequences in (sequence, offset, length) placements, asserting no gaps or overflow."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    assert all(end <= capacity for end in end_offsets.values()) and list(
        end_offsets
    ) == list(range(len(end_offsets)))
    return len(end_offsets)


def expand_slots(slots):
    return [
        (
            slot.first_sequence + sequence,
            slot.offset + position * slot.length,
            slot.length,
        )
        for slot in slots
        for sequence, position in (
            divmod(n, slot.per_sequence) for n in range(slot.count)
        )
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=40), st.integers(1, 4))
def test_each_chunk_is_placed_exactly_once(counts, max_depth):
    placements = expand_slots(plan_slots(np.array([0, *counts]), max_depth))
    count_sequences(placements, len(counts))
    assert Counter(length for *_, length in placements) == Counter(
        dict(enumerate(counts, 1))
    )


def test_pattern_fitting_outperforms_best_fit_decreasing():
    histogram = np.bincount([51, 27, 26, 22, 22] * 600, minlength=101)
    histogram += np.bincount([26, 26, 26, 22, 51, 49] * 100, minlength=101)
    num_sequences = count_sequences(expand_slots(plan_slots(histogram)), 100)
    assert num_sequences <= count_sequences(
        expand_slots(pack_best_fit_decreasing(histogram)), 100
    )
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert count_sequences(expand_slots(plan_slots(histogram)), 10) == 600
    assert count_sequences(expand_slots(pack_best_fit_decreasing(histogram)), 10) == 700


def test_pattern_counts_reproduce_feasible_histogram():
    histogram = np.bincount([7, 3] * 500 + [5, 3, 2] * 300 + [10] * 50, minlength=11)
    patterns = list_patterns(histogram, 3)
    pattern_counts = fit_pattern_counts(patterns, histogram)
    assert (patterns.sum(axis=1) == 10).all() and (pattern_counts >= 0).all()
    fitted_histogram = np.bincount(patterns.ravel(), pattern_counts.repeat(3), 11)
    assert fitted_histogram[1:] == pytest.approx(histogram[1:], abs=2)


def test_sequences_preserve_tokens_of_edge_case_documents(
    shuffling, vocabulary, plain_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(" ".join(generate_words(n, n * n)) for n in range(12)),
    ]
    rows = [*enumerate(texts), (50, "twice"), (50, "twice"), (None, "no id")]
    chunks_df = add_conflicting_columns(
        chunk_documents(documents(shuffling, rows), vocabulary, capacity=64)
    )
    packed_df = pack_chunks(chunks_df, capacity=64)
    count_sequences(packed_df.select("sequence_id", "offset", "length").collect(), 64)

    expected = Counter()
    for doc_id, ids in ((doc_id, [*plain_ids(text), 2]) for doc_id, text in rows):
        expected.update(
            (doc_id, *ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
    actual = Counter()
    for _, doc_ids, lengths, ids in assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(ids, TOKEN_ID_DTYPE), np.cumsum(lengths)[:-1])
        actual.update(
            (doc_id, *chunk.tolist())
            for doc_id, chunk in zip(doc_ids, chunks, strict=True)
        )
    assert actual == expected


def test_empty_table_and_invalid_chunk_lengths(spark, vocabulary):
    assert pack_chunks(chunk_documents(documents(spark, []), vocabulary)).isEmpty()
    invalid_df = create_df(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, 9), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(invalid_df, capacity=8)


def test_query_matches_tokenizer_and_packs_near_optimally(
    spark, small_sources, plain_ids
):
    expected = set()
    for doc_id, text in read_corpus_rows(small_sources, "documents", "doc_id", "text"):
        ids = np.array([*plain_ids(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.add((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    packed = packed_documents(spark, small_sources).collect()
    assert {row[:5] for row in packed} == expected
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 4096
    )
    assert num_sequences <= math.ceil(sum(row.length for row in packed) / 4096) + 1
