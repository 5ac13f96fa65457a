"""Tests for tokenization and lossless round trips through the range coder and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm import range_coder, tokenizing
from starwright.llm.queries import stored_token_ids
from starwright.llm.token_files import (
    TokenBlock,
    CorruptBlockError,
    read_token_files,
    write_token_files,
)
from starwright.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_corpus_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0.,!')1aSZßÉÿİΣ\u0301",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word",
]


def assert_round_trip(symbols: np.ndarray, alphabet_size: int) -> float:
    """Assert that range coding is lossless and return the encoded bits per symbol."""
    encoded, lane_sizes = range_coder.encode(symbols, alphabet_size)
    assert (
        range_coder.decode(encoded, lane_sizes, len(symbols), alphabet_size) == symbols
    ).all()
    return 8 * encoded.nbytes / len(symbols)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*plain_ids(text), 2] for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    for text in (" ".join(generate_words(seed % 2, 50)) for seed in range(4)):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == [*plain_ids(text), 2]


def test_whitespace_sensitive_tokenizer_encodes_full_texts():
    vocabulary = Vocabulary.named("byte_bpe_50k.json", 0)
    text = "Two  Spaces\nand a line"
    expected = (
        Tokenizer.from_file(vocabulary.path).encode(text, add_special_tokens=False).ids
    )
    assert vocabulary.encode(pa.array([text]))[0].tolist() == [*expected, 0]


@pytest.mark.parametrize("alphabet", [1, 2, 300, 70_000])
@pytest.mark.parametrize("count", [1, 2, 513, 40_001])
def test_range_coder_round_trip(count, alphabet):
    rng = np.random.default_rng(count)
    assert_round_trip(rng.integers(alphabet, size=count), alphabet)
    assert_round_trip((alphabet - 1) * (rng.random(count) < 0.999), alphabet)


def test_range_coder_adapts_to_each_context_order():
    rng, size = np.random.default_rng(0), 100_000
    skewed = np.where(rng.random(size) < 0.9, 0, rng.integers(256, size=size))
    first_order = np.arange(size) % 256
    second_order = np.resize(
        [n for a in range(16) for b in range(16, 32) for n in (a, b)], size
    )
    assert assert_round_trip(rng.integers(256, size=size), 256) < 8.2
    assert assert_round_trip(skewed, 256) < 1.7
    assert assert_round_trip(first_order[: size - 999], 256) < 1
    assert assert_round_trip(second_order[: size - 999], 32) < 1


def test_detects_corrupt_blocks():
    block = TokenBlock(
        np.array([-(2**63), 2**63 - 1]),
        np.array([2, 1]),
        np.array([7, 2, 2], TOKEN_ID_DTYPE),
    )
    serialized = block.to_bytes()
    assert all(map(np.array_equal, TokenBlock.from_bytes(serialized), block))
    # Deliberately corrupt each copy by flipping one bit in a different byte.
    flipped = (
        serialized[:i] + bytes([serialized[i] ^ 1]) + serialized[i + 1 :]
        for i in range(len(serialized))
    )
    for corrupted in (*flipped, serialized[:-1], b""):
        with pytest.raises(CorruptBlockError):
            TokenBlock.from_bytes(corrupted)


def test_token_files_store_documents_in_id_order(
    shuffling, vocabulary, plain_ids, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, seed)) for seed in range(40)),
    ]
    rows = [(index * 7919 % 101 - 50, text) for index, text in enumerate(texts)]
    rows += [(-70, "word" + " " * 5_000_000 + "end"), (2**40, "same"), (2**40, "same")]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(shuffling, [*rows, (None, "no id")]), vocabulary, output_dir
    )
    actual = sorted(
        read_token_files(shuffling, output_dir).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, [*plain_ids(text), 2]) for doc_id, text in sorted(rows)]
    assert [
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()) for row in actual
    ] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(ids) for _, ids in expected)
    )


def test_empty_table(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), vocabulary, str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()


def test_query_matches_the_tokenizer(spark, small_sources, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_corpus_rows(small_sources, "documents", "doc_id", "text")
    ):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, stored_token_ids(spark, small_sources).collect())) == expected
    )
