"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starwright.llm.tasks import from_binary, to_binary
from starwright.llm.words import WHITE_SPACE, split_words

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# A simple word is a sequence of these letters with optional trailing punctuation.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = ".,;:!?)"

_PROBE_TEXT = (
    f"It's A ({_LETTERS}) {_LETTERS}{_PUNCTUATION}{WHITE_SPACE}of 12 Words, café!"
)

# A worker clears its token id cache once the cached words exceed this many bytes.
_REMEMBERED_BYTES = 16 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file readable by every executor, and the end-of-document token id."""

    path: str
    end_id: int

    @classmethod
    def named(cls, name: str, end_id: int, directory: str | None = None) -> Vocabulary:
        """Create a vocabulary for the file ``name`` in ``directory`` (default: $TOKENIZER_DIR)."""
        return cls(os.path.join(directory or os.environ["TOKENIZER_DIR"], name), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, with ``end_id`` after each text."""
        ids, offsets = _load_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _TextEncoder:
    """Encoder that runs the tokenizer on whole texts."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return from_binary(
            _to_token_id_column(map(self._text_ids, texts.to_pylist())), TOKEN_ID_DTYPE
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _WordEncoder(_TextEncoder):
    """Equivalent but much faster encoder for tokenizers that discard case and whitespace.

    Each distinct word is processed once per batch. Simple words are split into letters and
    trailing punctuation, and the token ids of the resulting parts are cached across batches.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = tokenizer.model
        self._model_letters = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS.lower()
        }
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        ids, word_offsets = from_binary(
            self._word_ids(words.vocabulary).take(words.ids), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[words.offsets]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        words = pc.if_else(is_simple, pc.ascii_lower(words), words)
        stems = pc.if_else(is_simple, pc.ascii_rtrim(words, _PUNCTUATION), words)
        word_bytes, offsets = from_binary(words, np.uint8)
        part_offsets = offsets.repeat(2)[:-1]
        part_offsets[1::2] += pc.binary_length(stems).to_numpy()
        parts = (
            to_binary(word_bytes, part_offsets).view(pa.string()).dictionary_encode()
        )
        ids, id_offsets = from_binary(
            self._part_ids(parts.dictionary).take(parts.indices), TOKEN_ID_DTYPE
        )
        return to_binary(ids, id_offsets[::2])

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        part_indices = pc.index_in(self._known, parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices.drop_null()] = pc.indices_nonzero(
            part_indices.is_valid()
        )
        new_parts = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_parts))
        is_alpha = pc.match_substring_regex(new_parts, f"^[{_LETTERS}]+$").to_numpy(
            False
        )
        new_ids = _to_token_id_column(
            map(self._ids_of_part, new_parts.to_numpy(False), is_alpha)
        )
        self._known = pa.concat_arrays([self._known, new_parts])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _ids_of_part(self, part: str, is_alpha: bool) -> list[int]:
        if not is_alpha:
            return self._text_ids(part)
        normalized = (
            part if part.isascii() else part.lower().translate(self._model_letters)
        )
        return [token.id for token in self._model.tokenize(normalized)]

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([""]), pa.array([b""])


def _to_token_id_column(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for row_ids in id_lists:
        ids.fromlist(row_ids)
        offsets.append(len(ids))
    return to_binary(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> _TextEncoder:
    """Load the faster word encoder if its ids match on a probe text, else the text encoder."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = _TextEncoder(tokenizer)
    if tokenizer.pre_tokenizer is None:
        return text_encoder
    word_encoder = _WordEncoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    ids_match = np.array_equal(
        word_encoder.encode(probe)[0], text_encoder.encode(probe)[0]
    )
    return word_encoder if ids_match else text_encoder
