"""Word shingle sets, with MinHash sketches and exact intersection sizes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.hashing import hash_texts, mix64
from starwright.llm.tasks import sizes_to_offsets, split_ranges_by_size
from starwright.llm.words import split_words

# Number and dtype of the MinHash values in a sketch.
SKETCH_SIZE, TOKEN_TYPE = 128, np.dtype("<u2")

_PERMUTATIONS = (mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)
_WORD_MULTIPLIER = 0x9E3779B97F4A7C15

_SHINGLES_IN_CACHE = 1 << 16
_MATRIX_CELLS = 1 << 22


class ShingleSets(NamedTuple):
    """Sets of sorted, distinct 64-bit hashes. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build the set of ``width``-word shingles for each text, lower-casing ASCII letters.

        A text with at least one but fewer than ``width`` words produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so shingles never span two texts and short texts fill a shingle.
        pad_positions = words.offsets[1:].repeat(width)
        hashes = np.insert(hash_texts(words.vocabulary)[words.ids], pad_positions, 0)
        ngram_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
        for shift in range(width):
            ngram_hashes = (
                ngram_hashes * _WORD_MULTIPLIER
                + hashes[shift : shift + len(ngram_hashes)]
            )

        word_counts = np.diff(words.offsets)
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        offsets = sizes_to_offsets(counts)
        text_starts = words.offsets[:-1] + width * np.arange(len(texts))
        shingles = mix64(
            ngram_hashes[
                np.arange(offsets[-1]) + (text_starts - offsets[:-1]).repeat(counts)
            ]
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        duplicates = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
        duplicates = duplicates[~np.isin(duplicates, offsets)]
        return cls(
            np.delete(shingles, duplicates), offsets - duplicates.searchsorted(offsets)
        )

    @property
    def sizes(self) -> np.ndarray:
        """Number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to identify equal sets."""
        terms = np.stack([self.hashes, mix64(self.hashes)])
        prefix_sums = np.pad(terms, ((0, 0), (1, 0))).cumsum(axis=1)
        return np.diff(prefix_sums[:, self.offsets]).T

    def sketches(self) -> np.ndarray:
        """Return one row of MinHash values per set.

        The fraction of positions where two rows match estimates the sets' Jaccard similarity.
        """
        signatures = np.zeros((SKETCH_SIZE, len(self.sizes)), TOKEN_TYPE)
        non_empty = np.flatnonzero(self.sizes)
        for start, end in split_ranges_by_size(
            self.sizes[non_empty], _SHINGLES_IN_CACHE
        ):
            set_ids = non_empty[start:end]
            first = self.offsets[set_ids[0]]
            last = self.offsets[set_ids[-1] + 1]
            shingles, starts = (
                self.hashes[first:last].astype(np.uint32),
                self.offsets[set_ids] - first,
            )
            min_hashes = np.array(
                [np.minimum.reduceat(shingles * a, starts) for a in _PERMUTATIONS]
            )
            signatures[:, set_ids] = min_hashes ^ min_hashes >> 16
        return signatures.T

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each set in ``left`` with each set in ``right``.

        Counts are only valid for pairs of different set indices.
        """
        order = np.argsort(self.hashes)
        set_ids = np.arange(len(self.sizes)).repeat(self.sizes)[order]
        hashes = self.hashes[order]
        equals_next = np.append(hashes[1:] == hashes[:-1], False)
        equals_prev = np.roll(equals_next, 1)
        is_shared = equals_next | equals_prev
        set_ids = set_ids[is_shared]
        columns = np.cumsum(~equals_prev[is_shared]) - 1

        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        chunk_width = max(1, _MATRIX_CELLS // len(self.sizes))
        for start in range(0, columns.max(initial=-1) + 1, chunk_width):
            chunk = slice(*columns.searchsorted([start, start + chunk_width]))
            incidence = np.zeros(
                (len(self.sizes), columns[chunk][-1] - start + 1), np.float32
            )
            incidence[set_ids[chunk], columns[chunk] - start] = 1
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        return intersection_sizes
