"""Bloom filter cascades (Larisch et al., 2017): exact membership within a known universe of keys.

The first level stores the member keys, the second stores the first level's false positives, the
third stores the members that are false positives of the second, and so on until none remain. The
cascade takes a few bytes per member, regardless of key length or universe size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or

from starwright.llm.hashing import hash_texts, mix64
from starwright.llm.tasks import Batches, map_batches
from starwright.operators.joins import except_distinct
from starwright.sources.scratch import materialize

MAX_CASCADE_BYTES = 256 << 20

# False positive probability for levels after the first. Each level costs a few Spark jobs.
_LATER_LEVEL_FPP = 1 / 16


@dataclass(frozen=True)
class _BloomLayout:
    """Maps keys to bit positions in a bit array of ``words`` 64-bit words."""

    words: int
    hashes: int
    seed: int

    def bits_of(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bitmask for each key and hash function."""
        hash_inputs = hash_texts(keys, self.seed)[:, None] + np.arange(
            self.hashes, dtype=np.uint64
        )
        bit_indices = (mix64(hash_inputs) % (64 * self.words)).view(np.int64)
        return bit_indices >> 6, 1 << (bit_indices & 63)


@dataclass(frozen=True)
class _BloomFilter:
    layout: _BloomLayout
    content: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        word_indices, masks = self.layout.bits_of(keys)
        return (self.content[word_indices] & masks).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership test for keys in the universe the cascade was built for."""

    levels: tuple[_BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of levels."""
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary), bool)
        candidates = np.arange(len(is_member))
        for level in self.levels:
            candidates = candidates[level.passes(encoded.dictionary.take(candidates))]
            is_member[candidates] ^= True
        return is_member[encoded.indices.to_numpy()]


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade for ``members``. Both DataFrames have one string column; nulls are ignored.

    The universe may contain duplicates. It is scanned twice, and only keys that pass the first
    level are shuffled. Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    included = materialize(members.toDF("key").dropna().distinct())
    excluded = universe.toDF("key").dropna()
    levels: list[_BloomFilter] = []
    while num_keys := included.count():
        fpp = _LATER_LEVEL_FPP
        if not levels:
            # Allow about as many false positives as members, which minimises the total size.
            fpp = min(
                fpp,
                num_keys
                / max(excluded.agg(approx_count_distinct("key")).first()[0], 1),
            )
        num_words = math.ceil(num_keys * math.log2(1 / fpp) / math.log(2) / 64)
        if 8 * (num_words + sum(level.layout.words for level in levels)) > max_bytes:
            raise ValueError(f"the cascade needs more than {max_bytes} bytes")
        level = _build_bloom_filter(
            _BloomLayout(num_words, round(math.log2(1 / fpp)), seed=len(levels)),
            included,
        )
        positives = _apply_bloom_filter(excluded, level)
        included, excluded = (
            materialize(positives if levels else except_distinct(positives, included)),
            included,
        )
        levels.append(level)
    return BloomCascade(tuple(levels))


def _build_bloom_filter(layout: _BloomLayout, keys: DataFrame) -> _BloomFilter:
    def compute_bitmasks(batches: Batches) -> Batches:
        for batch in batches:
            word_indices, masks = layout.bits_of(batch["key"])
            yield pa.record_batch({"word": word_indices.ravel(), "mask": masks.ravel()})

    bitmasks = map_batches(keys, compute_bitmasks, "word bigint, mask bigint")
    merged_masks = bitmasks.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    bit_array = np.zeros(layout.words, np.int64)
    bit_array[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
    return _BloomFilter(layout, bit_array)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: _BloomFilter) -> DataFrame:
    broadcast_filter = keys.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_batches(batches: Batches) -> Batches:
        return (
            batch.filter(broadcast_filter.value.passes(batch["key"]))
            for batch in batches
        )

    return map_batches(keys, filter_batches, "key string")
