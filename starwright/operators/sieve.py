"""Pre-filter join inputs with a Bloom filter to skip non-matching rows without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The Bloom filter is stored as 64-bit words. Its size is capped so it can be broadcast for any
# number of keys: a saturated filter only passes more false positives to the exact join.
KEYS_PER_WORD, MOST_WORDS = 4, 1 << 22

_WORD, _BITS = "_word", "_bits"


def flag_candidates(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add boolean column ``name``, true for all rows matching ``keys`` and some false positives.

    ``rows`` must contain every column of ``keys``, which should be materialized. Nulls compare equal.
    """
    num_words = min(keys.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    word_index, bitmask = _place(
        [col(c).cast(rows.schema[c].dataType) for c in keys.columns], num_words
    )
    bloom_filter = keys.groupBy(word_index.alias(_WORD)).agg(
        bit_or(bitmask).alias(_BITS)
    )
    is_candidate = col(_BITS).bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined = rows.withColumn(_WORD, word_index).join(
        broadcast(bloom_filter), _WORD, "left"
    )
    return joined.withColumn(name, is_candidate).drop(_WORD, _BITS)


def split_candidates(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches."""
    flagged = flag_candidates(rows, keys, "_passes")
    is_candidate = col("_passes")
    return flagged.filter(is_candidate).drop("_passes"), flagged.filter(
        ~is_candidate
    ).drop("_passes")


def _place(key: Sequence[Column], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask, derived from separate parts of one hash."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    return shiftrightunsigned(key_hash, 18) % num_words, bit1.bitwiseOR(bit2).bitwiseOR(
        bit3
    )
