"""Array hash functions that are deterministic across machines and runs."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def hash_texts(texts: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, encoded, repeat(seed)), np.uint64, len(texts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each bit affects all others."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
