"""Tokenize and dictionary-encode texts so that expensive operations run once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the ``vocabulary`` entries ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words on ``WHITE_SPACE``."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy()
    # Arrow emits an empty token when a text is empty or has leading or trailing whitespace.
    empty_indices = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )
