"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts of orders 0 to ``order``, with escape method C and full
exclusion. A text is assigned the language whose static tree encodes it in the fewest bits.

An n-gram is a context plus the next byte. It is packed into an integer, with a leading 1 bit that
marks its length. A node's parent is then obtained by a shift, and its backoff context by a mask.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, row_number

from starwright.llm.selection import uniform_hash
from starwright.llm.tasks import (
    Batches,
    from_binary,
    map_batches,
    map_texts,
    text_or_empty,
    split_text_batches,
)
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can safely pad the start of a text.
_PADDING_BYTE = 0xFF

_PIECE_BYTES = 3 << 19


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language: the cost in bits of each n-gram and each context's escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from counts of sorted n-grams, which must include all of their suffixes.

        An escape always excludes exactly the bytes seen in the context it leaves. The bits this
        saves at the next lower order can thus be precomputed and subtracted from the escape cost.
        """
        contexts, parent, num_symbols = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(parent, counts) + num_symbols
        excluded = np.bincount(
            parent, counts[ngrams.searchsorted(_back_off_ngrams(ngrams))]
        )
        backoff_totals = totals[contexts.searchsorted(_back_off_ngrams(contexts))]
        # The root, which sorts first, backs off to a uniform distribution over its unseen bytes.
        remaining = np.concatenate(
            [[256 - num_symbols[0]], 1 - excluded[1:] / backoff_totals[1:]]
        )
        escape_bits = np.log2(totals / num_symbols * remaining)
        return cls(ngrams, np.log2(totals[parent] / counts), contexts, escape_bits)

    def code_lengths(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the bit cost of each window's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(windows))
        pending = np.flatnonzero(windows & 0xFF != _PADDING_BYTE)
        for length in range(order + 1, 0, -1):
            ngrams = _extract_ngrams(windows[pending], length)
            indices, ngram_found = _search_sorted_keys(self.grams, ngrams)
            bits[pending[ngram_found]] += self.gram_bits[indices]
            pending = pending[~ngram_found]
            indices, context_found = _search_sorted_keys(
                self.contexts, ngrams[~ngram_found] >> 8
            )
            bits[pending[context_found]] += self.escape_bits[indices]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of all trained languages."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total bit cost of each lowercased text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for first_row, starts, windows in _iter_byte_windows(texts, self.order):
            encoded = pa.array(windows).dictionary_encode()
            unique_windows, ranks = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            window_indices = ranks[encoded.indices.to_numpy()]
            for column, tree in enumerate(self.trees.values()):
                byte_costs = tree.code_lengths(unique_windows, self.order)[
                    window_indices
                ]
                bits[first_row : first_row + len(starts), column] += np.add.reduceat(
                    byte_costs, starts
                )
        return bits


def train_language_model(
    documents: DataFrame,
    order: int = 4,
    sample_size: int = 5000,
    max_grams: int | None = None,
) -> LanguageModel:
    """Train on documents (``doc_id``, ``text``, ``lang``), skipping null texts and languages.

    About ``sample_size`` full documents per language are sampled by a hash of their ids. By default
    all n-grams are kept, at up to 32 bytes each. If ``max_grams`` is given, the budget is shared
    evenly across languages, though each always keeps all of its unigrams (order 0).
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6")

    def count_windows(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, _, windows in _iter_byte_windows(texts, order):
                    unique_windows, n = np.unique(
                        windows[windows & 0xFF != _PADDING_BYTE], return_counts=True
                    )
                    languages = pa.repeat(language, len(unique_windows))
                    yield pa.record_batch(
                        {"lang": languages, "window": unique_windows, "n": n}
                    )

    sample = _sample_per_language(documents, sample_size)
    windows = map_batches(sample, count_windows, "lang string, window bigint, n bigint")
    suffixes = (
        col("window") % 256**length + 256**length for length in range(1, order + 2)
    )
    counts = (
        windows.select("lang", explode(array(*suffixes)).alias("gram"), "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    if max_grams is not None:
        counts = _prune_ngrams(materialize(counts), max_grams)
    trees = {
        language: ContextTree.from_counts(
            group["gram"].to_numpy(), group["n"].to_numpy()
        )
        for language, group in counts.toArrow()
        .sort_by("gram")
        .to_pandas()
        .groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits`` for each row (``doc_id``, ``text``).

    The score is the language's posterior probability, and ties are broken alphabetically. A text
    that is null or has no letters gets ``und`` with score 0, as do all texts if the model is empty.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = pa.array(list(broadcast_model.value.trees) or [UNDETERMINED])
        is_trained = bool(broadcast_model.value.trees)
        bits = (
            broadcast_model.value.code_lengths(batch["text"])
            if is_trained
            else np.zeros((len(batch), 1))
        )
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        can_predict = pc.and_(
            pc.match_substring_regex(batch["text"], r"\p{L}"), is_trained
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pc.if_else(
                    can_predict, languages.take(bits.argmin(axis=1)), UNDETERMINED
                ),
                "score": pc.if_else(can_predict, posterior, 0.0),
                "bits": pc.if_else(can_predict, min_bits, None),
            }
        )

    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
    return map_texts(
        texts, predict, "doc_id bigint, lang_pred string, score double, bits double"
    )


def _sample_per_language(documents: DataFrame, size: int) -> DataFrame:
    labelled = documents.select("doc_id", "text", "lang").where(col("lang").isNotNull())
    with_counts = lookup_join(
        labelled, materialize(labelled.groupBy("lang").count()), "lang"
    )
    sampled = with_counts.where(uniform_hash("doc_id") * col("count") < size)
    return sampled.select(col("lang").cast("string"), text_or_empty())


def _prune_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep all unigrams, then fill the budget round-robin across languages, most frequent first."""
    is_unigram = col("gram") < 256**2
    unigrams = counts.where(is_unigram)
    # A suffix is at least as frequent as its n-gram and sorts before it, so it's never pruned first.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    higher_order = (
        counts.where(~is_unigram).withColumn("turn", rank).orderBy("turn", "lang")
    )
    return unigrams.union(
        higher_order.limit(max(max_grams - unigrams.count(), 0)).drop("turn")
    )


def _iter_byte_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield sliding windows of ``order + 1`` bytes over the lowercased texts, in bounded chunks.

    Each chunk is a tuple of its first text's index, its texts' start offsets and integer windows.
    """
    padding = bytes([_PADDING_BYTE])
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    content, offsets = from_binary(
        pc.binary_join_element_wise(padding * order, lowercased, b""), "u1"
    )
    for start in range(0, len(content), _PIECE_BYTES):
        size = min(_PIECE_BYTES, len(content) - start)
        chunk = content[start : start + size + order].tobytes() + padding * 8
        uint64_windows = np.ndarray(size, ">u8", chunk, strides=1)
        first_row = offsets.searchsorted(start, "right") - 1
        end_row = offsets.searchsorted(start + size)
        starts = np.maximum(offsets[first_row:end_row] - start, 0)
        yield first_row, starts, (uint64_windows >> 8 * (7 - order)).view(np.int64)


def _extract_ngrams(windows: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    marker = 1 << 8 * length
    return windows & (marker - 1) | marker


def _back_off_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each n-gram, leaving the empty n-gram unchanged."""
    lengths = np.searchsorted(256 ** np.arange(1, 8), ngrams, side="right")
    return _extract_ngrams(ngrams, np.maximum(lengths - 1, 0))


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in the sorted ``keys``, and a mask of the ``queries`` found."""
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    found = keys[indices] == queries
    return indices[found], found
