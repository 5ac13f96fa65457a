"""Temperature-based source mixing under a token budget, using only built-in Spark functions.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional).
Its quota is filled epoch by epoch, with a new permutation of document blocks in each epoch.
A source with n documents is split into sqrt(n) blocks, so even ten billion documents produce
only about a hundred thousand narrow rows per window partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from starwright.llm.words import WHITE_SPACE
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

# Default target entropy, as a fraction of the way from the corpus entropy to the uniform entropy.
DEFAULT_FLATTENING = 0.75

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    ``budget_tokens`` is the mixture size and defaults to the corpus size. Weights are flattened
    until their entropy reaches ``target_bits`` or a source would exceed ``max_epochs`` epochs.
    Token counts come from ``token_column`` if set, and otherwise are the word count plus one.
    """

    budget_tokens: int | None = None
    target_bits: float | None = None
    max_epochs: float = 4.0
    token_column: str | None = None
    seed: int = 0


def plan_mixture(
    documents: DataFrame, recipe: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Build a schedule with one row per read of a document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``block``, ``position``, the source's
    ``weight`` and the ``exponent``. Sorting by ``position`` (0 to 1) interleaves the sources
    evenly. Each source meets its quota to within half a document.

    Null is treated as a separate source, and every document counts as at least one token. Rows
    with the same source and id (including null) are one document. Raises ``ValueError`` if the
    budget exceeds ``max_epochs`` epochs of the corpus.
    """
    return _schedule_documents(documents, recipe).select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "position",
        "weight",
        "exponent",
    )


def mix_sources(
    documents: DataFrame, recipe: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the documents with all columns, each repeated as scheduled by ``plan_mixture``.

    A document's id determines whether it sorts before its source's last scheduled read. The texts
    therefore join to one cutoff row per source, and are shuffled only if the cutoff table is too
    large to broadcast.
    """
    seed = recipe.seed
    sort_key = struct(
        "epoch",
        _block_shuffle_key(seed),
        "block",
        _document_shuffle_key(seed),
        "doc_id",
    )
    cutoffs = (
        _schedule_documents(documents, recipe)
        .groupBy("key", "blocks")
        .agg(F.max(sort_key).alias("last"))
    )
    keyed_documents = documents.select(
        _source_key(), "doc_id", struct("*").alias("document")
    )
    repeat_count = col("epoch") + (sort_key <= col("last")).cast("int")
    return (
        lookup_join(keyed_documents, materialize(cutoffs), "key")
        .withColumns({"epoch": col("last.epoch"), "block": _block(seed)})
        .select("document", explode(array_repeat(lit(True), repeat_count)))
        .select("document.*")
    )


def choose_exponent(
    size_counts: Mapping[int, int], budget: float, recipe: MixtureConfig
) -> float:
    """Find the smallest exponent that satisfies the entropy and epoch limits in ``recipe``.

    ``size_counts`` maps a size in tokens to the number of sources of that size.
    """
    if budget > recipe.max_epochs * _compute_normalizer(size_counts, 1):
        raise ValueError(
            f"{budget} tokens are more than {recipe.max_epochs} epochs of the corpus"
        )
    if len(size_counts) <= 1:
        return 1.0

    def compute_entropy(exponent: float) -> float:
        normalizer = _compute_normalizer(size_counts, exponent)
        weights = (
            (tokens**exponent / normalizer, n) for tokens, n in size_counts.items()
        )
        return -sum(n * weight * math.log2(weight) for weight, n in weights)

    def compute_max_epochs(exponent: float) -> float:
        return (
            budget
            * min(size_counts) ** (exponent - 1)
            / _compute_normalizer(size_counts, exponent)
        )

    target_entropy = recipe.target_bits
    if target_entropy is None:
        target_entropy = compute_entropy(1) + DEFAULT_FLATTENING * (
            compute_entropy(0) - compute_entropy(1)
        )
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if (
            compute_entropy(mid) <= target_entropy
            and compute_max_epochs(mid) <= recipe.max_epochs
        ):
            high = mid
        else:
            low = mid
    return high


def _compute_normalizer(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(n * tokens**exponent for tokens, n in size_counts.items())


def _source_key() -> Column:
    """Return a non-null join key for the source."""
    return coalesce(concat(lit(":"), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _document_shuffle_key(seed: int) -> Column:
    """Return the hash that determines a document's block and its order within that block."""
    return xxhash64("doc_id", lit(seed)).alias("draw")


def _block(seed: int) -> Column:
    return pmod(_document_shuffle_key(seed), col("blocks"))


def _block_shuffle_key(seed: int) -> Column:
    """Return the hash that orders a source's blocks within an epoch."""
    return xxhash64("key", "epoch", "block", lit(seed)).alias("turn")


def _schedule_documents(documents: DataFrame, recipe: MixtureConfig) -> DataFrame:
    token_counts = materialize(_count_document_tokens(documents, recipe))
    source_quotas = _with_quotas(token_counts, recipe)
    block_assignments = lookup_join(token_counts, source_quotas, "key").withColumn(
        "block", _block(recipe.seed)
    )
    offset = _preceding_token_count(
        ["key", "block"], _document_shuffle_key(recipe.seed), "doc_id"
    )
    document_start = col("block_start") + col("offset")
    return (
        block_assignments.withColumn("offset", offset)
        .join(_build_block_schedule(block_assignments, recipe.seed), ["key", "block"])
        .filter(document_start + col("n_tokens") / 2 <= col("quota"))
        .withColumn("position", document_start / col("quota"))
    )


def _count_document_tokens(documents: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Return each document's token count and source ``key``."""
    word_count = regexp_count("text", lit(f"[^{WHITE_SPACE}]+"))
    token_count = col(recipe.token_column) if recipe.token_column else word_count + 1
    return (
        documents.groupBy("doc_id", "source")
        .agg(F.sum(greatest(token_count, lit(1))).alias("n_tokens"))
        .select("*", _source_key())
    )


def _with_quotas(token_counts: DataFrame, recipe: MixtureConfig) -> DataFrame:
    aggregates = [
        F.sum("n_tokens").alias("tokens"),
        ceil(sqrt(count("*"))).alias("blocks"),
    ]
    sources = materialize(token_counts.groupBy("key").agg(*aggregates))
    # Safe to collect: distinct sizes sum to at most the token total T, so there are < sqrt(2T).
    size_counts = dict(sources.groupBy("tokens").count().collect())
    budget = (
        recipe.budget_tokens
        if size_counts and recipe.budget_tokens is not None
        else _compute_normalizer(size_counts, 1)
    )
    exponent = choose_exponent(size_counts, budget, recipe)
    weight = F.pow("tokens", lit(exponent)) / _compute_normalizer(size_counts, exponent)
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": F.round(weight * budget)}
    )


def _build_block_schedule(block_assignments: DataFrame, seed: int) -> DataFrame:
    """Return the token offset of each block that starts within the quota, per source and epoch."""
    blocks = block_assignments.groupBy("key", "block", "tokens", "quota")
    epochs = sequence(lit(0), floor(col("quota") / col("tokens")).cast("int"))
    offset_in_epoch = _preceding_token_count(
        ["key", "epoch"], _block_shuffle_key(seed), "block"
    )
    block_start = col("epoch") * col("tokens") + offset_in_epoch
    return (
        blocks.agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("epoch", explode(epochs))
        .withColumn("block_start", block_start)
        .filter(col("block_start") < col("quota"))
        .select("key", "block", "epoch", "block_start")
    )


def _preceding_token_count(partition_by: list[str], *order_by: Column | str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(window) - col("n_tokens")
