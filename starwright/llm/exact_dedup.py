"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each partition sorts its digests into a run. In every round, small groups of partitions exchange
their runs, and each merges one share of the digests. A run thus covers more of the corpus but less
of the digest space each round, so task size stays bounded. Duplicates are aggregated into one
record at every level, so even a text that makes up a third of the corpus causes no skew.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    floor,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from starwright.llm.selection import filter_kept_documents
from starwright.llm.words import WHITE_SPACE
from starwright.operators.joins import lookup_join
from starwright.operators.skew import shuffle_partitions
from starwright.sources.scratch import materialize

# To guard against digest collisions, size and witness (a checksum or the text) must match too.
_DEDUP_KEY = ("digest", "size", "witness")


def find_exact_copies(
    documents: DataFrame, fan_in: int = 8, compare_texts: bool = False
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose texts are identical, ignoring ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the hex SHA-256 ``digest`` of
    the text without whitespace, for every row. Each group keeps its longest original text, with
    ties broken by the smallest id. Null text is treated as empty and null ids sort last. Duplicate
    rows are each counted and get the same result.

    At most ``fan_in`` runs are merged at once. Matching digests are verified at every level by
    text size and an independent checksum or, with ``compare_texts``, by the texts themselves,
    which are then shuffled in every round.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    fingerprints = materialize(_compute_fingerprints(documents, compare_texts))
    duplicate_groups = _merge_fingerprints(fingerprints, fan_in).filter(
        col("group_size") > 1
    )
    joined = lookup_join(fingerprints, materialize(duplicate_groups), _DEDUP_KEY)
    is_unique = col("group_size").isNull()
    keep_id = when(is_unique, col("doc_id")).otherwise(col("best.doc_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document per ``find_exact_copies`` group, preserving all columns."""
    return filter_kept_documents(documents, find_exact_copies(documents))


def _compute_fingerprints(documents: DataFrame, compare_texts: bool) -> DataFrame:
    text = coalesce("text", lit(""))
    # Six literal replacements operate on bytes and are much faster than a single regex.
    normalized = reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)
    texts = documents.select(
        "doc_id", length(text).alias("n_chars"), normalized.alias("squeezed")
    )
    return texts.select(
        "doc_id",
        "n_chars",
        sha2("squeezed", 256).alias("digest"),
        octet_length("squeezed").alias("size"),
        (col("squeezed") if compare_texts else xxhash64("squeezed")).alias("witness"),
    )


def _merge_fingerprints(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate to one record per distinct text, with its ``best`` row and ``group_size``."""
    min_partitions = shuffle_partitions(fingerprints)
    num_rounds = next(n for n in count(1) if fan_in**n >= min_partitions)
    radix = next(n for n in count(2) if n**num_rounds >= min_partitions)
    num_partitions = radix**num_rounds
    sort_key = struct(-col("n_chars"), col("doc_id").isNull(), "doc_id")
    runs = fingerprints.select(
        (spark_partition_id() % num_partitions).alias("holder"),
        *_DEDUP_KEY,
        sort_key.alias("best"),
        lit(1).alias("group_size"),
    )
    for level in range(num_rounds):
        runs = (
            runs.withColumn("holder", _target_partition(radix, level))
            .repartitionById(num_partitions, "holder")
            .sortWithinPartitions("holder", *_DEDUP_KEY)
            .groupBy("holder", *_DEDUP_KEY)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("holder")


def _target_partition(radix: int, level: int) -> Column:
    """Return the next partition id: ``holder`` with its digit at ``level`` set to the digest's."""
    place_value = radix**level

    def extract_digit(number: Column) -> Column:
        return floor(number / place_value) % radix

    digest_prefix = conv(substring("digest", 1, 10), 16, 10).cast("bigint")
    return (
        col("holder")
        + (extract_digit(digest_prefix) - extract_digit(col("holder"))) * place_value
    ).cast("int")
