"""Select documents by id, avoiding a shuffle of the text where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, shiftrightunsigned, xxhash64

from starwright.sources.scratch import materialize

# Limit on numeric values (rows times columns). Caps the broadcast hash table at about 100 MB.
MAX_BROADCAST_NUMBERS = 2_000_000


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric DataFrame if it is small enough.

    Broadcasting avoids shuffling the other side of a join, which justifies the extra count when
    that side contains text.
    """
    is_small = df.count() * len(df.columns) <= MAX_BROADCAST_NUMBERS
    return broadcast(df) if is_small else df


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``decisions`` (``doc_id``, ``kept``), preserving all columns.

    An id is kept if any of its decisions keeps it, and rows with the same id and text are
    deduplicated. Rows with a null id cannot match a decision, so they are also kept.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    flagged_ids = materialize(decisions_by_id.filter(~col("kept") | (col("n") > 1)))
    retained_docs = documents.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        deduplicated = documents.join(
            duplicate_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        retained_docs = retained_docs.union(deduplicated)
    return retained_docs.to(documents.schema)
