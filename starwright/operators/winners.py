"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def greatest_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return each non-null key with the ``order_by`` columns of its greatest row (nulls lowest).

    All returned value columns are part of the ordering, so the result is deterministic. Using an
    aggregate instead of a window reduces a hot key to one row per task before the shuffle.
    If ``count_as`` is set, a column with that name holds the key's input row count.
    """
    count_columns = [col("_rows").alias(count_as)] if count_as else []
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.max(struct(*order_by)).alias("_winner"), count("*").alias("_rows"))
        .select(*key_columns, "_winner.*", *count_columns)
    )
