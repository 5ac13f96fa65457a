"""Join group aggregates back to rows, handling skewed group sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from starwright.operators.joins import lookup_join
from starwright.operators.skew import PrecountedHotKeyDetector
from starwright.sources.scratch import materialize


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: Column, having: str
) -> DataFrame:
    """Return rows whose group satisfies ``having``, with the group's ``size`` and ``aggregates``.

    A window would send a whole group to one task. This aggregates and joins back instead.
    """
    groups = materialize(
        df.groupBy(key).agg(count("*").alias("size"), *aggregates).filter(having)
    )
    return join_skewed_groups(df, groups, key)


def join_skewed_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join to materialized ``groups``, using their precomputed ``size`` to find hot keys."""
    return lookup_join(df, groups, key, PrecountedHotKeyDetector(groups)).filter(
        col("size").isNotNull()
    )
