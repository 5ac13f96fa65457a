"""Consecutive global row numbers and global ranks, without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starwright.functions import ColumnOrName
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

RANGE_ID = "_slice"
_POSITION = "_place"

# The low 33 bits of monotonically_increasing_id hold the row's position within its partition.
_POSITION_MASK = (1 << 33) - 1


def partition_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the partition ID as column ``RANGE_ID``.

    Partitions are balanced unless ``order_by`` has long runs of ties. The result is materialized
    because recomputing it could produce different range boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(RANGE_ID, spark_partition_id())
    )


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, first: int = 1
) -> DataFrame:
    """Prepend row number column ``name``, starting at ``first``. ``order_by`` must have no ties.

    Rows are numbered within each partition of a distributed sort, then offset by the row counts of
    the preceding partitions. The result does not depend on the input partitioning.
    """
    position_cols = {
        RANGE_ID: spark_partition_id(),
        _POSITION: monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    row_number = _partition_offset(sorted_df) + col(_POSITION) + first
    return sorted_df.select(row_number.alias(name), *df.columns)


def _partition_offset(sorted_df: DataFrame) -> Column:
    if len(sorted_df.inputFiles()) == 1:
        return lit(0)
    row_counts = dict(sorted_df.groupBy(RANGE_ID).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col(RANGE_ID)
    ]


def assign_dense_keys(values: DataFrame, name: str, first: int = 1) -> DataFrame:
    """Number the distinct non-null values of a single-column DataFrame in ascending order."""
    return add_row_number(values.dropna().distinct(), values.columns, name, first)


def rank_descending(
    df: DataFrame, measure: str, unique_key: str, name: str
) -> DataFrame:
    """Append rank column ``name``: 1 plus the number of rows with a greater, non-null ``measure``.

    ``unique_key`` is only used to distribute large groups of tied rows across tasks.
    """
    numbered = add_row_number(df, [desc(measure), unique_key], name)
    ranks = numbered.groupBy(measure).agg(F.min(name).alias(name))
    return lookup_join(numbered.drop(name), ranks, measure).select(*df.columns, name)
