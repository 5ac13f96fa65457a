"""Size estimation, hot-key detection and salting to mitigate data skew in joins."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

# Stored bytes to sample per shuffle partition for hot-key detection (a few thousand rows).
PROBE_BYTES_PER_PARTITION = 64 * 1024

# A hot key is split into salt buckets no larger than a quarter of an average partition.
PIECES_PER_PARTITION = 4

# Spark cannot hash maps or variants, including those nested in arrays and structs.
_UNHASHABLE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the DataFrame's inputs without triggering a job."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small(rows: DataFrame) -> bool:
    """Whether all input of the rows fits ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(rows) <= _broadcast_threshold(rows)


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's upper size estimate allows an automatic broadcast."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _broadcast_threshold(rows)


@dataclass(frozen=True)
class HotKeys:
    """Column values too frequent for a single task, with the number of salt buckets for each.

    One side of a join uses ``salt`` to assign each row to a bucket. The other uses ``every_salt``
    to replicate each row across all buckets for its key. All other values use only bucket 0.
    """

    column: str
    pieces: Mapping[Any, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def piece_count(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        values_by_count = defaultdict(list)
        for value, count in self.pieces.items():
            if value is not None:
                values_by_count[count].append(value)
        key = col(self.column)
        result = when(key.isNull(), self.pieces.get(None, 1))
        for count, values in values_by_count.items():
            result = result.when(key.isin(values), count)
        return result.otherwise(1)

    def salt(self, rows: DataFrame) -> Column:
        """Return the salt bucket for each row.

        The salt depends on the row's values and its input partition, so exact duplicates are also
        distributed. It does not depend on row order, so it is deterministic across task retries.
        """
        if not self:
            return lit(0)
        hashable_cols = (
            name for name, dtype in rows.dtypes if not _UNHASHABLE.search(dtype)
        )
        return pmod(
            F.hash(*hashable_cols) % 2**30 + spark_partition_id(), self.piece_count()
        )

    def every_salt(self) -> Column:
        """Explode each row into one row per salt bucket of its key."""
        return explode(sequence(lit(0), self.piece_count() - 1)) if self else lit(0)


class HotKeyDetector:
    """Lazily detects hot keys for multiple columns of a table in a single pass.

    Detection is skipped for tables small enough to broadcast, since they cannot overload a task.
    """

    def __init__(self, rows: DataFrame, *columns: str) -> None:
        self._rows = rows
        self._columns = columns

    def hot(self, column: str) -> HotKeys:
        """Return the hot keys of ``column``. See ``find_hot_keys``."""
        return HotKeys(column) if is_small(self._rows) else self._found[column]

    @cached_property
    def _found(self) -> dict[str, HotKeys]:
        return _search(self._rows, self._columns)


class PrecountedHotKeyDetector(HotKeyDetector):
    """A detector that skips sampling: ``rows`` has one row per key, with its count in ``size``."""

    def hot(self, column: str) -> HotKeys:
        counts = self._rows.select(column, lit(column), "size").toDF(
            column, "_column", "_rows"
        )
        return _hot_keys_from_counts(counts, [column])[column]


def find_hot_keys(rows: DataFrame, column: str) -> HotKeys:
    """Find the values, including null, that would fill at least half a shuffle partition.

    Frequencies are estimated from a sample, as in range partitioning. They only affect how rows are
    distributed, never the result. The number of hot keys is at most twice the partition count.
    """
    return _search(rows, [column])[column]


def _search(rows: DataFrame, columns: Sequence[str]) -> dict[str, HotKeys]:
    sample_bytes = shuffle_partitions(rows) * PROBE_BYTES_PER_PARTITION
    grouping_col = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    counts = (
        rows.select(*columns)
        .sample(min(1.0, sample_bytes / max(input_bytes(rows), 1)), seed=0)
        .groupingSets([[name] for name in columns], *columns)
        .agg(grouping_col.alias("_column"), F.count("*").alias("_rows"))
    )
    return _hot_keys_from_counts(counts, columns)


def _hot_keys_from_counts(
    counts: DataFrame, columns: Sequence[str]
) -> dict[str, HotKeys]:
    total_rows = counts.agg(F.sum("_rows")).scalar() / len(columns)
    fill_ratio = col("_rows") * shuffle_partitions(counts) / total_rows
    bucket_counts = {name: {} for name in columns}
    for row in (
        counts.withColumn("_filled", fill_ratio).filter(col("_filled") >= 0.5).collect()
    ):
        # Round up to a power of two to keep the piece_count expression short with many hot keys.
        num_buckets = 2 ** math.ceil(math.log2(row["_filled"] * PIECES_PER_PARTITION))
        bucket_counts[row["_column"]][row[row["_column"]]] = num_buckets
    return {name: HotKeys(name, bucket_counts[name]) for name in columns}
