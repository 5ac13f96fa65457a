"""Temporal operators: as-of joins and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from starwright.operators.numbering import RANGE_ID, partition_by_range
from starwright.operators.skew import find_hot_keys, is_small

# Up to this many versions per key, a broadcast range join is cheaper than sorting the rows.
MAX_BROADCAST_VERSIONS_PER_KEY = 32


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Left join each row to its key's version with the latest ``since`` on or before ``at``.

    ``versions`` must be unique on ``key`` and ``since``. If it is small and has few versions per
    key, it is broadcast to avoid shuffling ``df``.
    """
    versions = versions.dropna(subset=[key, since])
    keys_over_limit = (
        versions.groupBy(key)
        .count()
        .filter(col("count") > MAX_BROADCAST_VERSIONS_PER_KEY)
    )
    if is_small(versions) and keys_over_limit.isEmpty():
        return _broadcast_range_join(df, versions, key, at, since)
    return _forward_fill_join(df, versions, key, at, since)


def _broadcast_range_join(
    df: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    valid_to = lead(since).over(Window.partitionBy(key).orderBy(since))
    intervals = versions.withColumn("_until", valid_to).withColumnRenamed(key, "_key")
    join_conditions = [
        col(key) == col("_key"),
        col(at) >= col(since),
        col("_until").isNull() | (col(at) < col("_until")),
    ]
    return df.join(broadcast(intervals), join_conditions, "left").drop("_key", "_until")


def _forward_fill_join(
    df: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Union the rows with the versions, sort each key by time and forward-fill the latest version.

    This avoids joining each row to every version of its key. Hot keys are salted, and their
    versions are replicated for each salt value.
    """
    hot_keys = find_hot_keys(df, key)
    attribute_columns = [name for name in versions.columns if name != key]
    salted_versions = versions.select(
        key,
        col(since).alias(at),
        struct(*attribute_columns).alias("_version"),
        hot_keys.every_salt().alias("_salt"),
    )
    is_input_row = col("_version").isNull()
    fill_window = (
        Window.partitionBy(key, "_salt")
        .orderBy(asc_nulls_first(at), is_input_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("_salt", hot_keys.salt(df))
        .unionByName(salted_versions, allowMissingColumns=True)
        .withColumn("_valid", last("_version", ignorenulls=True).over(fill_window))
        .filter(is_input_row)
        .select(*df.columns, "_valid.*")
    )


def build_scd2_history(
    snapshots: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from snapshots with one row per key and time.

    A snapshot starts a new version if it is the key's first or differs from the previous one in a
    tracked column. Returns the key, ``version_no``, the tracked columns, ``valid_from``,
    ``valid_to`` (exclusive) and ``is_current``.

    No single task has to process a whole key. Snapshots are range-partitioned by key and time,
    changes are detected per partition, and keys that span partitions are reconciled using one
    summary row per key and partition.
    """
    partitioned_df = partition_by_range(
        snapshots.select(
            key,
            col(time_column).alias("valid_from"),
            struct(*tracked_columns).alias("_state"),
        ),
        [key, "valid_from"],
    )
    partition_window = Window.partitionBy(key, RANGE_ID).orderBy("valid_from")
    changes = (
        partitioned_df.withColumn("_before", lag("_state").over(partition_window))
        .filter(~col("_state").eqNullSafe(col("_before")))
        .withColumns(
            {
                "_nth": row_number().over(partition_window),
                "_next": lead("valid_from").over(partition_window),
            }
        )
    )
    valid_to = coalesce("_next", "_next_slice_opens")
    return (
        changes.join(_partition_boundary_states(changes, key), [key, RANGE_ID], "left")
        .filter((col("_nth") > 1) | ~coalesce("_continues", lit(False)))
        .select(
            key,
            (col("_nth") + coalesce("_shift", lit(0))).cast("int").alias("version_no"),
            "_state.*",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _partition_boundary_states(changes: DataFrame, key: str) -> DataFrame:
    """Return boundary metadata for keys that span range partitions (at most two per partition).

    ``_continues`` is true if the key's first state in the partition equals its last state in the
    previous one. ``_shift`` is the offset from partition-local row numbers to version numbers, and
    ``_next_slice_opens`` is the ``valid_to`` of the key's last version in the partition.
    """
    key_window = Window.partitionBy(key).orderBy(RANGE_ID)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.orderBy(desc(RANGE_ID)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continuation_flag = col("_continues").cast("int")
    first_version_start = when(col("_continues"), col("_second_at")).otherwise(
        col("_first_at")
    )
    prior_version_count = coalesce(
        F.sum(col("_changes") - continuation_flag).over(preceding_window), lit(0)
    )
    return (
        changes.groupBy(key, RANGE_ID)
        .agg(
            F.max("_nth").alias("_changes"),
            min_by("_state", "_nth").alias("_first"),
            max_by("_state", "_nth").alias("_last"),
            F.min("valid_from").alias("_first_at"),
            F.min("_next").alias("_second_at"),
        )
        .withColumn(
            "_continues", col("_first").eqNullSafe(lag("_last").over(key_window))
        )
        .select(
            key,
            RANGE_ID,
            "_continues",
            (prior_version_count - continuation_flag).alias("_shift"),
            F.min(first_version_start)
            .over(following_window)
            .alias("_next_slice_opens"),
        )
        .filter(
            col("_continues")
            | (col("_shift") > 0)
            | col("_next_slice_opens").isNotNull()
        )
    )
