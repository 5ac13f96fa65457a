"""Left joins that broadcast tables that pass a size check and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from starwright.operators.frames import union_by_name
from starwright.operators.skew import (
    HotKeys,
    HotKeyDetector,
    input_bytes,
    is_small,
    will_be_broadcast,
)
from starwright.sources.scratch import materialize

_SALT, _MATCHED = "_salt", "_matched"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    like: HotKeyDetector | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per key. Null keys never match.

    A lookup table derived from small inputs is broadcast. Otherwise both sides are shuffled: hot
    values of the first join key are salted across tasks and their lookup rows are replicated.

    ``like`` is a detector for a cheaper DataFrame with the same key distribution, such as the input
    to a chain of joins, which can then all reuse it.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, "left")
    hot_keys = (like or HotKeyDetector(df, join_keys[0])).hot(join_keys[0])
    if not hot_keys:
        return df.join(lookup_df, join_keys, "left")
    return (
        df.withColumn(_SALT, hot_keys.salt(df))
        .join(
            lookup_df.withColumn(_SALT, hot_keys.every_salt()),
            [*join_keys, _SALT],
            "left",
        )
        .drop(_SALT)
    )


def except_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return distinct rows of ``df`` not in ``other``. Columns must match; nulls compare equal.

    Uses a single aggregation, which deduplicates before the shuffle. Spark may push an anti join
    below a ``distinct``, which would send all duplicates of a hot row to one task.
    """
    sides = [df.withColumn(_MATCHED, lit(False)), other.withColumn(_MATCHED, lit(True))]
    merged = (
        union_by_name(sides).groupBy(df.columns).agg(F.max(_MATCHED).alias(_MATCHED))
    )
    return merged.filter(~col(_MATCHED)).drop(_MATCHED)


def flag_missing_keys(df: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Add a ``missing_KEY`` flag per key column, true if it is null or not in its reference table.

    Each table in ``references`` has one column. If it is too large to broadcast and ``df`` is even
    larger, only the distinct keys of ``df`` are checked against it. Few keys are usually missing,
    so ``df`` itself does not need to be shuffled.
    """
    flagged = df
    detector = HotKeyDetector(df, *references)
    for key, reference_df in references.items():
        if is_small(reference_df) or input_bytes(df) <= input_bytes(reference_df):
            lookup_df = reference_df.toDF(key).distinct()
            is_missing = col(_MATCHED).isNull()
        else:
            lookup_df = materialize(
                except_distinct(df.select(key), reference_df.toDF(key))
            )
            is_missing = col(_MATCHED).isNotNull() | col(key).isNull()
        joined = lookup_join(
            flagged, lookup_df.withColumn(_MATCHED, lit(True)), key, like=detector
        )
        flagged = joined.select(*flagged.columns, is_missing.alias(f"missing_{key}"))
    return flagged


def fan_out_join(
    df: DataFrame, tables_by_key: Mapping[str, Sequence[DataFrame]]
) -> DataFrame:
    """Left-join tables that may have duplicate keys, producing one row per combination of matches.

    ``tables_by_key`` maps each join key, in join order, to the tables to join on it.
    """
    joined = df
    detector = HotKeyDetector(df, *tables_by_key)
    for key, tables in tables_by_key.items():
        large_tables = []
        for table in tables:
            if will_be_broadcast(table):
                joined = joined.join(table, key, "left")
            else:
                large_tables.append(table.filter(col(key).isNotNull()))
        if large_tables:
            if detector is None:
                joined = materialize(joined)
                detector = HotKeyDetector(joined, *tables_by_key)
            hot_keys = [
                detector.hot(key),
                *(HotKeyDetector(table, key).hot(key) for table in large_tables),
            ]
            joined = _salted_join([joined, *large_tables], hot_keys, key)
            # Fan-out on a right-side hot key also skews the other keys, so detect them again.
            detector = None if any(hot_keys[1:]) else detector
    return joined


def _salted_join(
    sides: Sequence[DataFrame], hot_keys: Sequence[HotKeys], key: str
) -> DataFrame:
    """Left-join the first side to all the others, shuffling it only once.

    A key can be hot on any side. Each side salts its own hot keys and is replicated across the
    other sides' salts, so the matches for one key are distributed over a grid of salt buckets.
    """
    salt_cols = {f"{_SALT}_{i}": i for i, keys in enumerate(hot_keys) if keys}

    def add_salts(side_index: int) -> DataFrame:
        side = sides[side_index]
        for salt_col, i in salt_cols.items():
            salt = (
                hot_keys[side_index].salt(sides[side_index])
                if i == side_index
                else hot_keys[i].every_salt()
            )
            side = side.withColumn(salt_col, salt)
        return side

    joined = add_salts(0)
    for i in range(1, len(sides)):
        right_df = add_salts(i).withColumn(_MATCHED, lit(True))
        # A right-side hot key always has matches, so drop replicas that land in an empty bucket.
        should_keep = col(_MATCHED).isNotNull() | (hot_keys[i].piece_count() == 1)
        joined = (
            joined.join(right_df, [key, *salt_cols], "left")
            .filter(should_keep)
            .drop(_MATCHED)
        )
    return joined.drop(*salt_cols)
