"""Upserts on plain Parquet for tables that must remain readable during writes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from starwright.operators.frames import union_by_name
from starwright.operators.sieve import split_candidates
from starwright.operators.skew import input_bytes, is_small
from starwright.sources import files
from starwright.sources.lake import Lake
from starwright.sources.scratch import COMPRESSION

_PART, _DELTA = "part", "delta"

# Compact deltas into the base table once they reach FOLD_AT_SHARE of its size, which bounds write
# amplification. Below that threshold, merge them into one delta when there are MOST_DELTAS.
FOLD_AT_SHARE, MOST_DELTAS = 0.2, 16


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same ``key`` are merged and how the result is partitioned.

    ``combine`` reduces incoming or stored rows to one row per key in the stored schema. It must be
    associative. ``partition`` maps a stored row to a non-null integer of bounded cardinality, such
    as a month; a merge may move a row to a different partition.
    """

    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    partition: Column | None = None


@dataclass(frozen=True)
class _Commit:
    """A table snapshot, recording which version directory holds each partition and delta."""

    version: int = 0
    batch_id: int = -1
    schema: dict[str, Any] = field(default_factory=dict)
    partitions: dict[str, int] = field(default_factory=dict)
    deltas: Sequence[int] = ()


class VersionedTable:
    """A single-writer, merge-on-read table whose merge cost scales with the size of the updates.

    Updates are stored as deltas, which readers combine with the base rows. Each write goes to a new
    ``version=N`` directory and becomes visible only once its commit file is written, so an
    interrupted merge leaves the table unchanged. Old versions are not deleted.

    A table without a ``rule`` supports only full overwrites.
    """

    def __init__(
        self, lake: Lake, layer: str, name: str, rule: MergeRule | None = None
    ) -> None:
        self.spark = lake.spark
        self.path = lake.path(layer, name)
        self.rule = rule
        self._partition = rule.partition if rule else None

    def version(self) -> int:
        """Return the current version number, or 0 before the first commit."""
        return self._commit().version

    def read(self, version: int | None = None) -> DataFrame | None:
        """Return an immutable snapshot at ``version`` (default: latest), or None if missing."""
        commit = self._commit(version)
        return self._rows(commit, commit.partitions) if commit.version else None

    def merge(
        self, updates: DataFrame, batch_id: int | None = None, ready: bool = False
    ) -> None:
        """Upsert ``updates`` into the table.

        Streaming callers pass ``batch_id`` so that a batch replayed after a restart is skipped.
        Set ``ready`` to avoid a shuffle if there is already one row per key in the stored schema.
        """
        commit = self._commit()
        if batch_id is not None:
            if batch_id <= commit.batch_id:
                return
            commit = replace(commit, batch_id=batch_id)
        rows = updates if ready else self.rule.combine(updates)
        if not commit.version:
            self._rewrite(commit, self._placed(rows, gather=not ready), ())
            return
        commit = self._add_delta(commit, rows, kept=commit.deltas)
        deltas = self._deltas(commit)
        if input_bytes(deltas) >= FOLD_AT_SHARE * input_bytes(self._base(commit)):
            self.fold()
        elif len(commit.deltas) >= MOST_DELTAS:
            self._add_delta(commit, self.rule.combine(deltas), kept=())

    def fold(self) -> None:
        """Compact the deltas by rewriting affected partitions, so reads needn't merge them."""
        commit = self._commit()
        if commit.deltas:
            affected_partitions = self._touched(commit)
            merged, *unchanged = self._merged(commit, affected_partitions)
            dfs = [
                self._placed(merged),
                *(self._placed(df, gather=False) for df in unchanged),
            ]
            self._rewrite(commit, union_by_name(dfs), affected_partitions)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table atomically."""
        commit = self._commit()
        self._rewrite(commit, self._placed(rows), commit.partitions)

    def superseded_folders(self) -> list[str]:
        """List directories used only by old versions, safe to delete once those have no readers."""
        commit = self._commit()
        referenced = {
            *commit.partitions.items(),
            *((_DELTA, version) for version in commit.deltas),
        }
        return [
            f"{self._folder(version)}/{name}"
            for version in range(1, commit.version)
            for name in self._contents(version)
            if (name, version) not in referenced
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _contents(self, version: int) -> list[str]:
        names = files.list_names(self.spark, self._folder(version))
        return [name for name in names if name.startswith((f"{_PART}=", _DELTA))]

    def _commit(self, version: int | None = None) -> _Commit:
        commit_log = files.Journal(self.spark, f"{self.path}/_commits")
        return _Commit(
            **commit_log.read(commit_log.last() if version is None else version) or {}
        )

    def _record(self, commit: _Commit) -> _Commit:
        files.Journal(self.spark, f"{self.path}/_commits").write(
            commit.version, asdict(commit)
        )
        return commit

    def _scan(
        self, commit: _Commit, locations: Collection[tuple[int, str]]
    ) -> DataFrame:
        paths = (f"{self._folder(version)}/{name}" for version, name in locations)
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def _base(
        self, commit: _Commit, partitions: Collection[str] | None = None
    ) -> DataFrame:
        selected = commit.partitions if partitions is None else partitions
        return self._scan(
            commit, [(commit.partitions[part], part) for part in selected]
        )

    def _deltas(self, commit: _Commit) -> DataFrame:
        return self._scan(commit, [(version, _DELTA) for version in commit.deltas])

    def _rows(self, commit: _Commit, partitions: Collection[str]) -> DataFrame:
        if not commit.deltas:
            return self._base(commit, partitions)
        return union_by_name(self._merged(commit, partitions))

    def _merged(self, commit: _Commit, partitions: Collection[str]) -> list[DataFrame]:
        """Return the rows merged with the deltas, followed by any base rows passed through."""
        base = self._base(commit, partitions)
        deltas = self._deltas(commit)
        if is_small(base):
            return [self.rule.combine(base.union(deltas))]
        # Most base rows are unaffected by the deltas, so split them off to avoid shuffling them.
        delta_keys = self._deltas(commit).select(*self.rule.key)
        if is_small(deltas):
            candidates = _null_safe_join(base, broadcast(delta_keys), "left_semi")
            unchanged = _null_safe_join(base, broadcast(delta_keys), "left_anti")
        else:
            candidates, unchanged = split_candidates(base, delta_keys)
        return [self.rule.combine(candidates.union(deltas)), unchanged]

    def _touched(self, commit: _Commit) -> set[str]:
        """Return the existing partitions that receive delta rows or currently hold their keys."""
        if self._partition is None:
            return set(commit.partitions)
        deltas = self._deltas(commit)
        base = self._base(commit)
        delta_keys = self._deltas(commit).select(*self.rule.key)
        if not (is_small(base) or is_small(deltas)):
            base, _ = split_candidates(
                base, self._deltas(commit).select(*self.rule.key)
            )
        matched = _null_safe_join(base, delta_keys, "left_semi")
        partitions_df = deltas.union(matched).select(self._partition).distinct()
        return {
            f"{_PART}={part}" for (part,) in partitions_df.collect()
        } & commit.partitions.keys()

    def _add_delta(
        self, commit: _Commit, delta: DataFrame, kept: Sequence[int]
    ) -> _Commit:
        version = commit.version + 1
        writer = delta.write.mode("overwrite")
        writer.parquet(f"{self._folder(version)}/{_DELTA}", compression=COMPRESSION)
        # Updates may widen the table's column types, e.g. from integer to fractional amounts.
        schema = self._base(commit, ()).unionByName(delta).schema.jsonValue()
        deltas = [*kept, version]
        return self._record(
            replace(commit, version=version, schema=schema, deltas=deltas)
        )

    def _placed(self, rows: DataFrame, gather: bool = True) -> DataFrame:
        """Add the partition column. ``gather`` rebalances on it to limit small files and skew."""
        if self._partition is None:
            return rows.withColumn(_PART, lit(0))
        partitioned_df = rows.withColumn(_PART, self._partition)
        return partitioned_df.hint("rebalance", _PART) if gather else partitioned_df

    def _rewrite(
        self, commit: _Commit, df: DataFrame, replaced_parts: Collection[str]
    ) -> None:
        """Write and commit the next version, overwriting any output from an interrupted merge."""
        version = commit.version + 1
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(_PART).parquet(
            self._folder(version), compression=COMPRESSION
        )
        retained = {
            part: v
            for part, v in commit.partitions.items()
            if part not in replaced_parts
        }
        partitions = retained | dict.fromkeys(self._contents(version), version)
        schema = df.drop(_PART).schema.jsonValue()
        self._record(_Commit(version, commit.batch_id, schema, partitions))


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return rows.join(
        keys, [rows[name].eqNullSafe(keys[name]) for name in keys.columns], how
    )
