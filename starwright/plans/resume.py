"""A Silver and Gold load that can be interrupted at any point and resumed later."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from starwright.functions import any_of
from starwright.operators.frames import union_by_name
from starwright.operators.joins import flag_missing_keys
from starwright.plans.gold import (
    DIMENSIONS,
    FACT,
    STAR_TABLES,
    build_dimension,
    load_fact,
)
from starwright.plans.silver import ENTITIES, build_entity
from starwright.session import run_concurrently
from starwright.sources import files
from starwright.sources.lake import GOLD, SILVER, Lake
from starwright.sources.tables import Tables

log = logging.getLogger(__name__)

LAYER_BY_TABLE = dict.fromkeys(ENTITIES, SILVER) | dict.fromkeys(STAR_TABLES, GOLD)

# Written to a table's directory once its data is complete. Overwriting the table removes it.
COMPLETION_MARKER = "_FINISHED.json"


class LoadAttempt:
    """One attempt at the load ``load_name``, which skips tables completed by earlier attempts.

    A table is complete if it has this load's completion marker and none of its inputs was written
    after it. Rebuilding a dimension, which generates new keys, therefore always rebuilds the fact.
    """

    def __init__(self, lake: Lake, load_name: str) -> None:
        self.lake = lake
        self.load_name = load_name
        markers = {
            table: files.read_record(lake.spark, self._seal_path(table))
            for table in LAYER_BY_TABLE
        }
        self._seals = {
            t: marker
            for t, marker in markers.items()
            if marker and marker["load"] == load_name
        }
        self.number = 1 + max(
            (marker["attempt"] for marker in self._seals.values()), default=0
        )

    def run(self, bronze: Tables) -> Tables:
        """Complete the load and return all twelve tables as stored."""
        lake = self.lake

        def write_entity(name: str) -> DataFrame:
            return lake.replace(SILVER, name, build_entity(bronze, name))

        def write_dimension(name: str) -> DataFrame:
            return lake.replace(
                GOLD, name, build_dimension(silver[DIMENSIONS[name].entity], name)
            )

        def write_fact(_: str) -> DataFrame:
            return load_fact(lake, silver, dimensions)

        silver = run_concurrently(
            lake.spark, lambda name: self._finish(name, (), write_entity), ENTITIES
        )
        dimensions = run_concurrently(
            lake.spark,
            lambda name: self._finish(name, [DIMENSIONS[name].entity], write_dimension),
            DIMENSIONS,
        )
        return {
            **silver,
            **dimensions,
            FACT: self._finish(FACT, [*silver, *dimensions], write_fact),
        }

    def written_by(self, table: str) -> int:
        """Return the number of the attempt that last wrote a completed table."""
        return self._seals[table]["attempt"]

    def _finish(
        self, table: str, inputs: Iterable[str], write_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        marker = self._seals.get(table)
        if marker and all(
            self.written_by(name) <= marker["attempt"] for name in inputs
        ):
            log.info("Keeping %s from attempt %s", table, marker["attempt"])
            return self.lake.read(
                LAYER_BY_TABLE[table], table, StructType.fromJson(marker["schema"])
            )
        stored = write_table(table)
        marker = {
            "load": self.load_name,
            "attempt": self.number,
            "schema": stored.schema.jsonValue(),
        }
        files.write_record(self.lake.spark, self._seal_path(table), marker)
        self._seals[table] = marker
        return stored

    def _seal_path(self, table: str) -> str:
        return f"{self.lake.path(LAYER_BY_TABLE[table], table)}/{COMPLETION_MARKER}"


def flag_orphan_keys(star: Tables) -> DataFrame:
    """Return the fact's foreign keys; ``dangling`` flags a non-null key with no dimension row."""
    dimension_keys = {
        d.fact_key: star[name].select(d.surrogate) for name, d in DIMENSIONS.items()
    }
    orphan_flags = (
        col(f"missing_{key}") & col(key).isNotNull() for key in dimension_keys
    )
    flagged = flag_missing_keys(star[FACT].select(*dimension_keys), dimension_keys)
    return flagged.select(*dimension_keys, any_of(orphan_flags).alias("dangling"))


def resume_load(bronze: Tables, lake: Lake, load_name: str) -> DataFrame:
    """Run or resume a load, and report each table's write attempt, row count and orphan count."""
    attempt = LoadAttempt(lake, load_name)
    stored = attempt.run(bronze)

    def summarize_table(table: str) -> DataFrame:
        df = flag_orphan_keys(stored) if table == FACT else stored[table]
        orphan_count = (
            count_if("dangling") if table == FACT else lit(None).cast("bigint")
        )
        return df.agg(
            lit(LAYER_BY_TABLE[table]).alias("layer"),
            lit(table).alias("table_name"),
            lit(attempt.written_by(table)).alias("attempt"),
            count("*").alias("row_count"),
            orphan_count.alias("dangling_rows"),
        )

    return union_by_name(map(summarize_table, stored))
