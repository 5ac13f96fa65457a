"""Input directories (inboxes), query startup and backfills for streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starwright.functions.dates import timestamp_ntz_literal
from starwright.operators.frames import union_by_name
from starwright.operators.skew import input_bytes, shuffle_partitions
from starwright.session import run_concurrently
from starwright.sources import files
from starwright.sources.lake import Lake
from starwright.sources.tables import ARRIVED_AT, Tables, declared_schema

INBOXES, CHECKPOINTS = "inbox", "_checkpoints"

# Backfills run in steps so that no single batch has to hold the full history.
FEWEST_STEPS = 3
STEP_BYTES_PER_PARTITION = 32 * 2**20

_COPIES_PER_ROW = 10_000


class Inbox:
    """The lake directory ``inbox/TABLE``, where a source table's rows arrive as Parquet files."""

    def __init__(self, lake: Lake, table: str) -> None:
        self.spark = lake.spark
        self.table = table
        self.folder = lake.path(INBOXES, table)
        self._schema = declared_schema(table, fractional=True)
        self._backfills = files.Journal(self.spark, f"{self.folder}/_backfills")

    def deliver(self, name: str, rows: DataFrame) -> None:
        """Write rows to the inbox, unless a delivery with this name has already completed."""
        if not files.exists(self.spark, f"{self.folder}/{name}/_DELIVERED"):
            rows.write.mode("overwrite").parquet(f"{self.folder}/{name}")
            files.write_record(self.spark, f"{self.folder}/{name}/_DELIVERED", {})

    def stream(self) -> DataFrame:
        """Stream all existing and future deliveries. Monetary values may be integer or fractional."""
        reader = self.spark.readStream.schema(self._schema)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def unstaged(self, source_df: DataFrame) -> tuple[DataFrame, dict] | None:
        """Return the rows no backfill has staged and the source's state, or None if up to date."""
        last_state = self._backfills.read(self._backfills.last())
        high_watermark = timestamp_ntz_literal(
            datetime.fromisoformat(last_state["latest"]) if last_state else datetime.min
        )
        is_new = col(ARRIVED_AT) > high_watermark
        max_arrival, row_count, new_count = source_df.agg(
            F.max(ARRIVED_AT), count("*"), count_if(is_new)
        ).first()
        state = {"latest": (max_arrival or datetime.min).isoformat(), "rows": row_count}
        if not last_state:
            return source_df, state
        if row_count - new_count == last_state["rows"]:
            return (source_df.filter(is_new), state) if new_count else None
        # Rows were backdated, or the whole table was reloaded with new arrival timestamps.
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return _pending_rows(source_df, reader.parquet(f"{self.folder}/history")), state

    def stage(
        self, rows: DataFrame, state: dict, boundaries: Sequence[datetime]
    ) -> None:
        """Stage rows in one write, partitioned into steps by arrival time and hidden from streams."""
        backfill_id = self._backfills.last() + 1
        writer = (
            rows.withColumn("step", _step_index(boundaries))
            .hint("rebalance", "step")
            .write
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("step").parquet(f"{self.folder}/_staged/{backfill_id}")
        self._backfills.write(backfill_id, state)

    def staged_steps(self) -> list[int]:
        """Return the unreleased steps of the latest backfill, in order."""
        names = files.list_names(
            self.spark, f"{self.folder}/_staged/{self._backfills.last()}"
        )
        return sorted(int(name[5:]) for name in names if name.startswith("step="))

    def release(self, step: int) -> None:
        """Move a staged step into ``history``, making it visible to streams."""
        backfill_id = self._backfills.last()
        staged_path = f"{self.folder}/_staged/{backfill_id}/step={step}"
        files.move(
            self.spark, staged_path, f"{self.folder}/history/{backfill_id}_{step}"
        )


def start(
    writer: DataStreamWriter, lake: Lake, job: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming job from its checkpoint in the lake.

    With an ``interval`` such as ``"1 minute"`` it keeps running; without one it processes all
    available data and then stops, which suits scheduled runs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = lake.path(CHECKPOINTS, job)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def backfill(lake: Lake, sources: Tables, job: Callable[..., StreamingQuery]) -> None:
    """Copy new rows from stored source tables to their inboxes and run the job on them.

    ``job`` receives one stream per table. Rows are released in steps, in arrival order, and the
    job restarts from its checkpoint for each step. The tables are read in full once, regardless of
    the number of steps. Steps left over from an interrupted run are processed first.
    """
    inboxes = [Inbox(lake, table) for table in sources]

    def process_steps(steps: Sequence[int | None]) -> None:
        for inbox, step in zip(inboxes, steps, strict=False):
            if step is not None:
                inbox.release(step)
        job(*(inbox.stream() for inbox in inboxes)).awaitTermination()

    def get_pending_steps() -> list[tuple[int | None, ...]]:
        return list(zip_longest(*(inbox.staged_steps() for inbox in inboxes)))

    for steps in get_pending_steps():
        process_steps(steps)
    unstaged = run_concurrently(
        lake.spark, lambda inbox: inbox.unstaged(sources[inbox.table]), inboxes
    )
    if stale_inboxes := [inbox for inbox in inboxes if unstaged[inbox]]:
        boundaries = _step_boundaries(unstaged[stale_inboxes[0]][0])
        run_concurrently(
            lake.spark,
            lambda inbox: inbox.stage(*unstaged[inbox], boundaries),
            stale_inboxes,
        )
        if not get_pending_steps():
            # Run one batch even when there are no rows, so that the job's tables are created.
            stale_inboxes[0].deliver(
                "history/empty", unstaged[stale_inboxes[0]][0].limit(0)
            )
    for steps in get_pending_steps() or [()]:
        process_steps(steps)


def _step_boundaries(rows: DataFrame) -> list[datetime]:
    """Return the arrival timestamps that split the rows into steps of roughly equal size."""
    step_bytes = shuffle_partitions(rows) * STEP_BYTES_PER_PARTITION
    num_steps = max(FEWEST_STEPS, math.ceil(input_bytes(rows) / step_bytes))
    quantiles = [step / num_steps for step in range(1, num_steps)]
    return (
        rows.agg(percentile_approx(ARRIVED_AT, quantiles, 30 * num_steps)).first()[0]
        or []
    )


def _step_index(boundaries: Sequence[datetime], first: int = 0) -> Column:
    """Count the sorted boundaries at or before each row's arrival time, using binary search."""
    if not boundaries:
        return lit(first)
    mid = len(boundaries) // 2
    left = _step_index(boundaries[:mid], first)
    right = _step_index(boundaries[mid + 1 :], first + mid + 1)
    return when(
        col(ARRIVED_AT) < timestamp_ntz_literal(boundaries[mid]), left
    ).otherwise(right)


def _pending_rows(source_df: DataFrame, backfilled_df: DataFrame) -> DataFrame:
    """Return ``source_df`` EXCEPT ALL ``backfilled_df``, ignoring arrival time in the comparison.

    Each returned row gets the latest arrival time among its duplicates in ``source_df``.
    """
    data_cols = source_df.drop(ARRIVED_AT).columns
    signed_dfs = source_df.withColumn("_n", lit(1)), backfilled_df.drop(
        ARRIVED_AT
    ).withColumn("_n", lit(-1))
    agg_exprs = F.sum("_n").alias("_n"), F.max(ARRIVED_AT).alias(ARRIVED_AT)
    remaining_copies = explode(sequence("_n", lit(1), lit(-_COPIES_PER_ROW)))
    return (
        union_by_name(signed_dfs)
        .groupBy(data_cols)
        .agg(*agg_exprs)
        .filter("_n > 0")
        .withColumn("_n", remaining_copies)
        .withColumn("_n", explode(sequence(lit(1), least("_n", lit(_COPIES_PER_ROW)))))
        .drop("_n")
    )
