"""Split source tables into incremental batches by arrival time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from starwright.defaults import RUN_DATE
from starwright.functions.dates import timestamp_ntz_literal
from starwright.operators.frames import union_by_name
from starwright.sources.files import Journal
from starwright.sources.lake import Lake
from starwright.sources.tables import ARRIVED_AT


def filter_by_arrival_range(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows that arrived in ``[start, end)``. A bound of None is unbounded."""
    if start is not None:
        df = df.filter(col(ARRIVED_AT) >= timestamp_ntz_literal(start))
    return (
        df if end is None else df.filter(col(ARRIVED_AT) < timestamp_ntz_literal(end))
    )


def split_at_cutoff(df: DataFrame, cut_off: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before the cutoff and those at or after it."""
    return filter_by_arrival_range(df, None, cut_off), filter_by_arrival_range(
        df, cut_off, None
    )


def filter_by_arrival_year(df: DataFrame, year: int) -> DataFrame:
    """Return rows that arrived in a calendar year, using a range filter for predicate pushdown."""
    end = datetime(year + 1, 1, 1) if year < datetime.max.year else None
    return filter_by_arrival_range(df, datetime(year, 1, 1), end)


def get_arrival_years(*tables: DataFrame) -> list[int]:
    """Return the distinct arrival years across the tables in ascending order.

    If all are empty, return the run date's year so that an empty load still creates its targets.
    """
    years = union_by_name(
        df.select(F.year(ARRIVED_AT).alias("year")) for df in tables
    ).distinct()
    return sorted(year for (year,) in years.collect()) or [RUN_DATE.year]


@dataclass(frozen=True)
class LoadWindow:
    """Arrival window ``[start, end)``. ``rows_so_far`` is the cumulative row count at ``end``."""

    number: int
    start: datetime | None
    end: datetime
    rows_so_far: int

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter a source table to this load window."""
        return filter_by_arrival_range(df, self.start, self.end)


class LoadLog:
    """Checkpoint log of the arrival windows loaded into a table, used to avoid reprocessing."""

    def __init__(self, lake: Lake, name: str) -> None:
        self._begun = Journal(lake.spark, lake.path("_loads", f"{name}/begun"))
        self._finished = Journal(lake.spark, lake.path("_loads", f"{name}/finished"))

    def last(self) -> int:
        """Return the ID of the last completed load, or 0 if there is none."""
        return self._finished.last()

    def outcome(self, load_id: int) -> Any:
        """Return the recorded result of a completed load."""
        return self._finished.read(load_id)["outcome"]

    def pending(
        self, tables: Iterable[DataFrame], cut_offs: Sequence[datetime]
    ) -> list[LoadWindow]:
        """Return load windows covering the unprocessed rows, split at each remaining cutoff.

        An interrupted load is retried with its original end time. If the row count before the
        watermark has changed, the source was rewritten and the next load is a full reload.
        """
        last_id = self.last()
        completed = self._finished.read(last_id)
        interrupted = self._begun.read(last_id + 1)
        watermarks = [
            datetime.fromisoformat(record["end"])
            for record in (completed, interrupted)
            if record
        ]
        row_counts, final_end = _count_rows_before(tables, [*watermarks, *cut_offs])
        ends = sorted([*(min(cut_off, final_end) for cut_off in cut_offs), final_end])
        if watermarks:
            ends = [
                watermarks[-1],
                *dict.fromkeys(end for end in ends if end > watermarks[-1]),
            ]
        start = (
            watermarks[0]
            if completed and row_counts[watermarks[0]] == completed["rows_so_far"]
            else None
        )
        if start and not interrupted:
            ends.remove(start)
        windows = enumerate(zip([start, *ends], ends, strict=False), last_id + 1)
        return [
            LoadWindow(load_id, since, end, row_counts[end])
            for load_id, (since, end) in windows
        ]

    def carry_out(self, load: LoadWindow, load_fn: Callable[[LoadWindow], Any]) -> None:
        """Run a pending load and mark it as completed. ``load_fn`` must be idempotent."""
        record = {"end": load.end.isoformat(), "rows_so_far": load.rows_so_far}
        if not self._begun.read(load.number):
            self._begun.write(load.number, record)
        self._finished.write(load.number, record | {"outcome": load_fn(load)})


def _count_rows_before(
    tables: Iterable[DataFrame], timestamps: Sequence[datetime]
) -> tuple[dict[datetime, int], datetime]:
    """Count rows that arrived before each timestamp and before a final bound past all arrivals."""
    arrivals = union_by_name(df.select(ARRIVED_AT) for df in tables)
    count_exprs = (
        count_if(col(ARRIVED_AT) < timestamp_ntz_literal(ts)) for ts in timestamps
    )
    max_arrival, *counts = arrivals.agg(
        F.max(ARRIVED_AT), *count_exprs, count("*")
    ).first()
    final_end = max_arrival + timedelta(microseconds=1) if max_arrival else datetime.min
    return dict(zip([*timestamps, final_end], counts, strict=True)), final_end
