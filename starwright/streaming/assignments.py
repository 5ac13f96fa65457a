"""Join a stream of order lines with a stream of salesperson assignments.

Spark's built-in stream-stream join drops rows behind the watermark, and its state partitioning is
fixed for the life of the query. This module stores the join state in a table of past arrivals
instead, and each micro-batch reads only the nearby time ranges. Late rows are never dropped, and
skewed order numbers are salted per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starwright.functions import any_of
from starwright.functions.dates import from_utc_ntz
from starwright.operators.frames import union_by_name
from starwright.operators.joins import fan_out_join, lookup_join
from starwright.operators.skew import is_small
from starwright.sources import files
from starwright.sources.lake import LOAD_ID, SILVER, Lake
from starwright.sources.tables import ARRIVED_AT, SourceTables
from starwright.streaming.running import CHECKPOINTS, backfill, start

MATCHES = "sales_with_salesperson"
ARRIVALS = "sales_with_salesperson_arrivals"
MATCHED_TABLES = ("crm_sales_details", "marketing_salesperson_sales")

# Maximum time between the arrival of an order line and its assignment, and the additional grace
# period for out-of-order assignments.
MATCH_WINDOW = timedelta(hours=72)
DISORDER = timedelta(hours=24)

# Load ID for the pending order lines that are flushed at the end of the input.
FINAL_LOAD_ID = -1

_MICROSECOND = timedelta(microseconds=1)

# Time range covered by each partition of the arrivals table.
_TIME_BUCKET_MICROS = timedelta(days=91) // _MICROSECOND

# Assignments near a period boundary are replicated to both periods: one in four at this length.
_WINDOWS_PER_PERIOD = 8

_ARRIVALS_SCHEMA = (
    "order_num string, detail string, is_line boolean, "
    f"{ARRIVED_AT} timestamp_ntz, time bigint, stretch bigint, {LOAD_ID} bigint"
)


@dataclass(frozen=True)
class AssignmentMatcher:
    """Joins order lines to assignments within ``window``, into Silver ``sales_with_salesperson``.

    A line is emitted as unmatched once both streams have advanced ``disorder`` past its window. If
    a matching assignment arrives after that, the match is appended and the unmatched row remains.
    """

    lake: Lake
    window: timedelta = MATCH_WINDOW
    disorder: timedelta = DISORDER

    def start(
        self, lines: DataFrame, assignments: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on the raw order line and assignment streams."""
        arrivals = _to_arrival_events(lines, "sls_prd_key").union(
            _to_arrival_events(assignments, "salesperson_id")
        )
        return start(
            arrivals.writeStream.foreachBatch(self._take), self.lake, MATCHES, interval
        )

    def close(self) -> None:
        """Flush pending lines as unmatched. They become pending again if more input arrives."""
        if progress := self._progress.read(self._progress.last()):
            pending = self._stored(
                [(progress["due"], max(progress["latest"].values()))]
            )
            unmatched = self._unmatched(pending, col("time") >= progress["due"])
            self.lake.add_load(SILVER, MATCHES, unmatched, FINAL_LOAD_ID)

    def read(self) -> DataFrame:
        """Return all matches and unmatched lines emitted so far."""
        return self.lake.read(SILVER, MATCHES).drop(LOAD_ID)

    @property
    def _reach(self) -> int:
        return self.window // _MICROSECOND

    @property
    def _progress(self) -> files.Journal:
        """Progress log. Record n has the watermark and latest time per stream after n batches."""
        return files.Journal(
            self.lake.spark, self.lake.path(CHECKPOINTS, f"{MATCHES}_progress")
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Replays are idempotent because it overwrites its own load."""
        self.lake.add_load(
            SILVER, ARRIVALS, batch, batch_id, "stretch", sort_by=["time"]
        )
        is_new = col(LOAD_ID) == batch_id
        new_events = self.lake.read(SILVER, ARRIVALS, _ARRIVALS_SCHEMA).filter(is_new)
        time_bounds = (
            new_events.groupBy("stretch", "is_line")
            .agg(F.min("time"), F.max("time"))
            .collect()
        )
        prev_watermark, watermark = self._advance(batch_id, time_bounds)

        time_ranges = [(prev_watermark, watermark), *(row[2:] for row in time_bounds)]
        events = self._stored(time_ranges).filter(col(LOAD_ID) <= batch_id)
        is_due = (col("time") < watermark) & (is_new | (col("time") >= prev_watermark))
        unmatched = self._unmatched(events, is_due)
        if is_small(batch) and not is_small(events):
            events = events.join(
                broadcast(new_events.select("order_num")), "order_num", "left_semi"
            )
        if self.lake.has(SILVER, f"{MATCHES}/{LOAD_ID}={FINAL_LOAD_ID}"):
            self.lake.add_load(SILVER, MATCHES, unmatched.limit(0), FINAL_LOAD_ID)
        self.lake.add_load(
            SILVER,
            MATCHES,
            union_by_name([self._pairs(events, is_new), unmatched]),
            batch_id,
        )

    def _advance(self, batch_id: int, time_bounds: Sequence[tuple]) -> tuple[int, int]:
        """Advance the watermark for emitting unmatched lines and return its old and new values."""
        progress = self._progress.read(batch_id)
        latest_times = dict(progress["latest"]) if progress else {}
        for _, is_line, _, max_time in time_bounds:
            table = MATCHED_TABLES[not is_line]
            latest_times[table] = max(max_time, latest_times.get(table, max_time))
        watermark = prev_watermark = (
            progress["due"]
            if progress
            else min((row[2] for row in time_bounds), default=0)
        )
        if len(latest_times) == len(MATCHED_TABLES):
            watermark = max(
                watermark,
                min(latest_times.values())
                - (self.window + self.disorder) // _MICROSECOND,
            )
        if latest_times and not self._progress.read(batch_id + 1):
            self._progress.write(
                batch_id + 1, {"latest": latest_times, "due": watermark}
            )
        return prev_watermark, (
            self._progress.read(batch_id + 1)["due"] if latest_times else watermark
        )

    def _stored(self, time_ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Read the stored arrivals within one match window of the given time ranges."""
        merged_ranges: list[list[int]] = []
        for lower, upper in sorted(
            (a - self._reach, b + self._reach) for a, b in time_ranges
        ):
            if merged_ranges and lower <= merged_ranges[-1][1]:
                merged_ranges[-1][1] = max(merged_ranges[-1][1], upper)
            else:
                merged_ranges.append([lower, upper])
        bucket, time = col("stretch"), col("time")
        predicates = (
            bucket.between(lower // _TIME_BUCKET_MICROS, upper // _TIME_BUCKET_MICROS)
            & time.between(lower, upper)
            for lower, upper in merged_ranges
        )
        return self.lake.read(SILVER, ARRIVALS, _ARRIVALS_SCHEMA).filter(
            any_of(predicates)
        )

    def _pairs(self, events: DataFrame, is_new: Column) -> DataFrame:
        """Return the matches in which at least one side is new.

        The join key includes the time period to reduce skew from frequent order numbers.
        """
        period_micros = _WINDOWS_PER_PERIOD * self._reach + 1
        time = col("time")
        keyed_events = events.filter(col("order_num").isNotNull()).withColumn(
            "new", is_new
        )
        periods = sequence(
            *(
                _time_bucket(time + sign * self._reach, period_micros)
                for sign in (-1, 1)
            )
        )
        assignments = (
            keyed_events.filter("NOT is_line")
            .withColumn("period", explode(periods))
            .select(
                _key("period"),
                struct("detail", ARRIVED_AT, "time", "new").alias("other"),
            )
        )
        lines = keyed_events.filter("is_line").withColumn(
            "key", _key(_time_bucket(time, period_micros))
        )
        candidates = fan_out_join(lines, {"key": [assignments]}).filter(
            "new OR other.new"
        )
        matches = candidates.filter(F.abs(col("other.time") - time) <= self._reach)
        return _select_match_columns(
            matches, col("other.detail"), col(f"other.{ARRIVED_AT}")
        )

    def _unmatched(self, events: DataFrame, is_due: Column) -> DataFrame:
        """Return the order lines that satisfy ``is_due`` and have no matching assignment.

        Time is bucketed by the match window. A line matches all of its order's assignments in the
        same bucket, so only the nearest one in each adjacent bucket needs to be checked.
        """
        time, bucket_offset = col("time"), col("side")
        bucket = _time_bucket(time, self._reach + 1)
        coverage = (
            events.filter(~col("is_line") & col("order_num").isNotNull())
            .withColumn("side", explode(lit([-1, 0, 1])))
            .groupBy(_key(bucket - bucket_offset))
            .agg(
                F.max(when(bucket_offset <= 0, time + self._reach)).alias(
                    "covered_until"
                ),
                F.min(when(bucket_offset > 0, time - self._reach)).alias(
                    "covered_from"
                ),
            )
        )
        lines = events.filter(col("is_line") & is_due).withColumn("key", _key(bucket))
        is_matched = (time <= col("covered_until")) | (time >= col("covered_from"))
        unmatched = lookup_join(lines, coverage, "key").filter(
            ~is_matched | is_matched.isNull()
        )
        return _select_match_columns(
            unmatched, lit(None).cast("string"), lit(None).cast("timestamp_ntz")
        )


def _to_arrival_events(df: DataFrame, detail_col: str) -> DataFrame:
    time = unix_micros(from_utc_ntz(ARRIVED_AT))
    return df.select(
        trim("sls_ord_num").alias("order_num"),
        trim(detail_col).alias("detail"),
        lit(detail_col == "sls_prd_key").alias("is_line"),
        ARRIVED_AT,
        time.alias("time"),
        _time_bucket(time, _TIME_BUCKET_MICROS).alias("stretch"),
    )


def _time_bucket(time: Column, bucket_micros: int) -> Column:
    return call_function("div", time - pmod(time, bucket_micros), lit(bucket_micros))


def _key(bucket: Column | str) -> Column:
    return concat(bucket, lit(" "), "order_num").alias("key")


def _select_match_columns(
    lines: DataFrame, salesperson_id: Column, assigned_at: Column
) -> DataFrame:
    return lines.select(
        "order_num", "detail", ARRIVED_AT, salesperson_id, assigned_at
    ).toDF(
        "order_num", "product_key", "line_arrived_at", "salesperson_id", "assigned_at"
    )


def stream_order_salesperson_match(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    window_hours: float = 72.0,
    disorder_hours: float = 24.0,
    end_of_input: bool = True,
) -> DataFrame:
    """Process all available order lines and assignments; return matched and unmatched lines.

    If ``end_of_input`` is False, unmatched lines stay pending while a match can still arrive.
    """
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir).only(*MATCHED_TABLES)
    matcher = AssignmentMatcher(
        lake, timedelta(hours=window_hours), timedelta(hours=disorder_hours)
    )
    backfill(lake, sources, matcher.start)
    if end_of_input:
        matcher.close()
    return matcher.read()
