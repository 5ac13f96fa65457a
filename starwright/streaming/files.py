"""Ingest source files into Bronze as they arrive, loading each path exactly once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, when
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.dates import to_utc_ntz
from starwright.operators.frames import union_by_name
from starwright.plans.bronze import (
    bronze_table_path,
    add_ingestion_metadata,
    escape_column_names,
)
from starwright.session import run_concurrently, session_settings
from starwright.sources import csv_files
from starwright.sources.csv_files import CsvTable
from starwright.sources.lake import BRONZE, LOAD_ID, SOURCE_FILE, Lake
from starwright.sources.tables import ARRIVED_AT, LANDING_TABLE, SourceTables
from starwright.streaming.running import backfill, start

LOAD_LOG = "load_log"

# Without this, even a small batch is cached and written with the full shuffle partition count.
CACHE_REPARTITION_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the non-empty CSV files that arrive under a folder as landing table rows."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(str(folder))
        .select(
            col("path").alias("file_path"),
            col("content").cast("string"),
            to_utc_ntz("modificationTime").alias(ARRIVED_AT),
        )
    )


def _build_log_entries(
    files_df: DataFrame, written_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Build one log entry per file, taking ``row_count`` from ``written_dfs`` to expose data loss."""
    status = (
        when(col("refusal").isNull(), "loaded").otherwise("refused").alias("status")
    )
    file_metadata = struct("source_system", "table_name", status, "refusal").alias(
        "file"
    )
    row_counts = (
        df.groupBy(col(SOURCE_FILE).alias("file_path")).count() for df in written_dfs
    )
    return (
        union_by_name(
            [
                files_df.select("file_path", file_metadata, lit(0).alias("count")),
                *row_counts,
            ]
        )
        .groupBy("file_path")
        .agg(F.max("file").alias("file"), F.sum("count").alias("row_count"))
        .select("file_path", "file.*", "row_count")
    )


def ingest_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Append the rows of the batch's new files to their Bronze tables, and then log the files.

    Every write overwrites the batch's own partition, so replaying a batch is idempotent.
    """
    earliest_content = F.min(struct(ARRIVED_AT, "content"))["content"].alias("content")
    new_files_df = batch.groupBy("file_path").agg(earliest_content)
    if lake.has(BRONZE, LOAD_LOG):
        log_df = lake.read(BRONZE, LOAD_LOG, f"file_path string, {LOAD_ID} bigint")
        new_files_df = new_files_df.join(
            log_df.filter(col(LOAD_ID) < batch_id), "file_path", "left_anti"
        )
    with _cached(csv_files.source_files(new_files_df)) as files_df:
        tables = csv_files.collect_tables(files_df, octet_length("content"))
        written_dfs = (
            _append_lines(lake, csv_files.accepted(files_df), tables, batch_id)
            if tables
            else []
        )
        lake.add_load(
            BRONZE, LOAD_LOG, _build_log_entries(files_df, written_dfs), batch_id
        )


def _append_lines(
    lake: Lake, files_df: DataFrame, tables: Sequence[CsvTable], batch_id: int
) -> list[DataFrame]:
    """Parse the files once, append each table's records, and read back the written partitions."""
    positions = (
        when(t.owns_file(), csv_files.header_positions(t.columns)) for t in tables
    )
    lineage_cols = ("source_system", "table_name", col("file_path").alias(SOURCE_FILE))
    records_df = csv_files.records(
        files_df, *lineage_cols, coalesce(*positions).alias("positions")
    )
    with _cached(records_df) as cached_df:

        def append_to_table(table: CsvTable) -> DataFrame:
            table_df = cached_df.filter(table.owns_file())
            bronze_df = table_df.select(
                *csv_files.cells_to_columns(escape_column_names(table.columns)),
                SOURCE_FILE,
            )
            table_path = bronze_table_path(table.system, table.name)
            lake.add_load(
                BRONZE,
                table_path,
                add_ingestion_metadata(bronze_df, table.system),
                batch_id,
            )
            return lake.read(
                BRONZE, f"{table_path}/{LOAD_ID}={batch_id}", f"{SOURCE_FILE} string"
            )

        return list(run_concurrently(lake.spark, append_to_table, tables).values())


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def start_bronze_ingest(
    landing_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start appending incoming files to Bronze and its ``load_log``. Rejected files are only logged.

    Later files may add columns, so read these tables with the ``mergeSchema`` option.
    """
    writer = landing_df.writeStream.foreachBatch(partial(ingest_batch, lake))
    with session_settings(lake.spark, CACHE_REPARTITION_CONF):
        return start(writer, lake, "bronze_ingest", interval)


def stream_bronze_ingest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the landing files into Bronze, loading each once, and return the load log.

    The log records each source file's ``status`` (``loaded`` or ``refused``) and row count.
    """
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir).only(LANDING_TABLE)
    backfill(lake, sources, lambda landing_df: start_bronze_ingest(landing_df, lake))
    return lake.read(BRONZE, LOAD_LOG).drop("refusal", LOAD_ID)
