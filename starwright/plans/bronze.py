"""The Bronze layer: source CSV files stored losslessly as raw Parquet tables.

All columns are stored as strings by default, since schema inference can drop leading zeros and
change types between loads. Silver applies the declared types either way.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_and, col, count, current_timestamp, lit

from starwright.functions.csv_text import lossless_type_mask, infer_narrowest_type
from starwright.operators.frames import named_struct, union_by_name, aggregate_to_rows
from starwright.session import run_concurrently
from starwright.sources.csv_files import CsvTable
from starwright.sources.csv_folder import CsvFolder
from starwright.sources.lake import (
    BRONZE,
    INGEST_TIME,
    LOAD_ID,
    SOURCE_FILE,
    SOURCE_SYSTEM,
    Lake,
)

log = logging.getLogger(__name__)

REFUSED_FILES = "refused_files"

INVENTORY_SCHEMA = (
    "source_system string, table_name string, column_name string, stored_type string, "
    "file_count bigint, row_count bigint, filled_count bigint"
)


def bronze_table_path(system: str, name: str) -> str:
    """Return a table's relative path in the Bronze layer, ``SYSTEM/NAME``.

    The name comes from a file name, so it is escaped to always resolve to its own directory.
    """
    escaped = quote(name, safe=" ")
    if escaped[:1] in ("", ".", "_"):
        escaped = f"%{escaped}"
    return f"{system}/{escaped}"


def escape_column_names(names: Iterable[str]) -> list[str]:
    """Return the stored column names, prefixing ``_`` to any that could collide with metadata."""
    metadata_pattern = re.compile(
        f"_*({'|'.join((INGEST_TIME, SOURCE_SYSTEM, SOURCE_FILE, LOAD_ID))})"
    )
    return [f"_{name}" if metadata_pattern.fullmatch(name) else name for name in names]


def add_ingestion_metadata(df: DataFrame, system: str) -> DataFrame:
    """Add the ingestion timestamp and source system columns."""
    return df.withColumns(
        {INGEST_TIME: current_timestamp(), SOURCE_SYSTEM: lit(system)}
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its narrowest lossless type. Inference takes one scan."""
    positional_df = _with_positional_names(df)
    type_masks = positional_df.select(
        *(lossless_type_mask(name).alias(name) for name in positional_df.columns)
    )
    inferred_types = type_masks.agg(
        *(infer_narrowest_type(bit_and(name)) for name in positional_df.columns)
    ).first()
    # The source files specify no time zone, so their timestamps are stored without one.
    stored_types = (
        dtype.replace("timestamp", "timestamp_ntz") for dtype in inferred_types
    )
    typed_columns = (
        col(name).cast(dtype)
        for name, dtype in zip(positional_df.columns, stored_types, strict=True)
    )
    return positional_df.select(*typed_columns).toDF(*df.columns)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since header names may contain dots and backticks."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def load_bronze(
    folder: CsvFolder, lake: Lake, infer_types: bool = False
) -> dict[CsvTable, DataFrame]:
    """Overwrite the Bronze table for each source table in the folder and return the stored tables.

    Rejected files don't fail the load; the Bronze table ``refused_files`` lists them with reasons.
    """
    tables = folder.read_tables()

    def load_table(table: CsvTable) -> DataFrame:
        df = tables[table].toDF(*escape_column_names(table.columns))
        df = with_inferred_types(df) if infer_types else df
        table_path = bronze_table_path(table.system, table.name)
        return lake.replace(
            BRONZE, table_path, add_ingestion_metadata(df, table.system)
        )

    _report_rejected_files(folder.files, lake)
    return run_concurrently(lake.spark, load_table, tables)


def _report_rejected_files(files: DataFrame, lake: Lake) -> None:
    file_statuses = files.select("file_path", "source_system", "table_name", "refusal")
    rejected_files = lake.replace(
        BRONZE, REFUSED_FILES, file_statuses.dropna(subset=["refusal"])
    )
    if not rejected_files.isEmpty():
        log.warning(
            "Some source files were refused: see %s", lake.path(BRONZE, REFUSED_FILES)
        )


def build_inventory(
    spark: SparkSession, bronze_tables: dict[CsvTable, DataFrame]
) -> DataFrame:
    """Return each source column's type and non-null count, with its table's file and row counts."""

    def profile_table(table: CsvTable, df: DataFrame) -> DataFrame:
        column_stats = (
            named_struct(
                source_system=table.system,
                table_name=table.name,
                column_name=name,
                stored_type=df.dtypes[i][1],
                file_count=lit(table.file_count).cast("bigint"),
                row_count=count("*"),
                filled_count=count(f"_{i}"),
            )
            for i, name in enumerate(table.columns)
        )
        return aggregate_to_rows(_with_positional_names(df), column_stats)

    if not bronze_tables:
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    return union_by_name(
        profile_table(table, df) for table, df in bronze_tables.items()
    )


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Load all source files under ``input_dir`` into Bronze and return the column inventory."""
    bronze_tables = load_bronze(
        CsvFolder(spark, input_dir), Lake(spark, lake_dir), infer_types
    )
    return build_inventory(spark, bronze_tables)
