"""Parquet data lake with one directory per layer and one subdirectory per table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from starwright.sources import files
from starwright.sources.scratch import COMPRESSION, create_scratch_folder

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Ingestion metadata columns of Bronze tables.
INGEST_TIME = "_ingest_ts"
SOURCE_SYSTEM = "_source_system"
SOURCE_FILE = "_source_file"

# Partition column of incrementally loaded tables.
LOAD_ID = "dwh_load_id"


def without_technical_columns(df: DataFrame) -> DataFrame:
    """Drop the warehouse's internal ``dwh_`` columns."""
    return df.select([name for name in df.columns if not name.startswith("dwh_")])


class Lake:
    """Reads and writes tables under ``root/LAYER/TABLE``.

    Without a root, the lake is temporary and is deleted on application exit. ``replace`` returns
    the stored table, so downstream steps use the data that was actually written.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.temporary = not root
        self.root = str(root).rstrip("/") if root else create_scratch_folder(spark)

    def path(self, layer: str, table: str) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{layer}/{table}"

    def has(self, layer: str, table: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path(layer, table))

    def read(
        self, layer: str, table: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. Passing a schema avoids a schema inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(layer, table))

    def replace(
        self, layer: str, table: str, df: DataFrame, *partition_by: str
    ) -> DataFrame:
        """Overwrite the entire table and return the stored result."""
        log.info("Writing %s", self.path(layer, table))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer = writer.option("compression", COMPRESSION)
        writer.parquet(self.path(layer, table), partitionBy=list(partition_by) or None)
        return self.read(layer, table, df.schema)

    def add_load(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        load_id: int,
        partition_by: str | None = None,
        full_refresh: bool = False,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append rows to an incremental table as a single load.

        Each load overwrites only its own partitions, so retries are idempotent and other loads are
        untouched. When ``partition_by`` is set, ``full_refresh`` replaces the whole table with this
        load, and ``sort_by`` sorts rows within files to improve data skipping.
        """
        log.info("Adding load %s to %s", load_id, self.path(layer, table))
        if partition_by is None:
            # Readers would ignore a full load's top-level files once a partition directory exists.
            if self.has(layer, f"{table}/_SUCCESS") and self._has_own_files(
                layer, table
            ):
                raise ValueError(
                    f"{self.path(layer, table)} was loaded in full and can't grow"
                )
            load_path = f"{self.path(layer, table)}/{LOAD_ID}={load_id}"
            df.write.mode("overwrite").parquet(load_path, compression=COMPRESSION)
            return
        (
            # Rebalancing coalesces small partitions into fewer files and splits skewed ones.
            df.hint("rebalance", partition_by)
            .withColumn(LOAD_ID, lit(load_id))
            .sortWithinPartitions(partition_by, LOAD_ID, *sort_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if full_refresh else "dynamic")
            .partitionBy(partition_by, LOAD_ID)
            .parquet(self.path(layer, table), compression=COMPRESSION)
        )

    def _has_own_files(self, layer: str, table: str) -> bool:
        names = files.list_names(self.spark, self.path(layer, table))
        return any(name.endswith(".parquet") for name in names)

    def read_loads(self, layer: str, table: str, schema: StructType) -> DataFrame:
        """Read a table written by ``add_load``, using ``schema`` plus the load ID column."""
        return self.read(
            layer, table, StructType([*schema, StructField(LOAD_ID, LongType())])
        )
