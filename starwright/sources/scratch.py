"""Scratch space on shared storage for intermediate tables that must survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from starwright.session import is_local
from starwright.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Key and code columns are about a third smaller than with Spark's default codec, Snappy.
COMPRESSION = "zstd"


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under the cluster's ``spark.checkpoint.dir``, kept until the application ends.

    Only a local session may leave the setting out; it then works in the machine's temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return files.make_temporary_folder(
        spark, checkpoint_dir or f"file://{tempfile.gettempdir()}"
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates the lineage, fixes nondeterministic values and gives the optimizer accurate size
    statistics for downstream joins.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
