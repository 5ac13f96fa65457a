"""Small-file I/O and directory utilities for the session's Hadoop file system."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(f"{path} can't be moved to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent.rstrip('/')}/starwright-{uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(
            f"{path} was already written, probably by a concurrent job"
        )


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a record to a new JSON file, with the same guarantees as ``write_bytes``."""
    write_bytes(spark, path, json.dumps(record).encode())


def read_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON file written by ``write_record``, or return None if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def get_or_create_setting(
    spark: SparkSession, path: str, decide: Callable[[], Any]
) -> Any:
    """Return a setting that must be stable across runs, computing and saving it on first use."""
    record = read_record(spark, path)
    if record is None:
        record = {"choice": decide()}
        write_record(spark, path, record)
    return record["choice"]


class Journal:
    """An append-only log, stored as a directory of numbered JSON records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def last(self) -> int:
        """Return the highest record number, or 0 if the journal is empty."""
        names = [
            name
            for name in list_names(self.spark, self.folder)
            if name.endswith(".json")
        ]
        return int(names[-1].removesuffix(".json")) if names else 0

    def read(self, number: int) -> dict[str, Any] | None:
        """Return the record with the given number, or None if it doesn't exist."""
        return read_record(self.spark, f"{self.folder}/{number:012}.json")

    def write(self, number: int, record: dict[str, Any]) -> None:
        """Write a record. Raise ``FileExistsError`` if the number is already in use."""
        write_record(self.spark, f"{self.folder}/{number:012}.json", record)
