"""Distributed listing and reading of text files in a directory tree.

Spark's built-in readers skip names that start with ``_`` or ``.`` and collect the file listing on
the driver. This module keeps the listing in a DataFrame and does not skip hidden files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from io import BufferedReader
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, make_valid_utf8

from starwright.sources import files
from starwright.sources.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "first_line": pa.string()}
)
_ENTRIES_PER_BATCH = 1000

# List the top levels one at a time to get enough directories to distribute across tasks.
_DISTRIBUTED_LISTING_DEPTH = 2

_BUFFER_BYTES, _BATCH_BYTES = 1 << 16, 4 << 20


@dataclass(frozen=True)
class FileTree:
    """The files under ``root`` on the Arrow-supported file system at the URI ``store``."""

    store: str
    root: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> FileTree | None:
        """Return the tree rooted at ``folder``, or None if Arrow can't open it as a directory."""
        scheme, host, path, *_ = urlsplit(files.qualify_path(spark, folder))
        store = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
        try:
            file_system, bucket = fs.FileSystem.from_uri(store)
            root = bucket.rstrip("/") + unquote(path).rstrip("/")
            root_info = file_system.get_file_info(root)
        except (OSError, pa.ArrowException):
            return None
        ship_library(spark)
        return cls(store, root) if root_info.type == fs.FileType.Directory else None

    def listing(self, spark: SparkSession, suffix: str) -> DataFrame:
        """Return ``path``, ``size`` and ``first_line`` for each file ending in ``suffix``."""
        schema = "path string, size bigint, first_line string"
        entries = spark.range(1, numPartitions=1).select(lit(self.root).alias("path"))
        entries = entries.withColumn("size", lit(None).cast("bigint"))
        for level in range(_DISTRIBUTED_LISTING_DEPTH + 1):
            if level:
                entries = entries.repartition(
                    spark.sparkContext.defaultParallelism, "path"
                )
            recursive = level == _DISTRIBUTED_LISTING_DEPTH
            entries = entries.mapInArrow(
                partial(self._open_folders, suffix, recursive), schema
            )
        return entries

    def lines(self, splits: DataFrame, multi_line: bool = False) -> DataFrame:
        """Read file splits (``path``, ``start``, ``end``) into one row per ``line``.

        Other columns are passed through. A split covers the lines that begin in the byte range
        ``(start, end]``, so a file's first line is always skipped. With ``multi_line``, a newline
        inside double quotes does not end the line.
        """
        passthrough = splits.drop("path", "start", "end")
        schema = f"{passthrough.schema.toDDL()}, lines array<binary>"
        blocks = splits.mapInArrow(partial(self._read_pieces, multi_line), schema)
        line = make_valid_utf8(col("line").cast("string"))
        return (
            blocks.withColumn("line", explode("lines"))
            .withColumn("line", line)
            .drop("lines")
        )

    def _open_folders(self, suffix: str, recursive: bool, batches: Batches) -> Batches:
        """Expand directory entries (null size) into their contents, optionally recursively."""
        file_system = fs.FileSystem.from_uri(self.store)[0]
        entries = []

        def expand_entry(
            path: str, size: int | None
        ) -> Iterator[tuple[str, int | None]]:
            if size is not None:
                yield path, size
                return
            for info in file_system.get_file_info(
                fs.FileSelector(path, recursive=recursive)
            ):
                if info.path.endswith(suffix) if info.is_file else not recursive:
                    yield info.path, info.size

        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for path, size in expand_entry(entry["path"], entry["size"]):
                entries.append({"path": path, "size": size})
                if recursive:
                    with _open_reader(file_system, path) as reader:
                        entries[-1]["first_line"] = reader.readline().decode(
                            errors="replace"
                        )
                if len(entries) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    def _read_pieces(self, multi_line: bool, batches: Batches) -> Batches:
        file_system = fs.FileSystem.from_uri(self.store)[0]
        for batch in batches:
            passthrough = batch.drop_columns(["path", "start", "end"])
            row_indices = []
            blocks = []
            buffered_bytes = 0
            for row_index, split in enumerate(
                batch.select(["path", "start", "end"]).to_pylist()
            ):
                with _open_reader(file_system, split["path"]) as reader:
                    for text in _read_blocks(
                        reader, split["start"], split["end"], multi_line
                    ):
                        row_indices.append(row_index)
                        blocks.append(_split_lines(text, multi_line))
                        if (
                            buffered_bytes := buffered_bytes + len(text)
                        ) >= _BATCH_BYTES:
                            yield passthrough.take(row_indices).append_column(
                                "lines", pa.array(blocks)
                            )
                            row_indices, blocks, buffered_bytes = [], [], 0
            if row_indices:
                yield passthrough.take(row_indices).append_column(
                    "lines", pa.array(blocks)
                )


def _open_reader(file_system: fs.FileSystem, path: str) -> BufferedReader:
    return BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _read_blocks(
    reader: BufferedReader, start: int, end: int, multi_line: bool
) -> Iterator[bytes]:
    """Yield a file split in line-aligned blocks of roughly ``_BATCH_BYTES``."""
    reader.seek(start)
    reader.readline()
    while (remaining_bytes := end - reader.tell()) >= 0:
        chunks = [reader.read(min(remaining_bytes, _BATCH_BYTES)) + reader.readline()]
        quote_count = chunks[0].count(b'"') if multi_line else 0
        while quote_count % 2 and (line := reader.readline()):
            chunks.append(line)
            quote_count += line.count(b'"')
        if not chunks[0]:
            return
        yield b"".join(chunks)


def _split_lines(text: bytes, multi_line: bool) -> list[bytes]:
    if not multi_line:
        return text.replace(b"\r\n", b"\n").removesuffix(b"\r").split(b"\n")
    return [
        line.removesuffix(b"\r") for line in re.findall(rb'(?:[^"\n]+|"[^"]*"?)+', text)
    ]
