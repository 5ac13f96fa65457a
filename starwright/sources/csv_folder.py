"""Reader for source CSV files stored in folders.

Landed files are listed and read on the executors, regardless of name, and parsed the same way as
streamed files. Bulk exports, and storage that only Spark can access, use Spark's CSV reader.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    substr,
    url_decode,
)

from starwright.functions import any_of
from starwright.functions.csv_text import is_non_blank, header_line, split_cells
from starwright.operators.joins import lookup_join
from starwright.session import session_settings
from starwright.sources import csv_files
from starwright.sources.csv_files import CsvTable
from starwright.sources.file_tree import FileTree
from starwright.sources.scratch import materialize

log = logging.getLogger(__name__)

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# The estimated cost of opening a file, in bytes read, and the minimum input size per task.
OPENING_BYTES = 16 << 10
LEAST_TASK_BYTES = 4 << 20

# Spark skips names starting with _ or .; inside an extract's folder, these are writer artifacts.
_HIDDEN_PATH_PATTERN = "/[_.]"
_TEMP_FILE_PATTERN = rf"{csv_files.MULTIPART_EXTRACT_PATTERN}(?:.*/)?[_.]"


class CsvFolder:
    """Recursively lists and reads the source files under a root folder.

    With ``multipart``, an extract ``NAME.csv`` may also be a folder of part files, each with a
    header. With ``multi_line``, quoted cells may contain line breaks, either in all tables or in
    those listed as SYSTEM_NAME; such files aren't splittable, so each is read by a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        multipart: bool = False,
        multi_line: bool | Collection[str] = False,
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.multipart = multipart
        self.pattern = (
            csv_files.MULTIPART_EXTRACT_PATTERN
            if multipart
            else csv_files.SINGLE_FILE_EXTRACT_PATTERN
        )
        self.multi_line = multi_line
        self._tree = FileTree.at(spark, self.root)

    @cached_property
    def files(self) -> DataFrame:
        """One row per source file, with its table, header and any rejection reason (``refusal``)."""
        if self._tree:
            rel_path = substr("path", lit(len(self._tree.root) + 1))
            listing = self._tree.listing(self.spark, ".csv").filter(
                ~rel_path.rlike(_TEMP_FILE_PATTERN)
            )
            listing = listing.withColumn("hidden", rel_path.rlike(_HIDDEN_PATH_PATTERN))
        else:
            log.warning(
                "Only Spark can list %s; it skips names that start with _ or .",
                self.root,
            )
            listing = self._scan_first_lines().withColumn("hidden", lit(False))
        matched_files = listing.filter(col("path").rlike(self.pattern))
        source_files = csv_files.with_source(
            matched_files.withColumnRenamed("path", "file_path"), self.pattern
        )
        file_metadata = csv_files.with_header(source_files, header_line("first_line"))
        return materialize(file_metadata.drop("first_line", "raw_names"))

    def read_tables(self) -> dict[CsvTable, DataFrame]:
        """Read each table's accepted files, unioned by column name, with all columns as strings."""
        tables = csv_files.collect_tables(self.files, col("size"))
        if self._tree and not (
            self.multipart and self.files.filter("hidden").isEmpty()
        ):
            return {table: self._read_in_tasks(table) for table in tables}
        multi_line_modes = {self._is_multi_line(table) for table in tables}
        scans = {
            multi_line: self._scan(tables, multi_line)
            for multi_line in multi_line_modes
        }
        return {
            table: self._by_name(table, scans[self._is_multi_line(table)])
            for table in tables
        }

    def _is_multi_line(self, table: CsvTable) -> bool:
        return self.multi_line is True or f"{table.system}_{table.name}" in (
            self.multi_line or ()
        )

    @cached_property
    def _task_bytes(self) -> int:
        return self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    def _tasks(self, table: CsvTable) -> int:
        """Return a task count that keeps the cores busy but still compacts small files on write."""
        cost_bytes = table.size + table.file_count * OPENING_BYTES
        cores = self._cores
        return math.ceil(
            max(
                cost_bytes / self._task_bytes, min(cores, cost_bytes / LEAST_TASK_BYTES)
            )
        )

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _layouts(self, table: CsvTable) -> DataFrame:
        table_files = csv_files.accepted(self.files).filter(table.owns_file())
        path = col("file_path").alias("path")
        return table_files.select(
            path, "size", csv_files.header_positions(table.columns)
        )

    def _read_in_tasks(self, table: CsvTable) -> DataFrame:
        multi_line = self._is_multi_line(table)
        num_tasks = self._tasks(table)
        # Use several splits per task to even out imbalances from hash partitioning.
        split_size = (
            col("size") if multi_line else lit(table.size // (4 * num_tasks) + 1)
        )
        splits = (
            self._layouts(table)
            .withColumn("start", explode(sequence(lit(0), col("size") - 1, split_size)))
            .select(
                "path", "start", (col("start") + split_size).alias("end"), "positions"
            )
            .repartition(num_tasks, "path", "start")
        )
        lines = self._tree.lines(splits, multi_line).filter(is_non_blank("line"))
        parsed_lines = lines.withColumn("cells", split_cells("line"))
        return parsed_lines.select(csv_files.cells_to_columns(table.columns))

    def _load(self, reader: DataFrameReader) -> DataFrame:
        # Cap listing parallelism: by default, Spark lists many small folders with one task each.
        with session_settings(
            self.spark, {LISTING_PARALLELISM_CONF: str(2 * self._cores)}
        ):
            return reader.options(
                recursiveFileLookup=True, pathGlobFilter="*.csv"
            ).load(self.root)

    def _scan_first_lines(self) -> DataFrame:
        """Build the equivalent of ``FileTree.listing`` with Spark's reader. Requires a full scan."""
        text_scan = self._load(self.spark.read.format("text"))
        first_lines = (
            text_scan.filter(col("_metadata.file_block_start") == 0)
            .select(_scanned_path(), "_metadata.file_size", "value")
            .withColumn("line", monotonically_increasing_id())
            .groupBy("path", col("file_size").alias("size"))
            .agg(concat(min_by("value", "line"), lit("\n")).alias("first_line"))
        )
        # Empty files produce no rows in the scan, but do appear in its list of input files.
        jvm = self.spark._jvm
        session = self.spark._jsparkSession
        input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            text_scan._jdf.inputFiles()
        )
        paths_jdf = session.createDataset(
            input_files, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF()
        paths = DataFrame(paths_jdf, self.spark).select(_scanned_path("value"))
        return paths.join(first_lines, "path", "left")

    def _scan(self, tables: Sequence[CsvTable], multi_line: bool) -> DataFrame:
        max_columns = max(len(table.columns) for table in tables)
        reader = self.spark.read.schema(
            ", ".join(f"_{i} string" for i in range(max_columns))
        )
        options = {"header": True, "escape": '"', "multiLine": multi_line}
        return self._load(reader.format("csv").options(**options))

    @cached_property
    def _path_filters(self) -> dict[tuple[str, str], Column]:
        """A file path predicate per table, which lets Spark prune the files of other tables."""

        def path_matches(fragment: str) -> Column:
            path = col("_metadata.file_path")
            escaped = self.spark._jvm.java.net.URI(
                "file", None, fragment, None
            ).getRawPath()
            return (
                path.contains(escaped)
                if fragment.endswith("/")
                else path.endswith(escaped)
            )

        path_fragments = self.files.groupBy("source_system", "table_name").agg(
            collect_set(regexp_extract("file_path", self.pattern, 0))
        )
        return {
            (system, name): any_of(map(path_matches, fragments))
            for system, name, fragments in path_fragments.collect()
        }

    def _by_name(self, table: CsvTable, scan: DataFrame) -> DataFrame:
        """Map the scan's positional columns to the table's columns using each file's header."""
        lines = scan.filter(self._path_filters[table.system, table.name])
        if table.uniform:
            df = lines.select(lines.columns[: len(table.columns)]).toDF(*table.columns)
        else:
            cells = lines.select(_scanned_path(), array(*lines.columns).alias("cells"))
            with_positions = lookup_join(cells, self._layouts(table), "path").dropna(
                subset=["positions"]
            )
            df = with_positions.select(csv_files.cells_to_columns(table.columns))
        num_tasks = max(self._tasks(table), self._cores)
        return df.coalesce(num_tasks) if table.file_count > num_tasks else df


def _scanned_path(uri_col: str = "_metadata.file_path") -> Column:
    """Return a scanned row's file path, normalized to the format that ``FileTree`` uses."""
    encoded_path = regexp_replace(uri_col, r"\A(?:hdfs://[^/]*|[^:/]+:(?://)?)", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("path")
