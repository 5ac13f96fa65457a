"""Parsing of source CSV files, whether stored in folders or delivered as rows of a table.

A file belongs to a source table if it is directly inside a ``source_SYSTEM`` folder and ends in
``.csv``. Column positions come from each file's header, since a table's files may differ in
schema. A file without a valid header is rejected entirely.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    sequence,
    transform,
    when,
)

from starwright.functions.csv_text import (
    get_cell,
    column_name,
    data_lines,
    header_line,
    split_cells,
)
from starwright.functions.text import non_empty
from starwright.sources.tables import SOURCE_SYSTEMS

_EXTRACT_PATTERN = rf"(?:\A|/)source_({'|'.join(SOURCE_SYSTEMS)})/([^/]*)\.csv"
SINGLE_FILE_EXTRACT_PATTERN = _EXTRACT_PATTERN + r"\z"
MULTIPART_EXTRACT_PATTERN = _EXTRACT_PATTERN + r"(?:/|\z)"

LINES_PER_BLOCK = 2000


def with_source(
    files: DataFrame, pattern: str = SINGLE_FILE_EXTRACT_PATTERN
) -> DataFrame:
    """Add ``source_system`` and ``table_name`` from ``file_path``; null if it doesn't match."""
    system = non_empty(regexp_extract("file_path", pattern, 1))
    table = when(system.isNotNull(), lower(regexp_extract("file_path", pattern, 2)))
    return files.withColumns({"source_system": system, "table_name": table})


def with_header(files: DataFrame, header: Column) -> DataFrame:
    """Parse the header into ``raw_names`` and ``names``, with any rejection reason in ``refusal``."""
    names = col("names")
    rejection_reason = (
        when(names.isNull(), "empty file")
        .when(array_contains(names, ""), "empty column name")
        .when(F.size(array_distinct(names)) < F.size(names), "repeated column name")
    )
    return (
        files.withColumn("raw_names", split_cells(header))
        .withColumn("names", transform("raw_names", column_name))
        .withColumn("refusal", rejection_reason)
    )


def source_files(landing: DataFrame) -> DataFrame:
    """Filter rows of ``file_path`` and ``content`` to source files and parse their headers."""
    matched_files = with_source(
        landing.filter(col("file_path").rlike(SINGLE_FILE_EXTRACT_PATTERN))
    )
    return with_header(matched_files, header_line("content"))


def accepted(files: DataFrame) -> DataFrame:
    """Return the files that have no rejection reason."""
    return files.filter(col("refusal").isNull())


def records(
    files: DataFrame, *file_cols: Column | str, keep_empty_files: bool = False
) -> DataFrame:
    """Return one row per data line in ``content``, with ``file_cols`` and the line's ``cells``.

    Files are split into blocks of lines and rebalanced, so that a large file is parsed by many
    tasks. With ``keep_empty_files``, a file with no data lines yields one row with null cells.
    """
    file_lines = files.select(*file_cols, data_lines("content").alias("_lines"))
    file_col_names = file_lines.columns[:-1]
    block_starts = sequence(
        lit(1), greatest(F.size("_lines"), lit(1)), lit(LINES_PER_BLOCK)
    )
    explode_lines = explode_outer if keep_empty_files else explode
    return (
        file_lines.withColumn("_start", explode_outer(block_starts))
        .select(
            *file_col_names,
            F.slice("_lines", "_start", LINES_PER_BLOCK).alias("_block"),
        )
        .hint("rebalance")
        .select(*file_col_names, explode_lines("_block").alias("_line"))
        .select(*file_col_names, split_cells("_line").alias("cells"))
    )


def header_positions(columns: Sequence[str]) -> Column:
    """Return each column's 1-based position in a file's header, or 0 if the column is missing."""
    return array(*(array_position("names", c).cast("int") for c in columns)).alias(
        "positions"
    )


def cells_to_columns(columns: Sequence[str]) -> list[Column]:
    """Map a line's ``cells`` to the given columns using the file's ``header_positions``."""
    return [
        get_cell("cells", col("positions")[i]).alias(name)
        for i, name in enumerate(columns)
    ]


@dataclass(frozen=True)
class CsvTable:
    """A source table whose schema is the union of the columns in its accepted files."""

    system: str
    name: str
    columns: tuple[str, ...]
    file_count: int
    uniform: bool
    size: int

    def owns_file(self) -> Column:
        """Return a predicate that matches this table's rows in a file listing."""
        return (col("source_system") == self.system) & (col("table_name") == self.name)


def collect_tables(files: DataFrame, file_size: Column) -> list[CsvTable]:
    """Collect the tables that have accepted files, summing ``file_size`` over those files.

    A table is ``uniform`` if all its files have the same header.
    """
    # A rejected header counts as one null-named column. One row per table and column is collected.
    valid_names = when(col("refusal").isNull(), col("names"))
    column_stats = (
        files.dropna(subset=["names"])
        .withColumn("size", file_size)
        .select("*", posexplode_outer(valid_names).alias("at", "name"))
        .groupBy("source_system", "table_name", "name")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            count("*").alias("files"),
            count_if(col("at") == 0).alias("files_opened"),
            F.sum(when(col("at") == 0, col("size")).otherwise(0)).alias("size"),
        )
    )
    columns_by_table = defaultdict(list)
    for column in column_stats.collect():
        columns_by_table[column.source_system, column.table_name].append(column)

    tables = []
    for (system, name), columns in sorted(columns_by_table.items()):
        if file_count := sum(column.files_opened for column in columns):
            sorted_columns = sorted(
                (column.first, column.name) for column in columns if column.name
            )
            names = tuple(name for _, name in sorted_columns)
            is_uniform = all(
                c.name and c.files == file_count and c.first == c.last for c in columns
            )
            total_size = sum(column.size for column in columns)
            tables.append(
                CsvTable(system, name, names, file_count, is_uniform, total_size)
            )
    return tables
