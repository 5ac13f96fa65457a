"""Inspect landing files before ingestion: file discovery, header validation and type inference.

These jobs read the landing table, which has one row of ``file_path`` and ``content`` per file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    trim,
    when,
)

from starwright.functions.csv_text import compatible_type_mask, infer_narrowest_type
from starwright.functions.numbers import parse_strict_number
from starwright.functions.text import non_empty
from starwright.sources.csv_files import (
    accepted,
    cells_to_columns,
    header_positions,
    records,
    source_files,
    with_source,
)
from starwright.sources.lake import BRONZE
from starwright.sources.tables import (
    LANDING_TABLE,
    SOURCE_COLUMNS,
    SourceTables,
    declared_columns,
)


def discover_files(landing: DataFrame) -> DataFrame:
    """List every file with its source system and target path, flagging the source tables."""
    is_source = col("source_system").isNotNull()
    target_path = concat_ws("/", lit(BRONZE), "source_system", "table_name")
    return with_source(landing).select(
        "file_path",
        is_source.alias("selected"),
        "source_system",
        "table_name",
        when(is_source, target_path).alias("target_path"),
        octet_length("content").cast("bigint").alias("size_bytes"),
    )


def header_names(landing: DataFrame) -> DataFrame:
    """List raw and normalised column names; ``usable`` means non-empty and unique in the file."""
    name = col("column_name")
    occurrences = size("names") - size(array_remove("names", name))
    return (
        source_files(landing)
        .select(
            "file_path", "names", posexplode("raw_names").alias("place", "raw_name")
        )
        .withColumn("column_name", get("names", "place"))
        .select(
            "file_path",
            (col("place") + 1).alias("column_no"),
            "raw_name",
            name,
            ((name != "") & (occurrences == 1)).alias("usable"),
        )
    )


def infer_types(landing: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each accepted file."""
    rows = records(
        accepted(source_files(landing)), "file_path", "names", keep_empty_files=True
    )
    cell = non_empty(get("cells", "place"))
    return (
        rows.select(
            "file_path", "cells", posexplode("names").alias("place", "column_name")
        )
        .select("file_path", "column_name", cell.alias("cell"))
        .select(
            "file_path", "column_name", compatible_type_mask("cell").alias("fitting")
        )
        .groupBy("file_path", "column_name")
        .agg(
            infer_narrowest_type(bit_and("fitting")).alias("inferred_type"),
            count("fitting").alias("filled_count"),
        )
    )


def read_typed(files: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse accepted files using a declared schema of string and numeric columns.

    Malformed rows never raise or get dropped: an unparseable value becomes null and its column is
    listed in ``bad_columns``, and ``ragged`` flags rows with more or fewer fields than the header.
    """
    rows = records(
        files, "file_path", header_positions(list(schema)), size("names").alias("width")
    )
    raw = rows.select(
        "file_path",
        *cells_to_columns(list(schema)),
        (size("cells") != col("width")).alias("ragged"),
    )
    numeric_cols = [name for name, dtype in schema.items() if dtype != "string"]
    typed = raw.withColumns(
        {f"_{c}": parse_strict_number(trim(c), schema[c]) for c in numeric_cols}
    )
    bad_cols = (
        when(col(c).isNotNull() & col(f"_{c}").isNull(), c) for c in numeric_cols
    )
    return typed.select(
        "file_path",
        *(
            col(f"_{name}").alias(name) if name in numeric_cols else name
            for name in schema
        ),
        concat_ws(",", *bad_cols).alias("bad_columns"),
        "ragged",
    )


def detect_schema_drift(landing: DataFrame) -> DataFrame:
    """Compare each accepted file's header with the declared columns of its table."""
    table = concat_ws("_", "source_system", "table_name")
    declared = (
        when(table == name, lit(list(cols))) for name, cols in SOURCE_COLUMNS.items()
    )
    expected = col("expected")
    actual = col("names")
    missing = array_except(expected, actual)
    extra = array_except(actual, expected)
    status = (
        when(size(expected) == 0, "unknown_table")
        .when(size(missing) > 0, "missing")
        .when(size(extra) > 0, "extra")
        .when(actual != expected, "reordered")
        .otherwise("ok")
    )

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    return (
        accepted(source_files(landing))
        .withColumn("expected", coalesce(*declared, array()))
        .select(
            "file_path",
            "source_system",
            "table_name",
            status.alias("status"),
            format_names(missing).alias("missing_columns"),
            format_names(extra).alias("extra_columns"),
        )
    )


def source_file_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the landing files, identifying the source tables and their Bronze target paths."""
    return discover_files(SourceTables(spark, source_dir)[LANDING_TABLE])


def csv_header_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalise the column names of every source file and flag name collisions."""
    return header_names(SourceTables(spark, source_dir)[LANDING_TABLE])


def csv_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the column types of every source file from all of its values.

    A numeric column inferred as ``string`` has a malformed value somewhere in the file.
    """
    return infer_types(SourceTables(spark, source_dir)[LANDING_TABLE])


def csv_typed_sales_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the order-line landing files using their declared schema, flagging malformed rows."""
    files = accepted(source_files(SourceTables(spark, source_dir)[LANDING_TABLE]))
    schema = declared_columns("crm_sales_details", fractional=True)
    is_sales = (col("source_system") == "crm") & (col("table_name") == "sales_details")
    return read_typed(files.filter(is_sales), schema)


def source_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source files whose columns differ from what Silver expects, before they break a load.

    ``status`` is the first that applies, from most to least severe: ``unknown_table``, ``missing``,
    ``extra``, ``reordered``, ``ok``.
    """
    return detect_schema_drift(SourceTables(spark, source_dir)[LANDING_TABLE])
