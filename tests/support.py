"""Helpers for building small test inputs and comparing results with DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starwright.sources.tables import (
    LANDING_TABLE,
    TOMBSTONE_COLUMNS,
    SOURCE_COLUMNS,
    declared_schema,
)

INPUT_TABLES = (*SOURCE_COLUMNS, *TOMBSTONE_COLUMNS, LANDING_TABLE)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    fields = [column.replace("`", "").split() for column in schema.split(",")]
    assert all(len(row) == len(fields) for row in rows)
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_source_df(
    spark: SparkSession, table: str, rows: Sequence[tuple]
) -> DataFrame:
    return create_df(spark, declared_schema(table), rows)


def write_sources(source_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        arrow_table = create_arrow_table(declared_schema(name), tables.get(name, []))
        pq.write_table(arrow_table, source_dir / f"{name}.parquet")
    return str(source_dir)


def write_files(base_dir: Path, contents: Mapping[str, str]) -> str:
    for path, content in contents.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content.encode())
    return str(base_dir)


def get_parquet_mtimes(base_dir: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(base_dir).rglob("*.parquet")
    }


def create_no_broadcast_session(
    spark: SparkSession, partitions: int = 3
) -> SparkSession:
    """Create a non-UTC session with auto-broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


def bag(rows: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect()))


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def run_sql(source_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the source tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation order."""

    def sort_key(row: tuple) -> str:
        return repr([f"{float(v) + 0:.6e}" if isinstance(v, float) else v for v in row])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        if tuple(actual_row) != expected_row:
            approx_row = (
                pytest.approx(v, 1e-9, 1e-6) if isinstance(v, float) else v
                for v in expected_row
            )
            assert tuple(actual_row) == tuple(approx_row)


def assert_matches_sql(actual_df: DataFrame, source_dir: str, query: str) -> None:
    columns, expected = run_sql(source_dir, query)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)
