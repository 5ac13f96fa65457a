"""Column profiling: statistics on raw source values, and strings that exceed catalog limits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    length,
    lit,
    posexplode,
    trim,
    when,
)

from starwright.functions.numbers import total
from starwright.operators.frames import named_struct, union_by_name, aggregate_to_rows
from starwright.sources.tables import SOURCE_COLUMNS, SourceTables, Tables

# Maximum length, in characters, of the data catalog column that each source column maps to.
CATALOG_LENGTHS = {
    "crm_cust_info": dict.fromkeys(
        ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"),
        50,
    ),
    "crm_prd_info": {"prd_key": 50, "prd_nm": 50, "prd_line": 50},
    "crm_sales_details": {"sls_ord_num": 50},
    "erp_loc_info": {"cntry": 50},
    "erp_px_cat_info": {"cat": 50, "subcat": 50, "maintenance": 50},
    "marketing_salesperson": {"name": 100, "region": 50, "email": 100},
    "marketing_discount_info": {"description": 100},
}


def profile_columns(tables: Tables) -> DataFrame:
    """Compute the null, blank and exact distinct counts and the min and max of every column.

    Counts are pre-aggregated by value, so skewed values cost no more than rare ones. Columns of
    the same type share a shuffle, keyed by their index in a single list of all columns.
    """
    column_labels = []
    unpivoted_by_type = defaultdict(list)
    for table, df in tables.items():
        for dtype in dict.fromkeys(dtype for _, dtype in df.dtypes):
            columns = [
                name for name, column_dtype in df.dtypes if column_dtype == dtype
            ]
            unpivoted = df.select(posexplode(array(*columns)).alias("place", "value"))
            unpivoted_by_type[dtype].append(
                unpivoted.withColumn("place", col("place") + len(column_labels))
            )
            column_labels += [
                named_struct(table_name=table, column_name=name) for name in columns
            ]
    stats = union_by_name(
        _compute_column_stats(union_by_name(dfs), dtype)
        for dtype, dfs in unpivoted_by_type.items()
    )
    # Columns of an empty table have no values, but still get a row in the profile.
    all_columns = stats.sparkSession.range(1, numPartitions=1).select(
        posexplode(array(*column_labels))
    )
    return (
        all_columns.select(col("pos").alias("place"), "col.*")
        .join(stats, "place", "left")
        .drop("place")
        .fillna(0)
    )


def _compute_column_stats(unpivoted: DataFrame, dtype: str) -> DataFrame:
    value, count = col("value"), col("count")
    is_blank = trim(value) == "" if dtype == "string" else lit(False)
    return (
        unpivoted.groupBy("place", value)
        .count()
        .groupBy("place")
        .agg(
            total(count).alias("row_count"),
            total(when(value.isNull(), count)).alias("null_count"),
            total(when(is_blank, count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
        )
    )


def profile_text_lengths(
    table: str, df: DataFrame, limits: Mapping[str, int]
) -> DataFrame:
    """Return the maximum trimmed length and over-limit count of each column in ``limits``."""
    lengths = df.select(*(length(trim(name)).alias(name) for name in limits))
    column_aggs = (
        named_struct(
            table_name=table,
            column_name=name,
            max_allowed=limit,
            longest=F.max(name),
            too_long=count_if(col(name) > limit),
        )
        for name, limit in limits.items()
    )
    return aggregate_to_rows(lengths, column_aggs)


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the raw values of every source column."""
    sources = SourceTables(spark, source_dir)
    return profile_columns(
        {
            table: sources[table].select(*columns)
            for table, columns in SOURCE_COLUMNS.items()
        }
    )


def dq_catalog_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check string columns against the catalog's length limits before publishing."""
    sources = SourceTables(spark, source_dir)
    return union_by_name(
        profile_text_lengths(table, sources[table], limits)
        for table, limits in CATALOG_LENGTHS.items()
    )
