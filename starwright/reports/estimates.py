"""Approximate reports built on sketches, which avoid shuffling the underlying values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from starwright.functions.dates import month_start
from starwright.functions.text import non_empty, trim_columns
from starwright.operators.frames import named_struct, explode_structs
from starwright.reports.lines import dated_lines, line_count, order_lines, sum_columns
from starwright.sources.lake import GOLD, Lake
from starwright.sources.tables import SourceTables

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
HLL_PRECISION = 14

# The rank error of a quantile is at most 1/QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 1000
PERCENTILES = (25, 50, 75, 90, 99)

# A frequent-items sketch that tracks 24 / share items has an error below share / 8 of the row
# count. Spark limits a sketch to one million tracked items.
TRACKED_PER_LEADER, MOST_TRACKED = 24, 1_000_000

# Partial sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and mergeable HLL sketches of buyers and orders per order month."""
    return lines.groupBy("order_month").agg(
        line_count(),
        hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"),
        hll_sketch_agg(non_empty("order_num"), HLL_PRECISION).alias("orders"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders by month, year and overall from ``monthly_sketches``."""
    month, year = (
        date_format("order_month", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    return (
        sketches.withColumn("period", explode(array(month, year, lit("all"))))
        .groupBy("period")
        .agg(
            *sum_columns("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        )
    )


def frequent_values(df: DataFrame, share: float) -> DataFrame:
    """Return each column's non-null values estimated to occur in at least ``share`` of the rows."""
    if not TRACKED_PER_LEADER / MOST_TRACKED <= share <= 1:
        raise ValueError(f"share must be from {TRACKED_PER_LEADER / MOST_TRACKED} to 1")
    max_tracked = lit(round(TRACKED_PER_LEADER / share))
    top_k = lit(int(2 / share))

    def build_sketch_aggs(func_name: str) -> list[Column]:
        return [
            call_function(func_name, col(c), max_tracked).alias(c) for c in df.columns
        ]

    merged_sketches = (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            count("*").alias("total_rows"),
            *build_sketch_aggs("approx_top_k_accumulate"),
        )
        # In a global aggregate, a task with no input would emit an empty sketch, which fails.
        .groupBy(lit("all"))
        .agg(*sum_columns("total_rows"), *build_sketch_aggs("approx_top_k_combine"))
    )
    top_k_structs = (
        named_struct(
            column_name=name,
            leaders=call_function("approx_top_k_estimate", col(name), top_k).cast(
                "array<struct<key_value: string, row_estimate: bigint>>"
            ),
        )
        for name in df.columns
    )
    return (
        merged_sketches.select(explode_structs(top_k_structs), "total_rows")
        .select("column_name", inline("leaders"), "total_rows")
        .dropna(subset=["key_value"])
        .filter(col("row_estimate") >= col("total_rows") * share)
    )


def approx_distinct_buyers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer and order sketches and estimate distinct counts per period from them.

    Exact monthly distinct counts aren't additive because of repeat buyers; sketches can be merged.
    """
    sketches = monthly_sketches(dated_lines(SourceTables(spark, source_dir)))
    return distinct_estimates(
        Lake(spark, lake_dir).replace(GOLD, "sketch_sales_monthly", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the ``PERCENTILES`` of order value by the month of each order's earliest line.

    A few bulk orders skew the mean, so percentiles better describe a typical order.
    """
    orders = (
        order_lines(SourceTables(spark, source_dir))
        .filter(col("order_num") != "")
        .groupBy("order_num")
        .agg(
            month_start(F.min("order_date")).alias("order_month"),
            *sum_columns("sales_amount"),
        )
        .dropna(subset=["order_month"])
    )
    quantiles = percentile_approx(
        "sales_amount", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    percentile_structs = (
        named_struct(
            percentile=percent, order_count=col("orders"), order_value=col("values")[i]
        )
        for i, percent in enumerate(PERCENTILES)
    )
    return (
        orders.groupBy("order_month")
        .agg(count("*").alias("orders"), quantiles.alias("values"))
        .select("order_month", explode_structs(percentile_structs))
    )


def approx_hot_join_keys(
    spark: SparkSession, source_dir: str, share: float = 0.004
) -> DataFrame:
    """Find skewed customer, product and order keys in the order lines.

    The default ``share`` finds every key in at least 0.5 percent of the lines, and none below 0.25.
    """
    lines = SourceTables(spark, source_dir)["crm_sales_details"]
    join_keys = lines.select("sls_cust_id", *trim_columns("sls_prd_key", "sls_ord_num"))
    return frequent_values(join_keys, share)
