"""Daily order backlog: lines that have been ordered but not yet shipped.

Lines aren't exploded into one row per open day. Each contributes a positive delta on its order date
and a negative delta on its ship date, and running totals by date give the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, sequence

from starwright.defaults import MIN_SALES_DATE, MAX_SALES_DATE
from starwright.operators.frames import named_struct, union_by_name, explode_structs
from starwright.operators.joins import lookup_join
from starwright.reports.inputs import report_inputs
from starwright.reports.lines import sum_columns
from starwright.sources.lake import GOLD, Lake
from starwright.sources.scratch import materialize

MEASURES = ("open_lines", "open_orders", "quantity", "sales_amount")


def daily_backlog(lines: DataFrame) -> DataFrame:
    """Compute the ``MEASURES`` and oldest order date of the open lines per day and ``category``."""
    # Use decimals so that offsetting deltas sum to exactly 0; doubles leave rounding errors.
    amount = col("sales_amount").try_cast("decimal(28,6)")
    line_intervals = materialize(
        lines.withColumn("sales_amount", amount)
        .groupBy("category", "order_num", "order_date", "ship_date")
        .agg(count("*").alias("open_lines"), *sum_columns("quantity", "sales_amount"))
    )
    order_intervals = _oldest_open_intervals(
        line_intervals.filter(col("order_num") != ""), "category", "order_num"
    )
    intervals = union_by_name(
        [
            line_intervals.withColumn("since", col("order_date")),
            order_intervals.withColumn("open_orders", lit(1)),
        ]
    )
    signs = {"since": 1, "ship_date": -1}
    endpoints = (
        named_struct(snapshot_date=col(date_col), sign=sign)
        for date_col, sign in signs.items()
    )
    deltas = intervals.select(
        "category", explode_structs(endpoints), *MEASURES
    ).withColumns({name: col(name) * col("sign") for name in MEASURES})
    open_days = _oldest_open_intervals(line_intervals, "category").select(
        "category",
        explode(sequence("since", col("ship_date") - 1)).alias("snapshot_date"),
        col("order_date").alias("oldest_order_date"),
    )
    cumulative_window = Window.partitionBy("category").orderBy("snapshot_date")
    return (
        union_by_name([deltas, open_days])
        .groupBy("snapshot_date", "category")
        .agg(
            *sum_columns(*MEASURES),
            F.max("oldest_order_date").alias("oldest_order_date"),
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in MEASURES})
        .withColumn("sales_amount", col("sales_amount").cast("double"))
        .dropna(subset=["oldest_order_date"])
    )


def _oldest_open_intervals(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Return the interval ``[since, ship_date)`` in which each order date is its group's oldest open.

    A group's intervals don't overlap, and cover every day on which it has an open line. Each window
    partition has one row per order date, so its size is bounded by the date range.
    """
    order_date_window = Window.partitionBy(*group_cols).orderBy("order_date")
    max_prior_ship_date = F.max("ship_date").over(
        order_date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*group_cols, "order_date")
        .agg(F.max("ship_date").alias("ship_date"))
        .withColumn("since", greatest("order_date", max_prior_ship_date))
        .filter(col("since") < col("ship_date"))
    )


def fact_daily_backlog(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, star: str = ""
) -> DataFrame:
    """Overwrite Gold ``fact_daily_backlog`` with the unshipped backlog per day and category.

    A line is open from its order date through the day before it ships, if both dates are valid.
    """
    inputs = report_inputs(spark, source_dir, star)
    ship_date = col("ship_date")
    lines = (
        inputs.dated_lines(MIN_SALES_DATE, MAX_SALES_DATE)
        .filter((ship_date > col("order_date")) & (ship_date <= MAX_SALES_DATE))
        .select(
            "product_key",
            "order_num",
            "order_date",
            "ship_date",
            "quantity",
            "sales_amount",
        )
    )
    backlog = daily_backlog(
        lookup_join(lines, inputs.products("category"), "product_key")
    )
    return Lake(spark, lake_dir).replace(GOLD, "fact_daily_backlog", backlog)
