"""Monitor source deliveries for daily volume anomalies and duplicate order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    weekday,
    when,
)

from starwright.defaults import RUN_DATE
from starwright.functions.numbers import total
from starwright.operators.frames import union_by_name
from starwright.plans.silver import clean_sales
from starwright.sources.tables import (
    ARRIVED_AT,
    FULL_SNAPSHOT_TABLES,
    SOURCE_COLUMNS,
    SourceTables,
    Tables,
)


def daily_volumes(tables: Tables, run_date: date) -> DataFrame:
    """Count rows per table and day, from first arrival to the later of run date and last arrival."""
    arrival_date = col(ARRIVED_AT).cast("date").alias("arrival_date")
    daily_counts = (
        union_by_name(
            df.select(lit(name).alias("table_name"), arrival_date)
            for name, df in tables.items()
        )
        .groupBy("table_name", "arrival_date")
        .count()
    )
    next_arrival = lead("arrival_date").over(
        Window.partitionBy("table_name").orderBy("arrival_date")
    )
    end_date = greatest("arrival_date", lit(run_date))
    date_range = sequence("arrival_date", coalesce(next_arrival - 1, end_date))
    return (
        daily_counts.withColumn("days", date_range)
        .select(
            "table_name", "count", posexplode("days").alias("silence", "arrival_date")
        )
        .withColumn("row_count", when(col("silence") == 0, col("count")).otherwise(0))
        .drop("count", "silence")
    )


def flag_volume_anomalies(
    volumes: DataFrame, weeks: int, tolerance: float, fewest_rows: int
) -> DataFrame:
    """Compare each day's row count with a rolling baseline for the same weekday.

    The baseline, ``usual_rows``, is the mean of that weekday's previous ``weeks`` deliveries.
    A day is ``low`` or ``high`` if it deviates by more than a factor of ``tolerance``, ``missing``
    if no rows arrived, and ``unjudged`` if the baseline is null or below ``fewest_rows``. Empty
    days are excluded from the baseline, so an outage doesn't lower it.
    """
    weekday_window = Window.partitionBy("table_name", weekday("arrival_date"))
    row_count = col("row_count")
    baseline = col("usual_rows")
    delivery_window = Window.partitionBy(
        "table_name", weekday("arrival_date"), row_count > 0
    )
    rolling_avg = avg(when(row_count > 0, row_count)).over(
        delivery_window.orderBy("arrival_date").rowsBetween(1 - weeks, 0)
    )
    preceding_window = weekday_window.orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    status = (
        when(baseline.isNull() | (baseline < fewest_rows), "unjudged")
        .when(row_count == 0, "missing")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("ok")
    )
    return (
        volumes.withColumn("usual_rows", rolling_avg)
        .withColumn(
            "usual_rows", last(baseline, ignorenulls=True).over(preceding_window)
        )
        .withColumn("status", status)
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the (order, product) pairs that appear in more than one cleaned line.

    ``kind`` is ``copy`` if the lines are exact duplicates, and ``correction`` if they differ.
    """
    version_count = count("*")
    row_count = F.sum("count")
    return (
        lines.filter((col("order_num") != "") & (col("product_key") != ""))
        .groupBy(lines.columns)
        .count()
        .groupBy("order_num", "product_key")
        .agg(
            row_count.alias("row_count"),
            version_count.alias("state_count"),
            when(version_count == 1, "copy").otherwise("correction").alias("kind"),
            total(col("sales_amount") * col("count")).alias("sales_amount"),
        )
        .filter(col("row_count") > 1)
    )


def dq_arrival_volume(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    weeks: int = 4,
    tolerance: float = 2.0,
    fewest_rows: int = 10,
) -> DataFrame:
    """Flag the days on which a source delivered no rows, or an unusually high or low volume.

    The date range extends to the run date, so a feed that has stopped stays ``missing``.
    """
    sources = SourceTables(spark, source_dir)
    incremental_tables = {
        name: sources[name]
        for name in SOURCE_COLUMNS
        if name not in FULL_SNAPSHOT_TABLES
    }
    return flag_volume_anomalies(
        daily_volumes(incremental_tables, run_date), weeks, tolerance, fewest_rows
    )


def dq_repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the order lines delivered more than once, which the fact table double-counts."""
    return find_duplicate_lines(
        clean_sales(SourceTables(spark, source_dir)["crm_sales_details"])
    )
