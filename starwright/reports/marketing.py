"""Sales by salesperson, region and discount campaign.

These are assigned per order, so lines are first aggregated to order grain. This avoids distinct
counts and reduces even a very large order to a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rank, try_divide, when

from starwright.functions.text import non_empty
from starwright.operators.joins import flag_missing_keys
from starwright.plans.orders import current_salespeople
from starwright.plans.silver import clean_bridge
from starwright.reports.inputs import SourceInputs, report_inputs
from starwright.reports.lines import line_count, order_lines, sum_columns
from starwright.sources.tables import SourceTables

MEASURES = ("line_count", "order_count", "sales_amount")


def totals_by_assignment(
    lines: DataFrame, assignments: DataFrame, *period_cols: str
) -> DataFrame:
    """Aggregate ``MEASURES`` by period and assigned id; unassigned orders get a null id."""
    _, id_col = assignments.columns
    return (
        lines.groupBy("order_num", *period_cols)
        .agg(line_count(), *sum_columns("sales_amount"))
        .join(assignments, "order_num", "left")
        .groupBy(*period_cols, id_col)
        .agg(
            count(non_empty("order_num")).alias("order_count"),
            *sum_columns("line_count", "sales_amount"),
        )
    )


def yearly_salesperson_totals(lines: DataFrame, inputs: SourceInputs) -> DataFrame:
    """Aggregate ``MEASURES`` by year and salesperson; matched ids get attributes and ``known``."""
    salespeople = inputs.dimension("dim_salesperson").withColumn("known", lit(True))
    totals = totals_by_assignment(
        lines, inputs.assignments("dim_salesperson"), "order_year"
    )
    return totals.join(salespeople, "salesperson_id", "left")


def sales_by_region(yearly_totals: DataFrame) -> DataFrame:
    """Roll up ``yearly_salesperson_totals`` by region, which is null for unknown salespeople."""
    salesperson_count = count("known").alias("salesperson_count")
    return yearly_totals.groupBy("order_year", "region").agg(
        salesperson_count, *sum_columns(*MEASURES)
    )


def rank_within_regions(yearly_totals: DataFrame) -> DataFrame:
    """Return each known salesperson's yearly regional rank and share of ``yearly_salesperson_totals``."""
    # Each window partition has one row per salesperson, regardless of sales volume.
    region_window = Window.partitionBy("order_year", "region")
    return yearly_totals.filter("known").select(
        "order_year",
        "salesperson_id",
        "salesperson_name",
        "region",
        "order_count",
        "sales_amount",
        rank().over(region_window.orderBy(desc("sales_amount"))).alias("region_rank"),
        try_divide("sales_amount", F.sum("sales_amount").over(region_window)).alias(
            "region_share"
        ),
    )


def sales_by_discount(totals: DataFrame, discounts: DataFrame) -> DataFrame:
    """Sum ``totals_by_assignment`` per discount, used or not, with its cost if the percent is valid."""
    percent = col("discount_percent")
    discount_amount = when(percent.between(0, 100), col("sales_amount") * percent / 100)
    return (
        totals.withColumnRenamed("discount_id", "assigned_id")
        .join(discounts, col("assigned_id") == col("discount_id"), "full")
        .groupBy("discount_id", "discount_percent", "discount_active")
        .agg(*sum_columns(*MEASURES))
        .withColumn("discount_amount", discount_amount)
    )


def allocate_sales_credit(
    lines: DataFrame, bridge: DataFrame, salespeople: DataFrame
) -> DataFrame:
    """Return the total sales of each salesperson's orders and their evenly split credit for them.

    ``credited_amount`` sums to total sales; orders with no known salesperson get a null id.
    """
    assignments = (
        flag_missing_keys(
            bridge, {"salesperson_id": salespeople.select("salesperson_id")}
        )
        .filter(~col("missing_salesperson_id"))
        .select("order_num", "salesperson_id")
        .distinct()
    )
    order_num = non_empty("order_num")
    amount = col("sales_amount")
    # There is one row per order and salesperson, so headcount bounds the window partition size.
    return (
        lines.groupBy("order_num")
        .agg(*sum_columns("sales_amount"))
        .join(assignments, "order_num", "left")
        .withColumn("team_size", count("*").over(Window.partitionBy("order_num")))
        .groupBy("salesperson_id")
        .agg(
            count(order_num).alias("order_count"),
            count(when(col("team_size") > 1, order_num)).alias("shared_orders"),
            F.sum(amount).alias("touched_amount"),
            F.sum(amount / col("team_size")).alias("credited_amount"),
        )
    )


def report_sales_by_region(
    spark: SparkSession, source_dir: str, star: str = ""
) -> DataFrame:
    """Report yearly sales by the region of the assigned salesperson."""
    inputs = report_inputs(spark, source_dir, star)
    return sales_by_region(yearly_salesperson_totals(inputs.lines(), inputs))


def report_salesperson_ranking(
    spark: SparkSession, source_dir: str, star: str = ""
) -> DataFrame:
    """Rank salespeople by yearly sales within their region, with their share of regional sales."""
    inputs = report_inputs(spark, source_dir, star)
    return rank_within_regions(yearly_salesperson_totals(inputs.dated_lines(), inputs))


def report_sales_by_discount(
    spark: SparkSession, source_dir: str, star: str = ""
) -> DataFrame:
    """Report usage and cost per discount campaign; sales with no known discount get a null id."""
    inputs = report_inputs(spark, source_dir, star)
    totals = totals_by_assignment(inputs.lines(), inputs.assignments("dim_discount"))
    return sales_by_discount(totals, inputs.dimension("dim_discount"))


def report_salesperson_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each order's credit among all its salespeople; other reports credit only the latest."""
    sources = SourceTables(spark, source_dir)
    bridge = clean_bridge(sources["marketing_salesperson_sales"])
    return allocate_sales_credit(
        order_lines(sources), bridge, current_salespeople(sources)
    )
