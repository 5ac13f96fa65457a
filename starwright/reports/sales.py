"""Sales over time and across the dimensions of the star schema.

Where the measures allow, lines are pre-aggregated by the join key before joining a dimension, so a
hot key such as a best-selling product or a walk-in customer account is reduced to a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    try_divide,
    when,
    year,
)

from starwright.defaults import MIN_SALES_DATE, MAX_SALES_DATE
from starwright.functions.dates import month_index
from starwright.operators.joins import lookup_join
from starwright.reports.inputs import report_inputs
from starwright.reports.lines import line_count, order_count, sum_columns
from starwright.sources.lake import GOLD, Lake
from starwright.sources.scratch import materialize


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate lines, orders, buyers, units and sales by order month (null for undated lines)."""
    return lines.groupBy("order_month").agg(
        line_count(),
        order_count(),
        count_distinct("customer_id").alias("customer_count"),
        *sum_columns("quantity", "sales_amount"),
    )


def sales_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return totals and share of overall sales per product ``category`` and ``subcategory``."""
    lines = lines.select("product_key", "order_num", "quantity", "sales_amount")
    totals = materialize(
        lookup_join(lines, products, "product_key")
        .groupBy("category", "subcategory")
        .agg(line_count(), order_count(), *sum_columns("quantity", "sales_amount"))
    )
    total_sales = totals.agg(F.sum("sales_amount")).scalar()
    return totals.withColumn("sales_share", try_divide("sales_amount", total_sales))


def sales_cube(
    lines: DataFrame, categories: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build the sales cube over order year, product ``category`` and customer ``country``.

    ``rollup_level`` is a bitmask of rolled-up dimensions: 4 for year, 2 for category, 1 for country.
    """
    lines = lines.select("product_key", "customer_id", "order_year", "sales_amount")
    dims = ["order_year", "category"]
    measures = ["line_count", "sales_amount"]

    # Each customer has one country, so customer counts are additive across countries. Customers
    # only need deduplicating within the four grouping sets of year and category.
    customer_cols = ["customer_id", "country"]
    grouping_sets = [
        customer_cols + cols for cols in (dims, ["order_year"], ["category"], [])
    ]
    level = grouping("order_year") * 4 + grouping("category") * 2
    customer_totals = (
        lookup_join(lines, categories, "product_key")
        .groupBy("customer_id", *dims)
        .agg(line_count(), *sum_columns("sales_amount"))
        .join(countries, "customer_id", "left")
        .groupingSets(grouping_sets, *customer_cols, *dims)
        .agg(level.alias("level"), *sum_columns(*measures))
    )
    group_cols = ["level", *dims]
    return (
        customer_totals.groupBy(*group_cols, "country")
        .agg(count("customer_id").alias("customer_count"), *sum_columns(*measures))
        .groupingSets([[*group_cols, "country"], group_cols], *group_cols, "country")
        .agg(
            grouping("country").alias("all_countries"),
            *sum_columns("customer_count", *measures),
        )
        .select(
            (col("level") + col("all_countries")).alias("rollup_level"),
            *dims,
            "country",
            "line_count",
            "customer_count",
            "sales_amount",
        )
    )


def sales_growth(dated_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly sales per ``product_line``. Prior periods use calendar, not row, offsets."""
    monthly_totals = (
        dated_lines.groupBy("product_key", "order_month")
        .agg(*sum_columns("sales_amount"))
        .join(products, "product_key", "left")
        .groupBy("product_line", "order_month")
        .agg(*sum_columns("sales_amount"))
    )
    month_window = Window.partitionBy("product_line").orderBy(
        month_index("order_month")
    )
    ytd_window = Window.partitionBy("product_line", year("order_month")).orderBy(
        "order_month"
    )
    prior_period_sales = {
        name: F.sum("sales_amount").over(month_window.rangeBetween(-months, -months))
        for name, months in {"previous_month": 1, "previous_year": 12}.items()
    }
    return monthly_totals.withColumns(prior_period_sales).select(
        *monthly_totals.columns,
        F.sum("sales_amount").over(ytd_window).alias("year_to_date"),
        *prior_period_sales,
        try_divide("sales_amount", "previous_year").alias("yearly_ratio"),
    )


def shipping_times(dated_lines: DataFrame) -> DataFrame:
    """Compute order-to-ship lead times per order month. Implausible dates are treated as null.

    The percentiles are exact: they come from a histogram of whole days, whose size is bounded by
    the date range.
    """

    def null_if_out_of_range(name: str) -> Column:
        return when(col(name).between(MIN_SALES_DATE, MAX_SALES_DATE), col(name))

    ship_date = when(
        null_if_out_of_range("ship_date") >= col("order_date"), col("ship_date")
    )
    histogram = dated_lines.groupBy(
        "order_month", datediff(ship_date, "order_date").alias("days")
    ).agg(
        line_count(),
        count(ship_date).alias("shipped_lines"),
        count_if(ship_date > null_if_out_of_range("due_date")).alias(
            "shipped_after_due"
        ),
    )
    month_window = Window.partitionBy("order_month")
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("shipped_lines").over(month_window.orderBy("days")),
            "in_month": F.sum("shipped_lines").over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("in_month") * percent, col("days"))
        )

    total_days = F.sum(col("days") * col("shipped_lines"))
    return cumulative_histogram.groupBy("order_month").agg(
        *sum_columns("line_count", "shipped_lines", "shipped_after_due"),
        try_divide(total_days, F.sum("shipped_lines")).alias("average_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def report_sales_monthly(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, star: str = ""
) -> DataFrame:
    """Overwrite Gold ``report_sales_monthly`` with monthly lines, orders, buyers, units and sales."""
    monthly_totals = monthly_sales(report_inputs(spark, source_dir, star).lines())
    return Lake(spark, lake_dir).replace(GOLD, "report_sales_monthly", monthly_totals)


def report_sales_by_category(
    spark: SparkSession, source_dir: str, star: str = ""
) -> DataFrame:
    """Report sales and their share of the total by product category and subcategory."""
    inputs = report_inputs(spark, source_dir, star)
    return sales_by_category(inputs.lines(), inputs.products("category", "subcategory"))


def report_sales_cube(
    spark: SparkSession, source_dir: str, star: str = ""
) -> DataFrame:
    """Report sales for every combination of year, category and country, with all subtotals."""
    inputs = report_inputs(spark, source_dir, star)
    countries = inputs.dimension("dim_customers").select("customer_id", "country")
    return sales_cube(inputs.lines(), inputs.products("category"), countries)


def report_sales_growth(
    spark: SparkSession, source_dir: str, star: str = ""
) -> DataFrame:
    """Report monthly sales per product line with prior-month, prior-year and year-to-date sales."""
    inputs = report_inputs(spark, source_dir, star)
    return sales_growth(inputs.dated_lines(), inputs.products("product_line"))


def report_shipping_times(
    spark: SparkSession, source_dir: str, star: str = ""
) -> DataFrame:
    """Report shipping lead times and lines shipped after the payment due date, per order month."""
    inputs = report_inputs(spark, source_dir, star)
    return shipping_times(inputs.dated_lines(MIN_SALES_DATE, MAX_SALES_DATE))
