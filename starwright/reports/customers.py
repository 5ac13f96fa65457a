"""Customer reports: sales by demographics, customer value and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
    year,
)

from starwright.defaults import MIN_BIRTH_DATE, RUN_DATE
from starwright.functions.dates import month_index, month_start, text_date
from starwright.functions.text import non_empty
from starwright.operators.numbering import rank_descending
from starwright.reports.inputs import report_inputs
from starwright.reports.lines import line_count, order_count, order_lines, sum_columns
from starwright.sources.tables import SourceTables


def sales_by_demographics(
    lines: DataFrame, customers: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate sales by the demographic attributes of ``current_customers``.

    An out-of-range birth date gives a null birth decade.
    """
    birth_year = when(
        col("birthdate").between(MIN_BIRTH_DATE, run_date), year("birthdate")
    )
    demographics = customers.withColumns(
        {"birth_decade": birth_year - birth_year % 10, "known": lit(True)}
    )
    return (
        lines.groupBy("customer_id")
        .agg(line_count(), *sum_columns("sales_amount"))
        .join(demographics, "customer_id", "left")
        .groupBy("country", "gender", "marital_status", "birth_decade")
        .agg(
            count("known").alias("customer_count"),
            *sum_columns("line_count", "sales_amount"),
        )
    )


def customer_value(lines: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Return purchase metrics and a sales rank for each of ``customer_ids``. Ties share a rank."""
    purchase_metrics = lines.groupBy("customer_id").agg(
        order_count(),
        count_distinct(non_empty("product_key")).alias("product_count"),
        *sum_columns("sales_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customers = (
        customer_ids.join(purchase_metrics, "customer_id", "left")
        .fillna(0, ["order_count", "product_count", "sales_amount"])
        .withColumn("average_order_value", try_divide("sales_amount", "order_count"))
    )
    return rank_descending(customers, "sales_amount", "customer_id", "sales_rank")


def customer_cohorts(crm_customers: DataFrame) -> DataFrame:
    """Derive each customer's ``cohort_month`` from their earliest parseable creation date, if any."""
    return (
        crm_customers.groupBy(col("cst_id").alias("customer_id"))
        .agg(month_start(F.min(text_date("cst_create_date"))).alias("cohort_month"))
        .dropna()
    )


def cohort_retention(lines: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute the share of each cohort that placed an order, by months since the cohort month."""
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return (
        lines.select("customer_id", "order_month")
        .distinct()
        .join(cohorts, "customer_id")
        .withColumn(
            "months_since", month_index("order_month") - month_index("cohort_month")
        )
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_customers")
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def report_sales_by_demographics(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, star: str = ""
) -> DataFrame:
    """Report sales by customer country, gender, marital status and birth decade."""
    inputs = report_inputs(spark, source_dir, star)
    return sales_by_demographics(
        inputs.lines(), inputs.dimension("dim_customers"), run_date
    )


def report_customer_value(
    spark: SparkSession, source_dir: str, star: str = ""
) -> DataFrame:
    """Report purchase metrics and sales rank for all CRM customers, including those with no orders."""
    inputs = report_inputs(spark, source_dir, star)
    return customer_value(
        inputs.lines(), inputs.dimension("dim_customers").select("customer_id")
    )


def report_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of each creation-month cohort that orders in that and each later month."""
    sources = SourceTables(spark, source_dir)
    return cohort_retention(
        order_lines(sources), customer_cohorts(sources["crm_cust_info"])
    )
