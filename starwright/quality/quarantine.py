"""Quarantine invalid order lines with their failure reasons instead of failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from starwright.defaults import MIN_SALES_DATE, MAX_SALES_DATE
from starwright.operators.frames import union_by_name
from starwright.operators.joins import flag_missing_keys
from starwright.plans.customers import customer_ids
from starwright.plans.products import product_codes
from starwright.plans.silver import clean_sales
from starwright.quality.rules import AmountIsProduct, DatesWithin, NotBefore
from starwright.sources.lake import SILVER, Lake
from starwright.sources.tables import SourceTables, Tables

# The two tables are partitions of the same directory, so a single pass writes both.
SCREENED_TABLE = "sales_screened"
ACCEPTED = f"{SCREENED_TABLE}/verdict=accepted"
QUARANTINE = f"{SCREENED_TABLE}/verdict=quarantine"

LINE_RULES = {
    "date_range": DatesWithin(
        ["order_date", "ship_date", "due_date"], MIN_SALES_DATE, MAX_SALES_DATE
    ),
    "date_order": NotBefore("order_date", ["ship_date", "due_date"]),
    "measures": AmountIsProduct("sales_amount", "quantity", "price"),
}


def flag_orphan_lines(lines: DataFrame, sources: Tables) -> DataFrame:
    """Flag the cleaned lines whose customer or product is missing from the CRM."""
    parent_keys = {
        "customer_id": customer_ids(sources["crm_cust_info"]),
        "product_key": product_codes(sources["crm_prd_info"]),
    }
    return flag_missing_keys(lines, parent_keys).toDF(
        *lines.columns, "missing_customer", "missing_product"
    )


def with_quarantine_reasons(lines: DataFrame, sources: Tables) -> DataFrame:
    """Add ``reasons``: the comma-separated rules that a cleaned line violates, empty if none."""
    failure_conditions = {name: rule.broken() for name, rule in LINE_RULES.items()}
    failure_conditions |= {
        "customer": col("missing_customer"),
        "product": col("missing_product"),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return flag_orphan_lines(lines, sources).select(
        *lines.columns, reasons.alias("reasons")
    )


def quarantine_lines(lines: DataFrame, sources: Tables, lake: Lake) -> Tables:
    """Write each cleaned line to exactly one of the ``ACCEPTED`` and ``QUARANTINE`` tables."""
    status = when(col("reasons") == "", "accepted").otherwise("quarantine")
    classified_lines = with_quarantine_reasons(lines, sources).withColumn(
        "verdict", status
    )
    stored_lines = lake.replace(SILVER, SCREENED_TABLE, classified_lines, "verdict")
    return {
        ACCEPTED: stored_lines.filter("verdict = 'accepted'").drop(
            "verdict", "reasons"
        ),
        QUARANTINE: stored_lines.filter("verdict = 'quarantine'").drop("verdict"),
    }


def dq_quarantine_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Split the order lines into accepted and quarantine tables, and return each line's status."""
    sources = SourceTables(spark, source_dir)
    lines = clean_sales(sources["crm_sales_details"])
    return union_by_name(
        quarantine_lines(lines, sources, Lake(spark, lake_dir)).values()
    ).select(
        "order_num",
        "product_key",
        "customer_id",
        "order_date",
        "sales_amount",
        col("reasons").isNull().alias("accepted"),
        coalesce("reasons", lit("")).alias("reasons"),
    )


def dq_orphan_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the order lines that would load into the fact table with no customer or product match.

    Their amounts are missing from every report by customer or product.
    """
    sources = SourceTables(spark, source_dir)
    lines = clean_sales(sources["crm_sales_details"]).select(
        "order_num", "customer_id", "product_key", "sales_amount"
    )
    is_orphan = col("missing_customer") | col("missing_product")
    return flag_orphan_lines(lines, sources).filter(is_orphan)
