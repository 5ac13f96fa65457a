"""Late-arriving dimension handling for customers whose orders precede their CRM record.

To load order lines without delay, the dimension gets a placeholder row (inferred member) with a
permanent surrogate key. The CRM record backfills it later, so stored fact rows need no updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from starwright.functions.numbers import total
from starwright.incremental.customers import (
    RECORD_COLUMN,
    to_customer_records,
    with_customer_attributes,
)
from starwright.incremental.deliveries import get_arrival_years, filter_by_arrival_year
from starwright.incremental.keys import get_next_surrogate_key
from starwright.operators.frames import union_by_name
from starwright.operators.joins import lookup_join
from starwright.plans.silver import clean_sales
from starwright.sources.lake import GOLD, LOAD_ID, Lake
from starwright.sources.tables import SourceTables
from starwright.sources.versioned import MergeRule, VersionedTable

DIMENSION = "dim_customers_inferred"
LINES = "fact_sales_inferred"


def get_dimension_table(lake: Lake) -> VersionedTable:
    """Return the customer dimension table, including placeholders."""
    return VersionedTable(
        lake, GOLD, DIMENSION, MergeRule(["customer_id"], _merge_customer_records)
    )


def update_dimension(
    lake: Lake, crm: DataFrame, lines: DataFrame, load_id: int
) -> DataFrame:
    """Upsert a batch of CRM records into the dimension and add placeholders for unknown customers.

    Each row tracks the load that inserted it and the first load that supplied its CRM record.
    """
    table = get_dimension_table(lake)
    records = to_customer_records(crm).withColumn("completed_by", lit(load_id))
    order_customer_ids = lines.select("customer_id").dropna().distinct()
    updates = union_by_name([records, order_customer_ids]).withColumns(
        {"added_by": lit(load_id), "customer_sk": lit(None).cast("bigint")}
    )
    # Gaps are allowed, so tasks generate keys independently; the keys become stable once written.
    # Existing customers keep their key because the merge takes the minimum.
    new_key = (
        get_next_surrogate_key(table.read(), "customer_sk")
        + monotonically_increasing_id()
    )
    table.merge(_merge_customer_records(updates).withColumn("customer_sk", new_key))
    return table.read()


def _merge_customer_records(rows: DataFrame) -> DataFrame:
    min_exprs = (
        F.min(name).alias(name) for name in ("customer_sk", "added_by", "completed_by")
    )
    merged = rows.groupBy("customer_id").agg(
        *min_exprs, F.max(RECORD_COLUMN).alias(RECORD_COLUMN)
    )
    return with_customer_attributes(merged).withColumn(
        "is_placeholder", col(RECORD_COLUMN).isNull()
    )


def load_batch(
    lake: Lake, crm: DataFrame, lines: DataFrame, load_id: int
) -> tuple[DataFrame, DataFrame]:
    """Load raw CRM records, then raw order lines. Return the full dimension and fact tables."""
    lines = clean_sales(lines)
    dimension = update_dimension(lake, crm, lines, load_id)
    key_map = dimension.select("customer_id", "customer_sk")
    fact = lookup_join(lines, key_map, "customer_id").drop("customer_id")
    lake.add_load(GOLD, LINES, fact, load_id)
    return dimension, lake.read_loads(GOLD, LINES, fact.schema)


def build_placeholder_history(dimension: DataFrame, lines: DataFrame) -> DataFrame:
    """Return customers inserted as placeholders, with total and early-arriving line counts."""

    def is_unresolved_at(load_id_col: str) -> Column:
        return col("completed_by").isNull() | (col(load_id_col) < col("completed_by"))

    return (
        dimension.filter(is_unresolved_at("added_by"))
        .join(lines.groupBy("customer_sk", LOAD_ID).count(), "customer_sk")
        .groupBy("customer_id", "added_by", "completed_by")
        .agg(
            total(when(is_unresolved_at(LOAD_ID), col("count"))).alias("early_lines"),
            F.sum("count").alias("line_count"),
        )
    )


def late_arriving_customers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load customers and order lines by year, and return the customers that needed a placeholder.

    ``inferred_year`` is the load that created the placeholder and ``resolved_year`` the load that
    resolved it, if any. ``early_lines`` counts the order lines loaded while it was unresolved.
    """
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir)
    crm = sources["crm_cust_info"]
    lines = sources["crm_sales_details"]
    for year in get_arrival_years(crm, lines):
        tables = load_batch(
            lake,
            filter_by_arrival_year(crm, year),
            filter_by_arrival_year(lines, year),
            year,
        )
    return build_placeholder_history(*tables).withColumnsRenamed(
        {"added_by": "inferred_year", "completed_by": "resolved_year"}
    )
