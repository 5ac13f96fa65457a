"""Resolve one salesperson and discount per order, and repair inconsistent order-line measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, try_divide, try_mod, when

from starwright.functions.text import trim_columns
from starwright.operators.winners import greatest_per_key
from starwright.plans.silver import clean_discounts, clean_salespeople
from starwright.sources.tables import ARRIVED_AT, SourceTables, Tables


def current_salespeople(sources: Tables) -> DataFrame:
    """Deduplicate salespeople by id and apply the catalog's column names."""
    cleaned = clean_salespeople(sources["marketing_salesperson"])
    deduplicated = greatest_per_key(
        cleaned, ["salesperson_id"], ["name", "region", "email"]
    )
    return deduplicated.withColumnRenamed("name", "salesperson_name")


def current_discounts(sources: Tables) -> DataFrame:
    """Deduplicate discounts by id, active or not, and apply the catalog's column names."""
    cleaned = clean_discounts(sources["marketing_discount_info"])
    order_by = ["description", "discount_percent", "active"]
    return greatest_per_key(cleaned, ["discount_id"], order_by).withColumnsRenamed(
        {"description": "discount_description", "active": "discount_active"}
    )


def latest_assignments(bridge: DataFrame, id_col: str) -> DataFrame:
    """Return the latest non-null ``id_col`` per order, even if its dimension lacks that id."""
    assignments = bridge.select(
        trim("sls_ord_num").alias("order_num"), ARRIVED_AT, *trim_columns(id_col)
    )
    non_null = assignments.dropna(subset=[id_col])
    return greatest_per_key(non_null, ["order_num"], [ARRIVED_AT, id_col]).drop(
        ARRIVED_AT
    )


def order_salespeople(sources: Tables) -> DataFrame:
    """Return the latest ``salesperson_id`` for each assigned order."""
    return latest_assignments(sources["marketing_salesperson_sales"], "salesperson_id")


def order_discounts(sources: Tables) -> DataFrame:
    """Return the latest ``discount_id`` for each discounted order."""
    return latest_assignments(sources["marketing_sales_discount"], "discount_id")


def repair_measures(lines: DataFrame) -> DataFrame:
    """Recompute an invalid quantity, price or amount from the other two, if both are positive.

    Quantity and price take precedence over the amount. ``repair`` names the measure that was
    changed, or is ``none`` or ``impossible``.
    """
    quantity = col("sls_quantity")
    price = col("sls_price").cast("double")
    amount = col("sls_sales").cast("double")
    repair_type = (
        when((quantity > 0) & (price > 0) & (amount == quantity * price), "none")
        .when((quantity > 0) & (price > 0), "amount")
        .when((quantity > 0) & (amount > 0), "price")
        .when((price > 0) & (amount > 0) & (try_mod(amount, price) == 0), "quantity")
        .otherwise("impossible")
    )
    repair_rules = {
        "quantity": ("quantity", quantity, try_divide(amount, price).try_cast("int")),
        "price": ("price", price, try_divide(amount, quantity)),
        "sales_amount": ("amount", amount, quantity * price),
    }
    return lines.withColumn("repair", repair_type).select(
        trim("sls_ord_num").alias("order_num"),
        trim("sls_prd_key").alias("product_key"),
        *(
            when(col("repair") == label, derived).otherwise(original).alias(name)
            for name, (label, original, derived) in repair_rules.items()
        ),
        "repair",
    )


def repair_sales_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair order lines so measures are positive and amount = quantity x price, where possible."""
    return repair_measures(SourceTables(spark, source_dir)["crm_sales_details"])
