"""Product history: validity period repair, current versions and as-of lookups.

Source end dates often precede their start dates or close the latest version, so this module relies
on start dates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lead, lit, trim

from starwright.functions.text import category_code, without_spaces
from starwright.operators.joins import lookup_join
from starwright.operators.versions import as_of_join
from starwright.operators.winners import greatest_per_key
from starwright.plans.silver import (
    clean_categories,
    clean_product_versions,
    clean_sales,
)
from starwright.sources.tables import SourceTables, Tables

# The current version has the latest start date; the remaining raw columns are tie-breakers.
VERSION_RANKING = (
    "prd_start_dt",
    "prd_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
)


def product_codes(versions: DataFrame) -> DataFrame:
    """Return the distinct non-null product keys across all CRM product versions."""
    return versions.select(trim("prd_key").alias("product_key")).dropna().distinct()


def repair_validity(versions: DataFrame) -> DataFrame:
    """End each version the day before the product's next distinct start; the latest stays open."""
    period_keys = ["product_key", "start_date"]
    versions = clean_product_versions(versions).select(
        "product_id", *period_keys, col("end_date").alias("source_end_date")
    )
    # Windowing over distinct start dates caps each partition at one row per day, even for hot keys.
    next_start = lead("start_date").over(
        Window.partitionBy("product_key").orderBy("start_date")
    )
    end_dates = (
        versions.select(period_keys)
        .dropna()
        .distinct()
        .withColumn("end_date", next_start - 1)
    )
    is_changed = ~col("end_date").eqNullSafe(col("source_end_date"))
    return lookup_join(versions, end_dates, period_keys).select(
        *versions.columns, "end_date", is_changed.alias("changed")
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each product key, defaulting a null cost to 0."""
    latest = greatest_per_key(
        versions.withColumn("product_key", trim("prd_key")),
        ["product_key"],
        VERSION_RANKING,
        count_as="version_count",
    )
    return latest.select(
        "product_key",
        col("prd_id").alias("product_id"),
        trim("prd_nm").alias("product_name"),
        coalesce(col("prd_cost").cast("double"), lit(0.0)).alias("product_cost"),
        col("prd_cost").isNull().alias("cost_defaulted"),
        without_spaces("prd_line").alias("product_line"),
        col("prd_start_dt").alias("start_date"),
        "version_count",
    )


def current_products(sources: Tables) -> DataFrame:
    """Return one row per product with at most one category, using the catalog's column names."""
    category_cols = ["category", "subcategory", "maintenance"]
    categories = greatest_per_key(
        clean_categories(sources["erp_px_cat_info"]), ["category_id"], category_cols
    )
    products = current_versions(sources["crm_prd_info"]).withColumn(
        "category_id", category_code("product_key")
    )
    return lookup_join(products, categories, "category_id").select(
        "product_id",
        col("product_key").alias("product_number"),
        "product_name",
        "category_id",
        *category_cols,
        col("product_cost").alias("cost"),
        "product_line",
        "start_date",
    )


def product_attributes(sources: Tables, *attributes: str) -> DataFrame:
    """Select attributes of ``current_products``, with ``product_key`` for joining order lines."""
    join_key = col("product_number").alias("product_key")
    return current_products(sources).select(join_key, *attributes)


def with_valid_version(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the id, start date and unit cost of the product version valid on the order date."""
    costs = greatest_per_key(
        clean_product_versions(versions),
        ["product_key", "start_date"],
        ["product_id", "product_cost"],
    ).select(
        "product_key",
        "product_id",
        col("start_date").alias("version_start"),
        col("product_cost").alias("unit_cost"),
    )
    return as_of_join(
        lines, costs, "product_key", at="order_date", since="version_start"
    )


def product_validity_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute every product version's end date and flag those that differ from the source."""
    return repair_validity(SourceTables(spark, source_dir)["crm_prd_info"])


def product_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current version of every product, even if the source has end-dated it."""
    return current_versions(SourceTables(spark, source_dir)["crm_prd_info"])


def fact_product_version_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every order line with its product version and cost as of the order date."""
    sources = SourceTables(spark, source_dir)
    lines = clean_sales(sources["crm_sales_details"])
    return with_valid_version(
        lines.select("order_num", "product_key", "order_date"), sources["crm_prd_info"]
    )
