"""Generate gapless surrogate keys that are stable across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, trim
from pyspark.sql.types import LongType, StructField, StructType

from starwright.functions.text import non_empty
from starwright.incremental.deliveries import get_arrival_years, filter_by_arrival_year
from starwright.operators.numbering import add_row_number
from starwright.plans import catalog
from starwright.plans.customers import customer_ids
from starwright.session import run_concurrently
from starwright.sources.lake import GOLD, LOAD_ID, Lake
from starwright.sources.tables import SourceTables, Tables


def get_next_surrogate_key(existing: DataFrame | None, surrogate_key: str) -> int:
    """Return the maximum surrogate key plus one, or 1 if the table is missing or empty."""
    return (
        1
        if existing is None
        else (existing.agg(F.max(surrogate_key)).first()[0] or 0) + 1
    )


def extend_key_map(
    lake: Lake, table: str, entries: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Assign surrogate keys to new entries, append them to the key map, and return the full map.

    The key map is append-only, and the operation is idempotent.
    """
    schema = StructType([StructField(surrogate_key, LongType()), *entries.schema])
    existing = lake.read_loads(GOLD, table, schema) if lake.has(GOLD, table) else None
    first_key = get_next_surrogate_key(existing, surrogate_key)
    new_entries = (
        entries
        if existing is None
        else entries.join(existing, natural_key, "left_anti")
    )
    # Use the first new key as the load ID to avoid overwriting an earlier load.
    lake.add_load(
        GOLD,
        table,
        add_row_number(new_entries, [natural_key], surrogate_key, first_key),
        first_key,
    )
    return lake.read_loads(GOLD, table, schema).drop(LOAD_ID)


def update_key_maps(lake: Lake, sources: Tables, *dimension_names: str) -> Tables:
    """Update the stored key maps for the given catalog dimensions (all by default).

    The keys initially match the catalog's, but don't shift when a new business key sorts between
    existing ones. Incremental fact tables rely on this because existing rows are never rekeyed.
    """

    def update_key_map(name: str) -> DataFrame:
        dimension = catalog.DIMENSIONS[name]
        entries = catalog.business_keys(sources, name)
        return extend_key_map(
            lake, f"{name}_keys", entries, dimension.business_key, dimension.surrogate
        )

    return run_concurrently(
        lake.spark, update_key_map, dimension_names or catalog.DIMENSIONS
    )


def surrogate_key_dense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign keys 1 to n by ascending order number, regardless of input partitioning."""
    lines = SourceTables(spark, source_dir)["crm_sales_details"]
    orders = (
        lines.groupBy(non_empty(trim("sls_ord_num")).alias("order_num"))
        .agg(count("*").alias("line_count"))
        .dropna(subset=["order_num"])
    )
    keyed_orders = add_row_number(orders, ["order_num"], "order_key")
    return keyed_orders.select("order_num", "order_key", "line_count")


def surrogate_key_stable(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the customer key map with one load per arrival year, preserving existing keys.

    This keeps the fact rows from earlier loads valid.
    """
    lake = Lake(spark, lake_dir)
    crm = SourceTables(spark, source_dir)["crm_cust_info"]
    for year in get_arrival_years(crm):
        entries = customer_ids(filter_by_arrival_year(crm, year)).withColumn(
            "load_year", lit(year)
        )
        key_map = extend_key_map(
            lake, "customer_key_map", entries, "customer_id", "customer_key"
        )
    return key_map.select("customer_id", "customer_key", "load_year")
