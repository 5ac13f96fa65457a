"""The catalog star schema: the analyst-facing version of Gold.

Each dimension has one row per business key, published column names and deterministic, gapless
surrogate keys. The fact has exactly one row per order line, so joins never fan out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_date, when

from starwright.functions.numbers import total
from starwright.operators.joins import lookup_join
from starwright.operators.numbering import assign_dense_keys, add_row_number
from starwright.operators.skew import HotKeyDetector
from starwright.plans.customers import current_customers
from starwright.plans.generations import FACT, write_key_fingerprints
from starwright.plans.orders import (
    current_discounts,
    current_salespeople,
    order_discounts,
    order_salespeople,
)
from starwright.plans.products import current_products
from starwright.plans.silver import clean_sales
from starwright.plans.transit import in_transit
from starwright.session import run_concurrently
from starwright.sources.lake import Lake, without_technical_columns
from starwright.sources.tables import SourceTables, Tables

CATALOG = "catalog"
LOAD_DATE = "dwh_load_date"

# Fact rows keep their business keys so that unmatched customers and products stay distinguishable.
LINE_CUSTOMER = "dwh_customer_id"
LINE_PRODUCT = "dwh_product_number"


@dataclass(frozen=True)
class CatalogDimension:
    """A dimension's row builder, business and surrogate keys, and the business key's source."""

    rows: Callable[[Tables], DataFrame]
    business_key: str
    surrogate: str
    source_table: str
    source_key: str

    def keys_of(self, df: DataFrame) -> DataFrame:
        """Select the business key and surrogate key columns."""
        return df.select(self.business_key, self.surrogate)


DIMENSIONS = {
    "dim_customers": CatalogDimension(
        current_customers, "customer_id", "customer_key", "crm_cust_info", "cst_id"
    ),
    "dim_products": CatalogDimension(
        current_products,
        "product_number",
        "product_key",
        "crm_prd_info",
        "trim(prd_key)",
    ),
    "dim_salesperson": CatalogDimension(
        current_salespeople,
        "salesperson_id",
        "salesperson_key",
        "marketing_salesperson",
        "trim(salesperson_id)",
    ),
    "dim_discount": CatalogDimension(
        current_discounts,
        "discount_id",
        "discount_key",
        "marketing_discount_info",
        "trim(discount_id)",
    ),
}


def build_dimension(sources: Tables, name: str) -> DataFrame:
    """Build the dimension with surrogate keys 1 to n, assigned in business key order."""
    dimension = DIMENSIONS[name]
    return add_row_number(
        dimension.rows(sources), [dimension.business_key], dimension.surrogate
    )


def business_keys(sources: Tables, name: str) -> DataFrame:
    """Return the distinct non-null business keys without building the full dimension."""
    dimension = DIMENSIONS[name]
    key = F.expr(dimension.source_key).alias(dimension.business_key)
    return sources[dimension.source_table].select(key).dropna().distinct()


def dimension_keys(spark: SparkSession, sources: Tables, *names: str) -> Tables:
    """Return business-to-surrogate key lookups for the named dimensions (all by default)."""

    def build_key_lookup(name: str) -> DataFrame:
        return assign_dense_keys(
            business_keys(sources, name), DIMENSIONS[name].surrogate
        )

    return run_concurrently(spark, build_key_lookup, names or DIMENSIONS)


def order_keys(sources: Tables, key_lookups: Tables) -> DataFrame:
    """Return each order's salesperson and discount surrogate keys, so lines need only one join."""
    orders = order_salespeople(sources).join(
        order_discounts(sources), "order_num", "full"
    )
    return with_order_keys(orders, key_lookups)


def with_order_keys(orders: DataFrame, key_lookups: Tables) -> DataFrame:
    """Replace each order's salesperson and discount IDs with their surrogate keys."""
    hot_key_detector = HotKeyDetector(orders, "salesperson_id", "discount_id")
    with_salesperson = lookup_join(
        orders, key_lookups["dim_salesperson"], "salesperson_id", hot_key_detector
    )
    with_discount = lookup_join(
        with_salesperson, key_lookups["dim_discount"], "discount_id", hot_key_detector
    )
    return with_discount.drop("salesperson_id", "discount_id")


def with_surrogate_keys(
    lines: DataFrame, key_lookups: Tables, orders: DataFrame | None = None
) -> DataFrame:
    """Add the customer and product surrogate keys, and any ``order_keys``, to cleaned order lines.

    The input ``product_key`` column holds the business key and is renamed to ``product_number``.
    """
    lines = lines.withColumnRenamed("product_key", "product_number")
    lookups_by_join_key = {
        "product_number": key_lookups["dim_products"],
        "customer_id": key_lookups["dim_customers"],
    }
    if orders is not None:
        lookups_by_join_key["order_num"] = orders
    hot_key_detector = HotKeyDetector(lines, *lookups_by_join_key)
    for join_key, lookup_df in lookups_by_join_key.items():
        lines = lookup_join(lines, lookup_df, join_key, hot_key_detector)
    return lines


def build_fact(
    lines: DataFrame, key_lookups: Tables, orders: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one fact row per cleaned order line, using ``dimension_keys`` and ``order_keys``."""
    return select_fact_columns(
        in_transit(lines, lambda df: with_surrogate_keys(df, key_lookups, orders)),
        *extra_columns,
    )


def select_fact_columns(keyed_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Project cleaned order lines that have all four surrogate keys onto the fact schema."""
    return keyed_lines.select(
        col("order_num").alias("order_number"),
        "product_key",
        "customer_key",
        "order_date",
        col("ship_date").alias("shipping_date"),
        "due_date",
        "sales_amount",
        "quantity",
        "price",
        "salesperson_key",
        "discount_key",
        col("customer_id").alias(LINE_CUSTOMER),
        col("product_number").alias(LINE_PRODUCT),
        *extra_columns,
    )


def build_order_fact(
    lines: DataFrame, key_lookups: Tables, orders: DataFrame
) -> DataFrame:
    """Build one fact row per order: totals, earliest order date, latest shipping and due dates.

    ``customer_key`` is set only if all non-null customer IDs on the order's lines are the same.
    """
    customer_id_bounds = [
        F.min("customer_id").alias("customer_id"),
        F.max("customer_id").alias("other_id"),
    ]
    aggregations = {
        "order_date": F.min("order_date"),
        "shipping_date": F.max("ship_date"),
        "due_date": F.max("due_date"),
        "line_count": count("*"),
        "quantity": total("quantity"),
        "sales_amount": total("sales_amount"),
    }
    order_totals = (
        lines.filter(col("order_num") != "")
        .groupBy("order_num")
        .agg(
            *customer_id_bounds,
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .join(orders, "order_num", "left")
    )
    has_single_customer = col("customer_id") == col("other_id")
    hot_key_detector = HotKeyDetector(lines, "customer_id")
    return lookup_join(
        order_totals, key_lookups["dim_customers"], "customer_id", hot_key_detector
    ).select(
        col("order_num").alias("order_number"),
        when(has_single_customer, col("customer_key")).alias("customer_key"),
        "salesperson_key",
        "discount_key",
        *aggregations,
    )


def with_load_date(df: DataFrame) -> DataFrame:
    """Add the load date audit column."""
    return df.withColumn(LOAD_DATE, current_date())


def _write_table(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    return without_technical_columns(lake.replace(CATALOG, name, with_load_date(df)))


def _load_dimension(sources: Tables, lake: Lake, name: str) -> DataFrame:
    return _write_table(lake, name, build_dimension(sources, name))


def _load_fact(sources: Tables, lake: Lake, key_lookups: Tables) -> DataFrame:
    lines = clean_sales(sources["crm_sales_details"])
    stored_fact = _write_table(
        lake, FACT, build_fact(lines, key_lookups, order_keys(sources, key_lookups))
    )
    write_key_fingerprints(lake, CATALOG, key_lookups)
    return stored_fact


def load_catalog(sources: Tables, lake: Lake) -> Tables:
    """Overwrite the whole catalog star schema and return the stored tables."""
    dimensions = run_concurrently(
        lake.spark, lambda name: _load_dimension(sources, lake, name), DIMENSIONS
    )
    key_lookups = {
        name: dimension.keys_of(dimensions[name])
        for name, dimension in DIMENSIONS.items()
    }
    return {**dimensions, FACT: _load_fact(sources, lake, key_lookups)}


def catalog_dim_customers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog's ``dim_customers``: one row per customer, with country."""
    return _load_dimension(
        SourceTables(spark, source_dir), Lake(spark, lake_dir), "dim_customers"
    )


def catalog_dim_products(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog's ``dim_products``: one row per product, from its current version."""
    return _load_dimension(
        SourceTables(spark, source_dir), Lake(spark, lake_dir), "dim_products"
    )


def catalog_dim_salesperson(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog's ``dim_salesperson``: one row per salesperson ID."""
    sources = SourceTables(spark, source_dir)
    return _load_dimension(sources, Lake(spark, lake_dir), "dim_salesperson")


def catalog_dim_discount(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog's ``dim_discount``: one row per discount ID."""
    return _load_dimension(
        SourceTables(spark, source_dir), Lake(spark, lake_dir), "dim_discount"
    )


def catalog_fact_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog's ``fact_sales``: exactly one row per order line.

    Surrogate keys depend only on the business keys, so the dimensions need not be stored first.
    If they were built from different source data, key validation fails until they are reloaded.
    """
    sources = SourceTables(spark, source_dir)
    return _load_fact(sources, Lake(spark, lake_dir), dimension_keys(spark, sources))


def catalog_fact_orders(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog's ``fact_orders``: one row per order, so counting rows counts orders."""
    sources = SourceTables(spark, source_dir)
    key_lookups = dimension_keys(
        spark, sources, "dim_customers", "dim_salesperson", "dim_discount"
    )
    lines = clean_sales(sources["crm_sales_details"])
    fact = build_order_fact(lines, key_lookups, order_keys(sources, key_lookups))
    return _write_table(Lake(spark, lake_dir), "fact_orders", fact)
