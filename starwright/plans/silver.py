"""The Silver layer: seven cleaned entities built from nine Bronze tables.

Silver trims, casts and renames columns and sets invalid values to null, but never drops or merges
rows. Duplicates are reported by the quality checks and resolved in the catalog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, trim

from starwright.functions.dates import number_date, text_date
from starwright.functions.numbers import trailing_number, truth_value
from starwright.functions.text import (
    category_code,
    initial,
    proper_name,
    trim_columns,
    upper_code,
    without_spaces,
)
from starwright.operators.frames import named_struct, union_by_name, aggregate_to_rows
from starwright.operators.joins import fan_out_join
from starwright.session import run_concurrently
from starwright.sources.lake import SILVER, Lake
from starwright.sources.tables import SourceTables, Tables


def customer_columns() -> list[Column]:
    """Return the column expressions that clean a CRM customer record."""
    return [
        col("cst_id").alias("customer_id"),
        trim("cst_key").alias("customer_key"),
        proper_name("cst_firstname").alias("first_name"),
        proper_name("cst_lastname").alias("last_name"),
        upper_code("cst_marital_status").alias("marital_status"),
        upper_code("cst_gndr").alias("gender"),
        text_date("cst_create_date").alias("created_date"),
    ]


def sales_columns() -> list[Column]:
    """Return the cleaned order-line columns. Only a null amount is derived as quantity x price."""
    price = col("sls_price").cast("double")
    amount = coalesce(col("sls_sales").cast("double"), col("sls_quantity") * price)
    return [
        trim("sls_ord_num").alias("order_num"),
        trim("sls_prd_key").alias("product_key"),
        col("sls_cust_id").alias("customer_id"),
        *(
            number_date(f"sls_{kind}_dt").alias(f"{kind}_date")
            for kind in ("order", "ship", "due")
        ),
        col("sls_quantity").alias("quantity"),
        price.alias("price"),
        amount.alias("sales_amount"),
    ]


def with_customer_id(erp: DataFrame) -> DataFrame:
    """Replace the ERP ``cid`` with the CRM ``customer_id`` parsed from its trailing digits."""
    return erp.withColumn("customer_id", trailing_number("cid")).drop("cid")


def with_erp_details(customers: DataFrame) -> DataFrame:
    """Parse the ERP ``bdate`` as the birth date and fall back to ``gen`` when gender is null."""
    erp_cols = {
        "gender": coalesce("gender", initial("gen")),
        "birth_date": text_date("bdate"),
    }
    return customers.withColumns(erp_cols).drop("bdate", "gen")


def clean_customers(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """Clean CRM customers and left join ERP details; duplicate ERP records fan out."""
    erp = with_customer_id(erp.select("cid", "bdate", "gen"))
    return with_erp_details(
        fan_out_join(crm.select(customer_columns()), {"customer_id": [erp]})
    )


def clean_categories(categories: DataFrame) -> DataFrame:
    """Trim the category lookup's columns and rename them to their published names."""
    return categories.select(trim_columns("id", "cat", "subcat", "maintenance")).toDF(
        "category_id", "category", "subcategory", "maintenance"
    )


def clean_product_versions(versions: DataFrame) -> DataFrame:
    """Clean product versions, extracting the category id from the untrimmed product key."""
    return versions.select(
        category_code("prd_key").alias("category_id"),
        col("prd_id").alias("product_id"),
        trim("prd_key").alias("product_key"),
        trim("prd_nm").alias("product_name"),
        col("prd_cost").cast("double").alias("product_cost"),
        without_spaces("prd_line").alias("product_line"),
        col("prd_start_dt").alias("start_date"),
        col("prd_end_dt").alias("end_date"),
    )


def clean_products(versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean product versions and left join their categories; duplicate category ids fan out."""
    lookups = {"category_id": [clean_categories(categories)]}
    return fan_out_join(clean_product_versions(versions), lookups)


def clean_sales(lines: DataFrame) -> DataFrame:
    """Clean order lines: trim keys, parse dates and fill null amounts."""
    return lines.select(sales_columns())


def clean_salespeople(salespeople: DataFrame) -> DataFrame:
    """Select and trim the salesperson columns."""
    return salespeople.select(trim_columns("salesperson_id", "name", "region", "email"))


def clean_discounts(discounts: DataFrame) -> DataFrame:
    """Clean discounts: trim strings, cast the percentage and parse the active flag as a boolean."""
    return discounts.select(
        *trim_columns("discount_id", "description"),
        col("percent").cast("double").alias("discount_percent"),
        truth_value("active").alias("active"),
    )


def clean_bridge(bridge: DataFrame) -> DataFrame:
    """Trim the keys of a bridge table that links orders to the id in its first column."""
    return bridge.select(
        *trim_columns(bridge.columns[0]), trim("sls_ord_num").alias("order_num")
    )


# Maps each Silver table to its transform function and that function's Bronze input tables.
ENTITIES: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "sales": (clean_sales, ("crm_sales_details",)),
    "customers": (clean_customers, ("crm_cust_info", "erp_cust_info")),
    "products": (clean_products, ("crm_prd_info", "erp_px_cat_info")),
    "salesperson": (clean_salespeople, ("marketing_salesperson",)),
    "discount": (clean_discounts, ("marketing_discount_info",)),
    "salesperson_sales": (clean_bridge, ("marketing_salesperson_sales",)),
    "sales_discount": (clean_bridge, ("marketing_sales_discount",)),
}
BRONZE_INPUTS = tuple(table for _, inputs in ENTITIES.values() for table in inputs)


def read_bronze(sources: SourceTables) -> Tables:
    """Read the nine Bronze inputs with their declared types, validating them before any write."""
    return run_concurrently(sources.spark, sources.verified, BRONZE_INPUTS)


def build_entity(bronze: Tables, entity: str) -> DataFrame:
    """Build one Silver table without writing it."""
    transform, inputs = ENTITIES[entity]
    return transform(*(bronze[table] for table in inputs))


def build_silver(bronze: Tables) -> Tables:
    """Build all Silver tables without writing them."""
    return {entity: build_entity(bronze, entity) for entity in ENTITIES}


def load_silver(bronze: Tables, lake: Lake) -> Tables:
    """Overwrite all Silver tables in the lake and return them as stored."""
    return run_concurrently(
        lake.spark,
        lambda name: lake.replace(SILVER, name, build_entity(bronze, name)),
        ENTITIES,
    )


def read_silver(lake: Lake) -> Tables:
    """Read the Silver tables written by an earlier load."""
    return run_concurrently(lake.spark, lambda name: lake.read(SILVER, name), ENTITIES)


def silver_layer_load(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the whole Silver layer and return row and null counts for every column.

    The counts come from the written data, so a source that starts sending unparseable values
    shows up as a spike in nulls.
    """
    stored = load_silver(
        read_bronze(SourceTables(spark, source_dir)), Lake(spark, lake_dir)
    )
    return union_by_name(_null_counts(name, df) for name, df in stored.items())


def _null_counts(table: str, df: DataFrame) -> DataFrame:
    row_count = count("*")
    column_stats = (
        named_struct(
            table_name=table,
            column_name=name,
            row_count=row_count,
            null_count=row_count - count(name),
        )
        for name in df.columns
    )
    return aggregate_to_rows(df, column_stats)


def _load_single_entity(
    spark: SparkSession, source_dir: str, lake_dir: str | None, entity: str
) -> DataFrame:
    df = build_entity(SourceTables(spark, source_dir), entity)
    return Lake(spark, lake_dir).replace(SILVER, entity, df)


def silver_customers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver ``customers``: CRM records with ERP birth date and fallback gender."""
    return _load_single_entity(spark, source_dir, lake_dir, "customers")


def silver_products(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver ``products``: all product versions with their category."""
    return _load_single_entity(spark, source_dir, lake_dir, "products")


def silver_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver ``sales``: order lines with trimmed keys, parsed dates, filled amounts."""
    return _load_single_entity(spark, source_dir, lake_dir, "sales")


def silver_salesperson(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver ``salesperson``: trimmed salesperson records."""
    return _load_single_entity(spark, source_dir, lake_dir, "salesperson")


def silver_discount(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver ``discount``: trimmed and typed discount records."""
    return _load_single_entity(spark, source_dir, lake_dir, "discount")


def silver_bridge_salesperson(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver ``salesperson_sales``: the order-to-salesperson bridge table."""
    return _load_single_entity(spark, source_dir, lake_dir, "salesperson_sales")


def silver_bridge_discount(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver ``sales_discount``: the order-to-discount bridge table."""
    return _load_single_entity(spark, source_dir, lake_dir, "sales_discount")
