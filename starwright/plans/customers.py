"""Deduplicate and join CRM and ERP records into one current row per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trim, when

from starwright.functions.text import non_empty
from starwright.operators.winners import greatest_per_key
from starwright.plans.silver import customer_columns, with_customer_id, with_erp_details
from starwright.sources.tables import ARRIVED_AT, SourceTables, Tables

# Deduplication order for CRM records: latest arrival, with ties broken by the raw column values.
RECORD_RANKING = (
    ARRIVED_AT,
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
    "cst_create_date",
)
ERP_RANKING = (ARRIVED_AT, "bdate", "gen")


def get_latest_records(crm: DataFrame) -> DataFrame:
    """Return each customer's latest raw CRM record and their record count before deduplication."""
    latest_records = greatest_per_key(
        crm, ["cst_id"], RECORD_RANKING, count_as="record_count"
    )
    return latest_records.select(*crm.columns, "record_count")


def customer_ids(crm: DataFrame) -> DataFrame:
    """Return the distinct non-null CRM customer IDs."""
    return crm.select(col("cst_id").alias("customer_id")).dropna().distinct()


def country_ranking_struct() -> Column:
    """Return a struct whose maximum over ERP location rows has the latest non-blank ``country``."""
    country = non_empty(trim("cntry"))
    return when(country.isNotNull(), struct(ARRIVED_AT, country.alias("country")))


def latest_countries(locations: DataFrame) -> DataFrame:
    """Return the latest non-blank country and the location row count for each ERP customer."""
    return (
        with_customer_id(locations)
        .groupBy("customer_id")
        .agg(
            F.max(country_ranking_struct())["country"].alias("country"),
            count("*").alias("location_rows"),
        )
    )


def customer_countries(crm: DataFrame, locations: DataFrame) -> DataFrame:
    """Return every CRM customer with their country of residence, or null if the ERP has none."""
    enriched_df = customer_ids(crm).join(
        latest_countries(locations), "customer_id", "left"
    )
    return enriched_df.fillna({"location_rows": 0})


def current_customers(sources: Tables) -> DataFrame:
    """Return one cleaned row per customer in the catalog schema, with ERP details and country.

    All three inputs are first aggregated by customer ID, so the joins need no additional shuffle.
    """
    crm = get_latest_records(sources["crm_cust_info"]).select(customer_columns())
    erp = greatest_per_key(
        with_customer_id(sources["erp_cust_info"]), ["customer_id"], ERP_RANKING
    )
    countries = latest_countries(sources["erp_loc_info"])
    return as_catalog_customers(
        crm.join(erp, "customer_id", "left").join(countries, "customer_id", "left")
    )


def as_catalog_customers(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Map cleaned CRM records with ``bdate``, ``gen`` and ``country`` to the catalog schema."""
    return with_erp_details(df).select(
        "customer_id",
        col("customer_key").alias("customer_number"),
        "first_name",
        "last_name",
        "country",
        "marital_status",
        "gender",
        col("birth_date").alias("birthdate"),
        col("created_date").alias("create_date"),
        *extra_columns,
    )


def dedupe_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest CRM record for each customer, so that the ID is unique and non-null."""
    return get_latest_records(SourceTables(spark, source_dir)["crm_cust_info"])


def enrich_customer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each CRM customer's country of residence from their latest non-blank ERP location."""
    sources = SourceTables(spark, source_dir)
    return customer_countries(sources["crm_cust_info"], sources["erp_loc_info"])
