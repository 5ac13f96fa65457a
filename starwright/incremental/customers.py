"""Upserts into the current customer table, and SCD Type 2 history of customer attributes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from starwright.defaults import DEFAULT_CUTOFF
from starwright.functions.dates import timestamp_ntz_literal
from starwright.incremental.deliveries import split_at_cutoff
from starwright.operators.versions import as_of_join, build_scd2_history
from starwright.operators.winners import greatest_per_key
from starwright.plans.customers import RECORD_RANKING
from starwright.plans.silver import clean_sales, customer_columns
from starwright.sources.lake import SILVER, Lake
from starwright.sources.tables import ARRIVED_AT, SourceTables
from starwright.sources.versioned import MergeRule, VersionedTable

CURRENT_CUSTOMERS_TABLE = "current_customers"

TRACKED_COLUMNS = (
    "customer_key",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
)
ATTRIBUTE_COLUMNS = (*TRACKED_COLUMNS, "created_date")

# Raw CRM record stored with each row so that later batches can be ranked against it.
RECORD_COLUMN = "dwh_record"


def to_customer_records(crm: DataFrame) -> DataFrame:
    """Drop null IDs and select ``customer_id`` and ``RECORD_COLUMN``, whose max is the latest."""
    return crm.dropna(subset=["cst_id"]).select(
        col("cst_id").alias("customer_id"), struct(*RECORD_RANKING).alias(RECORD_COLUMN)
    )


def with_customer_attributes(df: DataFrame) -> DataFrame:
    """Add the cleaned ``ATTRIBUTE_COLUMNS`` derived from ``RECORD_COLUMN``."""
    _, *attributes = customer_columns()
    return df.select("*", f"{RECORD_COLUMN}.*").select(*df.columns, *attributes)


def get_customer_table(lake: Lake) -> VersionedTable:
    """Return the current customer table, which keeps the latest record for each customer."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest = df.groupBy("customer_id").agg(
            F.max(RECORD_COLUMN).alias(RECORD_COLUMN),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        return with_customer_attributes(latest).withColumn(
            "updated_at", col(RECORD_COLUMN)[ARRIVED_AT]
        )

    return VersionedTable(
        lake,
        SILVER,
        CURRENT_CUSTOMERS_TABLE,
        MergeRule(["customer_id"], get_latest_records),
    )


def upsert_customers(table: VersionedTable, crm: DataFrame) -> None:
    """Upsert CRM records. A newer record replaces the entire stored one; an older one never does.

    The merge is idempotent and independent of batch order.
    """
    table.merge(
        to_customer_records(crm).withColumn(
            "first_seen_at", col(RECORD_COLUMN)[ARRIVED_AT]
        )
    )


def classify_changes(before: DataFrame, after: DataFrame, since: datetime) -> DataFrame:
    """Label each customer with its ``change_type`` after upserting records from ``since`` on."""
    previous = before.select(
        "customer_id", struct(*ATTRIBUTE_COLUMNS).alias("old_values")
    )
    change_type = (
        when(col("old_values").isNull(), "inserted")
        .when(col("updated_at") < timestamp_ntz_literal(since), "kept")
        .when(col("old_values") == struct(*ATTRIBUTE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, "customer_id", "left").select(
        "customer_id", *ATTRIBUTE_COLUMNS, change_type.alias("change_type")
    )


def build_attribute_history(crm: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 history of ``TRACKED_COLUMNS``, with no gaps or overlaps."""
    deduplicated = greatest_per_key(crm, ["cst_id", ARRIVED_AT], RECORD_RANKING[1:])
    snapshots = deduplicated.select(*customer_columns(), ARRIVED_AT)
    return build_scd2_history(snapshots, "customer_id", ARRIVED_AT, TRACKED_COLUMNS)


def with_customer_version(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Join each cleaned order line to its customer version as of the end of the order date."""
    # Keep one version per day to bound the rows sent to each task for a skewed customer key.
    daily_versions = greatest_per_key(
        history.withColumn("known_since", col("valid_from").cast("date")),
        ["customer_id", "known_since"],
        ["version_no", "marital_status", "gender"],
    )
    return as_of_join(
        lines, daily_versions, "customer_id", "order_date", "known_since"
    ).drop("known_since")


def customer_dim_upsert(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load customers as of the cutoff, upsert later records, and report the changes.

    ``change_type`` is ``inserted``, ``updated``, ``unchanged`` (received again with the same
    values) or ``kept`` (absent from the incremental batch).
    """
    table = get_customer_table(Lake(spark, lake_dir))
    initial_batch, new_batch = split_at_cutoff(
        SourceTables(spark, source_dir)["crm_cust_info"], cut_off
    )
    upsert_customers(table, initial_batch)
    before = table.read()
    upsert_customers(table, new_batch)
    return classify_changes(before, table.read(), cut_off)


def customer_history_scd2(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver ``customer_history`` with one row per customer and validity period.

    Upserts overwrite previous values; this table retains them for point-in-time queries.
    """
    history = build_attribute_history(SourceTables(spark, source_dir)["crm_cust_info"])
    return Lake(spark, lake_dir).replace(SILVER, "customer_history", history)


def fact_customer_version_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every order line with its customer's attributes as of the order date."""
    sources = SourceTables(spark, source_dir)
    lines = clean_sales(sources["crm_sales_details"]).select(
        "order_num", "product_key", "customer_id", "order_date", "sales_amount"
    )
    return with_customer_version(
        lines, build_attribute_history(sources["crm_cust_info"])
    )
