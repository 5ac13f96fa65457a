"""Streaming upserts into the customer table from CRM records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwright.incremental.customers import (
    ATTRIBUTE_COLUMNS,
    CURRENT_CUSTOMERS_TABLE,
    get_customer_table,
    upsert_customers,
)
from starwright.sources.lake import Lake
from starwright.sources.tables import SourceTables
from starwright.streaming.running import backfill, start


def start_customer_upsert(
    crm_stream: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into Silver ``current_customers``. Replays are idempotent."""
    table = get_customer_table(lake)
    writer = crm_stream.writeStream.foreachBatch(
        lambda batch, _: upsert_customers(table, batch)
    )
    return start(writer, lake, CURRENT_CUSTOMERS_TABLE, interval)


def stream_customer_upsert(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Process available CRM records; return current customers with first and last arrival times."""
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir).only("crm_cust_info")
    backfill(lake, sources, lambda crm_stream: start_customer_upsert(crm_stream, lake))
    customers = get_customer_table(lake).read()
    return customers.select(
        "customer_id", *ATTRIBUTE_COLUMNS, "first_seen_at", "updated_at"
    )
