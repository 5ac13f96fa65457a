"""Streaming jobs that clean order lines into Silver, build fact rows and update daily totals."""

from __future__ import annotations

from collections.abc import Set
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, datediff, expr, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.dates import month_start
from starwright.incremental.keys import update_key_maps
from starwright.operators.joins import except_distinct
from starwright.operators.skew import is_small
from starwright.plans import catalog
from starwright.plans.products import product_attributes
from starwright.plans.silver import clean_sales, sales_columns
from starwright.reports.lines import line_count, sum_columns
from starwright.sources.lake import GOLD, LOAD_ID, SILVER, Lake
from starwright.sources.scratch import materialize
from starwright.sources.tables import ARRIVED_AT, SourceTables, Tables
from starwright.sources.versioned import MergeRule, VersionedTable
from starwright.streaming.running import backfill, start

LINES_TABLE = "crm_sales_details"
DISTINCT_SALES = "distinct_sales"
FACT = "fact_sales_live"
DAILY_SALES = "report_sales_daily"

# A line that arrives more than this many days after its order date is late.
LATE_AFTER_DAYS = 2

_DAY = ("order_date", "category")
_DAILY_MEASURES = ("line_count", "late_lines", "sales_amount")


def _clean_with_order_month(lines_df: DataFrame) -> DataFrame:
    return clean_sales(lines_df).withColumn("order_month", month_start("order_date"))


def _date_in_filter(col_name: str, dates: Set[date | None]) -> Column:
    """Build a null-safe IN filter as one SQL string, which is much faster for hundreds of dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day) or "NULL"
    return expr(
        f"{col_name} IN ({date_literals}) OR {col_name} IS NULL AND {None in dates}"
    )


def append_unseen_lines(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Clean and deduplicate a batch of raw lines, appending those no earlier batch has written.

    Duplicates can arrive arbitrarily late, so a watermark could never safely evict state. Instead,
    deduplicate against the target table. Duplicates share an order date, so only the order dates
    present in the batch are read.
    """
    lines_df = _clean_with_order_month(batch)
    new_df = lines_df.distinct()
    if lake.has(SILVER, DISTINCT_SALES):
        order_dates = {
            day for (day,) in lines_df.select("order_date").distinct().collect()
        }
        order_months = {day and day.replace(day=1) for day in order_dates}
        date_filter = _date_in_filter("order_month", order_months) & _date_in_filter(
            "order_date", order_dates
        )
        target_df = lake.read_loads(SILVER, DISTINCT_SALES, lines_df.schema)
        existing_df = target_df.filter(date_filter & (col(LOAD_ID) < batch_id))
        if is_small(lines_df) and not is_small(existing_df):
            # Prefilter by row hash so that only the few candidate duplicates are shuffled.
            fingerprint = xxhash64(*lines_df.columns)
            fingerprints_df = broadcast(
                lines_df.select(fingerprint.alias("fingerprint"))
            )
            existing_df = existing_df.join(
                fingerprints_df, fingerprint == col("fingerprint"), "left_semi"
            )
        new_df = except_distinct(lines_df, existing_df.drop(LOAD_ID))
    lake.add_load(
        SILVER, DISTINCT_SALES, new_df, batch_id, "order_month", sort_by=["order_date"]
    )


def start_silver_sales(
    lines_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start writing cleaned lines to Silver ``distinct_sales``, dropping duplicates however late."""
    writer = lines_df.writeStream.foreachBatch(partial(append_unseen_lines, lake))
    return start(writer, lake, DISTINCT_SALES, interval)


def build_fact_rows(lines_df: DataFrame, key_maps: Tables) -> DataFrame:
    """Convert raw lines to fact rows with the catalog's customer and product surrogate keys."""
    cleaned_df = lines_df.select(*sales_columns(), ARRIVED_AT).drop(
        "ship_date", "due_date", "price"
    )
    return catalog.with_surrogate_keys(cleaned_df, key_maps).select(
        col("order_num").alias("order_number"),
        "customer_key",
        "product_key",
        "order_date",
        "quantity",
        "sales_amount",
        ARRIVED_AT,
    )


def start_fact_sales(
    lines_df: DataFrame, key_maps: Tables, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start appending one row per incoming order line to the catalog's ``fact_sales_live``."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        lake.add_load(catalog.CATALOG, FACT, build_fact_rows(batch, key_maps), batch_id)

    return start(lines_df.writeStream.foreachBatch(append_batch), lake, FACT, interval)


def get_daily_sales_table(lake: Lake) -> VersionedTable:
    """Return the versioned table of sales totals per order date and category."""
    merge_rule = MergeRule(
        _DAY, lambda df: df.groupBy(*_DAY).agg(*sum_columns(*_DAILY_MEASURES))
    )
    return VersionedTable(lake, GOLD, DAILY_SALES, merge_rule)


def add_daily_sales(
    lake: Lake, categories: DataFrame, batch: DataFrame, batch_id: int
) -> None:
    """Merge a batch of raw lines into the totals for their order dates, however late they arrive."""
    is_late = datediff(col(ARRIVED_AT).cast("date"), "order_date") > LATE_AFTER_DAYS
    batch_totals_df = (
        batch.select(*sales_columns(), ARRIVED_AT)
        .groupBy("order_date", "product_key")
        .agg(
            line_count(),
            count_if(is_late).alias("late_lines"),
            *sum_columns("sales_amount"),
        )
        .join(categories, "product_key", "left")
        .select(*_DAY, *_DAILY_MEASURES)
    )
    get_daily_sales_table(lake).merge(batch_totals_df, batch_id)


def start_daily_sales(
    lines_df: DataFrame, categories: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start updating Gold ``report_sales_daily``. ``categories`` has one row per ``product_key``."""
    writer = lines_df.writeStream.foreachBatch(
        partial(add_daily_sales, lake, categories)
    )
    return start(writer, lake, DAILY_SALES, interval)


def stream_silver_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the order lines into Silver, cleaning and deduplicating them."""
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir).only(LINES_TABLE)
    backfill(lake, sources, lambda lines_df: start_silver_sales(lines_df, lake))
    silver_df = lake.read_loads(
        SILVER, DISTINCT_SALES, _clean_with_order_month(sources[LINES_TABLE]).schema
    )
    return silver_df.drop("order_month", LOAD_ID)


def stream_fact_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the sales fact table, looking up each line's customer and product surrogate keys."""
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir)
    key_maps = update_key_maps(lake, sources, "dim_customers", "dim_products")
    backfill(
        lake,
        sources.only(LINES_TABLE),
        lambda lines_df: start_fact_sales(lines_df, key_maps, lake),
    )
    return lake.read(catalog.CATALOG, FACT).drop(LOAD_ID)


def stream_daily_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill daily sales per category; late-arriving lines update their order date's totals."""
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir)
    categories = materialize(product_attributes(sources, "category"))
    backfill(
        lake,
        sources.only(LINES_TABLE),
        lambda lines_df: start_daily_sales(lines_df, categories, lake),
    )
    return get_daily_sales_table(lake).read()
