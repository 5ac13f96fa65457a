"""Incrementally load order lines, rewriting only the affected order month partitions."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, trim

from starwright.defaults import DEFAULT_CUTOFF
from starwright.functions.dates import timestamp_ntz_literal, month_index, month_start
from starwright.functions.numbers import total
from starwright.functions.text import non_empty
from starwright.incremental.deliveries import LoadWindow, LoadLog, split_at_cutoff
from starwright.incremental.keys import update_key_maps
from starwright.operators.sizing import scaled_partition_sizes
from starwright.plans import catalog
from starwright.plans.silver import sales_columns
from starwright.sources.lake import SILVER, Lake
from starwright.sources.scratch import materialize
from starwright.sources.tables import ARRIVED_AT, SourceTables, Tables
from starwright.sources.versioned import MergeRule, VersionedTable

LINE_KEY = ("order_num", "product_key")
REJECTS = "current_sales_rejects"
MONTHLY_FACT = "fact_sales_by_month"

# Sort order for deduplicating order lines: latest arrival, with the raw values as tie-breakers.
STATE_ORDER_COLUMNS = (
    ARRIVED_AT,
    "sls_quantity",
    "sls_sales",
    "sls_price",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
)

# Raw state stored with each order line so that later batches can be ranked against it.
STATE_COLUMN = "dwh_state"

LINE_ARRIVAL_COLUMN = "dwh_arrived_at"


def to_line_states(lines: DataFrame) -> DataFrame:
    """Project raw order lines to ``LINE_KEY`` (empty values become null) and ``STATE_COLUMN``."""
    order_num, product_key = (
        non_empty(trim(name)) for name in ("sls_ord_num", "sls_prd_key")
    )
    return lines.select(order_num, product_key, struct(*STATE_ORDER_COLUMNS)).toDF(
        *LINE_KEY, STATE_COLUMN
    )


def with_line_details(states: DataFrame) -> DataFrame:
    """Add the cleaned sales columns and arrival time derived from ``STATE_COLUMN``."""
    _, _, *cleaned_cols = sales_columns()
    return states.select("*", f"{STATE_COLUMN}.*").select(
        *states.columns, *cleaned_cols, ARRIVED_AT
    )


def get_sales_table(lake: Lake) -> VersionedTable:
    """Return the current sales table: one row per order and product, partitioned by order month."""

    def get_latest_states(df: DataFrame) -> DataFrame:
        return with_line_details(
            df.groupBy(*LINE_KEY).agg(F.max(STATE_COLUMN).alias(STATE_COLUMN))
        )

    month_partition = coalesce(month_index("order_date"), lit(0))
    return VersionedTable(
        lake,
        SILVER,
        "current_sales",
        MergeRule(LINE_KEY, get_latest_states, month_partition),
    )


def merge_corrections(lake: Lake, batch: DataFrame, load_id: int) -> None:
    """Upsert raw order lines into the current sales table, keeping each line's latest state.

    Rows missing an order number or product code have no valid merge key and go to a reject table.
    """
    has_key = (trim("sls_ord_num") != "") & (trim("sls_prd_key") != "")
    lake.add_load(SILVER, REJECTS, batch.filter(~has_key | has_key.isNull()), load_id)
    get_sales_table(lake).merge(to_line_states(batch.filter(has_key)))


def refresh_fact(
    lake: Lake, lines: DataFrame, keys: Tables, orders: DataFrame, load: LoadWindow
) -> None:
    """Append one load's raw order lines to the catalog fact table, partitioned by order month.

    Cost scales with the load size, not the table size: each load writes its own directory in the
    affected partitions without reading or rewriting existing rows. A full load replaces the table.
    """
    cleaned = load.rows_of(lines).select(
        *sales_columns(), col(ARRIVED_AT).alias(LINE_ARRIVAL_COLUMN)
    )
    fact = catalog.with_load_date(
        catalog.build_fact(cleaned, keys, orders, LINE_ARRIVAL_COLUMN)
    )
    monthly_fact = fact.withColumn("order_month", month_start("order_date"))
    is_full_load = load.start is None
    lake.add_load(
        catalog.CATALOG,
        MONTHLY_FACT,
        monthly_fact,
        load.number,
        "order_month",
        is_full_load,
    )


def sales_corrections_merge(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load order lines as of the cutoff, then upsert later duplicates and corrections.

    Returns the deduplicated order lines, each in its latest state.
    """
    lake = Lake(spark, lake_dir)
    initial_batch, new_batch = split_at_cutoff(
        SourceTables(spark, source_dir)["crm_sales_details"], cut_off
    )
    merge_corrections(lake, initial_batch, load_id=1)
    merge_corrections(lake, new_batch, load_id=2)
    return get_sales_table(lake).read().drop(STATE_COLUMN)


def fact_month_refresh(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the month-partitioned fact table and report the affected months.

    Only unprocessed order lines are loaded: those before the cutoff first, then the rest.
    A month of any age is ``touched`` if it has lines that arrived at or after the cutoff.
    """
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir)
    lines = sources["crm_sales_details"]
    load_log = LoadLog(lake, MONTHLY_FACT)
    if pending_loads := load_log.pending([lines], [cut_off]):
        with scaled_partition_sizes(lines):
            keys = update_key_maps(lake, sources)
            orders = materialize(catalog.order_keys(sources, keys))
            for load in pending_loads:
                load_log.carry_out(
                    load, partial(refresh_fact, lake, lines, keys, orders)
                )
    schema = (
        f"sales_amount double, {LINE_ARRIVAL_COLUMN} timestamp_ntz, order_month date"
    )
    added_count = count_if(col(LINE_ARRIVAL_COLUMN) >= timestamp_ntz_literal(cut_off))
    return (
        lake.read(catalog.CATALOG, MONTHLY_FACT, schema)
        .groupBy("order_month")
        .agg(
            count("*").alias("line_count"),
            added_count.alias("added_lines"),
            total("sales_amount").alias("sales_amount"),
            (added_count > 0).alias("touched"),
        )
    )
