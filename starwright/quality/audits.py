"""Cross-table audits: join fan-out from duplicate keys, and layer and source reconciliation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from starwright.functions.dates import month_start, number_date
from starwright.functions.numbers import total
from starwright.functions.text import initial
from starwright.operators.frames import named_struct, union_by_name, aggregate_to_rows
from starwright.operators.joins import lookup_join
from starwright.operators.skew import HotKeyDetector
from starwright.plans import silver
from starwright.plans.gold import DIMENSIONS, FACT
from starwright.sources.lake import BRONZE, GOLD, SILVER, Lake
from starwright.sources.tables import SourceTables, Tables

LOOKUPS = ("customer", "product", "salesperson", "discount")


def _matches_per_key(
    left: DataFrame, group_key: str, right: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Count the rows per ``group_key`` that a left join on ``join_key`` would produce."""
    match_counts = right.groupBy(join_key).agg(count("*").alias("matches"))
    return (
        lookup_join(
            left.select(*dict.fromkeys([group_key, join_key])), match_counts, join_key
        )
        .groupBy(group_key)
        .agg(F.sum(coalesce("matches", lit(1))).alias(output_col))
    )


def with_fanout(lines: DataFrame, sources: Tables) -> DataFrame:
    """Add each lookup's fan-out factor to cleaned order lines, and their product as ``all``.

    The factors come from counts per key, so the cost doesn't grow with the fan-out being measured.
    """

    def build_table(name: str) -> DataFrame:
        return silver.build_entity(sources, name)

    customers = sources["crm_cust_info"].select(col("cst_id").alias("customer_id"))
    erp_customers = silver.with_customer_id(sources["erp_cust_info"])
    versions = silver.clean_product_versions(sources["crm_prd_info"])
    categories = silver.clean_categories(sources["erp_px_cat_info"])
    bridge_factors = union_by_name(
        _matches_per_key(
            build_table(d.bridge),
            "order_num",
            build_table(d.entity),
            d.matched_on,
            d.entity,
        )
        for d in DIMENSIONS.values()
        if d.bridge
    )
    order_aggs = (F.max(name).alias(name) for name in ("salesperson", "discount"))
    factors = [
        bridge_factors.groupBy("order_num").agg(*order_aggs),
        _matches_per_key(versions, "product_key", categories, "category_id", "product"),
        _matches_per_key(
            customers, "customer_id", erp_customers, "customer_id", "customer"
        ),
    ]
    result = lines
    detector = HotKeyDetector(lines, *(factor.columns[0] for factor in factors))
    for factor in factors:
        result = lookup_join(result, factor, factor.columns[0], like=detector)
    return result.fillna(1, LOOKUPS).withColumn("all", math.prod(map(col, LOOKUPS)))


def summarize_fanout(lines: DataFrame) -> DataFrame:
    """Report duplicated lines, resulting rows and extra amount for each ``with_fanout`` factor."""
    lookup_stats = (
        named_struct(
            lookup_name=name,
            multiplied_lines=count_if(col(name) > 1),
            max_factor=F.max(name),
            rows_after=total(name),
            extra_amount=total(col("sales_amount") * (col(name) - 1)),
        )
        for name in (*LOOKUPS, "all")
    )
    return aggregate_to_rows(lines, lookup_stats)


def reconcile_layers(
    bronze_sales: DataFrame,
    silver_sales: DataFrame,
    fact: DataFrame,
    fact_weight: Column | None = None,
) -> DataFrame:
    """Compare monthly row counts and sales amounts across layers.

    Also reports the amounts added by null filling and by fan-out. ``fact_weight`` is the number of
    rows that each ``fact`` row represents, 1 by default.
    """

    def aggregate_monthly(
        layer: str, df: DataFrame, date_col: Column, amount_col: str, weight: Column
    ) -> DataFrame:
        return df.groupBy(month_start(date_col).alias("order_month")).agg(
            F.sum(weight).alias(f"{layer}_rows"),
            F.sum(col(amount_col).cast("double") * weight).alias(f"{layer}_amount"),
        )

    unit_weight = lit(1)
    order_date = col("order_date")
    monthly_totals = [
        aggregate_monthly(
            BRONZE, bronze_sales, number_date("sls_order_dt"), "sls_sales", unit_weight
        ),
        aggregate_monthly(
            SILVER, silver_sales, order_date, "sales_amount", unit_weight
        ),
        aggregate_monthly(
            GOLD,
            fact,
            order_date,
            "sales_amount",
            unit_weight if fact_weight is None else fact_weight,
        ),
    ]
    metric_cols = [
        f"{layer}_{metric}"
        for metric in ("rows", "amount")
        for layer in (BRONZE, SILVER, GOLD)
    ]
    return (
        union_by_name(monthly_totals)
        .groupBy("order_month")
        .agg(*(total(name).alias(name) for name in metric_cols))
        .withColumn("filled_amount", col("silver_amount") - col("bronze_amount"))
        .withColumn("inflated_amount", col("gold_amount") - col("silver_amount"))
    )


def reconcile_customers(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """Count CRM and ERP rows per customer id and flag F/M gender conflicts between the systems."""
    source_dfs = [
        crm.select("cst_id", initial("cst_gndr"), lit(True)),
        silver.with_customer_id(erp).select("customer_id", initial("gen"), lit(False)),
    ]
    in_crm = col("in_crm")

    def has_gender(in_source: Column, gender: str) -> Column:
        return count_if(in_source & (col("gender") == gender)) > 0

    has_conflict = (has_gender(in_crm, "F") & has_gender(~in_crm, "M")) | (
        has_gender(in_crm, "M") & has_gender(~in_crm, "F")
    )
    crm_count = count_if(in_crm)
    erp_count = count_if(~in_crm)
    status = (
        when(col("customer_id").isNull(), "no_id")
        .when(erp_count == 0, "crm_only")
        .when(crm_count == 0, "erp_only")
        .otherwise("both")
    )
    return (
        union_by_name(df.toDF("customer_id", "gender", "in_crm") for df in source_dfs)
        .groupBy("customer_id")
        .agg(
            crm_count.alias("crm_rows"),
            erp_count.alias("erp_rows"),
            status.alias("status"),
            (has_conflict & col("customer_id").isNotNull()).alias("gender_conflict"),
        )
    )


def fact_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much duplicate dimension and bridge keys multiply fact rows and inflate sales.

    Returns one row for each of the fact's four lookups and one for ``all``, where ``rows_after``
    is the Gold fact's row count and ``extra_amount`` is how much it overstates total sales.
    """
    sources = SourceTables(spark, source_dir)
    lines = silver.clean_sales(sources["crm_sales_details"]).select(
        "order_num", "product_key", "customer_id", "sales_amount"
    )
    return summarize_fanout(with_fanout(lines, sources))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile monthly order-line counts and amounts across Bronze, Silver and Gold.

    Uses the stored Silver sales and Gold fact tables if both exist. Otherwise Gold totals are
    derived from each line's fan-out factor, which avoids building the fact table.
    """
    sources = SourceTables(spark, source_dir)
    lake = Lake(spark, source_dir)
    bronze_sales = sources["crm_sales_details"]
    if lake.has(GOLD, FACT) and lake.has(SILVER, "sales"):
        return reconcile_layers(
            bronze_sales, lake.read(SILVER, "sales"), lake.read(GOLD, FACT)
        )
    lines = silver.clean_sales(bronze_sales).drop(
        "ship_date", "due_date", "quantity", "price"
    )
    return reconcile_layers(
        bronze_sales, lines, with_fanout(lines, sources), col("all")
    )


def crm_erp_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile CRM and ERP customers, reporting ids missing from either and gender conflicts.

    ``status`` is ``both``, ``crm_only`` or ``erp_only``; a single ``no_id`` row counts the records
    with a null customer id.
    """
    sources = SourceTables(spark, source_dir)
    return reconcile_customers(sources["crm_cust_info"], sources["erp_cust_info"])
