"""Erase deleted customers from Bronze, Silver and Gold while retaining their sales.

Each affected table is fully rewritten, so no old data files remain. The cleaned rows are written to
a staging directory and then moved into place, so an interruption at any point loses no data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from starwright.functions.numbers import (
    parse_finite_double,
    total,
    trailing_number,
    parse_integer,
)
from starwright.operators.frames import union_by_name
from starwright.operators.joins import lookup_join
from starwright.operators.sieve import split_candidates
from starwright.operators.skew import is_small
from starwright.plans import gold
from starwright.plans.silver import load_silver, read_bronze
from starwright.session import run_concurrently
from starwright.sources import files
from starwright.sources.lake import BRONZE, GOLD, LOAD_ID, SILVER, Lake
from starwright.sources.scratch import materialize
from starwright.sources.tables import (
    ARRIVED_AT,
    DELETIONS,
    SOURCE_COLUMNS,
    SourceTables,
)

_ERASING = "_erasing"
_COMPLETE = "_COMPLETE.json"
_EMPTIED = "_EMPTIED.json"


def _parse_id(name: str) -> Column:
    return parse_integer(col(name).cast("string"), "bigint")


@dataclass(frozen=True)
class ErasureTarget:
    """A stored table that references customers in ``column``, which ``to_id`` parses into an ID.

    If ``amount`` is set, matching rows are kept with ``column`` nulled; otherwise they are deleted.
    """

    layer: str
    name: str
    column: str
    amount: str | None = None
    to_id: Callable[[str], Column] = _parse_id

    @property
    def place(self) -> tuple[str, str]:
        """The table's layer and its relative path within that layer."""
        return self.layer, (
            self.name.replace("_", "/", 1) if self.layer == BRONZE else self.name
        )


FACT_TARGET = ErasureTarget(GOLD, gold.FACT, "customer_key", "sales_amount")
OTHER_TARGETS = (
    ErasureTarget(BRONZE, "crm_cust_info", "cst_id"),
    ErasureTarget(BRONZE, "erp_cust_info", "cid", to_id=trailing_number),
    ErasureTarget(BRONZE, "erp_loc_info", "cid", to_id=trailing_number),
    ErasureTarget(BRONZE, "crm_sales_details", "sls_cust_id", "sls_sales"),
    ErasureTarget(SILVER, "customers", "customer_id"),
    ErasureTarget(SILVER, "sales", "customer_id", "sales_amount"),
    ErasureTarget(GOLD, "dim_customers", "customer_id"),
)


def customers_to_erase(crm: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the IDs of deleted customers with no CRM record newer than their latest deletion."""
    deletion_events = deletions.select("cst_id", col(ARRIVED_AT).alias("deleted_at"))
    max_timestamps = (F.max(name).alias(name) for name in ("deleted_at", ARRIVED_AT))
    latest_events = (
        union_by_name([deletion_events, crm.select("cst_id", ARRIVED_AT)])
        .groupBy("cst_id")
        .agg(*max_timestamps)
    )
    is_deleted = col("deleted_at") >= coalesce(ARRIVED_AT, "deleted_at")
    return latest_events.filter(is_deleted).select("cst_id").dropna()


def erase_customers(lake: Lake, deletions: DataFrame) -> DataFrame:
    """Idempotently erase deleted customers from all eight tables and return a per-table report."""
    run_concurrently(
        lake.spark,
        lambda target: _promote_staged_table(lake, target),
        (FACT_TARGET, *OTHER_TARGETS),
    )
    crm = SourceTables(lake.spark, lake.root)["crm_cust_info"]
    ids = materialize(customers_to_erase(crm, deletions))
    customers = gold.read_star(lake)["dim_customers"]
    surrogate_keys = customers.join(ids.toDF("customer_id"), "customer_id").select(
        "customer_sk"
    )

    # Process the fact first, since only the dimension maps customer IDs to its surrogate keys.
    fact_report = _erase_from_table(lake, FACT_TARGET, materialize(surrogate_keys))
    other_reports = run_concurrently(
        lake.spark, lambda target: _erase_from_table(lake, target, ids), OTHER_TARGETS
    )
    gold.refresh_key_fingerprints(lake)
    return union_by_name([*other_reports.values(), fact_report])


def _erase_from_table(lake: Lake, target: ErasureTarget, ids: DataFrame) -> DataFrame:
    df = lake.spark.read.parquet(lake.path(*target.place), mergeSchema=True)
    erasure_lookup = ids.toDF("_id").withColumn("_erased", lit(True))
    keyed_df = df.withColumn("_id", target.to_id(target.column))
    candidate_df, *unaffected_dfs = (
        [keyed_df] if is_small(ids) else split_candidates(keyed_df, ids.toDF("_id"))
    )
    match_count = (
        candidate_df.groupBy("_id")
        .count()
        .join(erasure_lookup, "_id")
        .agg(total("count"))
        .first()[0]
    )
    if match_count:
        flagged_df = union_by_name(
            [lookup_join(candidate_df, erasure_lookup, "_id"), *unaffected_dfs]
        )
        is_unaffected = col("_erased").isNull()
        if target.amount:
            cleaned_df = flagged_df.withColumn(
                target.column, when(is_unaffected, col(target.column))
            )
        else:
            cleaned_df = flagged_df.filter(is_unaffected)
        staging_location = _ERASING, "/".join(target.place)
        lake.replace(
            *staging_location,
            cleaned_df.drop("_id", "_erased"),
            *{LOAD_ID}.intersection(df.columns),
        )
        files.write_record(
            lake.spark, f"{lake.path(*staging_location)}/{_COMPLETE}", {}
        )
        _promote_staged_table(lake, target)

    amount_total = (
        total(parse_finite_double(col(target.amount).cast("string")))
        if target.amount
        else None
    )
    return lake.read(*target.place, df.schema).agg(
        lit(target.layer).alias("layer"),
        lit(target.name).alias("table_name"),
        lit(0 if target.amount else match_count).cast("bigint").alias("removed_rows"),
        lit(match_count if target.amount else 0).cast("bigint").alias("unlinked_rows"),
        count("*").alias("row_count"),
        lit(amount_total).cast("double").alias("amount_total"),
    )


def _promote_staged_table(lake: Lake, target: ErasureTarget) -> None:
    """Replace the table with its staged copy, if complete, then clear the staging directory.

    The table is truncated only once, since after that it may hold the only copy of some rows.
    """
    spark = lake.spark
    staged_table = "/".join(target.place)
    staging_path = lake.path(_ERASING, staged_table)
    table_path = lake.path(*target.place)
    if lake.has(_ERASING, f"{staged_table}/{_COMPLETE}"):
        _truncate_table(lake, *target.place)
        files.move(spark, f"{staging_path}/{_COMPLETE}", f"{staging_path}/{_EMPTIED}")
    if lake.has(_ERASING, f"{staged_table}/{_EMPTIED}"):
        for name in files.list_names(spark, staging_path):
            if not name.startswith(("_", ".")):
                files.move(spark, f"{staging_path}/{name}", f"{table_path}/{name}")
        _truncate_table(lake, _ERASING, staged_table)


def _truncate_table(lake: Lake, layer: str, table: str) -> None:
    """Overwrite the table with an empty partitioned table, which has no data files."""
    lake.replace(layer, table, lake.spark.range(0).withColumn(LOAD_ID, lit(0)), LOAD_ID)


def customer_erasure(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Erase the personal data of deleted customers from a lake, keeping their sales in the totals.

    A lake without a Gold fact is loaded from the sources first. Returns each table's deleted,
    unlinked and remaining row counts, and its amount total where applicable.
    """
    lake = Lake(spark, lake_dir)
    sources = SourceTables(spark, source_dir)
    if not (lake.has(*FACT_TARGET.place) or lake.has(_ERASING, GOLD)):
        missing_paths = {t: t.replace("_", "/", 1) for t in SOURCE_COLUMNS}
        missing_paths = {
            table: path
            for table, path in missing_paths.items()
            if not lake.has(BRONZE, path)
        }
        run_concurrently(
            spark,
            lambda t: lake.replace(BRONZE, missing_paths[t], sources[t]),
            missing_paths,
        )
        gold.load_gold(
            load_silver(read_bronze(SourceTables(spark, lake.root)), lake), lake
        )
    return erase_customers(lake, sources[DELETIONS])
