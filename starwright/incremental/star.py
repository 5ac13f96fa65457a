"""Incremental star schema: upsert each load into the catalog's tables instead of rebuilding them.

Unlike the catalog, it deduplicates order lines to their latest state and applies deletions and
cancellations. Stored rows retain their raw source state, so a load never rereads earlier source
rows. Deletes are soft, so a row that is restored later keeps its key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
)

from starwright.defaults import DEFAULT_CUTOFF, DEFAULT_SECOND_CUTOFF
from starwright.functions.dates import month_index, number_date
from starwright.incremental.customers import (
    RECORD_COLUMN,
    to_customer_records,
    with_customer_attributes,
)
from starwright.incremental.deliveries import LoadWindow, LoadLog
from starwright.incremental.keys import get_next_surrogate_key
from starwright.incremental.sales import (
    LINE_KEY,
    STATE_COLUMN,
    to_line_states,
    with_line_details,
)
from starwright.operators.frames import union_by_name
from starwright.operators.joins import lookup_join
from starwright.operators.sieve import flag_candidates
from starwright.operators.sizing import scaled_partition_sizes
from starwright.operators.skew import HotKeyDetector, is_small
from starwright.operators.winners import greatest_per_key
from starwright.plans import catalog
from starwright.plans.catalog import (
    DIMENSIONS,
    LINE_CUSTOMER,
    LOAD_DATE,
    with_load_date,
)
from starwright.plans.customers import (
    ERP_RANKING,
    as_catalog_customers,
    country_ranking_struct,
)
from starwright.plans.generations import FACT, checksums
from starwright.plans.silver import with_customer_id
from starwright.session import run_concurrently
from starwright.sources.lake import LOAD_ID, Lake
from starwright.sources.scratch import materialize
from starwright.sources.tables import (
    ARRIVED_AT,
    CANCELLATIONS,
    DELETIONS,
    FULL_SNAPSHOT_TABLES,
    TOMBSTONE_COLUMNS,
    SOURCE_COLUMNS,
    MissingSourceError,
    SourceTables,
    Tables,
)
from starwright.sources.versioned import MergeRule, VersionedTable

CURRENT_LAYER = "current"

# Columns that uniquely identify a row in each table.
MERGE_KEYS = {name: (dimension.business_key,) for name, dimension in DIMENSIONS.items()}
MERGE_KEYS[FACT] = ("order_number", "product_number")

_INCREMENTAL_TABLES = tuple(
    t for t in (*SOURCE_COLUMNS, *TOMBSTONE_COLUMNS) if t not in FULL_SNAPSHOT_TABLES
)
_BRIDGE_TABLES = {
    "salesperson_id": "marketing_salesperson_sales",
    "discount_id": "marketing_sales_discount",
}
_CUSTOMER_DIMENSION = "dim_customers"

_ABSENT = "dwh_absent"
_REMOVED_AT = "dwh_removed_at"
_ERP = "dwh_erp"
_RESIDENCE = "dwh_residence"


class CurrentStarSchema:
    """The lake's ``current`` layer. Readers only see versions committed by a completed load."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._log = LoadLog(lake, CURRENT_LAYER)
        month = coalesce(month_index("order_date"), lit(0))
        merge_rules = {
            _CUSTOMER_DIMENSION: MergeRule(
                MERGE_KEYS[_CUSTOMER_DIMENSION], _merge_customer_rows
            ),
            FACT: MergeRule(MERGE_KEYS[FACT], _merge_fact_rows, month),
        }
        self._tables = {
            t: VersionedTable(lake, CURRENT_LAYER, t, merge_rules.get(t))
            for t in MERGE_KEYS
        }
        order_merge_rule = MergeRule(
            ["order_num"], partial(_aggregate_max_by_key, ["order_num"])
        )
        self._orders = VersionedTable(lake, CURRENT_LAYER, "orders", order_merge_rule)

    def read(self, load_number: int | None = None) -> Tables:
        """Return the five tables as of a completed load, by default the latest."""
        if not (load_number := load_number or self._log.last()):
            raise MissingSourceError(
                f"{self.lake.root} has no finished load of the current star"
            )
        versions = self._log.outcome(load_number)["versions"]
        return {
            name: self._present(name, version) for name, version in versions.items()
        }

    def loads(self, sources: Tables, cut_offs: Sequence[datetime]) -> Iterator[int]:
        """Yield the completed load numbers, then run each pending load and yield its number."""
        yield from range(1, self._log.last() + 1)
        for load in self._log.pending(
            (sources[table] for table in _INCREMENTAL_TABLES), cut_offs
        ):
            with scaled_partition_sizes(sources["crm_sales_details"]):
                self._log.carry_out(load, partial(self._apply, sources))
            yield load.number

    def _present(self, name: str, version: int | None = None) -> DataFrame:
        return self._tables[name].read(version).filter(~col(_ABSENT)).drop(_ABSENT)

    def _apply(self, sources: Tables, load: LoadWindow) -> dict:
        changes = {table: load.rows_of(sources[table]) for table in _INCREMENTAL_TABLES}
        snapshot_checksums = checksums(
            {table: sources[table] for table in FULL_SNAPSHOT_TABLES}
        )
        snapshots_changed = (
            load.number == 1
            or snapshot_checksums != self._log.outcome(load.number - 1)["whole"]
        )
        steps = [
            partial(self._merge_customers, changes),
            partial(self._orders.merge, _get_order_changes(changes)),
        ]
        if snapshots_changed:
            snapshot_dimensions = DIMENSIONS.keys() - {_CUSTOMER_DIMENSION}
            steps += [
                partial(self._replace_dimension, sources, name)
                for name in snapshot_dimensions
            ]
        run_concurrently(self.lake.spark, lambda step: step(), steps)

        states = _get_line_changes(changes)
        if load.number > 1:
            states = union_by_name(
                [states, self._stored_states(None if snapshots_changed else changes)]
            )
        fact_updates = self._fact_rows(states)
        leading_columns = *MERGE_KEYS[FACT], lit(load.number).alias(LOAD_ID)
        fact_updates = fact_updates.select(
            *leading_columns, *fact_updates.drop(*MERGE_KEYS[FACT]).columns
        )
        self._tables[FACT].merge(fact_updates, ready=True)
        return {
            "whole": snapshot_checksums,
            "versions": {n: t.version() for n, t in self._tables.items()},
        }

    def _new_key(self, name: str) -> Column:
        """Generate surrogate keys greater than all existing ones.

        Allowing gaps lets tasks assign keys independently. Keys are only stable once written.
        """
        next_key = get_next_surrogate_key(
            self._tables[name].read(), DIMENSIONS[name].surrogate
        )
        return monotonically_increasing_id() + next_key

    def _merge_customers(self, changes: Tables) -> None:
        erp, locations = (
            with_customer_id(changes[table])
            for table in ("erp_cust_info", "erp_loc_info")
        )
        updates = [
            to_customer_records(changes["crm_cust_info"]),
            erp.select("customer_id", struct(*ERP_RANKING).alias(_ERP)),
            locations.select("customer_id", country_ranking_struct().alias(_RESIDENCE)),
            changes[DELETIONS]
            .select("cst_id", ARRIVED_AT)
            .toDF("customer_id", _REMOVED_AT),
        ]
        customers = with_load_date(
            _aggregate_max_by_key(["customer_id"], union_by_name(updates))
        )
        keyed_customers = customers.withColumn(
            "customer_key", self._new_key(_CUSTOMER_DIMENSION)
        )
        self._tables[_CUSTOMER_DIMENSION].merge(keyed_customers)

    def _replace_dimension(self, sources: Tables, name: str) -> None:
        """Overwrite a dimension from a full snapshot. Soft-deleted rows retain only their keys."""
        table = self._tables[name]
        dimension = DIMENSIONS[name]
        snapshot = dimension.rows(sources).withColumn(_ABSENT, lit(False))
        surrogate_key = self._new_key(name)
        if table.version():
            existing_keys = table.read().select(
                dimension.business_key, dimension.surrogate
            )
            snapshot = snapshot.join(
                existing_keys, dimension.business_key, "full"
            ).fillna(True, _ABSENT)
            surrogate_key = coalesce(dimension.surrogate, surrogate_key)
        other_columns = snapshot.drop(dimension.surrogate).columns
        table.replace(
            with_load_date(
                snapshot.select(
                    surrogate_key.alias(dimension.surrogate), *other_columns
                )
            )
        )

    def _stored_states(self, changes: Tables | None) -> DataFrame:
        """Return the stored line states affected by ``changes``, or all of them if it is None.

        A line is affected if its order has new rows or its customer was added or deleted.
        """
        customer_id = col(LINE_CUSTOMER).alias("customer_id")
        stored = (
            self._tables[FACT]
            .read()
            .select(*MERGE_KEYS[FACT], STATE_COLUMN, _REMOVED_AT, customer_id)
        )
        lines = stored.toDF(*LINE_KEY, *stored.columns[2:])
        if changes is not None:
            orders = (
                union_by_name([_get_line_changes(changes), _get_order_changes(changes)])
                .select("order_num")
                .distinct()
            )
            customer_versions = union_by_name(
                [self.read()[_CUSTOMER_DIMENSION], self._present(_CUSTOMER_DIMENSION)]
            )
            customers = (
                customer_versions.groupBy("customer_id").count().filter("count = 1")
            )
            changed_keys = {"order_num": orders, "customer_id": customers}
            changed_keys = run_concurrently(
                self.lake.spark,
                lambda key: materialize(changed_keys[key]),
                changed_keys,
            )
            if not all(map(is_small, changed_keys.values())):
                for key, values in changed_keys.items():
                    lines = flag_candidates(lines, values.select(key), f"maybe_{key}")
                lines = lines.filter("maybe_order_num OR maybe_customer_id")
            hot_key_detector = HotKeyDetector(lines, *changed_keys)
            for key, values in changed_keys.items():
                flagged = values.select(key, lit(True).alias(f"by_{key}"))
                lines = lookup_join(lines, flagged, key, hot_key_detector)
            lines = materialize(lines.filter("by_order_num OR by_customer_id"))
        return lines.select(*LINE_KEY, STATE_COLUMN, _REMOVED_AT)

    def _fact_rows(self, states: DataFrame) -> DataFrame:
        """Build one fact row per line, shuffling only raw states and deriving details afterwards.

        The join to orders runs last and leaves each line's states in the same partition, so
        deduplicating them needs no extra shuffle unless an order is a hot key.
        """
        dimension_keys = {
            name: d.keys_of(self._present(name)) for name, d in DIMENSIONS.items()
        }
        assigned_ids = (col(name)["id"].alias(name) for name in _BRIDGE_TABLES)
        orders = self._orders.read().select("order_num", *assigned_ids, "cancelled_at")
        line_states = states.withColumn("customer_id", col(STATE_COLUMN)["sls_cust_id"])
        keyed_states = catalog.with_surrogate_keys(
            line_states, dimension_keys, catalog.with_order_keys(orders, dimension_keys)
        )
        candidates = keyed_states.withColumn(
            "latest", struct(STATE_COLUMN, "customer_key")
        )
        candidates = candidates.drop(STATE_COLUMN, "customer_id", "customer_key")
        lines = _aggregate_max_by_key(["order_num", "product_number"], candidates)
        lines = lines.select("*", "latest.*").drop("latest")
        if not self._tables[FACT].version():
            month = month_index(number_date(col(STATE_COLUMN)["sls_order_dt"]))
            lines = lines.withColumn("month", month).hint("rebalance", "month")
        passthrough_columns = (
            "product_number",
            STATE_COLUMN,
            _REMOVED_AT,
            "cancelled_at",
        )
        fact = catalog.select_fact_columns(
            with_line_details(lines), *passthrough_columns
        )
        is_absent = _is_missing_or_deleted(
            STATE_COLUMN, greatest(_REMOVED_AT, "cancelled_at")
        )
        return with_load_date(fact).withColumn(_ABSENT, is_absent).drop("cancelled_at")


def _aggregate_max_by_key(key: Sequence[str], rows: DataFrame) -> DataFrame:
    """Return the maximum of every other column for each non-null key."""
    aggregates = (F.max(name).alias(name) for name in rows.columns if name not in key)
    return rows.dropna(subset=list(key)).groupBy(*key).agg(*aggregates)


def _is_missing_or_deleted(state_column: str, removed_at: Column) -> Column:
    return col(state_column).isNull() | (
        removed_at >= col(state_column)[ARRIVED_AT]
    ).eqNullSafe(True)


def _merge_customer_rows(rows: DataFrame) -> DataFrame:
    """Merge each customer's rows, keeping the lowest (first assigned) surrogate key."""
    state_columns = (RECORD_COLUMN, _ERP, _RESIDENCE, _REMOVED_AT, LOAD_DATE)
    latest_values = (F.max(name).alias(name) for name in state_columns)
    merged = rows.groupBy("customer_id").agg(
        F.min("customer_key").alias("surrogate"), *latest_values
    )
    cleaned = with_customer_attributes(merged).select(
        "*", f"{_ERP}.*", f"{_RESIDENCE}.country"
    )
    return (
        as_catalog_customers(cleaned, "surrogate", *state_columns)
        .withColumnRenamed("surrogate", "customer_key")
        .withColumn(_ABSENT, _is_missing_or_deleted(RECORD_COLUMN, col(_REMOVED_AT)))
    )


def _merge_fact_rows(rows: DataFrame) -> DataFrame:
    tiebreakers = rows.drop(*MERGE_KEYS[FACT], LOAD_ID).columns
    return greatest_per_key(rows, MERGE_KEYS[FACT], [LOAD_ID, *tiebreakers])


def _get_cancellations(changes: Tables) -> DataFrame:
    cancellations = changes[CANCELLATIONS].select(
        trim("sls_ord_num"), trim("sls_prd_key"), ARRIVED_AT
    )
    return cancellations.toDF(*LINE_KEY, _REMOVED_AT)


def _get_line_changes(changes: Tables) -> DataFrame:
    line_changes = union_by_name(
        [to_line_states(changes["crm_sales_details"]), _get_cancellations(changes)]
    )
    return line_changes.filter("order_num <> '' AND product_key <> ''")


def _get_order_changes(changes: Tables) -> DataFrame:
    def get_assignments(id_column: str) -> DataFrame:
        assignment = struct(ARRIVED_AT, trim(id_column).alias("id")).alias(id_column)
        bridge_rows = changes[_BRIDGE_TABLES[id_column]].dropna(subset=[id_column])
        return bridge_rows.select(trim("sls_ord_num").alias("order_num"), assignment)

    cancelled_orders = (
        _get_cancellations(changes)
        .filter(col("product_key").isNull())
        .drop("product_key")
    )
    return union_by_name(
        [
            *map(get_assignments, _BRIDGE_TABLES),
            cancelled_orders.toDF("order_num", "cancelled_at"),
        ]
    )


def join_dimension_attributes(
    star: Tables, fact: DataFrame, **attributes: Sequence[str]
) -> DataFrame:
    """Join the requested columns of each dimension to the fact table on its surrogate key."""
    hot_key_detector = HotKeyDetector(
        fact, *(DIMENSIONS[name].surrogate for name in attributes)
    )
    for name, columns in attributes.items():
        join_key = DIMENSIONS[name].surrogate
        fact = lookup_join(
            fact, star[name].select(join_key, *columns), join_key, hot_key_detector
        )
    return fact


def warehouse_incremental_load(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUTOFF,
    second_cut_off: datetime = DEFAULT_SECOND_CUTOFF,
) -> DataFrame:
    """Apply inserts, updates, deletions and cancellations to the current star schema.

    Each unprocessed cutoff starts a new load. Returns the fact table joined with selected
    dimension attributes. A deleted customer's order lines are retained with a null customer.
    """
    current_star = CurrentStarSchema(Lake(spark, lake_dir))
    sources = SourceTables(spark, source_dir)
    star = current_star.read(
        max(current_star.loads(sources, [cut_off, second_cut_off]))
    )
    line_columns = (*MERGE_KEYS[FACT], "order_date", "quantity", "sales_amount")
    attributes = {
        _CUSTOMER_DIMENSION: ("customer_id", "last_name", "country", "birthdate"),
        "dim_products": ("product_id",),
        "dim_salesperson": ("salesperson_id",),
        "dim_discount": ("discount_id",),
    }
    fact = star[FACT].select(
        *line_columns, *(dimension.surrogate for dimension in DIMENSIONS.values())
    )
    attribute_columns = (name for columns in attributes.values() for name in columns)
    return join_dimension_attributes(star, fact, **attributes).select(
        *line_columns, *attribute_columns
    )
