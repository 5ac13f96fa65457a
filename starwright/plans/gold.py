"""The Gold layer: a star schema of four dimensions and the sales fact, built from Silver as is.

Dimensions are not deduplicated, so a duplicate business key fans out the order lines that reference
it. ``quality.audits`` measures that fan-out; ``plans.catalog`` builds a star schema without it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, monotonically_increasing_id

from starwright.functions.numbers import total
from starwright.operators.frames import union_by_name
from starwright.operators.joins import fan_out_join, lookup_join
from starwright.operators.sizing import scaled_partition_sizes
from starwright.operators.skew import is_small
from starwright.plans.generations import (
    FACT,
    KEY_FINGERPRINT_FILE,
    write_key_fingerprints,
    verify_star_keys,
)
from starwright.plans.silver import build_entity, build_silver, load_silver, read_bronze
from starwright.plans.transit import in_transit
from starwright.session import run_concurrently
from starwright.sources.lake import GOLD, Lake
from starwright.sources.scratch import COMPRESSION, materialize
from starwright.sources.tables import SourceTables, Tables


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is built from a Silver entity and joined to the fact table."""

    entity: str
    columns: tuple[str, ...]
    surrogate: str
    matched_on: str
    source_id: str
    fact_key: str
    bridge: str | None = None

    def keys_of(self, rows: DataFrame) -> DataFrame:
        """Select the surrogate key, join key and source ID columns."""
        return rows.select(
            *dict.fromkeys([self.surrogate, self.matched_on, self.source_id])
        )


DIMENSIONS = {
    "dim_customers": Dimension(
        entity="customers",
        columns=(
            "customer_sk",
            "customer_id",
            "customer_key",
            "first_name",
            "last_name",
            "marital_status",
            "gender",
            "birth_date",
            "created_date",
        ),
        surrogate="customer_sk",
        matched_on="customer_id",
        source_id="customer_id",
        fact_key="customer_key",
    ),
    "dim_products": Dimension(
        entity="products",
        columns=(
            "product_sk",
            "product_id",
            "product_key",
            "product_name",
            "product_cost",
            "product_line",
            "category",
            "subcategory",
            "maintenance",
        ),
        surrogate="product_sk",
        matched_on="product_key",
        source_id="product_id",
        fact_key="product_key",
    ),
    "dim_salesperson": Dimension(
        entity="salesperson",
        columns=("salesperson_id", "salesperson_key", "name", "region", "email"),
        surrogate="salesperson_key",
        matched_on="salesperson_id",
        source_id="salesperson_id",
        fact_key="salesperson_key",
        bridge="salesperson_sales",
    ),
    "dim_discount": Dimension(
        entity="discount",
        columns=(
            "discount_id",
            "discount_key",
            "description",
            "discount_percent",
            "active",
        ),
        surrogate="discount_key",
        matched_on="discount_id",
        source_id="discount_id",
        fact_key="discount_key",
        bridge="sales_discount",
    ),
}
STAR_TABLES = (*DIMENSIONS, FACT)
LINE_DETAIL_COLUMNS = (
    "order_date",
    "ship_date",
    "due_date",
    "quantity",
    "price",
    "sales_amount",
)


def build_dimension(entity_df: DataFrame, name: str) -> DataFrame:
    """Assign a unique surrogate key to every Silver row, without a shuffle.

    The keys are sparse and nondeterministic, so the result must be stored before it is used.
    """
    dimension = DIMENSIONS[name]
    keyed_df = entity_df.withColumn(
        dimension.surrogate, monotonically_increasing_id() + 1
    )
    return keyed_df.select(*dimension.columns)


def build_fact(
    silver: Tables,
    dimensions: Tables,
    details: Sequence[str] = LINE_DETAIL_COLUMNS,
    traced: Collection[str] = (),
) -> DataFrame:
    """Join order lines to the stored dimensions' surrogate keys, leaving unmatched keys null.

    Lines are pruned to the join keys and ``details`` columns before the joins. For each dimension
    listed in ``traced``, the result also includes the source ID of the matched row.
    """
    id_aliases = {
        d.source_id: f"_{d.source_id}"
        for name, d in DIMENSIONS.items()
        if name in traced
    }

    def build_key_lookup(name: str) -> DataFrame:
        d = DIMENSIONS[name]
        extra_columns = (
            [col(d.source_id).alias(id_aliases[d.source_id])] if name in traced else []
        )
        return dimensions[name].select(d.matched_on, d.surrogate, *extra_columns)

    order_lookups = [
        fan_out_join(silver[d.bridge], {d.matched_on: [build_key_lookup(name)]}).drop(
            d.matched_on
        )
        for name, d in DIMENSIONS.items()
        if d.bridge
    ]
    # Join products last: their versions cause the most fan-out, and this avoids shuffling it.
    lookups_by_join_key = {
        "order_num": order_lookups,
        "customer_id": [build_key_lookup("dim_customers")],
        "product_key": [build_key_lookup("dim_products")],
    }
    lines = silver["sales"].select(*lookups_by_join_key, *details)
    fact = in_transit(lines, lambda rows: fan_out_join(rows, lookups_by_join_key))
    surrogate_keys = (col(d.surrogate).alias(d.fact_key) for d in DIMENSIONS.values())
    source_ids = (col(id_alias).alias(name) for name, id_alias in id_aliases.items())
    return fact.select("order_num", *surrogate_keys, *details, *source_ids)


def load_dimensions(silver: Tables, lake: Lake) -> Tables:
    """Overwrite the four dimensions and return the stored tables."""

    def load_dimension(name: str) -> DataFrame:
        return lake.replace(
            GOLD, name, build_dimension(silver[DIMENSIONS[name].entity], name)
        )

    return run_concurrently(lake.spark, load_dimension, DIMENSIONS)


def write_fact(lake: Lake, fact: DataFrame, dimensions: Tables) -> DataFrame:
    """Overwrite the fact table and record key fingerprints of the dimensions it was built from."""
    stored_fact = lake.replace(GOLD, FACT, fact)
    write_key_fingerprints(
        lake,
        GOLD,
        {name: d.keys_of(dimensions[name]) for name, d in DIMENSIONS.items()},
    )
    return stored_fact


def load_fact(lake: Lake, silver: Tables, dimensions: Tables) -> DataFrame:
    """Build the fact from the stored dimensions, overwrite it and return the stored table."""
    with scaled_partition_sizes(silver["sales"]):
        return write_fact(lake, build_fact(silver, dimensions), dimensions)


def refresh_key_fingerprints(lake: Lake) -> None:
    """Restore key fingerprints lost in a fact rewrite. The fact must match the stored dimensions."""
    if not (lake.temporary or lake.has(GOLD, f"{FACT}/{KEY_FINGERPRINT_FILE}")):
        write_key_fingerprints(
            lake,
            GOLD,
            {n: d.keys_of(lake.read(GOLD, n)) for n, d in DIMENSIONS.items()},
        )


def load_gold(silver: Tables, lake: Lake) -> Tables:
    """Overwrite the whole star schema and return the stored tables."""
    dimensions = load_dimensions(silver, lake)
    return {**dimensions, FACT: load_fact(lake, silver, dimensions)}


def read_star(lake: Lake, layer: str = GOLD) -> Tables:
    """Read the layer's star schema, raising ``StarKeyMismatchError`` if its keys are out of sync."""
    star = run_concurrently(
        lake.spark, lambda name: lake.read(layer, name), STAR_TABLES
    )
    verify_star_keys(lake, layer, star)
    return star


def key_usage(star: Tables) -> DataFrame:
    """Count rows per table, plus distinct keys, used keys and linked fact rows per dimension."""
    fact = star[FACT]

    def compute_usage(name: str, dimension: Dimension) -> DataFrame:
        dimension_keys = star[name].select(
            col(dimension.surrogate).alias("key"), lit(1).alias("held")
        )
        fact_keys = fact.select(
            col(dimension.fact_key).alias("key"), lit(1).alias("used")
        ).dropna()
        return (
            union_by_name([dimension_keys, fact_keys])
            .groupBy("key")
            .agg(count("held").alias("held"), count("used").alias("used"))
            .filter(col("held") > 0)
            .agg(
                lit(name).alias("table_name"),
                total("held").alias("row_count"),
                count("key").alias("distinct_keys"),
                count_if(col("used") > 0).alias("used_keys"),
                total("used").alias("linked_fact_rows"),
            )
        )

    fact_stats = fact.agg(lit(FACT).alias("table_name"), count("*").alias("row_count"))
    return union_by_name(
        [
            *(compute_usage(name, dimension) for name, dimension in DIMENSIONS.items()),
            fact_stats,
        ]
    )


def gold_layer_load(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load Silver and Gold, and return key usage counts for checking referential integrity.

    The keys are consistent if each dimension has as many distinct keys as rows, and every non-null
    foreign key in the fact matches a dimension row.
    """
    lake = Lake(spark, lake_dir)
    silver = load_silver(read_bronze(SourceTables(spark, source_dir)), lake)
    return key_usage(load_gold(silver, lake))


def gold_fact_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite ``fact_sales`` and its dimensions, and return the fact with source IDs added.

    Surrogate keys change between loads, so the source IDs are needed to trace a fact row. They
    come from the stored dimensions and aren't stored in the fact table.
    """
    lake = Lake(spark, lake_dir)
    silver = build_silver(SourceTables(spark, source_dir))
    return _load_fact_with_business_keys(lake, silver, load_dimensions(silver, lake))


def _load_fact_with_business_keys(
    lake: Lake, silver: Tables, dimensions: Tables
) -> DataFrame:
    """Load the fact and return it with source IDs, without shuffling it after the fan-out.

    IDs of small dimensions are broadcast-joined; those of large ones pass through the fact build.
    """
    id_columns = [dimension.source_id for dimension in DIMENSIONS.values()]
    large_dimension_ids = {
        name: d.source_id
        for name, d in DIMENSIONS.items()
        if not is_small(dimensions[name])
    }
    if large_dimension_ids:
        with scaled_partition_sizes(silver["sales"]):
            fact_with_ids = materialize(
                build_fact(silver, dimensions, traced=large_dimension_ids), COMPRESSION
            )
            fact = write_fact(
                lake, fact_with_ids.drop(*large_dimension_ids.values()), dimensions
            )
    else:
        fact = fact_with_ids = load_fact(lake, silver, dimensions)
    for name, d in DIMENSIONS.items():
        if name not in large_dimension_ids:
            id_lookup = dimensions[name].select(
                col(d.surrogate).alias(d.fact_key), d.source_id
            )
            fact_with_ids = lookup_join(fact_with_ids, id_lookup, d.fact_key)
    return fact_with_ids.select(*fact.columns, *id_columns)


def _load_single_dimension(
    spark: SparkSession, source_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    entity_df = build_entity(SourceTables(spark, source_dir), DIMENSIONS[name].entity)
    return Lake(spark, lake_dir).replace(GOLD, name, build_dimension(entity_df, name))


def gold_dim_customers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite ``dim_customers``, assigning a new surrogate key to each Silver customer row."""
    return _load_single_dimension(spark, source_dir, lake_dir, "dim_customers")


def gold_dim_products(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite ``dim_products``, assigning a new surrogate key to each Silver product version."""
    return _load_single_dimension(spark, source_dir, lake_dir, "dim_products")


def gold_dim_salesperson(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite ``dim_salesperson``, assigning a new surrogate key to each Silver salesperson row."""
    return _load_single_dimension(spark, source_dir, lake_dir, "dim_salesperson")


def gold_dim_discount(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite ``dim_discount``, assigning a new surrogate key to each Silver discount row."""
    return _load_single_dimension(spark, source_dir, lake_dir, "dim_discount")
