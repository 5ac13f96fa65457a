"""Customer identity resolution: cluster duplicate customer ids and build golden records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trim, when

from starwright.functions.text import non_empty
from starwright.operators.clusters import connected_components
from starwright.operators.joins import lookup_join
from starwright.plans.customers import customer_ids
from starwright.plans.silver import customer_columns
from starwright.sources.tables import ARRIVED_AT, SourceTables

MERGED_COLUMNS = ("customer_key", "first_name", "last_name", "marital_status", "gender")


def resolve_master_ids(crm: DataFrame) -> DataFrame:
    """Map ids transitively linked by business key to the smallest id in their cluster.

    The master id itself gets no row.
    """
    id_keys = crm.select("cst_id", non_empty(trim("cst_key")).alias("code")).dropna()
    # Linking each id to the smallest id with the same key connects them without building all pairs.
    min_ids = id_keys.groupBy("code").agg(F.min("cst_id").alias("first_id"))
    edges = lookup_join(id_keys, min_ids, "code").select("cst_id", "first_id")
    return connected_components(edges).toDF("customer_id", "master_id")


def identity_clusters(crm: DataFrame) -> DataFrame:
    """Return every customer id with its master id and cluster size."""
    master_ids = resolve_master_ids(crm)
    sizes = master_ids.groupBy("master_id").agg((count("*") + 1).alias("cluster_size"))
    members = lookup_join(master_ids, sizes, "master_id").unionByName(
        sizes.withColumn("customer_id", col("master_id"))
    )
    return (
        customer_ids(crm)
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("master_id", "customer_id").alias("master_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def build_golden_records(crm: DataFrame) -> DataFrame:
    """Build one golden record per identity cluster.

    Takes the latest non-blank value of each of ``MERGED_COLUMNS`` and the earliest creation date.
    """

    def timestamped_value(name: str) -> Column:
        return when(col(name) != "", struct(ARRIVED_AT, col(name).alias("value")))

    min_created_date = F.min("created_date").alias("created_date")
    return (
        crm.dropna(subset=["cst_id"])
        .select(*customer_columns(), ARRIVED_AT)
        .groupBy("customer_id")
        .agg(
            *(F.max(timestamped_value(name)).alias(name) for name in MERGED_COLUMNS),
            min_created_date,
        )
        .join(resolve_master_ids(crm), "customer_id", "left")
        .groupBy(coalesce("master_id", "customer_id").alias("master_id"))
        .agg(
            count("*").alias("cluster_size"),
            *(F.max(name)["value"].alias(name) for name in MERGED_COLUMNS),
            min_created_date,
        )
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customer ids that share a business key, directly or transitively."""
    return identity_clusters(SourceTables(spark, source_dir)["crm_cust_info"])


def customer_golden_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each customer's records, across all their ids, into one golden record."""
    return build_golden_records(SourceTables(spark, source_dir)["crm_cust_info"])
