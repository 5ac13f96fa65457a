"""Exact co-occurrence counts for frequent item pairs, without self-joining the largest baskets.

Pairs in small baskets are generated directly, at a bounded cost per row. Large baskets use the
prefix filter from set-overlap joins (Chaudhuri et al., ICDE 2006): if two items share n baskets,
the smallest is not among either item's n - 1 largest. Each item's n - 1 largest baskets are
therefore excluded from candidate generation and only probed afterwards for the candidate pairs.
Even a basket with a third of all rows is fully counted without generating any candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from starwright.operators.frames import union_by_name
from starwright.operators.joins import lookup_join
from starwright.operators.skew import HotKeyDetector
from starwright.sources.scratch import materialize

PAIR_COLUMNS = ["item_a", "item_b"]

# Maximum basket size for direct pairing. Larger baskets are prefix-filtered and split into tiles.
TILE_SIZE = 256


def frequent_pairs(
    items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` whose ``shared`` basket count is >= ``min_baskets``.

    ``items`` must have distinct, non-null (``basket``, ``item``) rows. It is scanned several times,
    so it should be materialized.
    """
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > tile_size))
    num_large_baskets = large_baskets.count()
    if not num_large_baskets:
        return _count_pairs(_pair_small_baskets(items)).filter(
            col("shared") >= min_baskets
        )

    items_with_size = lookup_join(items, large_baskets, "basket")
    small_basket_items = items_with_size.filter(col("size").isNull())
    large_basket_items = materialize(items_with_size.filter(col("size").isNotNull()))
    excluded = _largest_baskets(large_basket_items, min_baskets - 1)
    prefix_items = large_basket_items.join(excluded, ["basket", "item"], "left_anti")

    max_extra_count = min(min_baskets - 1, num_large_baskets)
    partial_counts = _count_pairs(
        union_by_name(
            [
                _pair_small_baskets(small_basket_items),
                _pair_large_baskets(prefix_items, tile_size),
            ]
        )
    )
    candidates = materialize(
        partial_counts.filter(col("shared") + max_extra_count >= min_baskets)
    )
    extra_counts = _count_pairs(
        _match_excluded_baskets(
            candidates.select(PAIR_COLUMNS), excluded, large_basket_items
        )
    )
    totals = (
        union_by_name([candidates, extra_counts])
        .groupBy(PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.filter(col("shared") >= min_baskets)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(PAIR_COLUMNS).agg(count("*").alias("shared"))


def _pair_small_baskets(items: DataFrame) -> DataFrame:
    """Generate item pairs for baskets known to fit in a single tile."""
    baskets = items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    later_items = F.slice("items", col("place") + 2, size("items"))
    return baskets.select("items", posexplode("items").alias("place", "item_a")).select(
        "item_a", explode(later_items).alias("item_b")
    )


def _largest_baskets(items: DataFrame, limit: int) -> DataFrame:
    """Return each item's ``limit`` largest baskets. Spark applies the limit before the shuffle."""
    window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = items.withColumn("place", row_number().over(window))
    return ranked.filter(col("place") <= limit).select("basket", "item")


def _pair_large_baskets(items: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs for large baskets with a self-join over a grid of bounded-size tiles."""
    num_buckets = ceil(col("size") / tile_size)
    item_bucket = pmod(xxhash64("item"), num_buckets)
    all_buckets = explode(sequence(lit(0).cast("bigint"), num_buckets - 1))
    replicated = items.select("basket", "item", item_bucket, all_buckets)
    left_df = replicated.toDF("basket", "item_a", "row", "column")
    right_df = replicated.toDF("basket", "item_b", "column", "row")
    joined = left_df.join(right_df, ["basket", "row", "column"])
    return joined.filter(col("item_a") < col("item_b")).select(PAIR_COLUMNS)


def _match_excluded_baskets(
    pairs: DataFrame, excluded: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that contains both items but was excluded for either."""
    baskets_by_item = excluded.groupBy("item").agg(
        collect_list("basket").alias("baskets")
    )
    probes = pairs
    detector = HotKeyDetector(pairs, *PAIR_COLUMNS)
    for item_col in PAIR_COLUMNS:
        probes = lookup_join(
            probes,
            baskets_by_item.toDF(item_col, f"{item_col}_baskets"),
            item_col,
            like=detector,
        )
    excluded_baskets = array_union(
        *(coalesce(f"{item_col}_baskets", array()) for item_col in PAIR_COLUMNS)
    )
    matches = probes.select(*PAIR_COLUMNS, explode(excluded_baskets).alias("basket"))
    for item_col in PAIR_COLUMNS:
        membership = large_basket_items.select(
            col("item").alias(item_col), "basket", lit(True).alias("holds")
        )
        matches = (
            lookup_join(matches, membership, [item_col, "basket"], like=detector)
            .filter("holds")
            .drop("holds")
        )
    return matches
