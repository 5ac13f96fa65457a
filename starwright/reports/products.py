"""Product reports: best sellers, margins and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from starwright.functions.numbers import total
from starwright.functions.text import non_empty
from starwright.operators.joins import lookup_join
from starwright.operators.pairs import frequent_pairs
from starwright.operators.sizing import scaled_partition_sizes
from starwright.operators.skew import HotKeyDetector
from starwright.plans.products import with_valid_version
from starwright.reports.inputs import report_inputs
from starwright.reports.lines import order_lines, sum_columns
from starwright.sources.scratch import materialize
from starwright.sources.tables import SourceTables

# Each line fans out into several pairs, so input partitions are made smaller by this factor.
PAIR_GROWTH_FACTOR = 4


def product_margins(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute sales, cost and margin per product, using the raw CRM product versions.

    Lines with a null quantity or unit cost are counted but excluded from the amounts.
    """
    sales = lines.select("product_key", "order_date", "quantity", "sales_amount")
    has_cost = col("quantity").isNotNull() & col("unit_cost").isNotNull()
    return (
        with_valid_version(sales.dropna(subset=["product_key"]), versions)
        .groupBy("product_key")
        .agg(
            count_if(has_cost).alias("costed_lines"),
            count_if(~has_cost).alias("uncosted_lines"),
            total(when(has_cost, col("sales_amount"))).alias("sales_amount"),
            total(when(has_cost, col("quantity") * col("unit_cost"))).alias(
                "cost_amount"
            ),
        )
        .withColumn("margin", col("sales_amount") - col("cost_amount"))
        .withColumn("margin_rate", try_divide("margin", "sales_amount"))
    )


def best_sellers(dated_lines: DataFrame, products: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` current products by sales per year and category; product number breaks ties."""
    rank_window = Window.partitionBy("order_year", "category").orderBy(
        desc("sales_amount"), "product_number"
    )
    # Spark also applies the rank filter before the shuffle, so no task receives a whole category.
    return (
        dated_lines.groupBy("order_year", col("product_key").alias("product_number"))
        .agg(*sum_columns("sales_amount"))
        .join(products, "product_number")
        .select(
            "order_year",
            "category",
            row_number().over(rank_window).alias("sales_rank"),
            "product_number",
            "product_name",
            "sales_amount",
        )
        .filter(col("sales_rank") <= top)
    )


def bought_together(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders of any size.

    ``lift`` is the ratio of observed co-occurrence to that expected from independent purchases.
    """
    with scaled_partition_sizes(lines, PAIR_GROWTH_FACTOR):
        return materialize(_pairs_with_lift(lines, min_orders))


def _pairs_with_lift(lines: DataFrame, min_orders: int) -> DataFrame:
    keys = lines.select(non_empty("order_num"), non_empty("product_key")).toDF(
        "basket", "item"
    )
    basket_items = materialize(keys.dropna().distinct())
    pairs = result = materialize(
        frequent_pairs(basket_items, min_orders).toDF(
            "product_a", "product_b", "pair_orders"
        )
    )
    orders_per_product = materialize(basket_items.groupBy("item").count())
    hot_key_detector = HotKeyDetector(pairs, "product_a", "product_b")
    for side in ("a", "b"):
        order_counts = orders_per_product.toDF(f"product_{side}", f"orders_{side}")
        result = lookup_join(
            result, order_counts, f"product_{side}", like=hot_key_detector
        )
    total_orders = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    lift = col("pair_orders") * total_orders / lift_denominator
    return result.select(*pairs.columns, "orders_a", "orders_b", lift.alias("lift"))


def report_product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each product's gross margin, using the unit cost as of the order date."""
    sources = SourceTables(spark, source_dir)
    return product_margins(order_lines(sources), sources["crm_prd_info"])


def report_top_products(
    spark: SparkSession, source_dir: str, top: int = 10, star: str = ""
) -> DataFrame:
    """Report the ``top`` best-selling known products per category and year."""
    inputs = report_inputs(spark, source_dir, star)
    return best_sellers(inputs.dated_lines(), inputs.dimension("dim_products"), top)


def report_product_pairs(
    spark: SparkSession, source_dir: str, min_orders: int = 3, star: str = ""
) -> DataFrame:
    """Report the product pairs bought together in at least ``min_orders`` orders."""
    return bought_together(report_inputs(spark, source_dir, star).lines(), min_orders)
