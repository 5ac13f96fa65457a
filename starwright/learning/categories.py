"""Predict a category from the product name when the category code has no lookup match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    inline_outer,
    lit,
    lower,
    mode,
    regexp_extract_all,
    struct,
    when,
)

from starwright.operators.joins import lookup_join
from starwright.operators.sizing import scaled_partition_sizes
from starwright.plans.catalog import build_dimension
from starwright.sources.scratch import materialize
from starwright.sources.tables import SourceTables

# Hold out every fifth labelled product to evaluate the predictions.
HOLDOUT_MODULUS = 5

# Smoothing pseudocount added to each word's total frequency, but not to any category.
VOTE_SMOOTHING = 2.0

# Limits aggregation state: a task holds one sum per (product, candidate category) pair.
PRODUCTS_PER_TASK = 50_000


def _explode_words(products: DataFrame, *passthrough_columns: str) -> DataFrame:
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{N}]+"), 0)
    return products.select(
        *passthrough_columns, explode(array_distinct(words)).alias("word")
    )


def learn_word_votes(train_df: DataFrame) -> DataFrame:
    """Compute ``votes`` per word: the squared, smoothed fraction of its products in each category.

    Squaring lets one discriminative word, such as "kettle", outweigh several generic ones, such as
    colours and sizes. The model is a DataFrame, so vocabulary size is unbounded. Votes are scaled
    to integers so that their sums don't depend on the order of addition.
    """
    smoothed_total = F.sum("count").over(Window.partitionBy("word")) + VOTE_SMOOTHING
    return (
        _explode_words(train_df, "category")
        .groupBy("word", "category")
        .count()
        .withColumn(
            "vote", (F.pow(col("count") / smoothed_total, 2) * 1e9).cast("bigint")
        )
        .groupBy("word")
        .agg(collect_list(struct("category", "vote")).alias("votes"))
    )


def predict_categories(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_category``, learned from the product names and categories in ``train_df``.

    Names with no in-vocabulary words fall back to the most frequent category.
    """
    with scaled_partition_sizes(train_df):
        votes = materialize(learn_word_votes(train_df))
    predictions = (
        lookup_join(_explode_words(products, "product_number"), votes, "word")
        .repartition(products.count() // PRODUCTS_PER_TASK + 1, "product_number")
        # Plain inline would make this an inner join, letting Spark broadcast all the exploded words.
        .select("product_number", inline_outer("votes"))
        .filter(col("vote").isNotNull())
        .groupBy("product_number", "category")
        .agg((-F.sum("vote")).alias("rank"))
        .groupBy("product_number")
        .agg(F.min(struct("rank", "category"))["category"].alias("predicted_category"))
    )
    fallback_category = train_df.agg(mode("category", deterministic=True)).scalar()
    return products.join(predictions, "product_number", "left").withColumn(
        "predicted_category", coalesce("predicted_category", fallback_category)
    )


def learn_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each product's category from its name; ``data_role`` gives its dataset split."""
    data_role = (
        when(col("category").isNull(), "unlabelled")
        .when(col("product_key") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    sources = SourceTables(spark, source_dir)
    with scaled_partition_sizes(sources["crm_prd_info"]):
        products = build_dimension(sources, "dim_products").select(
            "product_number", "product_name", "category", data_role.alias("data_role")
        )
    train_df = products.filter(col("data_role") == "train")
    return predict_categories(products, train_df).drop("product_name")
