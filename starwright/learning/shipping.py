"""Predict how many days an order line takes to ship."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log2,
    month,
    when,
)

from starwright.defaults import DEFAULT_CUTOFF
from starwright.operators.joins import lookup_join
from starwright.plans.products import product_attributes
from starwright.reports.lines import dated_lines
from starwright.sources.scratch import materialize
from starwright.sources.tables import SourceTables

TRAINING_END = DEFAULT_CUTOFF.date()

# A ship date is treated as invalid if the delay is negative or exceeds this limit.
MAX_SHIPPING_DAYS = 60

FEATURES = ["category", "month", "quantity_band"]


def with_features(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Derive ``FEATURES`` and the ``actual_days`` label (null if invalid) from cleaned lines."""
    shipping_days = datediff("ship_date", "order_date")
    quantity = greatest("quantity", lit(0))
    # Keep small quantities exact and bucket larger ones by power of two.
    quantity_band = when(quantity < 16, quantity).otherwise(12 + floor(log2(quantity)))
    features_df = lines.select(
        "order_num",
        "product_key",
        "order_date",
        when(shipping_days.between(0, MAX_SHIPPING_DAYS), shipping_days).alias(
            "actual_days"
        ),
        month("order_date").alias("month"),
        quantity_band.alias("quantity_band"),
    )
    return lookup_join(features_df, categories, "product_key")


def _cast_features_to_string(df: DataFrame) -> DataFrame:
    """Encode ``FEATURES`` as strings, treating null as its own category."""
    return df.withColumns(
        {name: concat_ws("=", lit(name), col(name).cast("string")) for name in FEATURES}
    )


def predict_shipping_days(train_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Fit a linear model on ``train_df`` and replace the lines' features with ``predicted_days``.

    Least squares on weighted group means has the same solution as on individual rows, so the
    training data is scanned once and the model is fitted to a few hundred rows per category.
    """
    group_means = train_df.groupBy(FEATURES).agg(
        avg("actual_days").alias("label"), count("actual_days").alias("lines")
    )
    train_groups = materialize(
        _cast_features_to_string(group_means.filter(col("lines") > 0))
    )
    if train_groups.isEmpty():
        return lines.drop(*FEATURES).withColumn("predicted_days", lit(0.0))
    index_columns, vector_columns = (
        [f"{name}_{suffix}" for name in FEATURES] for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=FEATURES, outputCols=index_columns, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=vector_columns),
        VectorAssembler(inputCols=vector_columns, outputCol="features"),
        LinearRegression(weightCol="lines", regParam=0.001, solver="normal"),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(train_groups)
        .transform(_cast_features_to_string(lines))
    )
    clipped_days = least(
        greatest("prediction", lit(0.0)), lit(float(MAX_SHIPPING_DAYS))
    )
    return predictions.select(
        *lines.drop(*FEATURES).columns, clipped_days.alias("predicted_days")
    )


def learn_shipping_days(
    spark: SparkSession, source_dir: str, cut_off: date = TRAINING_END
) -> DataFrame:
    """Train on lines ordered before the cutoff and predict shipping days from the cutoff onwards.

    Ship date is not a feature, so lines with a missing or invalid one also get a prediction.
    """
    sources = SourceTables(spark, source_dir)
    categories = product_attributes(sources, "category")
    train_df = with_features(
        dated_lines(sources, last=cut_off - timedelta(days=1)), categories
    )
    scoring_df = with_features(dated_lines(sources, first=cut_off), categories)
    return predict_shipping_days(train_df, scoring_df).select(
        "order_num", "product_key", "order_date", "actual_days", "predicted_days"
    )
