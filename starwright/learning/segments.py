"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, datediff, lit, log1p, stddev_pop

from starwright.defaults import RUN_DATE
from starwright.reports.lines import dated_lines, order_count, sum_columns
from starwright.sources.scratch import materialize
from starwright.sources.tables import SourceTables

RFM_COLUMNS = ("recency_days", "order_count", "sales_amount")


def compute_rfm_metrics(lines: DataFrame, run_date: date) -> DataFrame:
    """Compute ``RFM_COLUMNS`` for each customer from order lines with a positive sales amount."""
    return (
        lines.filter(col("sales_amount") > 0)
        .dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(
            datediff(lit(run_date), F.max("order_date")).alias("recency_days"),
            order_count(),
            *sum_columns("sales_amount"),
        )
    )


def assign_segments(
    rfm_metrics: DataFrame, num_segments: int, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column using k-means clustering.

    The metrics are log-transformed and standardised so that neither their scales nor a few very
    large accounts dominate the clustering.
    """
    rfm_metrics = materialize(rfm_metrics)
    log_features = [log1p(name) for name in RFM_COLUMNS]
    means, stddevs = rfm_metrics.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return rfm_metrics.withColumn("segment", lit(0))
    scaled_features = (
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    )
    features_df = rfm_metrics.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=0.02, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def learn_customer_segments(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, segments: int = 5
) -> DataFrame:
    """Segment customers by the recency, frequency and monetary value of their purchases."""
    lines = dated_lines(
        SourceTables(spark, source_dir), last=run_date - timedelta(days=1)
    )
    return assign_segments(compute_rfm_metrics(lines, run_date), segments)
