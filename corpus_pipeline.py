"""Training data pipeline: filter, deduplicate, mix and pack raw documents into sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
except the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.llm.exact_dedup import drop_exact_duplicates
from starwright.llm.mixing import mix_sources
from starwright.llm.near_dedup import drop_near_duplicates
from starwright.llm.queries import packing_layout, read_table, toxicity_model
from starwright.llm.toxicity import drop_toxic
from starwright.sources.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicate documents, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their ID."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
