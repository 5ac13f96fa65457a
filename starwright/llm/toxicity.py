"""Score text toxicity with calibrated gradient-boosted trees over dense features.

A learned lexicon overfits its training texts. To avoid target leakage, the trees and calibration
are fitted on out-of-fold features: each labelled text uses a lexicon learned without that text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    xxhash64,
)

from starwright.llm.lexicon import Lexicon, learn_lexicons
from starwright.llm.selection import uniform_hash
from starwright.llm.tasks import (
    Batches,
    map_batches,
    prepare_workers,
    text_or_empty,
    split_text_batches,
    iter_and_release_memory,
)
from starwright.llm.toxicity_features import FEATURES, extract_dense_features
from starwright.sources.scratch import materialize

_NUM_FOLDS = 5

# With fewer toxic examples, a held-out fold is too small to calibrate on and is needed for training.
_MIN_TOXIC_TO_SPLIT = 100

# Weight of the uncalibrated probability in the score, to break ties between calibrated values.
_TIE_BREAK = 0.001

_ROWS_PER_TRAINING_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """Trained toxicity model. Without trees, every text scores the base rate ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = 20_000, trees: int = 20
) -> ToxicityModel:
    """Train a model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic`` 0 or 1).

    At most ``sample_size`` labels are sampled by id hash. Null labels are skipped. Identical texts
    are deduplicated and treated as toxic if any copy is labelled toxic.
    """
    sample = materialize(_sample_labelled_texts(documents, labels, sample_size))
    num_rows, num_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    if num_toxic in (0, num_rows):
        return ToxicityModel(num_toxic / max(num_rows, 1))
    *fold_lexicons, lexicon = learn_lexicons(sample, _NUM_FOLDS)

    def extract_features(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            for fold, out_of_fold_lexicon in enumerate(fold_lexicons):
                fold_rows = batch.filter(pc.equal(batch["fold"], fold))
                values = _build_feature_arrays(fold_rows["text"], out_of_fold_lexicon)
                yield fold_rows.drop_columns("text").append_column("values", values)

    schema = "key bigint, fold int, label int, values array<double>"
    features_df = materialize(map_batches(sample, extract_features, schema))
    examples = features_df.coalesce(1 + num_rows // _ROWS_PER_TRAINING_TASK)
    train_df = calibration_df = examples.withColumn(
        "features", array_to_vector("values")
    )
    if num_toxic >= _MIN_TOXIC_TO_SPLIT:
        train_df = train_df.filter("fold > 0")
        calibration_df = calibration_df.filter("fold = 0")
    gbt_model = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        stepSize=0.2,
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    ).fit(train_df)
    isotonic = IsotonicRegression(featuresCol="estimate", predictionCol="calibrated")
    calibration = isotonic.fit(_with_prediction(calibration_df, gbt_model))
    return ToxicityModel(num_toxic / num_rows, lexicon, gbt_model, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (toxicity probability) per row. Null text counts as empty."""
    return _score_documents(documents.select("doc_id", "text"), model).select(
        "document.doc_id", "score"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, with all columns. Does not shuffle."""
    return (
        _score_documents(documents, model)
        .filter(col("score") < threshold)
        .select("document.*")
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    sample_key = uniform_hash("doc_id")
    # Pre-filter so that only labels likely to be sampled are sorted.
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * sample_size + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id", "toxic").limit(
        sample_size
    )
    texts = documents.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    text_hash = xxhash64("text")
    return (
        texts.groupBy("text")
        .agg(F.max("toxic").cast("int").alias("label"))
        .select(
            text_hash.alias("key"),
            pmod(text_hash, _NUM_FOLDS).cast("int").alias("fold"),
            "label",
            "text",
        )
    )


def _build_feature_arrays(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    batches = split_text_batches([pa.record_batch({"text": texts})])
    values = np.concatenate(
        [[], *(extract_dense_features(b["text"], lexicon).ravel() for b in batches)]
    )
    return pa.FixedSizeListArray.from_arrays(values, len(FEATURES)).cast(
        pa.list_(pa.float64())
    )


def _with_prediction(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    estimate = vector_to_array("probability")[1].alias("estimate")
    return trees.transform(df).select(*df.columns, estimate)


def _score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute ``score``, nesting each input row in a ``document`` struct to avoid name collisions."""
    document = struct("*").alias("document")
    if model.trees is None:
        return documents.select(document, lit(model.toxic_share).alias("score"))
    prepare_workers(documents.sparkSession)
    lexicon = model.lexicon

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_and_release_memory(
            _build_feature_arrays(texts, lexicon) for texts in batches
        )

    features_df = documents.select(
        document, array_to_vector(extract_features(text_or_empty())).alias("features")
    )
    calibrated_df = model.calibration.transform(
        _with_prediction(features_df, model.trees)
    )
    score = (1 - _TIE_BREAK) * col("calibrated") + _TIE_BREAK * col("estimate")
    return calibrated_df.select("document", score.alias("score"))
