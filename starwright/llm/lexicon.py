"""Learn from labelled texts which words and word families make a text toxic, in any language.

Each entry is taken to be a possible cause on its own: a text is clean with probability
``exp(-sum of its entries' weights)``. Fitting this with a penalty on the weights leaves out words
that merely keep company with offensive ones. It would also leave out offensive words that never
come alone, so those are added that many unrelated toxic texts have, and hardly any clean one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    sqrt,
)

from starwright.llm.shingles import ShingleSets
from starwright.llm.tasks import map_texts
from starwright.llm.toxicity_features import extract_lexicon_entries, normalize_words
from starwright.llm.words import split_words
from starwright.sources.scratch import materialize

Lexicon = dict[str, float]

_MAX_CANDIDATES = 3000
_MIN_TOXIC_TEXTS = 2
_PENALTY = 2.0
_MIN_WEIGHT = 0.1
_FITTING_STEPS, _DAMPING = 400, 0.25

# An entry is beyond doubt with so many unrelated toxic texts, if those are this share of its texts.
_UNDOUBTED_TEXTS, _UNDOUBTED_SHARE = 5, 0.8

# Texts are kin, as near copies mostly are, if their least shingles of so many words are the same.
_STEM_LENGTH = 5


def learn_lexicons(sample: DataFrame, folds: int) -> list[Lexicon]:
    """From a bounded sample (``key``, ``fold``, ``label``, ``text``) that has both labels.

    Gives one lexicon for each fold, learned from the other folds, and then one learned from all.
    """
    schema = "key bigint, fold int, label int, kin bigint, entry string"
    uses = materialize(map_texts(sample, _extract_occurrences, schema))
    candidates = _select_candidates(
        uses, folds, sample.agg(avg("label")).first()[0]
    ).toArrow()
    if not len(candidates):
        return [{}] * (folds + 1)
    numbered = pa.table(
        {"entry": candidates["entry"], "number": np.arange(len(candidates))}
    )
    listed = broadcast(sample.sparkSession.createDataFrame(numbered))
    hits = (
        uses.filter("label = 1")
        .join(listed, "entry")
        .select("key", "fold", "kin", "number")
    )
    key, fold, kin, entry = (column.to_numpy() for column in hits.toArrow().columns)
    text, kin = (np.unique(values, return_inverse=True)[1] for values in (key, kin))
    clean_by_fold = np.array(candidates["clean"].to_pylist())
    names = candidates["entry"].to_pylist()

    def without(left_out: int) -> Lexicon:
        seen = fold != left_out
        clean = clean_by_fold[:, np.arange(folds) != left_out].sum(axis=1)
        fitted = _fit_weights(text[seen], entry[seen], clean)
        weights = np.maximum(
            fitted, _estimate_confident_weights(kin[seen], entry[seen], clean)
        ).round(6)
        return {
            names[i]: float(weights[i]) for i in np.flatnonzero(weights >= _MIN_WEIGHT)
        }

    return [without(left_out) for left_out in range(folds + 1)]


def _extract_occurrences(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(rows["text"])
    sets = ShingleSets.of(rows["text"], _STEM_LENGTH)
    holder, entries = extract_lexicon_entries(
        words, normalize_words(words.vocabulary)[0]
    )
    kin = pa.array(sets.hashes[sets.offsets[holder]].view(np.int64))
    uses = rows.select(["key", "fold", "label"]).take(holder).append_column("kin", kin)
    return uses.append_column("entry", entries.dictionary_decode())


def _select_candidates(uses: DataFrame, folds: int, toxic_share: float) -> DataFrame:
    """The entries whose texts are most markedly toxic, with their ``clean`` texts in each fold."""
    clean = (
        count_if((col("label") == 0) & (col("fold") == fold)) for fold in range(folds)
    )
    surplus = (F.sum("label") - toxic_share * count("*")) / sqrt(count("*"))
    toxic = F.sum("label").alias("toxic")
    return (
        uses.groupBy("entry")
        .agg(toxic, surplus.alias("surplus"), array(*clean).alias("clean"))
        .filter((col("toxic") >= _MIN_TOXIC_TEXTS) & (col("surplus") > 0))
        .orderBy(desc("surplus"), "entry")
        .limit(_MAX_CANDIDATES)
    )


def _fit_weights(
    text: np.ndarray, entry: np.ndarray, clean_texts: np.ndarray
) -> np.ndarray:
    """The likeliest weights, given which toxic ``text`` has which ``entry``."""
    toxic_texts = np.bincount(entry, minlength=len(clean_texts))
    cost = clean_texts + _PENALTY
    weights = np.log1p(toxic_texts / cost) * (toxic_texts >= _MIN_TOXIC_TEXTS) / 10
    for _ in range(_FITTING_STEPS):
        evidence = np.clip(np.bincount(text, weights[entry]), 0.01, 30)
        gain = np.bincount(entry, (1 / np.expm1(evidence))[text], len(weights))
        weights *= (gain / cost) ** _DAMPING
    return weights


def _estimate_confident_weights(
    kin: np.ndarray, entry: np.ndarray, clean_texts: np.ndarray
) -> np.ndarray:
    """The weight that each entry beyond doubt would have as the only one; 0 for the others."""
    entries = len(clean_texts)
    toxic_texts = np.bincount(entry, minlength=entries)
    groups, sizes = np.unique(kin * entries + entry, return_counts=True)
    # A crowd of near copies counts about as much as a single text.
    unrelated = toxic_texts**2 / np.maximum(
        np.bincount(groups % entries, sizes**2, entries), 1
    )
    mostly_toxic = toxic_texts >= _UNDOUBTED_SHARE * (toxic_texts + clean_texts)
    undoubted = mostly_toxic & (unrelated >= _UNDOUBTED_TEXTS)
    return np.log1p(unrelated / (clean_texts + _PENALTY)) * undoubted
