"""Detect near duplicates with a chosen-path similarity join on MinHash sketches of word shingles.

Documents with identical shingle sets are merged first. Chosen-path trees then assign the rest to
candidate buckets, and only the candidates' texts are reread to verify matches on their full sets.
Candidate pairs are never materialized as rows: tasks emit a spanning forest of verified edges.

Verification takes two passes to avoid all-pairs comparison in very large duplicate clusters. The
first sends each candidate to one task and connects most of each cluster. The second compares the
documents outside a bucket's largest component with all its other members.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starwright.llm.chosen_path import ChosenPathForest, find_candidate_buckets
from starwright.llm.groups import join_skewed_groups
from starwright.llm.selection import broadcast_if_small, filter_kept_documents
from starwright.llm.shingles import SKETCH_SIZE, ShingleSets
from starwright.llm.tasks import map_groups, map_texts, text_or_empty, to_binary
from starwright.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    find_component_ids,
    slice_count,
)
from starwright.operators.clusters import connected_components
from starwright.operators.joins import lookup_join
from starwright.operators.skew import PrecountedHotKeyDetector
from starwright.sources.scratch import materialize

# Target text size per tile slice. A slice is also limited to about ``leaf_size`` documents.
_SLICE_BYTES = 2 << 20

# Approximate number of documents replicated to every slice of a large group in the first pass.
_NUM_HUBS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Texts match if the Jaccard similarity of their ``width``-word shingles reaches ``threshold``.
    A pair at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. Nodes of up to ``leaf_size`` documents are compared exhaustively.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.999
    leaf_size: int = 256


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. The component id is its
    smallest ``doc_id``, and that document is kept. Texts that are null or have no words match
    nothing. Rows with a duplicate id each get an output row, and all their matches join the same
    component. Rows with a null id are dropped.
    """
    forest = ChosenPathForest(config.threshold, config.recall, config.leaf_size)
    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty()).dropna()
    sketches = materialize(_compute_sketches(texts, config.width))
    representative_aggs = F.min("doc_id").alias("first"), F.min("sketch").alias(
        "sketch"
    )
    grouped_by_set = sketches.filter("n_shingles > 0").groupBy("set")
    distinct_sets = materialize(
        grouped_by_set.agg(*representative_aggs, count("*").alias("size"))
    )
    duplicate_sets = distinct_sets.filter("size > 1").drop("sketch")
    exact_matches = join_skewed_groups(
        sketches.select("doc_id", "set"), duplicate_sets, "set"
    )

    representatives = distinct_sets.select(col("first").alias("doc_id"), "sketch")
    edges = _find_verified_edges(
        texts, materialize(find_candidate_buckets(representatives, forest)), config
    )
    roots = connected_components(edges.union(exact_matches.select("doc_id", "first")))

    component_id = coalesce("root", "doc_id")
    return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` component, with all its columns."""
    return filter_kept_documents(documents, find_near_duplicates(documents, config))


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = ShingleSets.of(batch["text"], width)
        row_offsets = np.arange(len(batch) + 1)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "set": to_binary(shingle_sets.fingerprints(), row_offsets * 2),
                "sketch": to_binary(shingle_sets.sketches(), row_offsets * SKETCH_SIZE),
            }
        )

    return map_texts(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, set binary, sketch binary",
    )


def _find_verified_edges(
    texts: DataFrame, buckets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    groups = materialize(buckets.groupBy("doc_id").agg(F.min("anchor").alias("group")))
    load = greatest(octet_length("text") / _SLICE_BYTES, lit(1 / config.leaf_size))
    candidates = texts.join(broadcast_if_small(groups), "doc_id").withColumn(
        "load", load
    )
    candidates = materialize(candidates)

    first_pass_edges = _find_spanning_edges(_build_initial_tiles(candidates), config)
    roots = materialize(
        first_pass_edges.groupBy("doc_id").agg(F.min("root").alias("root"))
    )
    unresolved = _find_unresolved_candidates(buckets, roots).join(
        candidates.select("doc_id", "load"), "doc_id"
    )
    tiles = replicate_to_tiles(materialize(unresolved), "doc_id").withColumn(
        "hub", lit(False)
    )
    second_pass_edges = _find_spanning_edges(
        tiles.join(candidates.select("doc_id", "text"), "doc_id"), config
    )
    return roots.union(second_pass_edges)


def _build_initial_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to one slice of its ``group``, replicating hubs to connect slices."""
    group_sizes = candidates.groupBy("group").agg(
        count("*").alias("size"), slice_count().alias("n")
    )
    large_groups = materialize(group_sizes.filter("n > 1"))
    doc_hash = xxhash64("doc_id")
    group_size = col("size")
    num_slices = col("n")
    is_hub = pmod(doc_hash, group_size) < least(lit(_NUM_HUBS), group_size / num_slices)
    slice_ids = when(is_hub, sequence(lit(0), num_slices - 1)).otherwise(
        array(pmod(doc_hash, num_slices))
    )
    tiles = (
        lookup_join(
            candidates, large_groups, "group", PrecountedHotKeyDetector(large_groups)
        )
        .fillna(1, ["size", "n"])
        .select(
            "group",
            explode(slice_ids).alias("left_slice"),
            "doc_id",
            "text",
            is_hub.alias("hub"),
        )
    )
    self_join_columns = {"right_slice": lit(0), "left": lit(True), "right": lit(True)}
    return tiles.withColumns(self_join_columns)


def _find_unresolved_candidates(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of buckets with multiple roots, grouped by the bucket's most common root.

    Members with a different root are flagged ``left``, and all members are flagged ``right``.
    """
    members = buckets.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    members = materialize(members)
    most_common_root = F.max(struct("count", "root"))["root"].alias("group")
    aggregates = (
        most_common_root,
        F.sum("count").alias("size"),
        count("*").alias("roots"),
    )
    bucket_stats = (
        members.groupBy("cell", "root").count().groupBy("cell").agg(*aggregates)
    )
    return (
        join_skewed_groups(
            members, materialize(bucket_stats.filter("roots > 1")), "cell"
        )
        .select("group", "doc_id", (col("root") != col("group")).alias("left"))
        .distinct()
        .withColumn("right", lit(True))
    )


def _find_spanning_edges(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify matches per tile and link documents to their component ``root``, preferably a hub."""
    threshold = Fraction(str(config.threshold)).limit_denominator()

    def verify_tile(tile: pa.RecordBatch) -> list[np.ndarray]:
        doc_ids = tile["doc_id"].to_numpy()
        shingle_sets = ShingleSets.of(tile["text"], config.width)
        left = np.flatnonzero(tile["left"])
        right = np.flatnonzero(tile["right"])
        intersection_sizes = shingle_sets.overlaps(left, right)
        union_sizes = (
            shingle_sets.sizes[left, None]
            + shingle_sets.sizes[right]
            - intersection_sizes
        )
        is_similar = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        left_matches, right_matches = np.nonzero(is_similar & (intersection_sizes > 0))
        priority_order = np.lexsort([doc_ids, ~np.asarray(tile["hub"])])
        roots = doc_ids[priority_order][
            find_component_ids(
                priority_order.argsort(), left[left_matches], right[right_matches]
            )
        ]
        return [doc_ids[doc_ids != roots], roots[doc_ids != roots]]

    return map_groups(tiles, TILE_KEY, verify_tile, ["doc_id", "root"])
