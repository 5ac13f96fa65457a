"""Chosen-path trees (Christiani, Pagh and Sivertsen, 2018) for set similarity search.

Each branch of a node samples MinHash sketch positions using a hash of the path so far, and routes
documents to children by their tokens at those positions. A pair at the similarity threshold
collides on more than one branch on average, so its probability of being found doesn't vanish with
depth. Dissimilar documents separate quickly, even if many of them share a passage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, substring, xxhash64

from starwright.llm.groups import with_group_aggregates
from starwright.llm.hashing import mix64
from starwright.llm.selection import broadcast_if_small
from starwright.llm.shingles import SKETCH_SIZE, TOKEN_TYPE
from starwright.llm.tasks import from_binary, map_groups
from starwright.llm.tiles import find_component_ids
from starwright.operators.frames import union_by_name
from starwright.sources.scratch import materialize

_BRANCHING_FACTOR = 4
_MAX_TOKENS_PER_BRANCH = 16

# Children that each retain this fraction of a node still total half of its pairwise comparisons.
_DENSITY_THRESHOLD = math.sqrt(0.5 / _BRANCHING_FACTOR)

# Non-dense nodes shrink below that fraction at each level, so this covers a trillion documents.
_MAX_DEPTH = 24

_ROWS_PER_BATCH = 32


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest that finds a pair at similarity ``threshold`` with probability at least ``recall``."""

    threshold: float
    recall: float
    leaf_size: int

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size >= 2
        ):
            raise ValueError(
                "threshold must be from 0.5 to 1, recall below 1, leaves at least 2"
            )

    @cached_property
    def tokens_per_branch(self) -> int:
        """Largest token count that keeps a candidate pair's expected collisions safely above one."""
        min_similarity = self.least_agreement / SKETCH_SIZE
        token_counts = range(1, _MAX_TOKENS_PER_BRANCH + 1)
        return max(
            (n for n in token_counts if _BRANCHING_FACTOR * min_similarity**n >= 1.15),
            default=1,
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. Uses half of the false negative budget."""
        cdf = accumulate(self._agreement_odds)
        return sum(prob <= (1 - self.recall) / 2 for prob in cdf)

    @cached_property
    def trees(self) -> int:
        """Number of trees needed to stay within the other half of the false negative budget."""
        collision_probs = (
            np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        ) ** self.tokens_per_branch
        miss_probs = np.zeros(SKETCH_SIZE + 1)
        for _ in range(_MAX_DEPTH):
            miss_probs = (
                1 - collision_probs + collision_probs * miss_probs
            ) ** _BRANCHING_FACTOR
        pmf, miss_probs = (
            self._agreement_odds[self.least_agreement :],
            miss_probs[self.least_agreement :],
        )
        return next(
            n for n in count(1) if np.dot(pmf, miss_probs**n) <= (1 - self.recall) / 2
        )

    @property
    def _agreement_odds(self) -> list[float]:
        n, p = SKETCH_SIZE, self.threshold
        return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]


def find_candidate_buckets(sketches: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Group materialized (``doc_id``, ``sketch``) rows into buckets of near-duplicate candidates.

    Returns ``cell`` (the bucket ID), ``doc_id`` and ``anchor`` (the bucket's minimum ``doc_id``).
    Sketches in a leaf are compared pairwise, and each connected component of matches is a bucket.
    A node that retains much of its parent is dense: branching won't split its near-duplicates, so
    it becomes a single bucket.
    """
    roots = explode(sequence(lit(1), lit(forest.trees))).alias("node")
    frontier = sketches.select("*", roots, lit(math.inf).alias("size"))
    terminal_nodes = []
    anchor = F.min("doc_id").alias("anchor")
    is_leaf = col("size") <= forest.leaf_size
    is_dense = col("size") >= col("parent_size") * _DENSITY_THRESHOLD
    while True:
        children = with_group_aggregates(
            _split_nodes(frontier, forest), "node", anchor, having="size > 1"
        )
        level = materialize(children)
        terminal_nodes.append(level.filter(is_leaf | is_dense))
        pending_nodes = level.filter(~is_leaf & ~is_dense).select(
            "node", "doc_id", "size"
        )
        if pending_nodes.isEmpty():
            break
        frontier = sketches.join(broadcast_if_small(pending_nodes), "doc_id")

    def compare_sketches(leaf: pa.RecordBatch) -> list[np.ndarray]:
        return _get_leaf_buckets(leaf, forest.least_agreement)

    leaves = (
        union_by_name(terminal_nodes)
        .filter(is_leaf)
        .select("node", "doc_id")
        .join(sketches, "doc_id")
    )
    leaf_buckets = map_groups(
        leaves, ["node"], compare_sketches, ["cell", "doc_id", "anchor"]
    )
    dense_buckets = (
        union_by_name(terminal_nodes)
        .filter(~is_leaf)
        .select("node", "doc_id", "anchor")
    )
    return leaf_buckets.distinct().union(dense_buckets)


def _split_nodes(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    tokens = []
    for sample_index in range(forest.tokens_per_branch):
        position = pmod(F.hash("node", "branch", lit(sample_index)), SKETCH_SIZE)
        tokens.append(
            substring("sketch", position * TOKEN_TYPE.itemsize + 1, TOKEN_TYPE.itemsize)
        )
    branches = members.withColumn(
        "branch", explode(sequence(lit(1), lit(_BRANCHING_FACTOR)))
    )
    child_id = xxhash64("node", "branch", *tokens)
    return branches.select(
        child_id.alias("node"), "doc_id", col("size").alias("parent_size")
    )


def _get_leaf_buckets(leaf: pa.RecordBatch, min_matches: int) -> list[np.ndarray]:
    """Split a leaf into buckets, each identified by a hash of its members.

    Identical buckets found by different trees share an ID, so they can be deduplicated.
    """
    doc_ids = leaf["doc_id"].to_numpy()
    sketches = from_binary(leaf["sketch"], TOKEN_TYPE)[0].reshape(
        len(doc_ids), 1, SKETCH_SIZE
    )
    match_counts = [
        (sketches[start : start + _ROWS_PER_BATCH] == sketches[:, 0]).sum(
            axis=2, dtype=np.uint8
        )
        for start in range(0, len(doc_ids), _ROWS_PER_BATCH)
    ]
    component_ids = find_component_ids(
        doc_ids, *np.nonzero(np.concatenate(match_counts) >= min_matches)
    )
    same_component = component_ids[:, None] == component_ids
    bucket_ids = (same_component @ mix64(~doc_ids.view(np.uint64))).view(np.int64)
    has_match = same_component.sum(axis=1) > 1
    return [bucket_ids[has_match], doc_ids[has_match], component_ids[has_match]]
