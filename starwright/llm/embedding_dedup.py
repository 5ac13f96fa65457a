"""Near-duplicate detection for embeddings, using cross-polytope LSH and exact cosine similarity.

Identical vectors are deduplicated first. Only ids are then shuffled to the LSH buckets, and vectors
are joined in only for buckets with candidate pairs. Buckets are processed in tiles, which emit link
counts and a spanning forest instead of pairs. A pair counts in the first table where it collides.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from starwright.llm.cross_polytope import CrossPolytopeIndex
from starwright.llm.tasks import Batches, map_batches, map_groups
from starwright.llm.tiles import TILE_KEY, replicate_to_tiles, find_component_ids
from starwright.operators.clusters import connected_components
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

# Two hashes of label and vector, used together as a composite key for identical rows.
_CONTENT_COLUMNS = ("content", "more_content")

_VALUES_PER_BATCH = 1 << 17


def find_similar_vectors(
    embeddings: DataFrame,
    cosine: float = 0.98,
    recall: float = 0.9999,
    slice_size: int = 512,
) -> DataFrame:
    """Link same-label rows (``vec_id``, ``embedding``, ``label``) with similarity >= ``cosine``.

    Returns ``vec_id``, ``n_links`` (the number of direct neighbors), ``component_id`` (the minimum
    id in the connected component) and ``kept`` for each row. A pair exactly at the threshold is
    found with probability ``recall``. Every link is verified in double precision.

    A row is never linked if its id, label or vector is null, or its vector is zero or has a null or
    non-finite element. Vectors of different lengths aren't linked. Duplicate rows are.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    rows = _with_comparison_space(embeddings)
    by_content = rows.dropna().groupBy(*_CONTENT_COLUMNS, "space", "vector")
    distinct_vectors = materialize(
        by_content.agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    )
    num_vectors, max_dim = distinct_vectors.agg(
        count("*"), F.max(size("vector"))
    ).first()
    index = CrossPolytopeIndex.sized_for(num_vectors, max_dim or 1, cosine, recall)
    hashed = _with_lsh_buckets(distinct_vectors, index).withColumn(
        "key", monotonically_increasing_id()
    )
    hashed = materialize(hashed)

    matches = materialize(_search(hashed, index, cosine, slice_size))
    link_counts = matches.groupBy("key").agg(F.sum("links").alias("links"))
    n_links = col("copies") - 1 + zeroifnull("links")
    degrees = hashed.join(link_counts, "key", "left").select(
        *_CONTENT_COLUMNS, "first", n_links.alias("n_links")
    )
    members = materialize(
        lookup_join(
            rows.select("vec_id", *_CONTENT_COLUMNS),
            materialize(degrees),
            _CONTENT_COLUMNS,
        )
    )
    edges = matches.select("first", "root").union(members.select("vec_id", "first"))
    roots = connected_components(edges).toDF("vec_id", "root")

    component_id = coalesce("root", "vec_id")
    return members.join(roots, "vec_id", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_comparison_space(embeddings: DataFrame) -> DataFrame:
    """Add content hashes and the blocking key ``space``, which is null for non-comparable rows."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_nonzero = exists(vector, lambda x: x != 0)
    is_comparable = (
        is_finite & is_nonzero & col("label").isNotNull() & col("vec_id").isNotNull()
    )
    space = when(is_comparable, xxhash64("label", size(vector)))
    rows = embeddings.select(
        col("vec_id").cast("bigint"), space.alias("space"), vector.alias("vector")
    )
    return rows.withColumns(
        {name: xxhash64(lit(name), "space", "vector") for name in _CONTENT_COLUMNS}
    )


def _with_lsh_buckets(vectors: DataFrame, index: CrossPolytopeIndex) -> DataFrame:
    """Add ``buckets``: for each hash table, the primary bucket followed by the probe buckets."""

    def add_buckets(batches: Batches) -> Batches:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                same_dim_rows = batch.filter(dims == dim)
                chunk_size = 1 + _VALUES_PER_BATCH // dim
                for start in range(0, len(same_dim_rows), chunk_size):
                    chunk = same_dim_rows[start : start + chunk_size]
                    buckets = index.buckets(_to_scaled_matrix(chunk["vector"])).reshape(
                        len(chunk), -1
                    )
                    bucket_ids = (
                        buckets.astype(np.int64) + chunk["space"].to_numpy()[:, None]
                    )
                    yield chunk.append_column("buckets", pa.array(list(bucket_ids)))

    return map_batches(
        vectors, add_buckets, f"{vectors.schema.toDDL()}, buckets array<bigint>"
    )


def _search(
    hashed: DataFrame, index: CrossPolytopeIndex, cosine: float, slice_size: int
) -> DataFrame:
    """Return ``key``, ``first``, ``links`` count and local ``root`` per tile and linked vector."""

    def verify_candidates(tile: pa.RecordBatch) -> list[np.ndarray]:
        keys, first_ids, copies = (
            tile[name].to_numpy() for name in ("key", "first", "copies")
        )
        src, dst = _find_new_edges(tile, index, cosine)
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        results = keys, first_ids, link_counts, find_component_ids(first_ids, src, dst)
        return [column[link_counts > 0] for column in results]

    # A vector probes all of its buckets, but is indexed only in each table's primary bucket.
    is_primary = col("turn") % index.probes == 0
    probes = hashed.select(
        "key", posexplode("buckets").alias("turn", "group")
    ).withColumns({"left": lit(True), "right": is_primary, "load": lit(1 / slice_size)})
    tiles = replicate_to_tiles(probes, "key").join(
        hashed.drop(*_CONTENT_COLUMNS), "key"
    )
    return map_groups(
        tiles, TILE_KEY, verify_candidates, ["key", "first", "links", "root"]
    )


def _find_new_edges(
    tile: pa.RecordBatch, index: CrossPolytopeIndex, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return similar row pairs, probed from the smaller id, that collide in no earlier table."""
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    rank = np.lexsort([tile["key"].to_numpy(), tile["first"].to_numpy()]).argsort()
    left = np.flatnonzero(tile["left"])
    right = np.flatnonzero(tile["right"])
    similarities = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    )
    src, dst = np.nonzero((similarities >= cosine) & (rank[left, None] < rank[right]))
    src, dst = left[src], right[dst]

    buckets = (
        tile["buckets"]
        .flatten()
        .to_numpy()
        .reshape(len(tile), index.tables, index.probes)
    )
    for primary, *extra_probes in buckets.transpose(1, 2, 0):
        if not len(dst) or primary[dst[0]] == tile["group"][0].as_py():
            break
        for probe in (primary, *extra_probes):
            is_new = probe[src] != primary[dst]
            src, dst = src[is_new], dst[is_new]
    return src, dst


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two to avoid overflow."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(dims.max()) < dims[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
