"""Test cross-polytope LSH against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from starwright.llm.cross_polytope import CrossPolytopeIndex, hadamard_transform
from starwright.llm.embedding_dedup import find_similar_vectors
from starwright.llm.queries import similar_embeddings
from tests.llm.corpora import (
    find_connected_components,
    read_corpus_rows,
    add_conflicting_columns,
)
from tests.support import bag, create_no_broadcast_session

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def brute_force_dedup(rows):
    """Compute the expected result, assuming all vectors are valid and have the same dimension."""
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return Counter(
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in degrees
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    assert (hadamard_transform(np.eye(16)) == matrix).all()


def test_index_meets_recall_target_and_separates_orthogonal_vectors():
    vectors, orthogonal = np.random.default_rng(7).normal(size=(2, 3000, 48))
    orthogonal -= (
        vectors
        * ((vectors * orthogonal).sum(axis=1) / (vectors * vectors).sum(axis=1))[
            :, None
        ]
    )
    orthogonal *= (
        np.linalg.norm(vectors, axis=1) / np.linalg.norm(orthogonal, axis=1)
    )[:, None]
    index = CrossPolytopeIndex.sized_for(10**6, 48, cosine=0.98, recall=0.95)

    def compute_collision_rate(other_vectors):
        return (
            (index.buckets(vectors) == index.buckets(other_vectors)[:, :, :1])
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal)
        >= 0.94
    )
    assert compute_collision_rate(orthogonal) == 0


def test_dense_cluster_near_threshold_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + rng.normal(size=(150, 32)) * 0.12
    angles = np.arange(40)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = [
        *cluster,
        *[cluster[0]] * 60,
        cluster[1] * 3,
        *chain,
        *rng.normal(size=(100, 32)),
    ]
    rows = [
        (i * 7919 % 1009, vector.tolist(), int(i % 10 == 9))
        for i, vector in enumerate(vectors)
    ]
    session = create_no_broadcast_session(spark, partitions=2)
    result_df = find_similar_vectors(
        embeddings(session, rows), recall=0.999999, slice_size=32
    )
    assert bag(result_df) == brute_force_dedup(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(None, [1.0, 2.0], 1), (23, [-1.0, -2.0], 1), (24, [1.0, 2.0], 2)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        *[(32, [1.0, 2.0], 1)] * 2,
    ]
    expected_matches = [(vec_id, 3, 30, vec_id == 30) for vec_id in (30, 31, 32, 32)]
    assert bag(find_similar_vectors(embeddings(spark, rows))) == Counter(
        expected_singletons + expected_matches
    )


def test_empty_table(spark):
    assert find_similar_vectors(embeddings(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_sources):
    rows = read_corpus_rows(small_sources, "embeddings", "vec_id", "embedding", "label")
    assert bag(similar_embeddings(spark, small_sources)) == brute_force_dedup(rows)
