"""Multiprobe cross-polytope LSH for cosine similarity (Andoni et al., 2015).

Each vector is rotated by three rounds of random sign flips and the fast Hadamard transform, then
hashed to the nearest signed axis. Each table combines several such hashes. Besides its primary
bucket, a vector probes those obtained by switching one of its lowest-margin hashes to the
second-nearest axis.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from starwright.llm.hashing import mix64

_ROTATION_ROUNDS = 3
_MIN_AXES = 16
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index of ``tables`` hash tables, each with ``hashes`` rotations and ``probes`` probes."""

    tables: int
    hashes: int
    probes: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, dimensions: int, cosine: float, recall: float
    ) -> CrossPolytopeIndex:
        """Size an index for ``recall`` at similarity ``cosine``, with more buckets than vectors.

        The per-table collision probability is estimated from random pairs. The estimate applies
        to any pair at that similarity because the rotations are random.
        """
        num_hashes = math.ceil(
            math.log(16 * max(num_vectors, 1), 2 * _get_padded_dimensions(dimensions))
        )
        index = cls(1, num_hashes, probes=min(num_hashes, 2) + 1)
        queries, orthogonal = np.random.default_rng(0).normal(
            size=(2, _TRIAL_PAIRS, _get_padded_dimensions(dimensions))
        )
        queries = _l2_normalize(queries)
        orthogonal = _l2_normalize(
            orthogonal - queries * (queries * orthogonal).sum(axis=1, keepdims=True)
        )
        targets = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
        num_hits = (
            (index.buckets(queries) == index.buckets(targets)[:, :, :1])
            .any(axis=2)
            .sum()
        )
        # Lower the hit count by three worst-case standard deviations for a conservative estimate.
        miss_prob = (
            1
            - max(num_hits - 1.5 * math.sqrt(_TRIAL_PAIRS), num_hits / 2, 1)
            / _TRIAL_PAIRS
        )
        return replace(index, tables=math.ceil(math.log(1 - recall, miss_prob)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit IDs of the primary and probed buckets for each vector and table."""
        num_axes = _get_padded_dimensions(vectors.shape[1])
        padded = np.pad(
            _l2_normalize(vectors).T.astype(np.float32),
            ((0, num_axes - vectors.shape[1]), (0, 0)),
        )
        return np.stack(
            [self._table(padded, table_id) for table_id in range(self.tables)], axis=1
        )

    def _table(self, columns: np.ndarray, table_id: int) -> np.ndarray:
        rotation_ids = range(table_id * self.hashes, (table_id + 1) * self.hashes)
        hash_results = (
            _find_nearest_axes(columns, rotation_id) for rotation_id in rotation_ids
        )
        nearest, second_nearest, margins = map(
            np.array, zip(*hash_results, strict=True)
        )
        probe_indices = np.argsort(margins, axis=0, kind="stable")[: self.probes - 1]
        primary_buckets = nearest.sum(axis=0)
        return np.vstack(
            [
                primary_buckets,
                primary_buckets
                + np.take_along_axis(second_nearest - nearest, probe_indices, axis=0),
            ]
        ).T


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to columns whose length is a power of two."""
    size = len(columns)
    for level in range(size.bit_length() - 1):
        upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(size, -1)


def _find_nearest_axes(
    columns: np.ndarray, rotation_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hash codes for each rotated column's two nearest signed axes, and their margin."""
    num_axes = len(columns)
    column_indices = np.arange(columns.shape[1])
    random_bits = mix64(
        np.arange((_ROTATION_ROUNDS + 2) * num_axes, dtype=np.uint64)
        + (rotation_id + 1 << 32)
    )
    *sign_flips, positive_codes, negative_codes = random_bits.reshape(-1, num_axes)
    for flip in sign_flips:
        columns = hadamard_transform(
            columns * np.where(flip & 1, -1, 1).astype(np.float32)[:, None]
        )
    magnitudes, top_axes = np.abs(columns), []
    for _ in range(2):
        axis = magnitudes.argmax(axis=0)
        code = np.where(
            columns[axis, column_indices] < 0,
            negative_codes[axis],
            positive_codes[axis],
        )
        top_axes.append((code, magnitudes[axis, column_indices]))
        magnitudes[axis, column_indices] = -1
    (nearest, max_magnitude), (second_nearest, second_magnitude) = top_axes
    return nearest, second_nearest, max_magnitude - second_magnitude


def _get_padded_dimensions(dimensions: int) -> int:
    return max(_MIN_AXES, 1 << (dimensions - 1).bit_length())


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
