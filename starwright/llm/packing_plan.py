"""Plan packing from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern is a combination of chunk lengths that fills a sequence exactly. Pattern counts are fitted
to the histogram and rounded, and the remaining chunks are packed with best-fit decreasing. Time and
memory depend on the sequence capacity, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Patterns sampled per length and depth, since a length can appear in millions of patterns.
_PATTERNS_PER_LENGTH = 12
_FIT_ITERATIONS = 150


class SlotRange(NamedTuple):
    """Slots for ``count`` equal-length chunks in consecutive sequences from ``first_sequence``.

    Each sequence holds ``per_sequence`` of these chunks contiguously, starting at ``offset``.
    """

    length: int
    count: int
    first_sequence: int
    offset: int
    per_sequence: int = 1


def plan_slots(histogram: np.ndarray, max_depth: int = 4) -> list[SlotRange]:
    """Allocate slots for ``histogram[n]`` chunks of length n; the last index is the capacity."""
    patterns = list_patterns(histogram, max_depth)
    counts, remaining = round_pattern_counts(
        patterns, fit_pattern_counts(patterns, histogram), histogram
    )
    slots, next_sequence = [], 0
    for pattern, count in zip(
        patterns[counts > 0], counts[counts > 0].tolist(), strict=True
    ):
        offset = 0
        for length in pattern[pattern > 0].tolist():
            slots.append(SlotRange(length, count, next_sequence, offset))
            offset += length
        next_sequence += count
    return [*slots, *pack_best_fit_decreasing(remaining, next_sequence)]


def list_patterns(histogram: np.ndarray, max_depth: int) -> np.ndarray:
    """Return zero-padded rows of up to ``max_depth`` observed lengths that sum to the capacity.

    All one- and two-chunk patterns are included. Deeper patterns extend each length with lengths
    sampled from the histogram, so frequent lengths appear in more patterns.
    """
    capacity = len(histogram) - 1
    rng = np.random.default_rng(0)
    cumulative_counts = np.cumsum(histogram)
    prefixes = np.zeros(
        (np.count_nonzero(histogram) * _PATTERNS_PER_LENGTH, max_depth), np.int64
    )
    prefixes[:, 0] = np.flatnonzero(histogram).repeat(_PATTERNS_PER_LENGTH)
    patterns = [prefixes[prefixes[:, 0] == capacity]]
    for depth in range(1, max_depth):
        free_space = capacity - prefixes.sum(axis=1)
        prefixes[:, depth] = free_space
        patterns.append(prefixes[histogram[free_space] > 0])
        prefixes = prefixes[cumulative_counts[free_space] > 0]
        free_space = free_space[cumulative_counts[free_space] > 0]
        prefixes[:, depth] = cumulative_counts.searchsorted(
            rng.integers(cumulative_counts[free_space]), side="right"
        )
    return np.unique(np.sort(np.concatenate(patterns))[:, ::-1], axis=0)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts to the histogram, minimizing the sum of squared residuals.

    Residuals are measured in tokens because long chunks are harder to place afterwards. Uses
    accelerated projected gradient descent with a safe per-pattern step size.
    """
    weights = np.arange(len(histogram), dtype=float) ** 2
    lengths_by_depth = np.ascontiguousarray(patterns.T)

    def compute_gradient(counts: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        predicted = sum(
            np.bincount(lengths, counts, len(histogram)) for lengths in lengths_by_depth
        )
        return ((predicted - target) * weights)[lengths_by_depth].sum(axis=0)

    step_size = 1 / compute_gradient(np.ones(len(patterns)), 0)
    counts = lookahead = np.zeros(len(patterns))
    for iteration in range(_FIT_ITERATIONS):
        counts, previous_counts = (
            np.maximum(
                lookahead - step_size * compute_gradient(lookahead, histogram), 0
            ),
            counts,
        )
        lookahead = counts + iteration / (iteration + 3) * (counts - previous_counts)
    return counts


def round_pattern_counts(
    patterns: np.ndarray, fitted: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer pattern counts capped by the available chunks, and the residual histogram.

    All counts are rounded down first. Those with the largest fractional parts are then rounded up
    while enough chunks remain.
    """
    remaining = histogram.tolist()
    counts = np.zeros(len(patterns), np.int64)
    for target, priority in ((np.floor(fitted), fitted), (np.ceil(fitted), fitted % 1)):
        below_target = np.flatnonzero(target > counts)
        for row in below_target[np.argsort(-priority[below_target], kind="stable")]:
            lengths = [length for length in patterns[row].tolist() if length]
            available = min(
                remaining[length] // lengths.count(length) for length in lengths
            )
            increment = min(available, int(target[row] - counts[row]))
            counts[row] += increment
            for length in lengths:
                remaining[length] -= increment
    return counts, np.array(remaining)


def pack_best_fit_decreasing(
    histogram: np.ndarray, next_sequence: int = 0
) -> Iterator[SlotRange]:
    """Pack chunks longest first, placing each in the fullest sequence that can hold it.

    Identically filled sequences are stored as one run: (free space, first sequence, count).
    """
    capacity = len(histogram) - 1
    runs: list[tuple[int, int, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            if (best_fit_index := bisect_left(runs, (length,))) < len(runs):
                free_space, first_sequence, num_sequences = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = next_sequence
                num_sequences = -(-remaining // (capacity // length))
                next_sequence += num_sequences
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            yield SlotRange(
                length,
                num_filled * per_sequence,
                first_sequence,
                capacity - free_space,
                per_sequence,
            )
            remaining -= num_filled * per_sequence
            insort(
                runs, (free_space - per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < num_sequences:
                insort(
                    runs,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
