"""Sequence packing plans computed from the length histogram alone (after Krell, Kosec, Perez and Fitzgibbon, 2021).

A *pattern* is a combination of lengths that fills a sequence. Non-negative least squares finds a repeat count for
each pattern so that the lengths used match the histogram. The counts are rounded, and the residual pieces are
packed with best-fit decreasing. The cost depends on the capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

MAX_DEPTH = 6

_PATTERNS_PER_LENGTH_AND_DEPTH = 3
_ITERATIONS = 300

Plan = list[tuple[tuple[int, ...], int]]


def plan_packing(histogram: np.ndarray, max_depth: int = MAX_DEPTH) -> Plan:
    """Return patterns and repeat counts that exactly cover the length ``histogram``, whose last index is the capacity."""
    patterns = enumerate_patterns(histogram, max_depth)
    plan, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return pack_residual(plan, residual)


def enumerate_patterns(histogram: np.ndarray, max_depth: int) -> np.ndarray:
    """Return zero-padded rows of up to ``max_depth`` observed lengths that fill a sequence exactly.

    All patterns of depth 1 and 2 are enumerated. Deeper patterns are too numerous, so a few are sampled per length
    and depth, with the other lengths drawn from the histogram. The result is deterministic for a given histogram.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    cumulative = np.cumsum(histogram)
    rng = np.random.default_rng(0)
    valid_patterns = [np.zeros((0, max_depth), int)]
    for depth in range(2, max_depth + 1):
        # With fewer distinct lengths, it takes more attempts to find an exact fit for the last slot.
        attempts = (
            1
            if depth == 2
            else _PATTERNS_PER_LENGTH_AND_DEPTH * capacity // max(len(lengths), 1)
        )
        patterns = np.zeros((attempts * len(lengths), max_depth), int)
        patterns[:, 0] = lengths.repeat(attempts)
        for slot_idx in range(1, depth - 1):
            n_fitting = cumulative[capacity - patterns.sum(axis=1)]
            patterns[:, slot_idx] = cumulative.searchsorted(
                rng.random(len(patterns)) * n_fitting
            )
        patterns[:, depth - 1] = free_space = capacity - patterns.sum(axis=1)
        valid_patterns.append(patterns[(free_space == 0) | (histogram[free_space] > 0)])
    return np.unique(-np.sort(-np.vstack(valid_patterns)), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeats by accelerated projected gradient, minimizing the squared error in tokens per length."""

    def count_lengths(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(
            patterns.ravel(), repeats.repeat(patterns.shape[1]), len(histogram)
        )

    # Penalize long residual pieces more than short ones. Padding has zero weight.
    weights = np.arange(len(histogram)) ** 2.0
    repeats = lookahead = np.zeros(len(patterns))
    # The row sums of the Hessian bound the curvature, which gives each pattern a safe step size.
    step_sizes = 1 / (weights * count_lengths(repeats + 1))[patterns].sum(axis=1)
    for iteration in range(_ITERATIONS):
        gradient = (weights * (count_lengths(lookahead) - histogram))[patterns].sum(
            axis=1
        )
        repeats, prev_repeats = (
            np.maximum(lookahead - step_sizes * gradient, 0),
            repeats,
        )
        lookahead = repeats + iteration / (iteration + 3) * (repeats - prev_repeats)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Plan, list[int]]:
    """Round repeats to integers without exceeding the histogram, returning the plan and the residual histogram.

    Repeats are rounded in descending order, carrying the rounding error forward. Otherwise the repeats for a sparse
    histogram, which are all small fractions, would all round to zero.
    """
    order = np.argsort(-repeats, kind="stable")
    rounded = np.diff(np.rint(np.cumsum(repeats[order])), prepend=0).astype(int)
    plan, residual = [], histogram.tolist()
    for padded, target_count in zip(
        patterns[order[rounded > 0]].tolist(), rounded[rounded > 0].tolist()
    ):
        pattern = tuple(filter(None, padded))
        if count := min(
            target_count,
            *(residual[length] // pattern.count(length) for length in pattern),
        ):
            plan.append((pattern, count))
            for length in pattern:
                residual[length] -= count
    return plan, residual


def pack_residual(plan: Plan, histogram: list[int]) -> Plan:
    """Add the residual pieces to the plan using best-fit decreasing. Identical sequences are processed as a group."""
    capacity = len(histogram) - 1
    bins_by_free_space = defaultdict(list)
    free_spaces = []

    def add_bins(pattern: tuple[int, ...], count: int) -> None:
        if count:
            free_space = capacity - sum(pattern)
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((pattern, count))

    for length in range(capacity, 0, -1):
        n_remaining = histogram[length]
        while n_remaining:
            if (best_fit_idx := bisect_left(free_spaces, length)) < len(free_spaces):
                free_space = free_spaces[best_fit_idx]
                pattern, count = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    del free_spaces[best_fit_idx]
            else:
                free_space, pattern, count = capacity, (), n_remaining
            pieces_per_bin = min(free_space // length, n_remaining)
            n_filled = min(count, n_remaining // pieces_per_bin)
            add_bins(pattern + (length,) * pieces_per_bin, n_filled)
            add_bins(pattern, count - n_filled if pattern else 0)
            n_remaining -= pieces_per_bin * n_filled
    return plan + [
        entry for free_space in free_spaces for entry in bins_by_free_space[free_space]
    ]
