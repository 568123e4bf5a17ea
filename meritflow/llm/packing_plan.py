"""Plan sequence packing from a histogram of piece lengths.

Enumerates every combination of a few lengths that fills the context window, then uses non-negative
least squares (NNLS) to find the repeat counts that best match the histogram (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021). Pieces left over after rounding
are packed greedily. Runtime and plan size depend on the window size, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern for ``repeats`` sequences. ``pieces`` maps length to count per sequence."""

    pieces: dict[int, int]
    repeats: int


def plan_layouts(
    histogram: Sequence[int], depth: int = 3, max_classes: int = 256
) -> list[Layout]:
    """Return layouts that pack exactly ``histogram[length]`` pieces of each positive length.

    The window size is the histogram's last index. For the NNLS step, lengths are rounded up into
    at most ``max_classes`` size classes, and each combination contains up to ``depth`` of them.
    """
    window = len(histogram) - 1
    pool = _Stock(histogram)
    # Full-window pieces can only be packed one way, and their count would dominate the fit.
    layouts = [pool.take({window: 1})] if histogram[window] else []

    class_width = -(-window // max_classes)
    n_classes = window // class_width
    combinations = np.array(list(_combinations(n_classes, n_classes, depth)))
    length_to_class = -(-np.arange(window) // class_width)
    target_counts = np.bincount(length_to_class, histogram[:window], n_classes + 1)[
        1 : n_classes + 1
    ]
    repeats = np.rint(nonnegative_least_squares(combinations, target_counts)).astype(
        np.int64
    )

    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        slot_sizes = [
            int(size_class) * class_width
            for size_class in combinations[idx]
            if size_class
        ]
        layouts += _assign_piece_lengths(pool, slot_sizes, int(repeats[idx]), window)
    while pool.longest_up_to(window):
        layouts.append(pool.take(pool.filled(Counter(), window)))
    return layouts


def nonnegative_least_squares(
    combinations: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Solve for the repeats of each combination that best match the per-class ``target_counts``.

    Each combination is a zero-padded row of 1-based size classes. Uses the Lawson-Hanson
    active-set method, which selects no more combinations than there are classes, so rounding the
    repeats introduces little error.
    """
    n_classes = len(target_counts)
    tolerance = 1e-9 * max(target_counts.max(initial=0), 1)
    active = np.empty(0, int)
    matrix = np.empty((n_classes, 0))
    weights = np.empty(0)
    squared_error = np.inf
    while True:
        residual = np.append(0, target_counts - matrix @ weights)
        gains = residual[combinations].sum(axis=1)
        best = gains.argmax()
        if gains[best] <= tolerance or residual @ residual >= squared_error:
            return np.bincount(active, weights, len(combinations))
        squared_error = residual @ residual
        column = np.bincount(combinations[best], minlength=n_classes + 1)[1:]
        active = np.append(active, best)
        weights = np.append(weights, 0)
        matrix = np.column_stack([matrix, column])
        while (
            unconstrained := np.linalg.solve(
                matrix.T @ matrix, matrix.T @ target_counts
            )
        ).min(initial=0) < 0:
            # Step towards the unconstrained solution until a weight reaches zero, then drop it.
            negative_idx = np.flatnonzero(unconstrained < 0)
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - unconstrained[negative_idx]
            )
            weights = weights + step_sizes.min() * (unconstrained - weights)
            keep_mask = np.arange(len(active)) != negative_idx[step_sizes.argmin()]
            active = active[keep_mask]
            matrix = matrix[:, keep_mask]
            weights = weights[keep_mask]
        weights = unconstrained


def _combinations(
    total: int, max_value: int, n_parts: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing ``n_parts``-tuples over ``[0, max_value]`` that sum to ``total``."""
    if n_parts == 0:
        yield ()
        return
    for first in range(min(total, max_value), -(-total // n_parts) - 1, -1):
        yield from (
            (first, *rest) for rest in _combinations(total - first, first, n_parts - 1)
        )


def _assign_piece_lengths(
    pool: "_Stock", slot_sizes: list[int], repeats: int, window: int
) -> Iterator[Layout]:
    """Yield layouts that fill each slot of a combination with the longest available piece.

    If the fit requests more pieces of a size class than exist, shorter pieces are used instead.
    Unused capacity carries over to the next slot, recovering the space lost to size-class rounding.
    """
    while repeats and pool.longest_up_to(slot_sizes[0]):
        pieces = Counter()
        capacity = window - sum(slot_sizes)
        for slot_size in slot_sizes:
            capacity += slot_size
            if length := pool.longest_up_to(capacity, pieces):
                pieces[length] += 1
                capacity -= length
        layout = pool.take(pool.filled(pieces, capacity), repeats)
        repeats -= layout.repeats
        yield layout


class _Stock:
    """A pool of unassigned pieces, counted by length."""

    def __init__(self, histogram: Sequence[int]) -> None:
        self._counts = list(histogram)
        self._lengths = [
            length for length, count in enumerate(histogram) if length and count
        ]

    def longest_up_to(self, capacity: int, reserved: Counter | None = None) -> int:
        """Return the length of the longest unreserved piece that fits in ``capacity``, or 0."""
        for idx in reversed(range(bisect_right(self._lengths, capacity))):
            length = self._lengths[idx]
            if not reserved or self._counts[length] > reserved[length]:
                return length
        return 0

    def filled(self, pieces: Counter, capacity: int) -> Counter:
        """Fill ``capacity`` greedily, longest piece first. Mutates and returns ``pieces``."""
        while length := self.longest_up_to(capacity, pieces):
            count = min(capacity // length, self._counts[length] - pieces[length])
            pieces[length] += count
            capacity -= count * length
        return pieces

    def take(self, pieces: dict[int, int], max_repeats: int | None = None) -> Layout:
        """Remove every full set of ``pieces``, up to ``max_repeats``, and return their layout."""
        repeats = min(self._counts[length] // count for length, count in pieces.items())
        repeats = min(repeats, max_repeats or repeats)
        for length, count in pieces.items():
            self._counts[length] -= repeats * count
            if not self._counts[length]:
                self._lengths.remove(length)
        return Layout(dict(pieces), repeats)
