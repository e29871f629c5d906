"""Compute sequence packing patterns from a length histogram by column generation (Gilmore and Gomory 1961).

The histogram has at most one entry per length, so the problem size does not grow with the corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

EPSILON = 1e-9


class Pattern(NamedTuple):
    """A packing pattern for `repeats` sequences, each containing `pieces[length]` pieces of each length."""

    pieces: dict[int, int]
    repeats: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


def price_columns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size. `sizes` must be in ascending order.

    Solves an unbounded knapsack problem by dynamic programming over capacity.
    """
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for cap in range(sizes[0], capacity + 1):
        candidates = (
            best_values[cap - sizes[: num_fitting[cap]]] + prices[: num_fitting[cap]]
        )
        best = candidates.argmax()
        if candidates[best] > 0:
            best_values[cap], best_patterns[cap] = (
                candidates[best],
                best_patterns[cap - sizes[best]],
            )
            best_patterns[cap, best] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (rows of counts per size) and fractional repeats that meet demand in the fewest sequences.

    Uses the revised simplex method, starting from one pattern per size. Dual prices feed the knapsack subproblem, and
    patterns with negative reduced cost enter the basis. Stops when a lower bound proves that the objective is within
    `gap` of the optimum.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    # Randomly perturb the demand to break degenerate ties that could make the simplex cycle.
    repeats = inverse @ (
        demand + 1e-5 * np.random.default_rng(0).uniform(1, 2, len(sizes))
    )
    prices = inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    while True:
        columns = price_columns(sizes, prices, capacity)
        column_values = columns @ prices
        lower_bound = max(lower_bound, repeats.sum() / column_values.max())
        if repeats.sum() <= lower_bound * (1 + gap):
            return basis, repeats
        entry_threshold = 1 + (column_values.max() - 1) / 4
        while column_values.max() > entry_threshold:
            entering = columns[column_values.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = inverse[:, nonzero] @ entering[nonzero]
            candidates = np.flatnonzero(direction > EPSILON)
            leaving = candidates[(repeats[candidates] / direction[candidates]).argmin()]
            step = repeats[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            repeats = np.maximum(repeats - step * direction, 0)
            inverse -= np.outer(direction, pivot_row)
            basis[leaving], repeats[leaving], inverse[leaving] = (
                entering,
                step,
                pivot_row,
            )
            prices = inverse.sum(axis=0)
            column_values = np.einsum("ij,j", columns, prices)


class _PieceInventory:
    """Tracks the pieces not yet assigned to a pattern."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = Counter(histogram)
        self.lengths = sorted(histogram)

    def longest(self, limit: int, reserved: Counter) -> int:
        """Return the largest length up to `limit` that still has unreserved pieces, or 0 if there is none."""
        indices = reversed(range(bisect_right(self.lengths, limit)))
        return next(
            (
                n
                for index in indices
                if self.counts[n := self.lengths[index]] > reserved[n]
            ),
            0,
        )

    def take(self, pieces: Counter, max_repeats: float = math.inf) -> Pattern:
        repeats = min(
            max_repeats,
            *(self.counts[length] // count for length, count in pieces.items()),
        )
        for length, count in pieces.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                self.lengths.remove(length)
        return Pattern(dict(pieces), repeats)


def _fill_slots(
    inventory: _PieceInventory, slot_sizes: list[int], repeats: int
) -> Iterator[Pattern]:
    """Yield patterns of actual lengths for `repeats` sequences, filling each slot with the longest piece that fits."""
    while repeats:
        pieces = Counter()
        for slot_size in slot_sizes:
            if length := inventory.longest(slot_size, pieces):
                pieces[length] += 1
        if not pieces:
            return
        yield (pattern := inventory.take(pieces, repeats))
        repeats -= pattern.repeats


def _first_fit_decreasing(
    inventory: _PieceInventory, capacity: int
) -> Iterator[Pattern]:
    while inventory.lengths:
        pieces, remaining = Counter(), capacity
        while length := inventory.longest(remaining, pieces):
            pieces[length] += 1
            remaining -= length
        yield inventory.take(pieces)


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, length_classes: int = 256
) -> list[Pattern]:
    """Return patterns with integer repeats that cover the histogram exactly, each with at most `capacity` tokens.

    Lengths are rounded up into `length_classes` buckets for the linear program. Its repeats are rounded down, and the
    few remaining pieces (less than one sequence per bucket) are packed with first-fit decreasing.
    """
    bucket_width = math.ceil(capacity / length_classes)
    demand = Counter()
    for length, count in histogram.items():
        if (size := math.ceil(length / bucket_width)) <= capacity // bucket_width:
            demand[size] += count
    inventory = _PieceInventory(histogram)
    patterns = []
    if demand:
        sizes, counts = np.array(sorted(demand.items())).T
        for column, repeats in zip(
            *solve_lp_relaxation(sizes, counts, capacity // bucket_width)
        ):
            slot_sizes = np.repeat(sizes * bucket_width, column.astype(int)).tolist()
            patterns += _fill_slots(inventory, slot_sizes, math.floor(repeats))
    return [*patterns, *_first_fit_decreasing(inventory, capacity)]
