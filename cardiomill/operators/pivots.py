"""Voronoi partitioning of donors around pivots, with per-cell distance lower bounds from the triangle inequality.

The bound also holds with missing values. Over the columns present in a query and in every donor of a cell, the
distance to any donor is at least the distance to the pivot minus the cell's radius. Additional shared columns can only
increase the sum of squares, which is divided by at most the query's number of non-missing columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cardiomill.functions.arrow import reduce_batches
from cardiomill.functions.distances import MATMUL_TOLERANCE

SAMPLE_ROWS_PER_PIVOT = 8
# Key columns are the highest-variance columns that together explain this share of the variance. They dominate the bound.
KEY_VARIANCE = 0.999


def _compute_partition_means(x: np.ndarray) -> list[np.ndarray]:
    """Recursively bisect on the highest-variance column and return the leaf means, in locality-preserving order."""
    if len(x) <= SAMPLE_ROWS_PER_PIVOT:
        return [x.sum(axis=0) / max(len(x), 1)]
    halves = np.array_split(x[x[:, x.var(axis=0).argmax()].argsort()], 2)
    return [mean for half in halves for mean in _compute_partition_means(half)]


@dataclass(frozen=True)
class Pivots:
    """Pivot `points` relative to `centre`, each with a second cell that isolates donors missing a key column.

    This keeps incomplete donors from weakening the bound for the others.
    """

    centre: np.ndarray
    points: np.ndarray
    key_columns: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray) -> Pivots:
        centre = np.nansum(sample, axis=0) / np.maximum(
            (~np.isnan(sample)).sum(axis=0), 1
        )
        centred = np.nan_to_num(sample - centre)
        sum_squares = np.square(centred).sum(axis=0)
        variance_order = np.argsort(-sum_squares)
        key_columns = variance_order[
            : sum_squares[variance_order]
            .cumsum()
            .searchsorted(KEY_VARIANCE * sum_squares.sum())
            + 1
        ]
        return cls(centre, np.array(_compute_partition_means(centred)), key_columns)

    def cells_of(self, x: np.ndarray) -> np.ndarray:
        distance_scores = (
            np.square(self.points).sum(axis=1)
            - 2 * np.nan_to_num(x - self.centre) @ self.points.T
        )
        return distance_scores.argmin(axis=1) + len(self.points) * np.isnan(
            x[:, self.key_columns]
        ).any(axis=1)

    def measure(self, x: np.ndarray, cell_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each cell's row count, radius around its pivot, and mask of columns with no missing values."""
        n_cells = 2 * len(self.points)
        radii = np.zeros(n_cells)
        complete = np.ones((n_cells, len(self.centre)), bool)
        offsets = np.nan_to_num(
            x - self.centre - self.points[cell_ids % len(self.points)]
        )
        np.maximum.at(radii, cell_ids, np.linalg.norm(offsets, axis=1))
        nan_rows, nan_columns = np.nonzero(np.isnan(x))
        complete[cell_ids[nan_rows], nan_columns] = False
        return np.bincount(cell_ids, minlength=n_cells), radii, complete


@dataclass(frozen=True)
class VoronoiCells:
    """Per-cell statistics. Pivots are fitted on a sample, but `sizes`, `radii` and `complete` cover all donors."""

    pivots: Pivots
    sizes: np.ndarray
    radii: np.ndarray
    complete: np.ndarray

    @classmethod
    def of(cls, pivots: Pivots, donors: DataFrame) -> VoronoiCells:
        """Aggregate cell statistics from donors that have a `cell` column."""

        def merge_stats(left: tuple, right: tuple) -> tuple:
            return left[0] + right[0], np.maximum(left[1], right[1]), left[2] & right[2]

        cell_stats = reduce_batches(
            donors.select("features", "cell"), pivots.measure, merge_stats
        )
        return cls(
            pivots, *(cell_stats or pivots.measure(pivots.points[:0], np.empty(0, int)))
        )

    def lower_bounds(self, x: np.ndarray) -> np.ndarray:
        """For each query and cell, return a lower bound on the distance to any donor in the cell."""
        present = ~np.isnan(x)
        centred = np.nan_to_num(x - self.pivots.centre)
        points = np.tile(self.pivots.points, (2, 1)) * self.complete
        squared_norms = (
            np.square(centred) @ self.complete.T + present @ np.square(points).T
        )
        pivot_distances = np.sqrt(
            np.fmax(squared_norms * (1 - MATMUL_TOLERANCE) - 2 * centred @ points.T, 0)
        )
        cell_distances = np.fmax(
            pivot_distances - self.radii * (1 + MATMUL_TOLERANCE), 0
        )
        return cell_distances / np.sqrt(
            np.maximum(present.sum(axis=1, keepdims=True), 1)
        )
