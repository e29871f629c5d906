"""Per-task kernels of the nearest-neighbour search, which compare a batch of queries with one block of donors.

Matrix products are used only to prune donors. Distances to the remaining candidates are computed directly, so
ordering and ties are exact.
"""

from __future__ import annotations

import copy
from functools import cached_property

import numpy as np

# Well above the rounding error of a matrix product, relative to its squared inputs.
MATMUL_TOLERANCE = 1e-11
# The coarse screen uses only the highest-variance columns, which together account for this fraction of the variance.
SCREENING_VARIANCE_RATIO = 0.98
CANDIDATES_PER_NEIGHBOUR = 3
CELLS_PER_CHUNK = 1 << 17
# A query with more candidates than this in its search radius falls back to an unbounded k-NN search.
MAX_CANDIDATES_IN_RADIUS = 128
# Range of magnitudes whose squares and sums of squares are accurate in single precision.
SMALLEST_SINGLE, LARGEST_SINGLE = 1e-15, 1e15
DONORS_PER_MATMUL = 2048


def _chunk_indices(num_rows: int, cells_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(num_rows), num_rows * cells_per_row // CELLS_PER_CHUNK + 1
    )


class _DistanceScreen:
    """Computes sums of squared differences to all donors over selected columns in one matrix product, ignoring NaN."""

    def __init__(
        self, vectors: np.ndarray, centre: np.ndarray, columns: np.ndarray | slice
    ):
        self.columns = columns
        self.terms = np.empty((len(vectors), 3 * len(centre[columns])))
        for chunk in _chunk_indices(*vectors.shape):
            centred = vectors[chunk][:, columns] - centre[columns]
            filled = np.nan_to_num(centred)
            self.terms[chunk] = np.hstack([~np.isnan(centred), filled**2, -2 * filled])

    def sums(self, centred: np.ndarray) -> np.ndarray:
        filled = np.nan_to_num(centred[:, self.columns])
        return (
            np.hstack([filled**2, ~np.isnan(centred[:, self.columns]), filled])
            @ self.terms.T
        )


class DonorBlock:
    """A searchable block of donor vectors, with NaN for missing values.

    `eligible[slot, donor]` indicates whether a donor can be a neighbour for that slot. Screens are built lazily and
    in chunks to avoid holding extra copies of the block in memory.
    """

    def __init__(
        self, vectors: np.ndarray, eligible: np.ndarray, folds: np.ndarray | None = None
    ):
        self.folds = folds
        self.vectors = vectors
        self.gives = np.ascontiguousarray(eligible)
        self.offered = eligible.any(axis=1)
        self.present = np.ascontiguousarray(
            ~np.isnan(vectors.T), np.min_scalar_type(vectors.shape[1])
        )
        self.present_counts = self.present.sum(axis=0, dtype=self.present.dtype)
        chunks = _chunk_indices(*vectors.shape)
        self.centre = sum(
            np.nansum(vectors[chunk], axis=0) for chunk in chunks
        ) / np.maximum(self.present.sum(axis=1), 1)
        sum_squares = sum(
            np.nansum((vectors[chunk] - self.centre) ** 2, axis=0) for chunk in chunks
        )
        ranked_cols = np.argsort(-sum_squares)
        self._screened = ranked_cols[
            : sum_squares[ranked_cols]
            .cumsum()
            .searchsorted(SCREENING_VARIANCE_RATIO * sum_squares.sum())
            + 1
        ]

    @cached_property
    def coarse(self) -> _DistanceScreen:
        return _DistanceScreen(self.vectors, self.centre, self._screened)

    @cached_property
    def fine(self) -> _DistanceScreen:
        return _DistanceScreen(self.vectors, self.centre, slice(None))

    @cached_property
    def _single_terms(self) -> np.ndarray:
        """Coarse screen terms in float32, reduced by more than the rounding error so they still give a lower bound."""
        terms = np.empty((len(self.vectors), 3 * len(self._screened)), np.float32)
        for chunk in _chunk_indices(*self.vectors.shape):
            present, filled, squares = self._single_parts(self.vectors[chunk])
            terms[chunk] = np.hstack([present, squares, -2 * filled])
        return terms

    def _single_parts(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        centred = x[:, self._screened] - self.centre[self._screened]
        filled = np.nan_to_num(centred).clip(-LARGEST_SINGLE, LARGEST_SINGLE)
        return (
            ~np.isnan(centred),
            filled,
            filled**2 * (1 - (3 * filled.shape[1] + 8) * 2.0**-22),
        )

    def within(
        self, queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return donors and distances per query, including at least all `candidates` within the query's radius.

        Rows are padded with infinite distances. Also returns a mask of the queries that exceed
        `MAX_CANDIDATES_IN_RADIUS`, which get no donors.
        """
        present, filled, squares = self._single_parts(queries)
        query_terms = np.hstack([squares, present, filled], dtype=np.float32)
        with np.errstate(over="ignore"):
            thresholds = (
                (radii + SMALLEST_SINGLE) ** 2
                * np.maximum((~np.isnan(queries)).sum(axis=1), 1)
                * (1 + 1e-6)
            )
            thresholds = thresholds.astype(np.float32)[:, None]
        if 2 * len(candidates) > len(self.vectors):
            candidates = np.arange(len(self.vectors))
            donor_terms = self._single_terms
        else:
            donor_terms = self._single_terms[candidates]
        in_range = np.empty((len(queries), len(candidates)), bool)
        for start in range(0, len(candidates), DONORS_PER_MATMUL):
            chunk = slice(start, start + DONORS_PER_MATMUL)
            np.less_equal(
                query_terms @ donor_terms[chunk].T, thresholds, out=in_range[:, chunk]
            )
        needs_fallback = (
            np.array([*map(np.count_nonzero, in_range)]) > MAX_CANDIDATES_IN_RADIUS
        )
        in_range[needs_fallback] = False
        row, col = np.divmod(np.flatnonzero(in_range), len(candidates))
        exact_dist = np.sqrt(self._measure(queries, row, candidates[col]))
        row, col, exact_dist = (
            values[exact_dist <= radii[row]] for values in (row, col, exact_dist)
        )
        rank = np.arange(len(row)) - row.searchsorted(row)
        shape = len(queries), rank.max(initial=0) + 1
        donors = np.zeros(shape, np.intp)
        distances = np.full(shape, np.inf)
        donors[row, rank], distances[row, rank] = candidates[col], exact_dist
        return donors, distances, needs_fallback

    def nearest(
        self, queries: np.ndarray, row: np.ndarray, slot: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the k nearest donors and their distances for each `(row, slot)` request, sorted by distance.

        Missing neighbours have infinite distance. With `folds`, returns 2k donors, at most k from any one fold.
        """
        if self.folds is None:
            return self._nearest(queries, row, slot, k)
        donors, distances = self._nearest(queries, row, slot, 2 * k)
        folds = self.folds[donors]
        for fold in np.unique(folds):
            in_fold = (folds == fold) & (distances < np.inf)
            if len(over_limit := np.flatnonzero(in_fold.sum(axis=1) > k)):
                unique_rows, row_inverse = np.unique(
                    row[over_limit], return_inverse=True
                )
                out_of_fold_knn = self._without(fold)._nearest(
                    queries[unique_rows], row_inverse, slot[over_limit], k
                )
                top_k_mask = in_fold[over_limit] & (
                    in_fold[over_limit].cumsum(axis=1) <= k
                )
                in_fold_knn = donors[over_limit][top_k_mask].reshape(-1, k), distances[
                    over_limit
                ][top_k_mask].reshape(-1, k)
                merged = [*map(np.hstack, zip(in_fold_knn, out_of_fold_knn))]
                donors[over_limit], distances[over_limit] = (
                    np.take_along_axis(array, np.lexsort(merged), 1) for array in merged
                )
        return donors, distances

    def _without(self, fold: int) -> DonorBlock:
        block = copy.copy(self)
        block.gives = self.gives & (self.folds != fold)
        return block

    def _nearest(
        self, queries: np.ndarray, row: np.ndarray, slot: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        k = min(k, len(self.vectors))
        donors, sq_dist, pruned_bound = self._from_shortlists(queries, row, slot, k)
        unresolved = np.flatnonzero(
            (sq_dist[:, -1] >= pruned_bound)
            & (pruned_bound < np.inf)
            & self.offered[slot]
        )
        if unresolved.size:
            unique_rows, row_inverse = np.unique(row[unresolved], return_inverse=True)
            donors[unresolved], sq_dist[unresolved] = self._from_whole_block(
                queries[unique_rows], row_inverse, slot[unresolved], k
            )
        return donors, np.sqrt(sq_dist)

    def _from_shortlists(
        self, queries: np.ndarray, row: np.ndarray, slot: np.ndarray, k: int
    ) -> tuple:
        """Return each request's top k shortlisted donors, their squared distances and a lower bound for pruned ones."""
        lower_bounds = self._means(self.coarse, queries)
        size = min(CANDIDATES_PER_NEIGHBOUR * k, len(self.vectors))
        shortlist = np.sort(np.argpartition(lower_bounds, size - 1)[:, :size])
        pruned_bound = np.take_along_axis(lower_bounds, shortlist, 1).max(axis=1) * (
            1 - MATMUL_TOLERANCE
        ) - self._slack(queries)
        exact_sq_dist = self._measure(
            queries, np.arange(len(queries)).repeat(size), shortlist.ravel()
        ).reshape(-1, size)
        sq_dist = np.where(
            self.gives[slot[:, None], shortlist[row]], exact_sq_dist[row], np.inf
        )
        top_k = sq_dist.argsort(kind="stable")[:, :k]
        return (
            shortlist[row[:, None], top_k],
            np.take_along_axis(sq_dist, top_k, 1),
            pruned_bound[row],
        )

    def _from_whole_block(
        self, queries: np.ndarray, row: np.ndarray, slot: np.ndarray, k: int
    ) -> tuple:
        """Scan all donors and columns, then rerank those estimated at or below the k-th lowest plus rounding error."""
        estimates = self._means(self.fine, queries)
        tolerance = self._slack(queries)
        candidates = []
        for chunk in _chunk_indices(len(row), len(self.vectors)):
            masked = np.where(self.gives[slot[chunk]], estimates[row[chunk]], np.inf)
            thresholds = (
                np.abs(np.partition(masked, k - 1)[:, k - 1]) * (1 + MATMUL_TOLERANCE)
                + tolerance[row[chunk]]
            )
            offset, donor = np.nonzero(
                (masked <= thresholds[:, None]) & (masked < np.inf)
            )
            candidates.append((chunk[offset], donor))
        request, donor = np.hstack(candidates)
        unique_pairs, pair_inverse = np.unique(
            row[request] * len(self.vectors) + donor, return_inverse=True
        )
        exact_sq_dist = self._measure(
            queries, *np.divmod(unique_pairs, len(self.vectors))
        )[pair_inverse]
        rank = np.arange(len(request)) - request.searchsorted(request)
        top_k = np.lexsort((donor, exact_sq_dist, request))[rank < k]
        output_idx = (request[rank < k], rank[rank < k])
        donors = np.zeros((len(row), k), np.intp)
        sq_dist = np.full((len(row), k), np.inf)
        donors[output_idx], sq_dist[output_idx] = donor[top_k], exact_sq_dist[top_k]
        return donors, sq_dist

    def _means(self, screen: _DistanceScreen, queries: np.ndarray) -> np.ndarray:
        """Divide the screen's sums by the total number of columns present in both vectors; infinite if that is zero."""
        sums = screen.sums(queries - self.centre)
        for query_sums, missing in zip(sums, np.isnan(queries)):
            num_shared = self.present_counts - self.present[missing].sum(
                axis=0, dtype=self.present.dtype
            )
            query_sums /= np.maximum(num_shared, 1)
            query_sums[num_shared == 0] = np.inf
        return sums

    def _slack(self, queries: np.ndarray) -> np.ndarray:
        return MATMUL_TOLERANCE * np.fmax.reduce(
            (queries - self.centre) ** 2, axis=1, initial=0
        )

    def _measure(
        self, queries: np.ndarray, row: np.ndarray, donor: np.ndarray
    ) -> np.ndarray:
        sq_dist = np.empty(len(row))
        for chunk in _chunk_indices(len(row), queries.shape[1]):
            sq_diffs = np.square(queries[row[chunk]] - self.vectors[donor[chunk]])
            num_shared = np.count_nonzero(sq_diffs >= 0, axis=1)
            sq_dist[chunk] = np.where(
                num_shared,
                np.fmax(sq_diffs, 0).sum(axis=1) / np.maximum(num_shared, 1),
                np.inf,
            )
        return sq_dist


class NearestNeighbourAccumulator:
    """Accumulates a neighbour list across donor blocks for each `(row, slot)` request set in `request_mask`.

    Donors outside a query's search radius are ignored. The radius shrinks as the query's lists fill, so most donors
    in later blocks are pruned.
    """

    def __init__(
        self, request_mask: np.ndarray, radii: np.ndarray, k: int, has_folds: bool
    ):
        (self.row, self.slot), self._limits, self._k = (
            np.nonzero(request_mask),
            radii,
            k,
        )
        shape = len(self.row), 2 * k if has_folds else k
        self.entries = {
            "distance": np.full(shape, np.inf),
            "id": np.zeros(shape, np.int64),
            "value": np.zeros(shape),
        }
        if has_folds:
            self.entries["fold"] = np.zeros(shape, np.int32)

    def meet(
        self,
        queries: np.ndarray,
        block: DonorBlock,
        candidates: np.ndarray,
        ids: np.ndarray,
        values: np.ndarray,
    ):
        """Merge closer donors from a block's `candidates`, given its ascending `ids` and `values[donor, slot]`."""
        cutoffs = np.minimum(self.entries["distance"][:, -1], self._limits[self.row])
        radii = np.zeros(len(queries))
        np.maximum.at(radii, self.row, np.where(block.offered[self.slot], cutoffs, 0))
        donors, distances, needs_fallback = block.within(queries, radii, candidates)
        min_distances = distances.min(axis=1)[self.row]
        to_update = np.flatnonzero(
            (min_distances <= cutoffs) & (min_distances < np.inf)
        )
        self._take(
            to_update,
            donors[self.row[to_update]],
            distances[self.row[to_update]],
            block,
            ids,
            values,
        )
        if needs_fallback.any():
            self.search(queries, np.flatnonzero(needs_fallback), block, ids, values)

    def search(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        block: DonorBlock,
        ids: np.ndarray,
        values: np.ndarray,
    ):
        """Merge a block's nearest donors for the queries in `rows` (sorted ascending), without pruning by radius."""
        if len(requests := np.flatnonzero(np.isin(self.row, rows))):
            nearest = block.nearest(
                queries[rows],
                rows.searchsorted(self.row[requests]),
                self.slot[requests],
                self._k,
            )
            self._take(requests, *nearest, block, ids, values)

    def _take(
        self,
        requests: np.ndarray,
        donor: np.ndarray,
        distance: np.ndarray,
        block: DonorBlock,
        ids,
        values,
    ):
        slot = self.slot[requests, None]
        radii = self._limits[self.row[requests], None]
        distance = np.where(
            block.gives[slot, donor] & (distance <= radii), distance, np.inf
        )
        new_entries = {
            "distance": distance,
            "id": ids[donor],
            "value": values[donor, slot],
        }
        if block.folds is not None:
            new_entries["fold"] = block.folds[donor]
        merged = {
            name: np.hstack([current[requests], new_entries[name]])
            for name, current in self.entries.items()
        }
        order = np.lexsort((merged["id"], merged["distance"]))
        if "fold" in merged:
            folds = np.take_along_axis(merged["fold"], order, 1)
            over_limit = np.zeros(order.shape, bool)
            for fold in np.unique(folds):
                over_limit |= (folds == fold) & (
                    (folds == fold).cumsum(axis=1) > self._k
                )
            merged["distance"][np.nonzero(over_limit)[0], order[over_limit]] = np.inf
            order = np.take_along_axis(order, over_limit.argsort(kind="stable"), 1)
        for name, current in self.entries.items():
            current[requests] = np.take_along_axis(
                merged[name], order[:, : current.shape[1]], 1
            )
