"""KNN imputation. Each missing value has its own donors: the nearest training rows in which that feature is present."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cardiomill.functions.arrow import to_arrow, to_numpy
from cardiomill.functions.expressions import array_literal, array_mean, bind_variable
from cardiomill.ml.base import BaseModel, BaseEstimator
from cardiomill.ml.buckets import BucketQuantizer
from cardiomill.ml.validation import Fold, get_fold_numbers
from cardiomill.operators.columns import (
    ColumnStats,
    compute_column_stats,
    missing_indices_sql,
    with_features,
)
from cardiomill.operators.neighbours import (
    find_bucket_neighbours,
    exact_neighbours,
    missing_cells,
    drop_excess_duplicates,
)
from cardiomill.runtime import (
    checkpoint,
    run_concurrently,
    prepare_session,
    prepare_worker,
)


@dataclass(eq=False)
class KnnImputerModel(BaseModel):
    """Imputes missing values from `donors`, which stays distributed. Falls back to the column mean if none is found."""

    k: int
    donors: DataFrame
    stats: ColumnStats
    buckets: BucketQuantizer | None
    probes: int

    def neighbours(self, df: DataFrame) -> DataFrame:
        """Return the `donors` for each missing cell `(id, j)`, nearest first."""
        is_searchable = f"exists(features, cell -> cell is not null) and size({self._fillable_gaps()}) > 0"
        queries = df.select("id", "features").filter(is_searchable)
        slots_fn = partial(missing_cells, fillable=self.stats.count > 0)
        if self.buckets is None:
            return exact_neighbours(queries, self.donors, self.k, slots_fn)
        approx_neighbours = checkpoint(
            find_bucket_neighbours(
                self.buckets.assign(queries, self.probes), self.donors, self.k, slots_fn
            )
        )
        return self._completed(approx_neighbours, queries)

    def filled_cells(self, df: DataFrame, neighbours: DataFrame) -> DataFrame:
        """Return one row per missing cell `(id, j)` with the ascending ids of its `donors` and the imputed `value`."""
        return (
            df.selectExpr("id", f"explode({missing_indices_sql()}) as j")
            .join(neighbours.hint("merge"), ["id", "j"], "left")
            .selectExpr(
                "id",
                "j",
                "coalesce(sort_array(donors.id), array()) as donors",
                f"coalesce({self._donated(self.k)}, {array_literal(self.stats.mean)}[j]) as value",
            )
        )

    def fill(self, df: DataFrame, neighbours: DataFrame, *k_values: int) -> DataFrame:
        """Impute each row from its k nearest `neighbours` for every k in `k_values`, concatenating the vectors."""
        imputed_values = (
            neighbours.selectExpr(
                "id", "j", f"array({', '.join(map(self._donated, k_values))}) as values"
            )
            .repartition("id")
            .groupBy("id")
            .agg(expr("map_from_entries(collect_list((j, values))) as patch"))
        )
        means = array_literal(self.stats.mean)
        vectors_sql = ", ".join(
            f"transform(features, (cell, j) -> coalesce(cell, patch[j][{i}], {means}[j]))"
            for i in range(len(k_values))
        )
        joined_df = df.join(imputed_values.hint("merge"), "id", "left")
        return with_features(
            joined_df, f"concat({vectors_sql})", len(k_values) * len(self.stats.mean)
        ).select(df.columns)

    def _transform(self, df: DataFrame) -> DataFrame:
        """Return the imputed rows, checkpointed so that downstream stages do not repeat the neighbour search."""
        return checkpoint(self.fill(df, self.neighbours(df), self.k))

    def _fillable_gaps(self) -> str:
        return missing_indices_sql(
            f"{array_literal(self.stats.count, 'bigint')}[j] > 0"
        )

    @staticmethod
    def _donated(k: int) -> str:
        """Build SQL for the donors' mean, clamped to their range so that rounding cannot make a constant column vary."""
        clamped_mean = f"least(greatest({array_mean('given')}, array_min(given)), array_max(given))"
        return bind_variable("given", f"slice(donors.value, 1, {k})", clamped_mean)

    def _completed(self, approx_neighbours: DataFrame, queries: DataFrame) -> DataFrame:
        """Fall back to exact search for the few cells whose buckets had too few donors.

        Only donors with a value in one of the affected columns are searched.
        """
        expected_counts = array_literal(np.minimum(self.stats.count, self.k), "int")
        resolved_df = (
            approx_neighbours.filter(f"size(donors) >= {expected_counts}[j]")
            .groupBy("id")
            .agg(expr("collect_list(j) as served"))
        )
        unresolved_df = checkpoint(
            queries.join(resolved_df.hint("merge"), "id", "left")
            .selectExpr(
                "id",
                "features",
                f"array_except({self._fillable_gaps()}, nvl(served, array())) as lacking",
            )
            .filter("size(lacking) > 0")
        )
        unresolved_cells = unresolved_df.selectExpr("id", "explode(lacking) as j")
        columns = [j for (j,) in unresolved_cells.select("j").distinct().collect()]
        if not columns:
            return approx_neighbours
        eligible_donors = self.donors.filter(
            f"exists({array_literal(columns, 'int')}, j -> features[j] is not null)"
        )
        fallback_df = exact_neighbours(
            unresolved_df.drop("lacking"), eligible_donors, self.k
        ).join(unresolved_cells, ["id", "j"], "left_semi")
        return approx_neighbours.join(
            unresolved_cells, ["id", "j"], "left_anti"
        ).unionByName(fallback_df)


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """Flatten lists of structs, returning each struct's parent list index and one array per struct field."""
    return (
        np.arange(len(lists)).repeat(to_numpy(lists.value_lengths().fill_null(0))),
        lists.flatten().flatten(),
    )


def _impute_excluding_fold(
    fold: int,
    k_values: Sequence[int],
    means: np.ndarray,
    vectors: pa.Array,
    cell_donors: pa.Array,
) -> pa.Array:
    """Impute like `KnnImputerModel.fill` from each row's precomputed `cell_donors`, excluding donors in `fold`."""
    prepare_worker()
    x, (row_idx, (col_idx, donors)) = to_numpy(vectors), _flatten_struct_lists(
        cell_donors
    )
    cell_idx, (values, folds) = _flatten_struct_lists(donors)
    col_idx = to_numpy(col_idx)
    is_eligible = to_numpy(folds) != fold
    cell_idx = cell_idx[is_eligible]
    values = to_numpy(values)[is_eligible]
    rank = np.arange(len(cell_idx)) - cell_idx.searchsorted(cell_idx)
    donor_values = np.full((rank.max(initial=0) + 1, len(row_idx)), np.nan)
    donor_values[rank, cell_idx] = values
    is_imputable = ~np.isnan(donor_values[0]) & np.isnan(x[row_idx, col_idx])
    donor_values, row_idx, col_idx = (
        donor_values[:, is_imputable],
        row_idx[is_imputable],
        col_idx[is_imputable],
    )
    imputed = np.where(np.isnan(x), means, x)[:, None].repeat(len(k_values), axis=1)
    for k_idx, top_k in enumerate(donor_values[:k] for k in k_values):
        mean = np.nancumsum(top_k, axis=0)[-1] / (~np.isnan(top_k)).sum(axis=0)
        imputed[row_idx, k_idx, col_idx] = mean.clip(
            np.fmin.reduce(top_k), np.fmax.reduce(top_k)
        )
    return to_arrow(imputed.reshape(len(x), -1))


@dataclass(eq=False)
class KnnImputer(BaseEstimator):
    """Imputes a missing value with its column's mean over the k nearest training rows in which that column is present.

    Exact search may compare all pairs of rows. With `approximate`, regardless of table size, a row is compared only
    with the training rows in its closest buckets, each holding at most about `bucket_rows`. It searches `probes`
    buckets, never more than half of them, and in large tables one per doubling in size, so the cost is O(n log n).

    If `copy_donors` is false, the model reads the training data in place, so it must be materialized and not change.
    """

    k: int = 5
    approximate: bool = False
    bucket_rows: int = 2048
    probes: int = 4
    seed: int = 42
    copy_donors: bool = True

    def _fit(self, df: DataFrame) -> KnnImputerModel:
        stats = compute_column_stats(df)
        donors = drop_excess_duplicates(df.select("id", "features"), self.k)
        donors = checkpoint(donors) if self.copy_donors else donors
        if not self.approximate or not stats.n_rows:
            return KnnImputerModel(self.k, donors, stats, None, self.probes)
        num_donors = donors.count()
        num_levels = math.ceil(
            math.log2(max(num_donors / self.bucket_rows, 2 * self.probes))
        )
        quantizer = BucketQuantizer.fit(
            donors, stats.mean, num_levels, num_donors, self.seed
        )
        num_probes = max(self.probes, num_levels - 1)
        return KnnImputerModel(
            self.k,
            checkpoint(quantizer.assign(donors, 1)),
            stats,
            quantizer,
            num_probes,
        )

    def impute_folds(
        self, df: DataFrame, *k_values: int, stored: bool = True
    ) -> list[Fold]:
        """Impute each `fold`'s training and held-out rows as an exact imputer fitted only on the other folds would.

        All folds share one neighbour search. `k_values` must not exceed k and work as in `KnnImputerModel.fill`.
        If `stored` is false, the folds are lazy views of one DataFrame and imputation is recomputed on every pass.
        """
        if self.approximate:
            raise ValueError("folds cannot share buckets, since those are fitted")
        donors = checkpoint(
            drop_excess_duplicates(df.select("id", "features", "fold"), self.k)
        )
        all_folds_model = KnnImputerModel(
            self.k, donors, compute_column_stats(df), None, self.probes
        )
        cell_donors_agg = expr(
            "collect_list(struct(j, transform(donors, donor -> struct(donor.value, donor.fold)))) as gaps"
        )
        neighbours = all_folds_model.neighbours(df).groupBy("id").agg(cell_donors_agg)
        joined_df, k_values = checkpoint(
            df.join(neighbours.hint("merge"), "id", "left")
        ), k_values or [self.k]
        prepare_session(df.sparkSession)

        def impute_fold(fold: int) -> Fold:
            means = compute_column_stats(Fold.of(df, fold).fit).mean
            impute_udf = arrow_udf(
                lambda *columns: _impute_excluding_fold(
                    fold, k_values, means, *columns
                ),
                "array<double>",
            )
            imputed_df = with_features(
                joined_df, impute_udf("features", "gaps"), len(k_values) * len(means)
            ).select(df.columns)
            return Fold.of(checkpoint(imputed_df) if stored else imputed_df, fold)

        return run_concurrently(df.sparkSession, impute_fold, get_fold_numbers(df))
