"""Cross-validation that returns all out-of-fold predictions.

Folds are preprocessed concurrently, each using stages fitted on its own training set. The final estimator then
receives all folds at once, so that iterative algorithms such as boosting can train them in lockstep.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from cardiomill.runtime import checkpoint, run_concurrently


class Fold(NamedTuple):
    """A cross-validation split: training rows from all other folds (`fit`) and this fold's held-out rows (`held`)."""

    number: int
    fit: DataFrame
    held: DataFrame

    @classmethod
    def of(cls, df: DataFrame, fold_number: int) -> Fold:
        return cls(
            fold_number,
            *(df.filter(f"fold {op} {fold_number}").drop("fold") for op in ("!=", "=")),
        )


def get_fold_numbers(df: DataFrame) -> list[int]:
    fold_numbers = sorted(fold for (fold,) in df.select("fold").distinct().collect())
    if len(fold_numbers) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    return fold_numbers


def split_folds(df: DataFrame) -> list[Fold]:
    """Return the train/validation split for each non-empty `fold`."""
    return [Fold.of(df, fold_number) for fold_number in get_fold_numbers(df)]


def fit_stages(
    stages: Sequence, train_df: DataFrame, *other_dfs: DataFrame
) -> tuple[list[Transformer], list[DataFrame]]:
    """Fit the stages on `train_df` only, and return the fitted stages and all the transformed DataFrames."""
    models, dfs = [], [train_df, *other_dfs]
    for stage in stages:
        models.append(stage.fit(dfs[0]) if isinstance(stage, Estimator) else stage)
        dfs = run_concurrently(train_df.sparkSession, models[-1].transform, dfs)
    return models, dfs


def prepare_folds(stages: Sequence, folds: Sequence[Fold]) -> list[Fold]:
    def prepare_fold(fold: Fold) -> Fold:
        return Fold(fold.number, *fit_stages(stages, fold.fit, fold.held)[1])

    return run_concurrently(folds[0].fit.sparkSession, prepare_fold, folds)


def map_folds(
    func: Callable[..., DataFrame], folds: Sequence[Fold], *iterables: Iterable
) -> DataFrame:
    """Call `func` on each fold and the matching items of `iterables`, and union the results with a `fold` column."""

    def run_fold(args: tuple) -> DataFrame:
        return checkpoint(func(*args).withColumn("fold", lit(args[0].number)))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(folds[0].fit.sparkSession, run_fold, zip(folds, *iterables)),
    )


def predict_out_of_fold(stages: Sequence, folds: Sequence[Fold]) -> DataFrame:
    """Return `id`, `y`, `prediction` and `fold` for each row, using stages fitted only on the other folds."""
    *preprocessing_stages, estimator = stages
    prepared_folds = prepare_folds(preprocessing_stages, folds)
    models = estimator.fit_each([fold.fit for fold in prepared_folds])
    return map_folds(
        lambda fold, model: model.transform(fold.held).select("id", "y", "prediction"),
        prepared_folds,
        models,
    )


def with_fold_scores(
    predictions_df: DataFrame, scores_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Join each prediction to its fold's scores as `fold_<metric>` columns. `scores_df` must have one row per fold."""
    renamed_df = scores_df.selectExpr(
        "fold", *(f"{metric} as fold_{metric}" for metric in metrics)
    )
    return predictions_df.join(broadcast(renamed_df), "fold").select(
        "id", "y", "fold", "prediction", *renamed_df.columns[1:]
    )


def build_search_results(
    candidates_df: DataFrame, scores_df: DataFrame, metric: str
) -> DataFrame:
    """Add each candidate's scores in fold order, their mean and `is_best`. Ties go to the lowest `candidate` number."""
    fold_scores_sql = f"sort_array(collect_list(struct(fold, {metric}))).{metric}"
    total_sql = (
        f"aggregate(array_compact(fold_{metric}), 0D, (total, score) -> total + score)"
    )
    summary_df = checkpoint(
        scores_df.groupBy("candidate")
        .agg(expr(f"{fold_scores_sql} as fold_{metric}"))
        .withColumn(
            f"mean_{metric}",
            expr(f"try_divide({total_sql}, size(array_compact(fold_{metric})))"),
        )
    )
    best_candidate = summary_df.orderBy(desc(f"mean_{metric}"), "candidate").first()[
        "candidate"
    ]
    return candidates_df.join(summary_df, "candidate").withColumn(
        "is_best", col("candidate") == best_candidate
    )
