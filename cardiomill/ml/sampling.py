"""Model fitting on fixed-size random samples, e.g. to build an isolation tree or initialise an iterative fit."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiomill.functions.arrow import fit_per_task
from cardiomill.functions.expressions import uniform
from cardiomill.ml.base import EmptyTrainingSetError


def fit_on_samples(
    df: DataFrame,
    columns: list[str],
    fit_fn: Callable[..., Any],
    *,
    samples: int,
    size: int,
    population: int,
    seed: int,
    eligible: str = "true",
) -> list[Any]:
    """Draw independent samples of up to `size` rows and call `fit_fn(task, *columns)` on each in its own task.

    `task` is the sample index. Each sample is drawn from the rows matching the SQL predicate `eligible`, and
    `population` is a lower bound on their count. The rows with the smallest seeded random values are selected, so the
    result is independent of partitioning. A pre-filter with a margin of eight standard deviations drops the other
    rows before the shuffle.
    """
    fraction = (size + 8 * size**0.5 + 64) / max(population, 1)
    sampled_df = (
        df.withColumn("task", expr(f"explode(sequence(0, {samples - 1}))"))
        .withColumn("draw", expr(uniform(seed, "id", "task")))
        .filter(f"draw < {fraction!r}D and ({eligible})")
        .select("task", "draw", *columns)
    )

    def fit_sample(task: int, random_values, *arrays):
        sample_indices = random_values.argsort()[:size]
        return fit_fn(task, *(column[sample_indices] for column in arrays))

    results_by_task = fit_per_task(sampled_df, samples, fit_sample)
    if len(results_by_task) < samples:
        raise EmptyTrainingSetError
    return [results_by_task[task] for task in range(samples)]
