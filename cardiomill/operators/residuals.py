"""Residual plot data: histograms, kernel density estimates, normal Q-Q points and outliers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiomill.functions.arrow import map_rows
from cardiomill.functions.distributions import normal_quantile
from cardiomill.operators.ordering import (
    join_group_values,
    quantile,
    slice_by_range,
    with_sorted_ranks,
)
from cardiomill.runtime import checkpoint

RESIDUALS_PER_CHUNK = 1024


class Residuals:
    """Per-group diagnostics of the `residual` column, which is range-partitioned once and reused by every method.

    `row_id` breaks ties, so even a very large number of equal residuals is spread across many tasks.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], row_id: str):
        self.keys = list(keys)
        self.row_id = row_id
        self.sliced = slice_by_range(
            df.select(*keys, row_id, "residual"), *keys, "residual", row_id
        )

    def histogram(self) -> DataFrame:
        """Return the non-empty bins. The bin count is the maximum of the Sturges and Freedman-Diaconis rules."""
        iqr = quantile("residual", Fraction(3, 4)) - quantile(
            "residual", Fraction(1, 4)
        )
        stats_df = (
            self._ranked().groupBy(*self.keys).agg(*self._extent(), iqr.alias("iqr"))
        )
        sturges = "length(bin(2 * n - 1))"
        freedman_diaconis = "ceil(try_divide(span * cbrt(n), 2 * iqr))"
        bin_params_df = stats_df.selectExpr(
            *self.keys,
            "lowest",
            "span",
            f"if(span = 0, 1L, greatest({sturges}, {freedman_diaconis})) as n_bins",
        )
        bin_expr = "if(span = 0, 0L, least(floor(n_bins * (residual - lowest) / span), n_bins - 1)) as bin"
        return (
            join_group_values(self.sliced, bin_params_df, self.keys)
            .groupBy(*self.keys, expr(bin_expr), "n_bins", "lowest", "span")
            .count()
            .selectExpr(
                *self.keys,
                "bin",
                "n_bins",
                "lowest + bin * span / n_bins as low",
                "lowest + (bin + 1) * span / n_bins as high",
                "count as n_rows",
            )
        )

    def density(self, n_points: int = 200) -> DataFrame:
        """Evaluate a Gaussian KDE with Scott's bandwidth on a uniform grid from the minimum to the maximum residual."""
        kde_params_df = (
            self.sliced.groupBy(*self.keys)
            .agg(
                *self._extent(),
                expr("stddev_samp(residual) * pow(count(*), -0.2D) as bandwidth"),
            )
            .filter("span > 0 and bandwidth > 0")
        )
        chunks_df = self.sliced.groupBy(
            *self.keys, "slice", expr(f"place div {RESIDUALS_PER_CHUNK}")
        ).agg(expr("collect_list(residual) as residuals"))

        def compute_partial_kde(
            residuals: np.ndarray, n: int, lowest: float, span: float, bandwidth: float
        ) -> tuple:
            values, counts = np.unique(residuals, return_counts=True)
            scaled_diffs = (
                lowest + np.arange(n_points) * span / (n_points - 1) - values[:, None]
            ) / bandwidth
            return (
                counts
                @ np.exp(-0.5 * scaled_diffs**2)
                / (n * bandwidth * math.sqrt(2 * math.pi)),
            )

        grid_cols = ["lowest", "span", "bandwidth"]
        joined_df = join_group_values(chunks_df, kde_params_df, self.keys)
        return (
            map_rows(
                joined_df,
                compute_partial_kde,
                ["residuals", "n", *grid_cols],
                "shares array<double>",
                [*self.keys, *grid_cols],
            )
            .selectExpr("*", "posexplode(shares) as (k, share)")
            .groupBy(
                *self.keys,
                "k",
                expr(f"lowest + k * span / {n_points - 1} as x"),
                "bandwidth",
            )
            .agg(expr("sum(share) as density"))
        )

    def normal_quantiles(self) -> DataFrame:
        """Return normal Q-Q points at Filliben's plotting positions, with their least-squares line."""
        position_expr = """case when rank = n - 1 then pow(0.5D, 1 / n) when rank = 0 then 1 - pow(0.5D, 1 / n)
                      else (rank + 1 - 0.3175D) / (n + 0.365D) end"""
        positions_df = self._ranked().withColumn("p", expr(position_expr))
        quantile_expr = f"{normal_quantile('p')} as quantile"
        points_df = checkpoint(
            positions_df.selectExpr(
                *self.keys, "slice", "rank + 1 as rank", "residual", quantile_expr
            )
        )
        fit_lines_df = points_df.groupBy(*self.keys).agg(
            expr("regr_slope(residual, quantile) as slope"),
            expr("regr_intercept(residual, quantile) as intercept"),
        )
        return join_group_values(points_df, fit_lines_df, self.keys).drop("slice")

    def extremes(self, tail: Fraction = Fraction(1, 40)) -> DataFrame:
        """Return the rows strictly below their group's `tail` quantile or strictly above its `1 - tail` quantile."""
        thresholds_df = (
            self._ranked()
            .groupBy(*self.keys)
            .agg(
                quantile("residual", tail).alias("low"),
                quantile("residual", 1 - tail).alias("high"),
            )
        )
        return (
            join_group_values(self.sliced, thresholds_df, self.keys)
            .filter("residual < low or residual > high")
            .selectExpr(
                *self.keys,
                self.row_id,
                "residual",
                "if(residual < low, 'low', 'high') as side",
                "if(residual < low, low, high) as threshold",
            )
        )

    def _ranked(self) -> DataFrame:
        return with_sorted_ranks(self.sliced, self.keys)

    @staticmethod
    def _extent():
        return map(
            expr,
            (
                "count(*) as n",
                "min(residual) as lowest",
                "max(residual) - min(residual) as span",
            ),
        )
