"""Rhythm statistics for monitoring sessions.

The input has one row per beat, with `session_id` and the fiducial points `r`, `q`, `s` and `t`. Session length is
unbounded, so each session is partitioned into slices of about one hour.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiomill.functions.rhythm import (
    INTERVAL_MEASURES,
    NN50_THRESHOLD_SAMPLES,
    VALID_HEART_RATE_RANGE,
    SAMPLE_RATE,
)
from cardiomill.operators.ordering import (
    slice_by_position,
    quantile,
    slice_by_range,
    with_lag_lead,
    with_ranks,
    with_sorted_ranks,
)

SAMPLES_PER_SLICE = 1 << 20
SESSION_KEYS = ["session_id"]
HALF = Fraction(1, 2)


def _deduplicate_beats(marks_df: DataFrame, *wave_cols: str) -> DataFrame:
    return slice_by_position(
        marks_df.select(*SESSION_KEYS, "r", *wave_cols).distinct(),
        "r",
        SAMPLES_PER_SLICE,
    )


def _compute_rr_intervals(marks_df: DataFrame) -> DataFrame:
    beats_df = with_lag_lead(
        _deduplicate_beats(marks_df), SESSION_KEYS, "r", ["r"], previous=-1, earlier=-2
    )
    return beats_df.selectExpr(
        *SESSION_KEYS,
        "r",
        "r - previous.r as rr",
        "(r - previous.r) - (previous.r - earlier.r) as rr_change",
    )


def rr_intervals(marks_df: DataFrame) -> DataFrame:
    """Return each beat's RR interval (`rr`) and its difference from the previous interval (`rr_change`), in seconds."""
    return _compute_rr_intervals(marks_df).selectExpr(
        *SESSION_KEYS,
        "r",
        f"rr / {SAMPLE_RATE} as rr",
        f"rr_change / {SAMPLE_RATE} as rr_change",
    )


def compute_hrv(marks_df: DataFrame, two_sided: bool = False) -> DataFrame:
    """Compute the heart rate variability metrics `n_beats`, `rmssd`, `sdnn` and `pnn50` per session.

    By default, `pnn50` is the percentage of intervals that increased by more than 50 ms. With `two_sided`, it follows
    the standard definition: the percentage of successive differences that exceed 50 ms in either direction.
    """
    diff_expr, denominator_col = (
        ("abs(rr_change)", "rr_change") if two_sided else ("rr_change", "rr")
    )
    return (
        _compute_rr_intervals(marks_df)
        .groupBy(*SESSION_KEYS)
        .agg(
            expr("count(*) as n_beats"),
            expr(f"sqrt(avg(pow(rr_change, 2))) / {SAMPLE_RATE} as rmssd"),
            expr(f"stddev_pop(rr) / {SAMPLE_RATE} as sdnn"),
            expr(
                f"try_divide(100 * count_if({diff_expr} > {NN50_THRESHOLD_SAMPLES}), count({denominator_col})) as pnn50"
            ),
        )
    )


def compute_heart_rate_stats(marks_df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation and median of the heart rate per session.

    Rates outside the valid range are dropped, and the rest are smoothed with a three-beat moving average.
    """
    min_rate, max_rate = VALID_HEART_RATE_RANGE
    rates_df = (
        with_lag_lead(
            _deduplicate_beats(marks_df), SESSION_KEYS, "r", ["r"], previous=-1
        )
        .selectExpr(
            *SESSION_KEYS,
            "slice",
            "r",
            f"{60 * SAMPLE_RATE} / (r - previous.r) as rate",
        )
        .filter(f"rate between {min_rate} and {max_rate}")
    )
    smoothed_df = with_lag_lead(
        rates_df, SESSION_KEYS, "r", ["rate"], before=-1, after=1
    ).selectExpr(
        *SESSION_KEYS,
        "r",
        """(coalesce(before.rate, 0) + rate + coalesce(after.rate, 0))
           / (nvl2(before, 1, 0) + 1 + nvl2(after, 1, 0)) as rate""",
    )
    stats_df = (
        with_sorted_ranks(
            slice_by_range(smoothed_df, *SESSION_KEYS, "rate", "r"), SESSION_KEYS
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            expr("count(*) as n_rates"),
            expr("avg(rate) as mean_rate"),
            expr("stddev_pop(rate) as std_rate"),
            quantile("rate", HALF).alias("median_rate"),
        )
    )
    return (
        marks_df.select(*SESSION_KEYS)
        .distinct()
        .join(stats_df, SESSION_KEYS, "left")
        .fillna({"n_rates": 0})
    )


def compute_wave_interval_stats(marks_df: DataFrame) -> DataFrame:
    """Compute `n` and the `mean`, `std` and `median` duration in seconds per session and `measure`.

    Intervals with a missing fiducial point are skipped.
    """
    beats_df = with_lag_lead(
        _deduplicate_beats(marks_df, "q", "s", "t"),
        SESSION_KEYS,
        "r",
        ["r", "q", "s", "t"],
        previous=-1,
    )
    stack_args = ", ".join(
        f"'{name}', {end} - {start}" for name, (start, end) in INTERVAL_MEASURES.items()
    )
    keys = [*SESSION_KEYS, "measure"]
    # Durations are integer sample counts, so even a long session aggregates to few rows. Nulls are kept with weight 0.
    duration_counts_df = (
        beats_df.selectExpr(*SESSION_KEYS, "previous", "struct(r, q, s, t) as beat")
        .selectExpr(
            *SESSION_KEYS,
            f"stack({len(INTERVAL_MEASURES)}, {stack_args}) as (measure, samples)",
        )
        .groupBy(*keys, "samples")
        .agg(expr("count(samples) as weight"))
    )
    decimal_expr = "cast(samples as decimal(19, 0))"
    scaled_variance = f"sum(weight) * sum(weight * {decimal_expr} * {decimal_expr}) - sum(weight * {decimal_expr}) * sum(weight * {decimal_expr})"
    return (
        with_ranks(
            slice_by_range(duration_counts_df, *keys, "samples"),
            keys,
            ["samples"],
            "weight",
        )
        .groupBy(*keys)
        .agg(
            expr("sum(weight) as n"),
            expr(
                f"try_divide(sum(weight * double(samples)), sum(weight)) / {SAMPLE_RATE} as mean"
            ),
            expr(
                f"try_divide(sqrt({scaled_variance}), sum(weight)) / {SAMPLE_RATE} as std"
            ),
            (quantile("samples", HALF) / SAMPLE_RATE).alias("median"),
        )
    )
