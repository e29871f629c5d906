"""Transformations on a table with one ECG recording per row. Each recording is processed in its row, with no shuffle.

Each stage reads `signal` and returns `keep_columns` followed by its output columns. A null signal produces nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiomill.functions import beats, signals
from cardiomill.functions.arrow import map_rows
from cardiomill.functions.beats import BEAT_BEFORE, BEAT_LENGTH
from cardiomill.functions.expressions import array_summary, array_diff
from cardiomill.functions.rhythm import SAMPLE_RATE, heart_rates, locate_fiducial_points

PASS_BAND = (0.5, 45)
# Trim the first 0.6 s and the last second, which contain filter transients and electrode handling artefacts.
TRIM_START, TRIM_END = 180, 300
MIN_SPECTRUM_SAMPLES = 4
MIN_SAMPLES = TRIM_START + TRIM_END + MIN_SPECTRUM_SAMPLES
# A second, narrower band-pass filter removes baseline wander before beat detection. Its taps span 0.3 s.
FIR_BAND, FIR_TAPS = (3, 45), 91
MIN_FIR_SAMPLES = TRIM_START + TRIM_END + FIR_TAPS
BEAT_AGGREGATES = ("mean", "std", "median")
BEAT_AGGREGATE_COLUMNS = [f"{aggregate}_beat" for aggregate in BEAT_AGGREGATES]
# The T wave is assumed to end 200 ms after the S wave.
S_TO_T_END_SAMPLES = 60


def _double_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


def _map_signals(
    recordings: DataFrame,
    min_samples: int,
    func: Callable,
    output_schema: str,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Apply `func` to each signal with at least `min_samples` samples, and drop the other rows."""

    # A filter on the input would be pushed down below `extract_signals` and extract every signal twice.
    def apply_func(signal: np.ndarray) -> list | None:
        return [True, *func(signal)] if len(signal) >= min_samples else None

    results_df = map_rows(
        recordings,
        apply_func,
        ["signal"],
        f"measured boolean, {output_schema}",
        keep_columns,
    )
    return results_df.filter("measured").drop("measured")


def extract_signals(recordings: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Replace `samples` with `signal`, its non-null values. Add `n_samples` and `status`: 'short', 'flat' or 'ok'."""
    status_expr = f"""case when n_samples < {min_samples} then 'short'
                 when array_min(signal) = array_max(signal) then 'flat' else 'ok' end"""
    signals_df = recordings.withColumn(
        "signal", expr("coalesce(array_compact(samples), array())")
    ).drop("samples")
    return signals_df.selectExpr(
        "*", "size(signal) as n_samples", f"{status_expr} as status"
    )


def condition_signal(
    signal: np.ndarray, band: tuple[float, float] = PASS_BAND
) -> tuple[bool, np.ndarray]:
    """Return whether the signal is inverted, and the band-pass filtered, trimmed and polarity-corrected signal."""
    filtered = signals.band_pass(signal, *band)[TRIM_START:-TRIM_END]
    is_inverted = bool(abs(filtered.min()) > filtered.max())
    return is_inverted, filtered * (-1 if is_inverted else 1)


def typical_beats(signal: np.ndarray, peaks: np.ndarray) -> tuple:
    """Return the number of complete beats and their element-wise mean, standard deviation and median (None if empty)."""
    templates = beats.complete_beats(signal, peaks)
    return len(templates), *(
        agg(templates, axis=0) if len(templates) else None
        for agg in (np.mean, np.std, np.median)
    )


def condition_recordings(
    raw_df: DataFrame,
    keep_columns: Sequence[str],
    band: tuple[float, float] = PASS_BAND,
) -> DataFrame:
    """Band-pass filter, trim and polarity-correct the `signal` of 'ok' recordings, and add an `inverted` flag."""

    def condition_if_valid(signal: np.ndarray, status: str) -> tuple | None:
        return condition_signal(signal, band) if status == "ok" else None

    return map_rows(
        raw_df,
        condition_if_valid,
        ["signal", "status"],
        "inverted boolean, signal array<double>",
        keep_columns,
    )


def with_r_peaks(
    recordings: DataFrame,
    keep_columns: Sequence[str],
    detector: Callable[[np.ndarray], np.ndarray] = beats.hamilton_peaks,
) -> DataFrame:
    return map_rows(
        recordings,
        lambda signal: [detector(signal)],
        ["signal"],
        "r_peaks array<int>",
        keep_columns,
    )


def with_fir_peaks(
    raw_df: DataFrame, keep_columns: Sequence[str], band: tuple[float, float] = FIR_BAND
) -> DataFrame:
    """Condition and FIR band-pass filter the `signal` of 'ok' recordings, and add its `r_peaks` and `mean_beat`."""

    def detect_peaks(signal: np.ndarray, status: str) -> tuple | None:
        if status != "ok":
            return None
        filtered = signals.fir_band_pass(condition_signal(signal)[1], *band, FIR_TAPS)
        peaks = beats.hamilton_peaks(filtered)
        templates = beats.complete_beats(filtered, peaks)
        return filtered, peaks, templates.mean(axis=0) if len(templates) else None

    output_schema = "signal array<double>, r_peaks array<int>, mean_beat array<double>"
    return map_rows(
        raw_df, detect_peaks, ["signal", "status"], output_schema, keep_columns
    )


def with_waves_and_rates(peaks_df: DataFrame) -> DataFrame:
    """Add arrays `q`, `s` and `t`, with a position or null for each R peak, and the smoothed `heart_rate` series."""
    fiducials_df = peaks_df.withColumn(
        "marks", expr(locate_fiducial_points("signal", "r_peaks"))
    )
    wave_exprs = (f"marks.{wave} as {wave}" for wave in "qst")
    return fiducials_df.selectExpr(
        *peaks_df.columns, *wave_exprs, f"{heart_rates('r_peaks')} as heart_rate"
    )


def with_beat_aggregates(peaks_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Add `n_beats`, the number of complete beats, and their element-wise mean, standard deviation and median."""
    output_schema = ", ".join(
        ["n_beats int", *(f"{name} array<double>" for name in BEAT_AGGREGATE_COLUMNS)]
    )
    return map_rows(
        peaks_df, typical_beats, ["signal", "r_peaks"], output_schema, keep_columns
    )


def with_deviation_band(aggregates_df: DataFrame) -> DataFrame:
    return aggregates_df.selectExpr(
        "*",
        "zip_with(mean_beat, std_beat, (mean, std) -> mean - std) as band_low",
        "zip_with(mean_beat, std_beat, (mean, std) -> mean + std) as band_high",
    )


def extract_beat_templates(peaks_df: DataFrame) -> DataFrame:
    """Return one row per R peak with its index `beat`, position `r` and sample window `template` (null if truncated)."""
    in_bounds = (
        f"r >= {BEAT_BEFORE} and r + {BEAT_LENGTH - BEAT_BEFORE} <= size(signal)"
    )
    template_expr = (
        f"if({in_bounds}, slice(signal, r - {BEAT_BEFORE} + 1, {BEAT_LENGTH}), null)"
    )
    beats_expr = f"transform(r_peaks, (r, beat) -> named_struct('beat', beat, 'r', r, 'template', {template_expr}))"
    return peaks_df.selectExpr("id", f"inline({beats_expr})")


def delineate_beats(peaks_df: DataFrame) -> DataFrame:
    """Return one row per R peak with its index `beat` and the wave positions `r`, `q`, `s` and `t`."""
    fiducials_df = peaks_df.selectExpr(
        "id",
        f"posexplode({locate_fiducial_points('signal', 'r_peaks')}) as (beat, marks)",
    )
    return fiducials_df.select("id", "beat", "marks.*")


def compute_template_intervals(
    aggregates_df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Compute RR interval statistics, and the wave positions and durations derived from the mean beat."""
    half_length = BEAT_LENGTH // 2

    def argmin_sql(start: int) -> str:
        segment = f"slice(mean_beat, {start + 1}, {half_length})"
        return f"int({start} + array_position({segment}, array_min({segment})) - 1)"

    fiducials_df = aggregates_df.selectExpr(
        *keep_columns,
        f"{array_summary(array_diff('r_peaks'))} as rr",
        f"{argmin_sql(0)} as q_index",
        f"{argmin_sql(half_length)} as s_index",
        f"s_index + {S_TO_T_END_SAMPLES} as t_end",
        "int(array_position(mean_beat, array_max(mean_beat)) - 1) as r_index",
    )
    durations = {
        "mean_rr": "rr[0]",
        "std_rr": "rr[1]",
        "qrs": "s_index - q_index",
        "qt": "t_end - q_index",
        "pr": "q_index",
    }
    seconds_exprs = (
        f"({length}) / {SAMPLE_RATE} as {name}" for name, length in durations.items()
    )
    return fiducials_df.selectExpr(
        *keep_columns, *seconds_exprs, "q_index", "s_index", "t_end", "r_index"
    )


def compute_amplitude_statistics(
    recordings: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    def compute_stats(signal: np.ndarray) -> list | None:
        return signals.amplitude_statistics(signal) if len(signal) else None

    return map_rows(
        recordings,
        compute_stats,
        ["signal"],
        _double_schema(signals.AMPLITUDE_STATISTICS),
        keep_columns,
    )


def compute_power_spectra(
    recordings: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Estimate the Welch power spectral density `power` from half-length segments, for signals of 4 or more samples."""

    def estimate_psd(signal: np.ndarray) -> tuple:
        segments = signals.welch_segments(signal, len(signal) // 2)
        return (
            segments.shape[1],
            len(segments),
            signals.power_spectral_density(segments),
        )

    output_schema = "segment_length int, n_segments int, power array<double>"
    return _map_signals(
        recordings, MIN_SPECTRUM_SAMPLES, estimate_psd, output_schema, keep_columns
    )


def compute_spectral_statistics(
    recordings: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    def compute_stats(signal: np.ndarray) -> list:
        return signals.spectral_statistics(signal, len(signal) // 2)

    return _map_signals(
        recordings,
        MIN_SPECTRUM_SAMPLES,
        compute_stats,
        _double_schema(signals.SPECTRAL_STATISTICS),
        keep_columns,
    )


def compute_wavelet_bands(
    recordings: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row of statistics per non-empty signal and wavelet `band`."""

    def compute_stats(signal: np.ndarray) -> list:
        band_stats = np.reshape(
            signals.wavelet_statistics(signal), (len(signals.WAVELET_BANDS), -1)
        )
        return [
            [(band, *values) for band, values in zip(signals.WAVELET_BANDS, band_stats)]
        ]

    output_schema = f"bands array<struct<band string, {_double_schema(signals.WAVELET_STATISTICS)}>>"
    return _map_signals(
        recordings, 1, compute_stats, output_schema, keep_columns
    ).selectExpr(*keep_columns, "inline(bands)")


def compute_entropies(recordings: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Compute sample entropy and approximate entropy for signals long enough for two windows of three samples."""
    return _map_signals(
        recordings,
        4,
        signals.entropies,
        _double_schema(["sample_entropy", "approximate_entropy"]),
        keep_columns,
    )


def compute_autocorrelations(
    recordings: DataFrame, keep_columns: Sequence[str], lags: int
) -> DataFrame:
    """Return one autocorrelation row per non-empty signal and `lag`."""
    series_df = _map_signals(
        recordings,
        1,
        lambda signal: [signals.autocorrelation(signal, lags)],
        "series array<double>",
        keep_columns,
    )
    return series_df.selectExpr(
        *keep_columns, "posexplode(series) as (lag, autocorrelation)"
    )
