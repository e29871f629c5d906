"""Jobs that analyse individual ECG recordings. Padding and other null samples are removed first.

Beat-level jobs use the conditioned signal and exclude recordings that are too short or flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardiomill.functions.beats import engzee_peaks
from cardiomill.functions.rhythm import SAMPLE_RATE
from cardiomill.operators import recordings
from cardiomill.operators.feature_vectors import beat_features
from cardiomill.runtime import ensure_parallelism
from cardiomill.sources.tables import read_table

EXAMPLE_POSITIONS = range(1000, 7000, 10)


def _read_raw_signals(
    spark: SparkSession, data_dir: str, min_samples: int = recordings.MIN_SAMPLES
) -> DataFrame:
    return recordings.extract_signals(
        ensure_parallelism(read_table(spark, data_dir, "ecg_recordings")), min_samples
    )


def _load_with_r_peaks(
    spark: SparkSession, data_dir: str, fir: bool = False
) -> DataFrame:
    if fir:
        peaks_df = recordings.with_fir_peaks(
            _read_raw_signals(spark, data_dir, recordings.MIN_FIR_SAMPLES), ["id", "y"]
        )
        return peaks_df.filter("signal is not null")
    conditioned_df = recordings.condition_recordings(
        _read_raw_signals(spark, data_dir), ["id", "y"]
    ).filter("signal is not null")
    return recordings.with_r_peaks(conditioned_df, ["id", "y", "signal"])


def _load_beat_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings.with_beat_aggregates(
        _load_with_r_peaks(spark, data_dir), ["id", "y", "r_peaks"]
    )


def ecg_class_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-second preview of each class's first training recording, downsampled to every tenth sample."""
    labelled_df = read_table(spark, data_dir, "ecg_recordings").filter(
        "split = 'train' and y is not null"
    )
    first_ids = [min_id for _, min_id in labelled_df.groupBy("y").min("id").collect()]
    start = EXAMPLE_POSITIONS.start
    step = EXAMPLE_POSITIONS.step
    downsample_expr = f"transform(sequence({start}, {EXAMPLE_POSITIONS[-1]}, {step}), position -> get(signal, position))"
    return (
        recordings.extract_signals(labelled_df.filter(col("id").isin(first_ids)))
        .selectExpr("y", "id", f"posexplode({downsample_expr}) as (k, microvolts)")
        .filter("microvolts is not null")
        .selectExpr(
            "y",
            "k",
            "id",
            f"k * {step} / {SAMPLE_RATE} as seconds",
            "microvolts / 1000 as millivolts",
        )
    )


def ecg_condition(
    spark: SparkSession, data_dir: str, band: tuple[float, float] = recordings.PASS_BAND
) -> DataFrame:
    """Band-pass filter, trim and polarity-correct each recording. Too-short or flat recordings only get a status."""
    return recordings.condition_recordings(
        _read_raw_signals(spark, data_dir), ["id", "n_samples", "status"], band
    )


def ecg_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten amplitude statistics for each unfiltered recording."""
    return recordings.compute_amplitude_statistics(
        _read_raw_signals(spark, data_dir).withColumnRenamed("n_samples", "n"),
        ["id", "n"],
    )


def ecg_power_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unfiltered recording's power spectral density using Welch's method."""
    return recordings.compute_power_spectra(_read_raw_signals(spark, data_dir), ["id"])


def ecg_spectral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thirteen band power and spectral shape features for each unfiltered recording."""
    return recordings.compute_spectral_statistics(
        _read_raw_signals(spark, data_dir), ["id"]
    )


def ecg_wavelet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the four coarsest bands of each unfiltered recording's Daubechies-4 wavelet transform."""
    return recordings.compute_wavelet_bands(_read_raw_signals(spark, data_dir), ["id"])


def ecg_entropy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample entropy and approximate entropy over the full length of each unfiltered recording."""
    return recordings.compute_entropies(_read_raw_signals(spark, data_dir), ["id"])


def ecg_autocorrelation(
    spark: SparkSession, data_dir: str, lags: int = 50
) -> DataFrame:
    """Compute each unfiltered recording's normalised autocorrelation for the first `lags` lags."""
    return recordings.compute_autocorrelations(
        _read_raw_signals(spark, data_dir), ["id"], lags
    )


def ecg_r_peaks(spark: SparkSession, data_dir: str, fir: bool = False) -> DataFrame:
    """Detect R peaks with the Hamilton detector. With `fir`, apply a second, narrower band-pass filter first."""
    return _load_with_r_peaks(spark, data_dir, fir).selectExpr(
        "id", "size(signal) as n", "r_peaks"
    )


def ecg_fir_analysis(
    spark: SparkSession, data_dir: str, band: tuple[float, float] = recordings.FIR_BAND
) -> DataFrame:
    """Return each recording's FIR-filtered signal, R, Q, S and T fiducial points, heart rate series and mean beat.

    Recordings that are flat or too short for the filter only get a status.
    """
    peaks_df = recordings.with_fir_peaks(
        _read_raw_signals(spark, data_dir, recordings.MIN_FIR_SAMPLES),
        ["id", "status"],
        band,
    )
    return recordings.with_waves_and_rates(peaks_df).selectExpr(
        "id",
        "status",
        "signal as filtered",
        "r_peaks",
        "q",
        "s",
        "t",
        "heart_rate",
        "mean_beat",
    )


def ecg_engzee_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract beat templates from each unfiltered recording using the Engelse-Zeelenberg detector."""
    return recordings.extract_beat_templates(
        recordings.with_r_peaks(
            _read_raw_signals(spark, data_dir), ["id", "signal"], engzee_peaks
        )
    )


def ecg_engzee_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute representative beats for each unfiltered recording with at least two Engelse-Zeelenberg R peaks."""
    peaks_df = recordings.with_r_peaks(
        _read_raw_signals(spark, data_dir), ["id", "y", "signal"], engzee_peaks
    )
    aggregates_df = recordings.with_beat_aggregates(
        peaks_df.filter("size(r_peaks) >= 2"), ["id", "y", "r_peaks"]
    )
    return recordings.with_deviation_band(aggregates_df.filter("n_beats > 0"))


def ecg_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract beat templates from each conditioned recording using the Hamilton detector."""
    return recordings.extract_beat_templates(_load_with_r_peaks(spark, data_dir))


def ecg_delineate_waves(
    spark: SparkSession, data_dir: str, fir: bool = False
) -> DataFrame:
    """Locate the Q, S and T waves of each beat. With `fir`, apply a second, narrower band-pass filter first."""
    return recordings.delineate_beats(_load_with_r_peaks(spark, data_dir, fir))


def ecg_representative_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's mean, standard deviation and median beat, and a one-sigma band around the mean."""
    return recordings.with_deviation_band(_load_beat_aggregates(spark, data_dir))


def ecg_beat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 22 amplitude and spectral statistics of each recording's mean, standard deviation and median beat."""
    return beat_features(_load_beat_aggregates(spark, data_dir))


def ecg_template_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract wave positions and durations from each recording's mean beat."""
    return recordings.compute_template_intervals(
        _load_beat_aggregates(spark, data_dir), ["id", "r_peaks"]
    )
