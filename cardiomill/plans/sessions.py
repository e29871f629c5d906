"""Jobs that analyse beat annotations from heart monitors. Beats delivered more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiomill.operators import sessions
from cardiomill.sources.tables import read_table


def rr_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beat's RR interval and its difference from the previous interval, in seconds."""
    return sessions.rr_intervals(read_table(spark, data_dir, "beat_marks"))


def hrv_features(
    spark: SparkSession, data_dir: str, two_sided: bool = False
) -> DataFrame:
    """Compute each session's heart rate variability metrics: RMSSD, SDNN and pNN50."""
    return sessions.compute_hrv(read_table(spark, data_dir, "beat_marks"), two_sided)


def heart_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's heart rate after dropping out-of-range rates and smoothing the rest."""
    return sessions.compute_heart_rate_stats(read_table(spark, data_dir, "beat_marks"))


def fiducial_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's RR, QRS, QT, QQ, SS and TT intervals."""
    return sessions.compute_wave_interval_stats(
        read_table(spark, data_dir, "beat_marks")
    )
