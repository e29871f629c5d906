"""Filters, spectra and statistics for a single uniformly sampled signal. Undefined values are returned as NaN."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cardiomill.functions.rhythm import SAMPLE_RATE

AMPLITUDE_STATISTICS = (
    "maximum",
    "minimum",
    "mean",
    "std",
    "median",
    "energy",
    "skewness",
    "kurtosis",
    "value_range",
    "rms",
)
SPECTRAL_STATISTICS = (
    "lf_power",
    "hf_power",
    "total_power",
    "dominant_frequency",
    "lf_hf_ratio",
    "entropy",
    "centroid",
    "bandwidth",
    "rolloff",
    "flatness",
    "mean_power",
    "std_power",
    "median_power",
)
# Low- and high-frequency bands used in heart rate analysis, in Hz.
LF_BAND = (0.04, 0.15)
HF_BAND = (0.15, 0.4)
ROLLOFF_FRACTION = 0.85
POWER_FLOOR = 1e-12

# Low-pass decomposition filter of the Daubechies-4 wavelet.
DB4_LOW_PASS = np.array(
    [
        -0.010597401785069,
        0.032883011666885,
        0.030841381835561,
        -0.187034811719093,
        -0.027983769416860,
        0.630880767929859,
        0.714846570552916,
        0.230377813308897,
    ]
)
DB4_HIGH_PASS = DB4_LOW_PASS[::-1] * np.tile([-1, 1], 4)
WAVELET_BANDS = ("a5", "d5", "d4", "d3")
WAVELET_STATISTICS = ("mean", "std", "abs_sum")

WINDOWS_PER_BITSET = 1024


@lru_cache(maxsize=64)
def _butterworth_response(low: float, high: float, order: int, size: int) -> np.ndarray:
    """Return the `size`-point FFT of the band-pass impulse response, truncated to its first `size / 2` samples."""
    # Use a grid long enough for the impulse response to decay before it wraps around.
    grid_size = max(
        size, 1 << int(8 * order * SAMPLE_RATE / min(low, high - low)).bit_length()
    )
    lower, upper = np.tan(np.pi * np.array([low, high]) / SAMPLE_RATE)
    s = 1j * np.tan(np.pi * np.arange(1, grid_size // 2) / grid_size)
    poles = np.exp(1j * np.pi * (2 * np.arange(order) + order + 1) / (2 * order))
    gain = 1 / np.prod(
        ((s**2 + lower * upper) / (s * (upper - lower)))[:, None] - poles, axis=1
    )
    return np.fft.rfft(np.fft.irfft(np.pad(gain, 1))[: size // 2], size)


def band_pass(
    signal: np.ndarray, low: float, high: float, order: int = 4
) -> np.ndarray:
    """Apply a zero-phase (forward-backward) Butterworth band-pass filter with odd-reflection padding.

    The filter has zero DC gain, so starting in the steady state of the first sample is equivalent to convolving with
    the signal minus that sample. This avoids recursive filtering and its accumulated rounding error.
    """
    pad_width = 3 * (2 * order + 1)
    x = np.pad(signal.astype(np.float64), pad_width, "reflect", reflect_type="odd")
    size = 2 << (len(x) - 1).bit_length()
    for _direction in ("forward", "backward"):
        x = np.fft.irfft(
            np.fft.rfft(x - x[0], size) * _butterworth_response(low, high, order, size)
        )[len(x) - 1 :: -1]
    return x[pad_width:-pad_width]


@lru_cache(maxsize=16)
def fir_taps(low: float, high: float, count: int) -> np.ndarray:
    """Return Hamming-windowed sinc band-pass taps, normalised to unit gain at the centre of the passband."""
    seconds = (np.arange(count) - (count - 1) / 2) / SAMPLE_RATE
    taps = (
        high * np.sinc(2 * high * seconds) - low * np.sinc(2 * low * seconds)
    ) * np.hamming(count)
    return taps / (taps @ np.cos(np.pi * (low + high) * seconds))


def fir_band_pass(
    signal: np.ndarray, low: float, high: float, count: int
) -> np.ndarray:
    """Apply a zero-phase (forward-backward) FIR band-pass filter with `count` taps and odd-reflection padding."""
    taps = fir_taps(low, high, count)
    padded = np.pad(signal.astype(np.float64), count - 1, "reflect", reflect_type="odd")
    return np.convolve(padded, np.convolve(taps, taps[::-1]), "valid")


def amplitude_statistics(signal: np.ndarray) -> list[float]:
    """Compute the `AMPLITUDE_STATISTICS`, using population moments and excess kurtosis."""
    x = signal.astype(np.float64)
    high = x.max()
    low = x.min()
    mean = x.mean()
    energy = x @ x
    centred = x - mean
    squares = centred * centred
    variance = squares.mean() if high > low else math.nan
    skewness = squares @ centred / len(x) / variance**1.5
    kurtosis = squares @ squares / len(x) / variance**2 - 3
    std = math.sqrt(variance) if high > low else 0.0
    return [
        high,
        low,
        mean,
        std,
        np.median(x),
        energy,
        skewness,
        kurtosis,
        high - low,
        math.sqrt(energy / len(x)),
    ]


def welch_segments(signal: np.ndarray, length: int) -> np.ndarray:
    return sliding_window_view(signal, length)[:: length - length // 2]


def power_spectral_density(segments: np.ndarray) -> np.ndarray:
    """Estimate the one-sided PSD with Welch's method: the mean periodogram of mean-centred, Hann-windowed segments."""
    length = segments.shape[1]
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(length) / length)
    spectra = np.fft.rfft((segments - segments.mean(axis=1, keepdims=True)) * window)
    power = (spectra.real**2 + spectra.imag**2).mean(axis=0) / (
        SAMPLE_RATE * (window @ window)
    )
    power[1 : (length + 1) // 2] *= 2
    return power


def spectral_statistics(signal: np.ndarray, segment_length: int) -> list[float]:
    """Compute the `SPECTRAL_STATISTICS` from the signal's power spectral density."""
    power = power_spectral_density(welch_segments(signal, segment_length))
    freqs = SAMPLE_RATE * np.arange(len(power)) / segment_length

    def band_power(low: float, high: float) -> float:
        in_band = power[freqs.searchsorted(low) : freqs.searchsorted(high, "right")]
        return (in_band[1:] + in_band[:-1]).sum() * freqs[1] / 2

    lf = band_power(*LF_BAND)
    hf = band_power(*HF_BAND)
    total = power.sum()
    entropy = centroid = bandwidth = math.nan
    if total > 0:
        probs = power / total
        entropy = -probs[probs > 0] @ np.log(probs[probs > 0])
        centroid = freqs @ probs
        bandwidth = math.sqrt((freqs - centroid) ** 2 @ probs)
    rolloff = freqs[power.cumsum().searchsorted(ROLLOFF_FRACTION * total)]
    flatness = math.exp(np.log(power + POWER_FLOOR).mean()) / (
        power.mean() + POWER_FLOOR
    )
    band_stats = [
        lf,
        hf,
        band_power(0, math.inf),
        freqs[power.argmax()],
        lf / (hf + POWER_FLOOR),
    ]
    return [
        *band_stats,
        entropy,
        centroid,
        bandwidth,
        rolloff,
        flatness,
        power.mean(),
        power.std(),
        np.median(power),
    ]


def wavelet_statistics(signal: np.ndarray) -> list[float]:
    """Compute the `WAVELET_STATISTICS` for each of the `WAVELET_BANDS` of a five-level DWT with symmetric padding."""
    approximation = signal.astype(np.float64)
    details = []
    for _level in range(5):
        padded = np.pad(
            approximation, (len(DB4_LOW_PASS) - 2, len(DB4_LOW_PASS) - 1), "symmetric"
        )
        approximation, detail = (
            np.convolve(padded, taps, "valid")[::2]
            for taps in (DB4_LOW_PASS, DB4_HIGH_PASS)
        )
        details.insert(0, detail)
    bands = [approximation, *details][: len(WAVELET_BANDS)]
    return [
        value
        for band in bands
        for value in (band.mean(), band.std(), np.abs(band).sum())
    ]


def autocorrelation(signal: np.ndarray, num_lags: int) -> np.ndarray:
    """Return the autocorrelation of the mean-centred signal, starting at lag 0 and normalised by the lag-0 value."""
    centred = signal - signal.mean()
    autocovariance = np.correlate(
        np.pad(centred, (0, min(num_lags, len(signal)) - 1)), centred
    )
    return autocovariance / (autocovariance[0] or math.nan)


def entropies(signal: np.ndarray, tolerance: float = 0.2) -> tuple[float, float]:
    """Compute sample entropy and approximate entropy, matching windows of 2 and 3 samples within `tolerance` σ.

    The samples close to each amplitude level are stored as a bitset, so a window's matches are a bitwise AND of
    bitsets and can be counted 64 at a time. Memory usage is linear in the signal length.
    """
    n, radius = len(signal), tolerance * signal.std()
    levels, level_ids = np.unique(signal.astype(np.float64), return_inverse=True)
    lower_idx = levels.searchsorted(levels - radius)
    upper_idx = levels.searchsorted(levels + radius, "right")

    def match_bitsets(start: int) -> np.ndarray:
        """Return one bitset per level, marking the samples within `radius` of it in the block beginning at `start`."""
        block = level_ids[start : start + WINDOWS_PER_BITSET]
        word, bit = np.divmod(np.arange(len(block), dtype=np.uint64), 64)
        prefix_sums = np.zeros((len(levels) + 1, WINDOWS_PER_BITSET // 64), np.uint64)
        np.add.at(prefix_sums, (block + 1, word), 1 << bit)
        prefix_sums.cumsum(axis=0, out=prefix_sums)
        return prefix_sums.take(upper_idx, axis=0) - prefix_sums.take(lower_idx, axis=0)

    def popcount(bitsets: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitsets).astype(np.float32) @ np.ones(
            bitsets.shape[1], np.float32
        )

    counts_m2 = np.zeros(n - 1)
    counts_m3 = np.zeros(n - 2)
    for start in range(0, n, WINDOWS_PER_BITSET):
        matches = match_bitsets(start).take(level_ids[:-1], axis=0) & match_bitsets(
            start + 1
        ).take(level_ids[1:], axis=0)
        counts_m2 += popcount(matches)
        counts_m3 += popcount(
            matches[:-1] & match_bitsets(start + 2).take(level_ids[2:], axis=0)
        )
    # Sample entropy excludes self-matches and the last window of length 2.
    total_m3 = counts_m3.sum() - (n - 2)
    total_m2 = counts_m2.sum() - (2 * counts_m2[-1] - 1) - (n - 2)
    approximate_entropy = (
        np.log(counts_m2 / (n - 1)).mean() - np.log(counts_m3 / (n - 2)).mean()
    )
    return math.log(total_m2 / total_m3) if total_m3 else math.nan, approximate_entropy
