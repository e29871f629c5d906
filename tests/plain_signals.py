"""Unoptimised reference implementations of the signal operations, written directly from their definitions."""

import math

import numpy as np

from cardiomill.functions.signals import DB4_LOW_PASS


def extract_signal(row):
    return np.array(
        [sample for sample in row["samples"] or [] if sample is not None], float
    )


def status(signal):
    return "short" if len(signal) < 484 else "flat" if len(set(signal)) == 1 else "ok"


def design_butterworth_bandpass():
    """Return the order-4 band-pass filter's upper half-plane poles and the scale for unity gain at its centre frequency."""
    low, high = (math.tan(math.pi * f / 300) for f in (0.5, 45))
    prototype_poles = -np.exp(1j * np.pi * np.array([-3, -1, 1, 3]) / 8)
    analog_poles = np.concatenate(
        [np.roots([1, -p * (high - low), low * high]) for p in prototype_poles]
    )
    poles = (1 + analog_poles) / (1 - analog_poles)
    centre = np.exp(2j * math.atan(math.sqrt(low * high)))
    return poles[poles.imag > 0], 1 / abs(
        (centre**2 - 1) ** 4 / np.prod(centre - poles)
    )


def apply_butterworth_filter(x):
    poles, gain = design_butterworth_bandpass()
    for pole in poles:
        a1 = float(2 * pole.real)
        a2 = float(-abs(pole) ** 2)
        x, y = [x[0], x[0], *x], [0.0, 0.0]
        for i in range(2, len(x)):
            y.append(x[i] - x[i - 2] + a1 * y[-1] + a2 * y[-2])
        x = y[2:]
    return (gain * np.array(x)).tolist()


def preprocess_signal(signal):
    padded = np.concatenate(
        [2 * signal[0] - signal[27:0:-1], signal, 2 * signal[-1] - signal[-2:-29:-1]]
    ).tolist()
    filtered = np.array(
        apply_butterworth_filter(apply_butterworth_filter(padded)[::-1])[::-1]
    )[27 + 180 : -27 - 300]
    is_inverted = bool(abs(filtered.min()) > filtered.max())
    return is_inverted, -filtered if is_inverted else filtered


def apply_fir_filter(signal):
    offsets = np.arange(-45, 46)
    ideal_response = [
        (
            (np.sin(0.3 * np.pi * m) - np.sin(0.02 * np.pi * m)) / (np.pi * m)
            if m
            else 0.28
        )
        for m in offsets
    ]
    taps = ideal_response * (0.54 + 0.46 * np.cos(np.pi * offsets / 45))
    taps /= abs(taps @ np.exp(2j * np.pi * 24 / 300 * offsets))
    x = np.concatenate(
        [2 * signal[0] - signal[90:0:-1], signal, 2 * signal[-1] - signal[-2:-92:-1]]
    )
    for _ in range(2):
        x = np.convolve(x, taps)[: len(x)][::-1]
    return x[90:-90]


def temporal(signal):
    z = (signal - signal.mean()) / (signal.std() or math.nan)
    energy = np.sum(signal**2)
    shape_stats = [np.mean(z**3), np.mean(z**4) - 3]
    return [
        signal.max(),
        signal.min(),
        signal.mean(),
        signal.std(),
        np.median(signal),
        energy,
        *shape_stats,
        np.ptp(signal),
        math.sqrt(energy / len(signal)),
    ]


def welch_psd(signal, nperseg):
    window = np.sin(np.pi * np.arange(nperseg) / nperseg) ** 2
    segments = [
        signal[s : s + nperseg]
        for s in range(0, len(signal) - nperseg + 1, nperseg - nperseg // 2)
    ]
    two_sided_psd = (
        np.mean(
            [abs(np.fft.fft((s - s.mean()) * window)) ** 2 for s in segments], axis=0
        )
        / 300
        / sum(window**2)
    )
    return len(segments), np.array(
        [
            two_sided_psd[k] * (1 if 2 * k in (0, nperseg) else 2)
            for k in range(nperseg // 2 + 1)
        ]
    )


def spectral_features(signal, nperseg):
    psd = welch_psd(signal, nperseg)[1]
    k = np.arange(len(psd))
    freqs = 300 * k / nperseg
    norm_psd = psd / (psd.sum() or math.nan)
    band_masks = [
        (low * nperseg <= 30_000 * k) & (30_000 * k <= high * nperseg)
        for low, high in ((4, 15), (15, 40))
    ]
    lf, hf = (np.trapezoid(psd[band], freqs[band]) for band in band_masks)
    centroid = np.sum(freqs * norm_psd)
    return [
        *(
            lf,
            hf,
            np.trapezoid(psd, freqs),
            freqs[psd.argmax()],
            lf / (hf + 1e-12),
            -sum(p * math.log(p) for p in norm_psd if p != 0),
        ),
        *(
            centroid,
            np.sum((freqs - centroid) ** 2 * norm_psd) ** 0.5,
            freqs[np.argmax(psd.cumsum() >= 0.85 * psd.sum())],
        ),
        *(
            np.exp(np.log(psd + 1e-12).mean()) / (psd.mean() + 1e-12),
            psd.mean(),
            psd.std(),
            np.median(psd),
        ),
    ]


def wavelet_features(signal):
    high_pass = [(-1) ** (j + 1) * DB4_LOW_PASS[7 - j] for j in range(8)]
    bands = {}
    for level in range(1, 6):
        indices = (
            2 * np.arange((len(signal) + 7) // 2)[:, None] + 1 - np.arange(8)
        ) % (2 * len(signal))
        windows = np.concatenate([signal, signal[::-1]])[indices]
        signal = bands[f"a{level}"] = windows @ DB4_LOW_PASS
        bands[f"d{level}"] = windows @ high_pass
    return {
        name: [bands[name].mean(), bands[name].std(), abs(bands[name]).sum()]
        for name in ("a5", "d5", "d4", "d3")
    }


def entropy_features(signal):
    matches = abs(signal[:, None] - signal) <= 0.2 * signal.std()
    matches_m2 = matches[:-1, :-1] & matches[1:, 1:]
    matches_m3 = matches_m2[:-1, :-1] & matches[2:, 2:]
    count_m3 = np.triu(matches_m3, 1).sum()
    count_m2 = np.triu(matches_m2[:-1, :-1], 1).sum()
    approximate_entropy = (
        np.log(matches_m2.mean(axis=1)).mean() - np.log(matches_m3.mean(axis=1)).mean()
    )
    return -math.log(count_m3 / count_m2) if count_m3 else None, approximate_entropy


def delineate_waves(signal, peaks):
    def find_extremum(first, last, sign):
        if first < 0 or last >= len(signal) or first > last:
            return None
        index = first + int(np.argmax(sign * signal[first : last + 1]))
        return index if first < index < last else None

    return [
        {
            "r": r,
            "q": find_extremum(r - 24, r, -1),
            "s": find_extremum(r, r + 24, -1),
            "t": find_extremum(r + 30, min(r + 135, next_r - 30), 1),
        }
        for r, next_r in zip(peaks, [*peaks[1:], 10**9])
    ]


def beat_templates(signal, peaks):
    beats = [
        signal[r - 60 : r + 120] for r in peaks if r >= 60 and r + 120 <= len(signal)
    ]
    return len(beats), [
        aggregate(beats, axis=0) if beats else None
        for aggregate in (np.mean, np.std, np.median)
    ]


def beat_statistics(beat):
    stats = temporal(beat)
    spectral = spectral_features(beat, 180)
    return [
        *stats[:6],
        stats[7],
        stats[6],
        stats[9],
        spectral[0],
        spectral[1],
        spectral[4],
        spectral[5],
        spectral[2],
        *spectral[6:],
        spectral[3],
    ]


def summary_statistics(values):
    return (
        [np.mean(values), np.std(values), np.median(values)]
        if len(values)
        else [None] * 3
    )


def feature_vector(signal, peaks):
    num_beats, templates = beat_templates(signal, peaks)
    r, q, s, t = (
        np.array([marks[wave] for marks in delineate_waves(signal, peaks)], float)
        for wave in "rqst"
    )
    durations = [
        d[~np.isnan(d)] / 300
        for d in (np.diff(r), s - q, t - q, np.diff(q), np.diff(s), np.diff(t))
    ]
    rr_intervals, rr_diffs = np.diff(r), np.diff(r, 2)
    heart_rates = [18000 / rr for rr in rr_intervals if 90 <= rr <= 450]
    return [
        *temporal(signal),
        *spectral_features(signal, len(signal) // 2),
        *(
            np.concatenate([beat_statistics(template) for template in templates])
            if num_beats
            else [None] * 66
        ),
        *(value for intervals in durations for value in summary_statistics(intervals)),
        *(np.concatenate(templates) if num_beats else [None] * 540),
        np.sqrt(np.mean(rr_diffs**2)) / 300 if len(rr_diffs) else None,
        *(
            [rr_intervals.std() / 300, 100 * np.sum(rr_diffs > 15) / len(rr_intervals)]
            if len(rr_intervals)
            else [None, None]
        ),
        *summary_statistics(
            [
                np.mean(heart_rates[max(i - 1, 0) : i + 2])
                for i in range(len(heart_rates))
            ]
        ),
        *np.concatenate(list(wavelet_features(signal).values())),
    ]
