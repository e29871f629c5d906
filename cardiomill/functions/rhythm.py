"""SQL expressions for the ECG wave and rhythm features of a recording whose samples and R peaks are array columns."""

from __future__ import annotations

from cardiomill.functions.expressions import (
    array_mean,
    array_summary,
    bind_variable,
    array_diff,
)

SAMPLE_RATE = 300
# The NN50 threshold of 50 ms between successive RR intervals, in samples.
NN50_THRESHOLD_SAMPLES = 15
# Beats per minute, inclusive.
VALID_HEART_RATE_RANGE = (40, 200)
# Start and end fiducial points of each interval, taken from the current or previous beat.
INTERVAL_MEASURES = {
    "rr": ("previous.r", "beat.r"),
    "qrs": ("beat.q", "beat.s"),
    "qt": ("beat.q", "beat.t"),
    "qq": ("previous.q", "beat.q"),
    "ss": ("previous.s", "beat.s"),
    "tt": ("previous.t", "beat.t"),
}
# In samples: Q and S lie within 80 ms of the R peak; T lies 100 to 450 ms after it and at least 100 ms before the next.
QS_SEARCH_WINDOW = 24
T_SEARCH_START = 30
T_SEARCH_END = 135


def _find_local_extremum(signal: str, start: str, end: str, extremum_func: str) -> str:
    """Return the index of a window's first extremum, or null if it is on an edge or the window is out of bounds."""
    window = f"slice({signal}, {start} + 1, {end} - {start} + 1)"
    offset = bind_variable(
        "part", window, f"array_position(part, {extremum_func}(part))"
    )
    interior_index = bind_variable(
        "found",
        f"int({start} + {offset} - 1)",
        f"if(found > {start} and found < {end}, found, null)",
    )
    return f"if({start} >= 0 and {start} < {end} and {end} < size({signal}), {interior_index}, null)"


def locate_fiducial_points(signal: str, peaks: str) -> str:
    """Return one `(r, q, s, t)` struct of sample indices per R peak, with null for any undetected wave."""
    q = _find_local_extremum(
        signal, f"(peak - {QS_SEARCH_WINDOW})", "peak", "array_min"
    )
    s = _find_local_extremum(
        signal, "peak", f"(peak + {QS_SEARCH_WINDOW})", "array_min"
    )
    t_end = f"least(peak + {T_SEARCH_END}, get({peaks}, number + 1) - {T_SEARCH_START})"
    t = _find_local_extremum(signal, f"(peak + {T_SEARCH_START})", t_end, "array_max")
    return f"transform({peaks}, (peak, number) -> named_struct('r', peak, 'q', {q}, 's', {s}, 't', {t}))"


def interval_features(fiducial_points: str) -> str:
    """Return the mean, standard deviation and median of each interval in `INTERVAL_MEASURES`, in seconds."""
    interval_exprs = ", ".join(
        f"zip_with(marks, preceding, (beat, previous) -> {end} - {start})"
        for start, end in INTERVAL_MEASURES.values()
    )
    previous_beats = "transform(marks, (beat, k) -> get(marks, k - 1))"
    durations = bind_variable(
        "marks",
        fiducial_points,
        bind_variable("preceding", previous_beats, f"array({interval_exprs})"),
    )
    summaries = (
        f"flatten(transform({durations}, measure -> {array_summary('measure')}))"
    )
    return f"transform({summaries}, length -> length / {SAMPLE_RATE})"


def variability_features(peaks: str) -> str:
    """Return `[rmssd, sdnn, pnn50]`, where `pnn50` is the percentage of RR intervals that increased by over 50 ms."""
    rmssd = f"sqrt({array_mean('transform(changes, step -> pow(step, 2))')}) / {SAMPLE_RATE}"
    sdnn = f"{array_summary('gaps')}[1] / {SAMPLE_RATE}"
    pnn50 = f"try_divide(100 * size(filter(changes, step -> step > {NN50_THRESHOLD_SAMPLES})), size(gaps))"
    return bind_variable(
        "gaps",
        array_diff(peaks),
        bind_variable(
            "changes", array_diff("gaps"), f"array({rmssd}, {sdnn}, {pnn50})"
        ),
    )


def heart_rates(peaks: str) -> str:
    """Return the heart rates within `VALID_HEART_RATE_RANGE` in order, smoothed with a three-beat moving average."""
    min_bpm, max_bpm = VALID_HEART_RATE_RANGE
    rates = f"transform({array_diff(peaks)}, gap -> {60 * SAMPLE_RATE} / gap)"
    valid_rates = f"filter({rates}, rate -> rate >= {min_bpm} and rate <= {max_bpm})"
    smoothed = f"transform(rates, (rate, k) -> {array_mean('slice(rates, greatest(k, 1), least(k + 2, 3))')})"
    return bind_variable("rates", valid_rates, smoothed)


def heart_rate_features(peaks: str) -> str:
    """Return the mean, standard deviation and median of the smoothed heart rates."""
    return array_summary(heart_rates(peaks))
