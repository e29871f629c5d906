"""Small synthetic tables covering the edge cases that jobs are most likely to mishandle."""

import math
from datetime import timedelta

import numpy as np

from tests.support import NOON, append_parquet_file, make_measurement_rows


def make_measurements():
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(40, 240)) * 4) * np.logspace(0, 4, 240).round()
    y = x[:, 10] * 2 + rng.normal(size=40)
    x[:, 2] = 0.1
    x[rng.random(x.shape) < 0.15] = np.nan
    x[:, 0], x[3:, 1], x[:, 5] = np.nan, np.nan, x[:, 4]
    x[6, 7], x[7, 7], x[35, 2] = np.inf, -np.inf, 9.0
    x[8], x[36], x[12:20] = np.nan, np.nan, x[11]
    x[9, :3], x[9, 3], x[9, 4:] = np.nan, 1.0, np.nan
    rows = make_measurement_rows(x[:32]) + make_measurement_rows(x[32:], "test", 32)
    targets = [{"id": i, "y": y[i]} for i in [*range(4, 33), 5, 5]]
    return rows, targets + [
        {"id": 0},
        {"id": 1, "y": math.nan},
        {"id": 2, "y": math.inf},
        {"id": 99, "y": 1.0},
    ]


def ecg_features():
    rng = np.random.default_rng(2)
    labels = [0] * 14 + [1] * 6 + [2] * 3 + [7]
    x = rng.normal(size=(24, 665)).round(2) + np.array(labels)[:, None] * 0.25
    x[:, 0], x[:, 1], x[:, 3], x[2, 4], x[3, 9] = 5, np.nan, x[:, 2], np.inf, np.nan
    rows = [
        {"id": i, "split": "train", "y": y, "features": list(x[i])}
        for i, y in enumerate(labels)
    ]
    rows[5]["features"][20] = None
    return rows + [
        {"id": 30, "split": "train", "y": 1},
        {"id": 31, "split": "train", "y": 0, "features": [1.0, 2.0]},
        {"id": 32, "split": "train", "features": list(x[0])},
        {"id": 33, "split": "test", "features": [0.0] * 665},
        {"id": 34, "split": "test", "features": []},
        {"id": 35, "split": "test"},
    ]


def make_synthetic_ecg(peaks, length):
    """Generate a noisy ECG signal with triangular Q, R, S and T waves around each peak."""
    offsets = np.arange(length)[:, None] - np.array(peaks)
    waves = ((-12, -120, 6), (0, 960, 6), (12, -240, 6), (75, 240, 24))
    signal = sum(
        height * np.maximum(1 - abs(offsets - centre) / half_width, 0)
        for centre, height, half_width in waves
    ).sum(axis=1)
    return (
        (signal + np.random.default_rng(length).integers(-4, 5, length))
        .astype(int)
        .tolist()
    )


def recordings():
    ecg = make_synthetic_ecg([150, 400, 640, 930, 1150, 1420, 1700, 1950], 2200)
    signals = [
        None,
        [],
        [None] * 9,
        [5],
        [1, None, -2, 3],
        [4, -1, 0, 7, 2],
        [7] * 900,
        ecg[:483],
        ecg[:484],
        ecg[:900],
        ecg + [None] * 50,
        ecg[:700] + [None] * 3 + ecg[700:],
        [-v for v in ecg],
        [32767, -32768] * 400,
        [0] * 1000 + [1],
    ]
    return [
        {"id": i, "split": "train", "y": i % 5 or None, "samples": signal}
        for i, signal in enumerate(signals)
    ]


def beat_marks():
    rng = np.random.default_rng(3)
    slice_length = 1 << 20
    peaks_by_session = {
        1: [10],
        2: [10, 300],
        3: [0, 90, 540, 629, 1080, 1546],
        4: range(100, 3000, 270),
        5: np.cumsum(rng.integers(80, 480, 400)) + slice_length - 50_000,
        6: [k * slice_length + offset for k in range(1, 6) for offset in (-150, 130)],
        7: [k * slice_length * 5000 for k in range(-2, 4)],
    }
    rows = []
    for session_id, peaks in peaks_by_session.items():
        for r in map(int, peaks):
            marks = {
                "q": r - int(rng.integers(-3, 15)),
                "s": r + 9,
                "t": r + int(rng.integers(60, 90)),
            }
            detected = {
                wave: pos
                for wave, pos in marks.items()
                if rng.random() < 0.8 and (session_id, wave) != (4, "t")
            }
            rows.append({"session_id": session_id, "r": r, **detected})
    return [rows[i] for i in rng.permutation(len(rows))] + rows[::7] + rows[20:21] * 100


def fold_predictions():
    rng = np.random.default_rng(4)
    rows = []

    def add_predictions(search_id, task, candidate, targets, predictions):
        common_fields = {"search_id": search_id, "task": task, "candidate": candidate}
        for i, (y, prediction) in enumerate(zip(targets, predictions)):
            rows.append(
                {
                    **common_fields,
                    "fold": i % 3,
                    "row_id": i,
                    "y": y,
                    "prediction": prediction,
                }
            )

    y = rng.integers(40, 90, 241).astype(float)
    noisy_y = y + rng.integers(-3, 4, 241)
    add_predictions(1, "regression", 0, y, y + rng.normal(size=241) * 9)
    add_predictions(1, "regression", 1, y, noisy_y)
    add_predictions(1, "regression", 2, y, noisy_y)
    add_predictions(
        1,
        "regression",
        3,
        y,
        [None if i % 3 == 1 else value for i, value in enumerate(y)],
    )
    add_predictions(2, "regression", 0, [5.0] * 9, [4.0] * 8 + [-1e6])
    add_predictions(
        3, "regression", 0, [1.0, None, math.nan, 2.0], [3.0, 1.0, 1.0, math.inf]
    )
    add_predictions(4, "classification", 0, y % 4, noisy_y % 3)
    add_predictions(4, "classification", 1, y % 4, [9.0] * 241)
    add_predictions(5, "ranking", 0, y, y)
    return rows + rows[::5]


def training_log():
    def make_log_row(run_id, epoch, batch, loss, minute):
        logged_at = NOON + timedelta(minutes=minute)
        return {
            "run_id": run_id,
            "model": "m",
            "epoch": epoch,
            "batch": batch,
            "loss": loss,
            "logged_at": logged_at,
        }

    entries = [
        (1, 1, 0, 0.9, 5),
        (1, 1, 1, 0.8, 1),
        (2, 1, 0, None, 1),
        (1, 1, 1, 0.7, 9),
        (1, 2, 0, 0.5, 3),
        (1, 1, 0, 0.1, 0),
        (1, 2, 0, 0.6, 3),
        (1, 1, 1, math.nan, 20),
        (2, 2, 0, math.inf, 2),
        (1, 2, 0, 0.5, 3),
    ]
    return [make_log_row(*entry) for entry in entries]


def make_videos_and_frames():
    rng = np.random.default_rng(5)

    def make_mask(h, w, rows, columns, value=1):
        mask = np.zeros((h, w), np.uint8)
        mask[rows, columns] = value
        return mask.tobytes()

    def make_video(name, h, w, **overrides):
        return {
            "name": name,
            "split": "train",
            "h": h,
            "w": w,
            "labelled": [1],
            **overrides,
        }

    vertical_box = make_mask(20, 30, slice(5, 9), 7)
    videos = [
        make_video(
            "plain",
            20,
            30,
            dataset="amateur",
            labelled=[4, None, 1, 1, 99, 2, 3],
            box=vertical_box,
        ),
        make_video(
            'a,"b" ',
            9,
            7,
            dataset="Amateur",
            box=make_mask(9, 7, [0, 2, 4], [4, 0, 2], 255),
        ),
        make_video(
            "corner", 300, 310, box=make_mask(300, 310, slice(290, 300), slice(0, 4))
        ),
        make_video("vanishing box", 2, 600, box=make_mask(2, 600, 0, 1)),
        make_video("empty box", 4, 4, box=bytes(16)),
        make_video("cut box", 4, 4, box=bytes(3)),
        make_video("no box", 4, 4, labelled=[]),
        make_video("no frames", 4, 4, box=bytes([1] * 16)),
        make_video("dot", 1, 1, split="test", labelled=None),
        make_video("tést", 33, 21, split="test", labelled=None),
    ]
    frames = []
    for video in videos:
        h, w = video["h"], video["w"]
        for t in {
            "plain": [0, 1, 2, 3, 4, 5, 7, 8, 9],
            "no frames": [],
            "tést": [0, 1, 5],
        }.get(video["name"], [1]):
            pixels = rng.integers(0, 256, h * w, np.uint8)
            label = rng.integers(0, 2, h * w, np.uint8) * 255
            frames.append(
                {
                    "name": video["name"],
                    "t": t,
                    "pixels": pixels.tobytes(),
                    "label": label.tobytes(),
                }
            )
    frames[0]["pixels"], frames[2]["pixels"], frames[3]["label"], frames[5]["label"] = (
        None,
        b"cut",
        b"",
        None,
    )
    return videos, frames + frames[1:2] * 6 + [
        {"name": "Plain", "t": 0, "pixels": bytes(600)}
    ]


def saved_masks():
    entries = [
        ("v0", 0, 2, 4, [0, 1, 1, 0, 0, 1, 255, 1]),
        ("across frames", 0, 1, 2, [0, 1]),
        ("across frames", 1, 1, 2, [1, 0]),
        *(('long, "full"', t, 1, 2, [1, 1]) for t in [*range(250, 780), 781]),
        (" spaced\\", 2**31 - 1, 2, 2, [1, 0, 0, 1]),
        ("two\nlines", 0, 1, 1, [1]),
        ("resized", 0, 1, 2, [1, 1]),
        ("resized", 900, 2, 1, [1, 1]),
        ("damaged", 0, 1, 2, [1, 1]),
        ("damaged", 1, 3, 3, [1]),
        ("damaged", 2, 1, 2, None),
        ("damaged", 3, 1, 2, [1, 0]),
        ("blank", 0, 1, 2, [0, 0]),
    ]
    rows = [
        {"name": name, "t": t, "h": h, "w": w, "mask": mask and bytes(mask)}
        for name, t, h, w, mask in entries
    ]
    return rows + rows[::9]


def write_edge_case_tables(data_dir, networks):
    (features, targets), (videos, frames) = (
        make_measurements(),
        make_videos_and_frames(),
    )
    tables = {
        "tabular_features": features,
        "tabular_targets": targets,
        "ecg_features": ecg_features(),
        "ecg_recordings": recordings(),
        "beat_marks": beat_marks(),
        "fold_predictions": fold_predictions(),
        "training_log": training_log(),
        "videos": videos,
        "video_frames": frames,
        "saved_masks": saved_masks(),
        "saved_networks": networks,
    }
    for name, rows in tables.items():
        append_parquet_file(data_dir, name, rows[::2])
        append_parquet_file(data_dir, name, rows[1::2])
    return str(data_dir)
