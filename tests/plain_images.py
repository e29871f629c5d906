"""Unoptimised reference implementations of the image operations, written directly from their definitions."""

import hashlib
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tests.support import read_input_rows


def digest(image):
    return hashlib.md5(np.asarray(image).astype(np.uint8).tobytes()).hexdigest()


def decode(data, video):
    is_valid = data is not None and len(data) == video["h"] * video["w"]
    return (
        np.frombuffer(data, np.uint8).reshape(video["h"], video["w"]).astype(float)
        if is_valid
        else None
    )


@cache
def usable_frames(data):
    """Return (video, frame row, image) for each deduplicated frame with a matching video and the expected size."""
    videos = {video["name"]: video for video in read_input_rows(data, "videos")}
    frames = {
        (row["name"], row["t"]): row
        for row in read_input_rows(data, "video_frames")
        if row["name"] in videos
    }
    decoded = [
        (videos[name], row, decode(row["pixels"], videos[name]))
        for (name, _), row in frames.items()
    ]
    return [entry for entry in decoded if entry[2] is not None]


@cache
def examples(data):
    """Return (metadata, frame, label, box), with resized images, for each valid `labelled` entry of a training video."""
    results = []
    for video, row, image in usable_frames(data):
        label = decode(row["label"], video)
        box = decode(video["box"], video)
        for pos, t in enumerate(video["labelled"] or []):
            if (
                t == row["t"]
                and video["split"] == "train"
                and label is not None
                and box is not None
            ):
                annotator = "amateur" if video["dataset"] == "amateur" else "expert"
                metadata = {
                    "name": row["name"],
                    "pos": pos,
                    "t": t,
                    "annotator": annotator,
                }
                results.append(
                    (
                        metadata,
                        resize_bilinear(image),
                        resize_bilinear(label > 0),
                        nearest(box > 0),
                    )
                )
    return results


@cache
def _interpolation_matrix(size):
    source_coords = np.clip((np.arange(256) + 0.5) * size / 256 - 0.5, 0, size - 1)
    return np.maximum(1 - abs(source_coords[:, None] - np.arange(size)), 0)


def resize_bilinear(image):
    return np.floor(
        _interpolation_matrix(image.shape[0])
        @ image
        @ _interpolation_matrix(image.shape[1]).T
        + 0.5
    )


def nearest(image, h=256, w=256):
    return image[
        np.ix_(
            [i * image.shape[0] // h for i in range(h)],
            [i * image.shape[1] // w for i in range(w)],
        )
    ]


def smooth(image):
    windows = sliding_window_view(np.pad(image, 1, "reflect"), (3, 3))
    blurred = np.floor(np.tensordot(windows, np.outer([1, 2, 1], [1, 2, 1]) / 16) + 0.5)
    return np.sort(
        sliding_window_view(np.pad(blurred, 1, "edge"), (3, 3)).reshape(*image.shape, 9)
    )[..., 4]


def rotate(image, degrees, use_nearest=False):
    rows, columns = np.indices((256, 256)) - 128
    source_coords = (columns - 1j * rows) * np.exp(-1j * np.radians(degrees))
    row = 128 - source_coords.imag
    column = 128 + source_coords.real
    padded = np.pad(image, 100)

    def get_pixels(r, c):
        return padded[r.astype(int) + 100, c.astype(int) + 100]

    if use_nearest:
        return get_pixels(np.floor(row + 0.5), np.floor(column + 0.5))
    corners = [
        (np.floor(row) + dr, np.floor(column) + dc) for dr in (0, 1) for dc in (0, 1)
    ]
    return np.floor(
        sum(
            get_pixels(r, c) * (1 - abs(row - r)) * (1 - abs(column - c))
            for r, c in corners
        )
        + 0.5
    )


def raster_centre(mask):
    coords = np.argwhere(mask)
    return (coords[0] + coords[-1]) // 2


def bounding_centre(mask):
    coords = np.argwhere(mask)
    return (coords.min(axis=0) + coords.max(axis=0)) // 2


def crop_box_around(centre):
    row, column = np.clip(np.trunc(centre), 0, 255).astype(int)
    return dict(
        zip(
            ("r1", "r2", "c1", "c2"),
            np.clip([row - 64, row + 64, column - 64, column + 64], 0, 255),
        )
    )


def tile(crop):
    return np.pad(crop, [(0, 128 - size) for size in crop.shape])


def crop_tile(image, box):
    return tile(image[box["r1"] : box["r2"], box["c1"] + 1 : box["c2"] + 1])


@cache
def _load_layers(data, model):
    return next(
        row["layers"]
        for row in read_input_rows(data, "saved_networks")
        if row["model"] == model
    )


def run_network(data, model, image):
    x, outputs = image[None], []
    for layer in _load_layers(data, model):
        channels, h, w = x.shape
        weights = np.array(layer["weights"])
        bias = np.array(layer["bias"])
        match layer["op"]:
            case "conv":
                kernels = weights.reshape(-1, channels, 3, 3)
                padded = np.pad(x, ((0, 0), (1, 1), (1, 1)))
                x = np.zeros((len(bias), h, w)) + bias[:, None, None]
                for (out_channel, in_channel, dr, dc), weight in np.ndenumerate(
                    kernels
                ):
                    x[out_channel] += (
                        weight * padded[in_channel, dr : dr + h, dc : dc + w]
                    )
            case "relu":
                x = x.clip(0)
            case "sigmoid":
                x = 1 / (1 + np.exp(-x))
            case "pool":
                x = np.max(
                    [x[:, dr::2, dc::2] for dr in (0, 1) for dc in (0, 1)], axis=0
                )
            case "up":
                x = np.kron(x, np.ones((2, 2)))
            case "concat":
                x = np.vstack([outputs[layer["source"]], x])
            case "dense":
                x = (weights.reshape(len(bias), -1) @ x.ravel() + bias)[:, None, None]
        outputs.append(x)
    return x.squeeze()


@cache
def scored_frames(data):
    """Return (video, frame row, centre, probabilities) for each usable frame."""
    results = []
    for video, row, image in usable_frames(data):
        frame = smooth(resize_bilinear(image))
        centre = run_network(data, "locator", frame)
        results.append(
            (
                video,
                row,
                centre,
                run_network(
                    data, "segmenter", crop_tile(frame, crop_box_around(centre))
                ),
            )
        )
    return results


def segment_frames(data, threshold=0.5):
    """Yield (video, frame row, centre, full-size mask) for each usable frame."""
    for video, row, centre, probabilities in scored_frames(data):
        r1, r2, c1, c2 = crop_box_around(centre).values()
        mask = np.zeros((256, 256), int)
        mask[r1:r2, c1 + 1 : c2 + 1] = probabilities[: r2 - r1, : c2 - c1] > threshold
        yield video, row, centre, nearest(mask, video["h"], video["w"])
