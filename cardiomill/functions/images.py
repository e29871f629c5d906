"""Geometric transforms and denoising for a single greyscale image or mask, stored as a 2-D uint8 array."""

from __future__ import annotations

import math
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np

FRAME_SIZE = 256
TILE_SIZE = 128
MAX_PIXEL_INDEX = FRAME_SIZE - 1
FRAME_CENTRE = FRAME_SIZE // 2
HALF_TILE_SIZE = TILE_SIZE // 2
# Resize weights are fixed-point, in units of 1/512 (9 bits) along each of the two axes.
WEIGHT_BITS = 18
# Fractional bits of the coordinates used to approximate a rotation. Keeps intensity errors below `ROTATION_TOLERANCE`.
POSITION_BITS = 21
ROTATION_TOLERANCE = 2.0**-9
ROWS_PER_STRIP = 64


def to_binary_mask(data: np.ndarray, h: int, w: int) -> np.ndarray:
    return (data != 0).view(np.uint8).reshape(h, w)


@lru_cache(maxsize=1024)
def _bilinear_taps(size: int) -> tuple[np.ndarray, ...]:
    """Return the two source indices for each output index, and their weights in units of 1/512."""
    position = np.clip(
        (2 * np.arange(FRAME_SIZE) + 1) * size - FRAME_SIZE,
        0,
        (size - 1) * 2 * FRAME_SIZE,
    )
    low, weight = np.divmod(position, 2 * FRAME_SIZE)
    return (
        low,
        np.minimum(low + 1, size - 1),
        (2 * FRAME_SIZE - weight).astype(np.int32),
        weight.astype(np.int32),
    )


def resize(image: np.ndarray) -> np.ndarray:
    """Resize bilinearly to 256x256 with pixel centres aligned, using integer arithmetic for exact half-up rounding."""
    left, right, left_weight, right_weight = _bilinear_taps(image.shape[1])
    top, bottom, top_weight, bottom_weight = _bilinear_taps(image.shape[0])
    horizontal_pass = (
        image.take(left, axis=1) * left_weight
        + image.take(right, axis=1) * right_weight
    )
    total = horizontal_pass.take(top, axis=0)
    bottom_rows = horizontal_pass.take(bottom, axis=0)
    total *= top_weight[:, None]
    bottom_rows *= bottom_weight[:, None]
    total += bottom_rows
    total += 1 << (WEIGHT_BITS - 1)
    total >>= WEIGHT_BITS
    return total.astype(np.uint8)


def resize_nearest(
    mask: np.ndarray, h: int = FRAME_SIZE, w: int = FRAME_SIZE
) -> np.ndarray:
    return mask.take(np.arange(w) * mask.shape[1] // w, axis=1)[
        np.arange(h) * mask.shape[0] // h
    ]


def _median_of_three(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))


def _pad_and_flatten(image: np.ndarray, inset: int, kind: type) -> np.ndarray:
    """Add a one-pixel border copied from `inset` pixels inside each edge, flatten, and append two spare elements."""
    h, w = image.shape
    flat = np.zeros((h + 2) * (w + 2) + 2, kind)
    padded = flat[:-2].reshape(h + 2, w + 2)
    row_inset = min(inset, h - 1)
    col_inset = min(inset, w - 1)
    padded[1:-1, 1:-1] = image
    padded[0], padded[-1] = padded[1 + row_inset], padded[-2 - row_inset]
    padded[:, 0], padded[:, -1] = padded[:, 1 + col_inset], padded[:, -2 - col_inset]
    return flat


def _neighbour_views(flat: np.ndarray, stride: int) -> tuple[np.ndarray, ...]:
    return flat[: -2 * stride], flat[stride:-stride], flat[2 * stride :]


def denoise(image: np.ndarray) -> np.ndarray:
    """Remove speckle with a 3x3 binomial blur (reflect padding), then a 3x3 median filter (edge padding)."""
    width = image.shape[1] + 2
    sums = _pad_and_flatten(image, 1, np.uint16)
    for stride in (width, 1):
        pair_sums = sums[:-stride] + sums[stride:]
        sums = pair_sums[:-stride] + pair_sums[stride:]
    blurred = _pad_and_flatten(
        ((sums + 8) >> 4).reshape(-1, width)[:, :-2], 0, np.uint8
    )
    # A 3x3 median is the median of: the largest column minimum, the median column median, the smallest column maximum.
    a, b, c = _neighbour_views(blurred, width)
    col_min = np.minimum(np.minimum(a, b), c)
    col_median = _median_of_three(a, b, c)
    col_max = np.maximum(np.maximum(a, b), c)
    medians = _median_of_three(
        reduce(np.maximum, _neighbour_views(col_min, 1)),
        _median_of_three(*_neighbour_views(col_median, 1)),
        reduce(np.minimum, _neighbour_views(col_max, 1)),
    )
    return medians.reshape(-1, width)[:, :-2].copy()


def prepare(pixels: np.ndarray, h: int, w: int) -> np.ndarray:
    """Resize and denoise a raw frame to match the input that the pretrained networks expect."""
    return denoise(resize(pixels.reshape(h, w)))


def _inverse_rotation_terms(
    rows: np.ndarray, columns: np.ndarray, degrees: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a rotation's source row and source column, each as additive (output row, output column) terms."""
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    dy = rows - FRAME_CENTRE
    dx = columns - FRAME_CENTRE
    return [(FRAME_CENTRE + cos * dy, sin * dx), (FRAME_CENTRE - sin * dy, cos * dx)]


def _source_coordinates(
    rows: np.ndarray, columns: np.ndarray, degrees: float
) -> list[np.ndarray]:
    """Return the source coordinates of a pixel grid for a counter-clockwise rotation about the frame centre."""
    return [
        row_term[:, None] + col_term
        for row_term, col_term in _inverse_rotation_terms(rows, columns, degrees)
    ]


def _turned_pixels(
    padded: np.ndarray, rows: np.ndarray, columns: np.ndarray, degrees: float
) -> np.ndarray:
    src_row, src_col = (
        np.add(*terms).clip(-1, FRAME_SIZE)
        for terms in _inverse_rotation_terms(rows, columns, degrees)
    )
    top = np.floor(src_row)
    left = np.floor(src_col)
    width = len(padded)
    row_frac = src_row - top
    col_frac = src_col - left
    top_left = (top * width + left + (width + 1)).astype(np.intp)
    upper = (
        padded.take(top_left) * (1 - col_frac) + padded.take(top_left + 1) * col_frac
    )
    lower = (
        padded.take(top_left + width) * (1 - col_frac)
        + padded.take(top_left + (width + 1)) * col_frac
    )
    return (upper * (1 - row_frac) + lower * row_frac + 0.5).astype(np.uint8)


def _split_fixed_point(
    row_term: np.ndarray, col_term: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split fixed-point coordinates in the padded frame into integer pixel indices and fractional parts."""
    position = row_term[:, None] + col_term
    position.clip(
        np.int32(0), np.int32((FRAME_SIZE + 1) << POSITION_BITS), out=position
    )
    fraction = (position & ((1 << POSITION_BITS) - 1)).astype(np.float32)
    fraction *= 2.0**-POSITION_BITS
    position >>= POSITION_BITS
    return position, fraction


def _lerp_in_place(
    start: np.ndarray, end: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Interpolate linearly from `start` to `end` by `weight`, overwriting `end` with the result."""
    end -= start
    end *= weight
    end += start
    return end


def _approximate_rotation(padded: np.ndarray, degrees: float) -> np.ndarray:
    """Return the unrounded pixel intensities of a rotated frame in single precision."""
    grid = np.arange(FRAME_SIZE)
    width = len(padded)
    flat = padded.ravel().astype(np.int32)
    fixed_terms = [
        [
            np.rint(term * 2.0**POSITION_BITS).astype(np.int32)
            for term in (row_term + 1, col_term)
        ]
        for row_term, col_term in _inverse_rotation_terms(grid, grid, degrees)
    ]
    # Pack each 2x2 neighbourhood into one 32-bit word so that a single lookup fetches all four pixels.
    packed_pairs = flat[1:] << 8 | flat[:-1]
    packed_quads = packed_pairs[width:] << 16 | packed_pairs[:-width]
    estimate = np.empty((FRAME_SIZE, FRAME_SIZE), np.float32)
    for start in range(0, FRAME_SIZE, ROWS_PER_STRIP):
        strip = slice(start, start + ROWS_PER_STRIP)
        (top, row_frac), (left, col_frac) = (
            _split_fixed_point(row_term[strip], col_term)
            for row_term, col_term in fixed_terms
        )
        words = packed_quads.take(top * width + left)
        a, b, c, d = (
            (words >> shift & 255).astype(np.float32) for shift in (0, 8, 16, 24)
        )
        estimate[strip] = _lerp_in_place(
            _lerp_in_place(a, b, col_frac), _lerp_in_place(c, d, col_frac), row_frac
        )
    return estimate


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate a 256x256 image with bilinear interpolation and zero padding.

    Only the few pixels whose estimate is too close to a rounding boundary are recomputed in double precision.
    """
    padded = np.zeros((FRAME_SIZE + 3, FRAME_SIZE + 3), np.uint8)
    padded[1:-2, 1:-2] = image
    estimate = _approximate_rotation(padded, degrees)
    rounded = np.rint(estimate)
    estimate -= rounded
    rotated = rounded.astype(np.uint8)
    ambiguous_idx = np.flatnonzero(
        np.abs(estimate, out=estimate) > 0.5 - ROTATION_TOLERANCE
    )
    rotated.put(
        ambiguous_idx,
        _turned_pixels(padded, *np.divmod(ambiguous_idx, FRAME_SIZE), degrees),
    )
    return rotated


def _extent(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the first and last non-zero row and the first and last non-zero column, or None for an empty mask."""
    rows = np.flatnonzero(mask.max(axis=1))
    columns = np.flatnonzero(mask.max(axis=0))
    return (rows[[0, -1]], columns[[0, -1]]) if rows.size else None


def rotate_nearest(mask: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate a 256x256 mask with nearest-neighbour interpolation, processing only its rotated bounding box."""
    rotated = np.zeros_like(mask)
    if extent := _extent(mask):
        corners = _source_coordinates(*extent, -degrees)
        window = tuple(
            slice(max(int(coords.min()) - 1, 0), max(int(coords.max()) + 3, 0))
            for coords in corners
        )
        grids = (np.arange(FRAME_SIZE)[axis_slice] for axis_slice in window)
        src_row, src_col = (
            (source + 1.5).clip(0, FRAME_SIZE + 1).astype(np.intp)
            for source in _source_coordinates(*grids, degrees)
        )
        rotated[window] = np.pad(mask, 1).take(src_row * (FRAME_SIZE + 2) + src_col)
    return rotated


def bounding_box_centre(mask: np.ndarray) -> tuple[int, int] | None:
    """Return the floored centre of the bounding box of the non-zero pixels, or None for an empty mask."""
    extent = _extent(mask)
    return extent and (int(extent[0].sum()) // 2, int(extent[1].sum()) // 2)


def raster_centre(mask: np.ndarray) -> tuple[int, int] | None:
    """Return the floored midpoint of the first and last non-zero pixel in row-major order, or None if there is none."""
    nonzero_idx = np.flatnonzero(mask != 0)
    if not nonzero_idx.size:
        return None
    rows, columns = np.divmod(nonzero_idx[[0, -1]], mask.shape[1])
    return int(rows.sum()) // 2, int(columns.sum()) // 2


class BoundingBox(NamedTuple):
    """A box covering rows `r1` to `r2` and columns `c1` to `c2` (inclusive) of a 256x256 frame."""

    r1: int
    r2: int
    c1: int
    c2: int

    @classmethod
    def around(cls, row: float, column: float) -> BoundingBox:
        """Build a box extending 64 pixels to each side of a centre that is first clamped to the frame and truncated."""
        row, column = (
            int(min(max(value, 0), MAX_PIXEL_INDEX)) for value in (row, column)
        )
        return cls(
            max(row - HALF_TILE_SIZE, 0),
            min(row + HALF_TILE_SIZE, MAX_PIXEL_INDEX),
            max(column - HALF_TILE_SIZE, 0),
            min(column + HALF_TILE_SIZE, MAX_PIXEL_INDEX),
        )

    @property
    def window(self) -> tuple[slice, slice]:
        """The crop window for a tile. Omits the box's last row and first column to match the pretrained segmenter."""
        return slice(self.r1, self.r2), slice(self.c1 + 1, self.c2 + 1)


def centred_window(row: int, column: int) -> tuple[slice, slice]:
    return slice(max(row - HALF_TILE_SIZE, 0), row + HALF_TILE_SIZE), slice(
        max(column - HALF_TILE_SIZE, 0), column + HALF_TILE_SIZE
    )


def crop_tile(image: np.ndarray, window: tuple[slice, slice]) -> np.ndarray:
    """Crop the image to `window` and place the result at the top left of a zero-padded 128x128 tile."""
    tile = np.zeros((TILE_SIZE, TILE_SIZE), np.uint8)
    region = image[window]
    tile[: region.shape[0], : region.shape[1]] = region
    return tile


def paste_tile(tile: np.ndarray, window: tuple[slice, slice]) -> np.ndarray:
    """Paste a tile at its original position in a zero-filled frame. This is the inverse of `crop_tile`."""
    image = np.zeros((FRAME_SIZE, FRAME_SIZE), np.uint8)
    region = image[window]
    region[:] = tile[: region.shape[0], : region.shape[1]]
    return image
