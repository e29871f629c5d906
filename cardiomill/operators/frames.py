"""Video frame operators: joins to the videos table, validation and per-frame image processing.

The scan is filtered by the required keys, and the remaining pixel data is shuffled once so that long videos are
distributed across all tasks. Only frame keys are joined to the videos table, one video slice at a time. Joins on rows
containing images are hinted as sort-merge joins, because images compress so well that their on-disk size would
otherwise trigger a broadcast join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from cardiomill.functions import images
from cardiomill.functions.arrow import map_row_batches, map_rows
from cardiomill.operators.key_filter import bloom_semi_join
from cardiomill.operators.ordering import slice_by_position, join_group_values
from cardiomill.runtime import checkpoint, ensure_parallelism

FRAME_KEYS = ["name", "t"]
FRAMES_PER_SLICE = 256
ANNOTATOR_SQL = "if(dataset <=> 'amateur', 'amateur', 'expert')"
BOX_SCHEMA = "r1 int, r2 int, c1 int, c2 int"


class ImageModel(Protocol):
    """A picklable image model, such as a saved network or a wrapper around a model from another runtime."""

    def batch(self, images: np.ndarray) -> np.ndarray:
        """Return one prediction per image in the batch."""


def has_valid_size_sql(image_col: str) -> str:
    """Build a SQL predicate checking that the image is non-null and has `h * w` bytes."""
    return f"(length({image_col}) = bigint(h) * w) is true"


def _status_sql(n_bytes: str) -> str:
    return f"""case when h is null then 'no_video' when {n_bytes} is null then 'no_pixels'
               when {n_bytes} != bigint(h) * w then 'bad_size' else 'ok' end"""


def _join_videos(keys_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Left join frame-level rows to their videos. Video columns are null for unmatched frames."""
    sliced_df = slice_by_position(keys_df, "t", FRAMES_PER_SLICE)
    return join_group_values(sliced_df, videos_df.hint("merge"), ["name"], "left").drop(
        "slice"
    )


def _deduplicate_frames(frames_df: DataFrame) -> DataFrame:
    return (
        frames_df.select(*FRAME_KEYS, "pixels", "label")
        .dropDuplicates(FRAME_KEYS)
        .hint("merge")
    )


def get_frame_keys(frames_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Return the distinct frame keys with their video columns and row count (`copies`), without reading pixel data."""
    return _join_videos(
        frames_df.groupBy(*FRAME_KEYS).agg(expr("count(*) as copies")), videos_df
    )


def with_pixels(keys_df: DataFrame, frames_df: DataFrame) -> DataFrame:
    """Add `pixels`, `label` and `status` to the output of `get_frame_keys`."""
    return (
        _deduplicate_frames(frames_df)
        .join(keys_df, FRAME_KEYS)
        .withColumn("status", expr(_status_sql("length(pixels)")))
    )


def get_usable_frames(
    frames_df: DataFrame, videos_df: DataFrame, split: str | None = None
) -> DataFrame:
    """Return the deduplicated frames whose size matches their video's dimensions, optionally filtered by `split`."""
    candidates_df = frames_df
    if split:
        videos_df = videos_df.filter(col("split") == split)
        candidates_df = bloom_semi_join(frames_df, videos_df.select("name"))
    return ensure_parallelism(
        with_pixels(get_frame_keys(candidates_df, videos_df), candidates_df).filter(
            has_valid_size_sql("pixels")
        ),
        frames_df,
    )


def get_frame_statuses(frames_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Return `name`, `t`, `split` and `status` for each frame, without shuffling pixel data."""
    sizes_df = frames_df.selectExpr(*FRAME_KEYS, "length(pixels) as n_bytes").distinct()
    joined_df = _join_videos(sizes_df, videos_df.select("name", "split", "h", "w"))
    return joined_df.selectExpr(
        *FRAME_KEYS, "split", f"{_status_sql('n_bytes')} as status"
    )


def with_content_checks(frames_df: DataFrame) -> DataFrame:
    """Add `label_status`, `pixel_sum` and `label_pixels` (null unless the label is 'ok') to usable frames."""

    def compute_pixel_stats(
        pixels: np.ndarray, label: np.ndarray | None, label_status: str
    ) -> tuple:
        return pixels.sum(), np.count_nonzero(label) if label_status == "ok" else None

    label_status_sql = f"case when label is null then 'none' when {has_valid_size_sql('label')} then 'ok' else 'bad_size' end"
    status_df = frames_df.withColumn("label_status", expr(label_status_sql))
    input_cols = ["pixels", "label", "label_status"]
    return map_rows(
        status_df,
        compute_pixel_stats,
        input_cols,
        "pixel_sum bigint, label_pixels int",
        status_df.columns,
    )


def build_video_catalog(frames_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Return each video's dimensions and frame counts, along with the totals for its annotator group."""
    frame_counts_df = frames_df.select(*FRAME_KEYS).distinct().groupBy("name").count()
    catalog_df = videos_df.join(frame_counts_df, "name", "left").selectExpr(
        "name",
        f"if(split = 'train', {ANNOTATOR_SQL}, 'test') as annotator",
        "h",
        "w",
        "coalesce(count, 0) as n_frames",
        "coalesce(array_size(labelled), 0) as n_labelled",
    )
    group_totals_df = catalog_df.groupBy("annotator").agg(
        expr("count(*) as group_videos"),
        expr("sum(n_frames) as group_frames"),
        expr("sum(n_labelled) as group_labelled"),
    )
    # There are at most three annotator groups, so the totals are safe to broadcast.
    return catalog_df.join(broadcast(group_totals_df), "annotator").select(
        *catalog_df.columns, *group_totals_df.columns[1:]
    )


def get_first_frames(
    frames_df: DataFrame, videos_df: DataFrame, n_frames: int
) -> DataFrame:
    """Return the first `n_frames` usable frames of each video, with their zero-based rank `pos`.

    Only keys are ranked, and each task applies the per-video limit before the shuffle. Pixel data is then read with
    the highest selected frame number as a scan filter.
    """
    usable_df = get_frame_statuses(frames_df, videos_df).filter("status = 'ok'")
    ranked_df = usable_df.selectExpr(
        *FRAME_KEYS, "row_number() over (partition by name order by t) as place"
    )
    selected_keys_df = checkpoint(ranked_df.filter(f"place <= {n_frames}"))
    candidates_df = frames_df.filter(
        col("t") <= selected_keys_df.agg(F.max("t")).first()[0]
    )
    return selected_keys_df.join(
        _deduplicate_frames(candidates_df), FRAME_KEYS
    ).selectExpr("name", "place - 1 as pos", "t", "pixels")


def explode_labelled_entries(videos_df: DataFrame) -> DataFrame:
    """Return one row per non-null entry of each training video's `labelled` array, with index `pos` and frame `t`."""
    entries_df = videos_df.filter("split = 'train'").selectExpr(
        "name",
        "posexplode(labelled) as (pos, t)",
        f"{ANNOTATOR_SQL} as annotator",
        "h",
        "w",
        "box",
    )
    return entries_df.filter("t is not null")


def get_labelled_frames(
    frames_df: DataFrame, videos_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the output of `explode_labelled_entries` to the `pixels` and `label` of the matching frames."""
    entries_df = explode_labelled_entries(videos_df)
    return entries_df.join(
        _deduplicate_frames(bloom_semi_join(frames_df, entries_df.select(*FRAME_KEYS))),
        FRAME_KEYS,
        how,
    )


def preprocess_frames(frames_df: DataFrame) -> DataFrame:
    """Resize each usable frame to 256x256 and denoise it, returning `resized`, `smoothed` and their pixel sums."""

    def preprocess_frame(pixels: np.ndarray, h: int, w: int) -> tuple:
        resized = images.resize(pixels.reshape(h, w))
        smoothed = images.denoise(resized)
        return resized, resized.sum(), smoothed, smoothed.sum()

    output_schema = (
        "resized binary, resized_sum bigint, smoothed binary, smoothed_sum bigint"
    )
    return map_rows(
        frames_df, preprocess_frame, ["pixels", "h", "w"], output_schema, FRAME_KEYS
    )


def mask_frames(frames_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Zero the pixels outside the box in the usable frames of each video that has a valid box.

    Each box is shuffled once per slice rather than once per frame.
    """

    def apply_mask(pixels: np.ndarray, box: np.ndarray) -> tuple:
        masked = pixels * (box != 0)
        return masked, np.count_nonzero(box), masked.sum()

    boxes_df = videos_df.filter(has_valid_size_sql("box")).select(
        "name", "h", "w", "box"
    )
    sliced_df = slice_by_position(
        bloom_semi_join(
            frames_df.select(*FRAME_KEYS, "pixels"), boxes_df.select("name")
        ),
        "t",
        FRAMES_PER_SLICE,
    )
    joined_df = join_group_values(sliced_df, boxes_df.hint("merge"), ["name"])
    usable_df = joined_df.filter(has_valid_size_sql("pixels")).dropDuplicates(
        [*FRAME_KEYS, "slice"]
    )
    output_schema = "masked binary, kept_pixels int, masked_sum bigint"
    return map_rows(
        usable_df, apply_mask, ["pixels", "box"], output_schema, [*FRAME_KEYS, "h", "w"]
    )


def standardize_boxes(videos_df: DataFrame) -> DataFrame:
    """Resize each valid box mask to 256x256 and compute its geometry.

    Returns the area, the bounding-box centre, the raster centre and a fixed-size box around the raster centre.
    """

    def compute_box_geometry(box: np.ndarray, h: int, w: int) -> tuple | None:
        resized = images.resize_nearest(box.reshape(h, w))
        centre = images.raster_centre(resized)
        if centre is None:
            return None
        bbox_centre = np.divide(
            images.bounding_box_centre(resized), images.MAX_PIXEL_INDEX
        )
        return (
            np.count_nonzero(resized),
            *bbox_centre,
            *centre,
            *images.BoundingBox.around(*centre),
        )

    output_schema = f"set_pixels int, bound_row double, bound_col double, center_row int, center_col int, {BOX_SCHEMA}"
    geometry_df = map_rows(
        ensure_parallelism(videos_df.filter(has_valid_size_sql("box"))),
        compute_box_geometry,
        ["box", "h", "w"],
        output_schema,
        ["name"],
    )
    return geometry_df.fillna({"set_pixels": 0})


def locate_boxes(frames_df: DataFrame, locator: ImageModel) -> DataFrame:
    """Preprocess each usable frame and return the locator's predicted centre, in pixels, and the box around it."""

    def locate_batch(*frame_columns: Sequence) -> list[tuple]:
        centres = locator.batch(np.array([*map(images.prepare, *frame_columns)]))
        return [(*centre, *images.BoundingBox.around(*centre)) for centre in centres]

    output_schema = f"center_row double, center_col double, {BOX_SCHEMA}"
    return map_row_batches(
        frames_df, locate_batch, ["pixels", "h", "w"], output_schema, FRAME_KEYS
    )


def _score_frames(
    models: Sequence[ImageModel], *frame_columns: Sequence
) -> Iterator[tuple[images.BoundingBox, np.ndarray]]:
    """Return each frame's predicted box and tile probabilities, given columns of pixels, heights and widths."""
    locator, segmenter = models
    preprocessed = np.array([*map(images.prepare, *frame_columns)])
    boxes = [
        images.BoundingBox.around(*centre) for centre in locator.batch(preprocessed)
    ]
    tiles = np.array(
        [images.crop_tile(frame, box.window) for frame, box in zip(preprocessed, boxes)]
    )
    return zip(boxes, segmenter.batch(tiles))


def _build_full_size_mask(
    box: images.BoundingBox, probabilities: np.ndarray, threshold: float, h: int, w: int
) -> np.ndarray:
    tile_mask = probabilities.reshape(images.TILE_SIZE, images.TILE_SIZE) > np.float64(
        threshold
    )
    return images.resize_nearest(images.paste_tile(tile_mask, box.window), h, w)


def segment_frames(frames_df: DataFrame, models: Sequence[ImageModel]) -> DataFrame:
    """Predict a full-size `mask` for each frame with `status` 'ok' by thresholding its tile probabilities at 0.5."""

    def segment_batch(
        pixels: Sequence, heights: Sequence, widths: Sequence
    ) -> Iterator[tuple]:
        for prediction, h, w in zip(
            _score_frames(models, pixels, heights, widths), heights, widths
        ):
            mask = _build_full_size_mask(*prediction, 0.5, h, w)
            yield mask, np.count_nonzero(mask)

    valid_pixels = when(col("status") == "ok", col("pixels"))
    passthrough_cols = [*FRAME_KEYS, "h", "w", "split", "status"]
    output_schema = "mask binary, set_pixels int"
    return map_row_batches(
        frames_df.withColumn("pixels", valid_pixels),
        segment_batch,
        ["pixels", "h", "w"],
        output_schema,
        passthrough_cols,
    )


def predict_tile_probabilities(
    frames_df: DataFrame, models: Sequence[ImageModel]
) -> DataFrame:
    """Return each usable frame's dimensions, predicted box and tile `probabilities` in row-major order."""

    def score_batch(*frame_columns: Sequence) -> list[tuple]:
        return [
            (*box, probabilities.astype(np.float32).ravel())
            for box, probabilities in _score_frames(models, *frame_columns)
        ]

    output_schema = f"{BOX_SCHEMA}, probabilities array<float>"
    scored_df = map_row_batches(
        frames_df,
        score_batch,
        ["pixels", "h", "w"],
        output_schema,
        [*FRAME_KEYS, "h", "w"],
    )
    return scored_df.withMetadata("probabilities", {"width": images.TILE_SIZE**2})


def threshold_masks(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Build full-size masks from the output of `predict_tile_probabilities`, without reading frames or running models."""

    def build_mask(
        probabilities: np.ndarray, h: int, w: int, *box_coords: int
    ) -> tuple:
        mask = _build_full_size_mask(
            images.BoundingBox(*box_coords), probabilities, threshold, h, w
        )
        return mask, np.count_nonzero(mask)

    input_cols = ["probabilities", "h", "w", *images.BoundingBox._fields]
    return map_rows(
        scored_df,
        build_mask,
        input_cols,
        "mask binary, set_pixels int",
        [*FRAME_KEYS, "h", "w"],
    )


def compute_label_overlaps(
    labelled_df: DataFrame,
    models: Sequence[ImageModel],
    threshold_percents: Sequence[int],
) -> DataFrame:
    """Count the label, predicted and intersection pixels per frame and threshold. Inference runs once per frame."""

    def count_overlaps(
        pixels: Sequence, labels: Sequence, heights: Sequence, widths: Sequence
    ) -> Iterator[list]:
        for prediction, label, h, w in zip(
            _score_frames(models, pixels, heights, widths), labels, heights, widths
        ):
            masks = (
                _build_full_size_mask(*prediction, percent / 100, h, w).ravel()
                for percent in threshold_percents
            )
            yield [
                [
                    (p, *map(np.count_nonzero, (label, mask, mask * label)))
                    for p, mask in zip(threshold_percents, masks)
                ]
            ]

    output_schema = "overlaps array<struct<percent int, label_pixels long, predicted_pixels long, shared_pixels long>>"
    overlaps_df = map_row_batches(
        labelled_df,
        count_overlaps,
        ["pixels", "label", "h", "w"],
        output_schema,
        ["annotator"],
    )
    return overlaps_df.selectExpr("annotator", "inline(overlaps)")
