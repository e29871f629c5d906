"""Streaming jobs. Each processes the files not yet recorded in its output directory's checkpoint and returns its table.

With a trigger `interval`, such as '30 seconds', a job keeps polling for new files until its query is stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardiomill.ml.networks import saved_models
from cardiomill.operators.feature_vectors import FEATURE_NAMES
from cardiomill.operators.frames import FRAME_KEYS, get_frame_keys
from cardiomill.operators.sessions import SESSION_KEYS
from cardiomill.plans.feature_store import FeatureStore
from cardiomill.plans.segmentation import mask_store, store_new_masks
from cardiomill.runtime import resolve_output_dir
from cardiomill.sources.store import ParquetTable
from cardiomill.sources.tables import read_table, stream_table
from cardiomill.streaming.upserts import (
    BEAT_KEYS,
    EPOCH_KEYS,
    SLICE_KEYS,
    upsert_intervals,
    upsert_loss_curve,
)


def consume_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    interval: str | None,
) -> None:
    """Call `process_batch` on every micro-batch of the stream. Spark stores the offsets in `checkpoint_dir`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _batch_id: process_batch(batch_df)
    ).trigger(**trigger)
    writer.start(checkpointLocation=checkpoint_dir).awaitTermination()


def stream_ecg_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Extract features from incoming recordings and merge them into the feature store."""
    base_dir = resolve_output_dir(spark, output_dir)
    store = FeatureStore(spark, base_dir)
    recordings_df = stream_table(spark, data_dir, "ecg_recordings")
    consume_stream(
        recordings_df,
        store.merge_recordings,
        f"{base_dir}/progress/ecg_recordings",
        interval,
    )
    rms_sql = f"features[{FEATURE_NAMES.index('temporal.rms')}] as rms"
    return store.read().selectExpr(
        "id", "split", "y", "n_samples", "status", rms_sql, "r_peaks", "features"
    )


def stream_rr_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the `rr_intervals` table, handling late, duplicate and out-of-order beats."""
    base_dir = resolve_output_dir(spark, output_dir)
    intervals_table = ParquetTable(
        spark, f"{base_dir}/rr_intervals", BEAT_KEYS, bucket_by=SLICE_KEYS
    )
    boundaries_table = ParquetTable(
        spark, f"{base_dir}/slice_ends", SLICE_KEYS, bucket_by=SESSION_KEYS
    )
    beats_df = stream_table(spark, data_dir, "beat_marks").select(*BEAT_KEYS)
    consume_stream(
        beats_df,
        lambda batch_df: upsert_intervals(batch_df, intervals_table, boundaries_table),
        f"{base_dir}/progress/beat_marks",
        interval,
    )
    return intervals_table.read().drop("slice")


def stream_frame_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Segment each incoming frame once and write it to the `masks` table. Rejected frames go to `set_aside`."""
    base_dir = resolve_output_dir(spark, output_dir)
    networks = saved_models(spark, data_dir)
    masks_table = mask_store(spark, base_dir)
    rejected_table = ParquetTable(spark, f"{base_dir}/set_aside", FRAME_KEYS)

    def segment_batch(frames_df: DataFrame) -> None:
        keys_df = get_frame_keys(frames_df, read_table(spark, data_dir, "videos"))
        rejected_table.upsert(
            store_new_masks(frames_df, keys_df, networks, masks_table)
        )

    consume_stream(
        stream_table(spark, data_dir, "video_frames"),
        segment_batch,
        f"{base_dir}/progress/video_frames",
        interval,
    )
    return masks_table.read().select(*FRAME_KEYS, "set_pixels", "mask_md5")


def stream_epoch_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the `loss_curve` of each training run. A late-arriving older loss never overwrites a newer one."""
    base_dir = resolve_output_dir(spark, output_dir)
    losses_table = ParquetTable(
        spark, f"{base_dir}/batch_losses", [*EPOCH_KEYS, "batch"], bucket_by=EPOCH_KEYS
    )
    curve_table = ParquetTable(spark, f"{base_dir}/loss_curve", EPOCH_KEYS)
    log_df = stream_table(spark, data_dir, "training_log")
    consume_stream(
        log_df,
        lambda batch_df: upsert_loss_curve(batch_df, losses_table, curve_table),
        f"{base_dir}/progress/training_log",
        interval,
    )
    return curve_table.read()
