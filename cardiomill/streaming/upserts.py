"""Micro-batch handlers for the streaming jobs. All are idempotent, so replaying a batch after a restart is safe.

Rows may arrive arbitrarily late, so a watermark could never evict state. State is therefore kept in the result tables
on shared storage rather than in the executors' state stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardiomill.operators.metrics import latest_batch_losses, loss_curve
from cardiomill.operators.ordering import slice_by_position, with_lag_lead
from cardiomill.operators.sessions import SESSION_KEYS, SAMPLES_PER_SLICE, rr_intervals
from cardiomill.runtime import checkpoint, run_concurrently
from cardiomill.sources.store import ParquetTable

BEAT_KEYS = [*SESSION_KEYS, "r"]
SLICE_KEYS = [*SESSION_KEYS, "slice"]
EPOCH_KEYS = ["run_id", "epoch"]


def _slice_beats(beats_df: DataFrame) -> DataFrame:
    return slice_by_position(beats_df, "r", SAMPLES_PER_SLICE)


def upsert_intervals(
    beats_df: DataFrame, intervals_table: ParquetTable, boundaries_table: ParquetTable
) -> None:
    """Upsert RR intervals for only the new beats and the two beats that follow each of them.

    A beat's values depend on the two preceding beats, which may be arbitrarily far back. `boundaries_table` stores the
    first and last two beats of every session slice, so only slices with new beats are read from `intervals_table`.
    """
    new_df = checkpoint(_slice_beats(beats_df.select(*BEAT_KEYS)))
    if intervals_table.exists() and boundaries_table.exists():
        existing_df = checkpoint(
            intervals_table.lookup(new_df.select(*SLICE_KEYS)).select(new_df.columns)
        )
        boundary_df = _slice_beats(
            boundaries_table.lookup(new_df.select(*SESSION_KEYS)).selectExpr(
                *SESSION_KEYS, "explode(beats) as r"
            )
        )
        merged_df = new_df.selectExpr("*", "true as is_new").union(
            existing_df.union(boundary_df).selectExpr("*", "false")
        )
        merged_df = checkpoint(
            merged_df.groupBy(*SLICE_KEYS, "r").agg(F.max("is_new").alias("is_new"))
        )
        changed_df = with_lag_lead(
            merged_df, SESSION_KEYS, "r", ["is_new"], previous=-1, earlier=-2
        )
        changed_df = changed_df.filter("is_new or previous.is_new or earlier.is_new")
        intervals_df = rr_intervals(merged_df).join(changed_df, BEAT_KEYS, "left_semi")
        slice_beats_df = new_df.union(existing_df)
    else:
        intervals_df = rr_intervals(new_df)
        slice_beats_df = new_df
    boundary_sql = (
        "array_union(slice(beats, 1, 2), slice(reverse(beats), 1, 2)) as beats"
    )
    per_slice_df = slice_beats_df.groupBy(*SLICE_KEYS).agg(
        expr("sort_array(collect_set(r)) as beats")
    )
    writes = (intervals_table, _slice_beats(intervals_df)), (
        boundaries_table,
        per_slice_df.selectExpr(*SLICE_KEYS, boundary_sql),
    )
    run_concurrently(
        beats_df.sparkSession, lambda write: ParquetTable.upsert(*write), writes
    )


def upsert_loss_curve(
    log_df: DataFrame, losses_table: ParquetTable, curve_table: ParquetTable
) -> None:
    """Recompute the loss curve for the epochs in `log_df`. Only training batches present in `log_df` are upserted."""
    latest_df = changed_df = checkpoint(latest_batch_losses(log_df))
    if losses_table.exists():
        latest_df = checkpoint(
            latest_batch_losses(
                changed_df.unionByName(
                    losses_table.lookup(changed_df.select(*EPOCH_KEYS))
                )
            )
        )
        changed_df = latest_df.join(changed_df, [*EPOCH_KEYS, "batch"], "left_semi")
    losses_table.upsert(changed_df)
    curve_table.upsert(loss_curve(latest_df))
