"""Tests for streaming jobs with incremental input, including restarts between batches and mid-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cardiomill import runtime
from cardiomill.operators.sessions import SAMPLES_PER_SLICE
from cardiomill.sources.store import ParquetTable
from cardiomill.streaming import jobs
from cardiomill.streaming.upserts import EPOCH_KEYS, upsert_loss_curve
from tests import odd_tables
from tests.support import append_parquet_file, assert_matches_sql


def run_batches_with_restart(spark, job, base_dir, table_name, batches, monkeypatch):
    """Run the job after appending each batch. The second run fails right after its first upsert and is restarted."""
    original_upsert = ParquetTable.upsert

    def upsert_then_fail(self, df):
        original_upsert(self, df)
        raise RuntimeError("stopped")

    for batch_index, rows in enumerate(batches):
        input_dir = append_parquet_file(base_dir / "in", table_name, rows)
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(ParquetTable, "upsert", upsert_then_fail)
                job(spark, input_dir, str(base_dir / "out"))
        result = job(spark, input_dir, str(base_dir / "out"))
    return result


def test_streams_read_single_file_tables(spark, small):
    assert_matches_sql(
        jobs.stream_rr_intervals(spark, small),
        "rr_intervals",
        small,
        ["session_id", "r"],
    )
    assert_matches_sql(
        jobs.stream_epoch_loss(spark, small), "epoch_loss", small, ["run_id", "epoch"]
    )


@pytest.mark.parametrize("arrival", ["scattered", "in stretches"])
def test_late_beats_update_adjacent_rr_intervals(
    like_a_cluster, tmp_path, monkeypatch, arrival
):
    marks = odd_tables.beat_marks()
    if arrival == "in stretches":
        marks.sort(key=lambda row: row["r"])
    first, second, third, fourth = (list(part) for part in np.array_split(marks, 4))
    batches = [second, fourth, first + second[:3], third]
    result = run_batches_with_restart(
        like_a_cluster,
        jobs.stream_rr_intervals,
        tmp_path,
        "beat_marks",
        batches,
        monkeypatch,
    )
    assert_matches_sql(result, "rr_intervals", tmp_path / "in", ["session_id", "r"])


def test_small_late_batch_upserts_only_affected_beats(spark, tmp_path):
    step = SAMPLES_PER_SLICE // 4
    output_dir = str(tmp_path / "out")
    marks_without_third_slice = [
        {"session_id": 1, "r": n * step} for n in range(200) if n // 4 != 2
    ]
    input_dir = append_parquet_file(
        tmp_path / "in", "beat_marks", marks_without_third_slice
    )
    jobs.stream_rr_intervals(spark, input_dir, output_dir)
    append_parquet_file(
        input_dir,
        "beat_marks",
        [{"session_id": 1, "r": r} for r in (7 * step + 300, 200 * step)],
    )
    assert_matches_sql(
        jobs.stream_rr_intervals(spark, input_dir, output_dir),
        "rr_intervals",
        input_dir,
        ["session_id", "r"],
    )
    updates_df = spark.read.parquet(f"{output_dir}/rr_intervals/updates-1")
    assert sorted(row.r for row in updates_df.collect()) == [
        7 * step + 300,
        12 * step,
        13 * step,
        200 * step,
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_late_stale_loss_does_not_overwrite_newer_record(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    log = odd_tables.training_log()
    result = run_batches_with_restart(
        spark,
        jobs.stream_epoch_loss,
        tmp_path,
        "training_log",
        [log[:3], log[3:5], log[5:]],
        monkeypatch,
    )
    assert_matches_sql(result, "epoch_loss", tmp_path / "in", ["run_id", "epoch"])


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    log = odd_tables.training_log()
    output_dir = str(tmp_path / "out")
    input_dir = append_parquet_file(tmp_path / "in", "training_log", log[:4])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_epoch_loss, spark, input_dir, output_dir, "1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(input_dir, "training_log", log[4:])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), "epoch_loss", input_dir, ["run_id", "epoch"])


def test_late_loss_upserts_only_affected_training_batch(spark, tmp_path):
    batches_table = ParquetTable(
        spark, f"{tmp_path}/batches", [*EPOCH_KEYS, "batch"], bucket_by=EPOCH_KEYS
    )
    curve_table = ParquetTable(spark, f"{tmp_path}/curve", EPOCH_KEYS)
    log_df = spark.range(100).selectExpr(
        "1L run_id", "1 epoch", "int(id) batch", "1 logged_at", "1D loss"
    )
    late_df = log_df.filter("batch = 7").selectExpr(
        *EPOCH_KEYS, "batch", "2 logged_at", "101D loss"
    )
    for micro_batch_df in (log_df, late_df):
        upsert_loss_curve(micro_batch_df, batches_table, curve_table)
    assert curve_table.read().collect() == [(1, 1, 100, 2.0)]
    assert batches_table.read_with_superseded().count() == 101
