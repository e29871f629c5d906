from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from cardiomill.__main__ import discover_jobs, main
from cardiomill.runtime import checkpoint, resolve_output_dir, get_shared_dir
from cardiomill.sources.store import ParquetTable, latest_run_dir, overwrite_table
from tests.support import read_stored_table


def test_upsert_updates_by_key_and_replace_drops_superseded_rows(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), ["id"])
    expected = {}
    for step in range(12):
        table.upsert(
            spark.range(step, step + 3, numPartitions=1).selectExpr(
                "id", f"{step} as step"
            )
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
        if step < 6 or step == 11:
            assert sorted(table.read().collect()) == sorted(expected.items())
    table.replace(table.read().filter("id > 4"))
    assert (
        sorted(table.read_with_superseded().collect()) == sorted(expected.items())[5:]
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(50_000).selectExpr("id", "0 as step"))
    snapshot_dir = latest_run_dir(spark, str(tmp_path))
    for step in range(1, 6):
        table.upsert(spark.range(step, step + 2).selectExpr("id", f"{step} as step"))
    assert (
        latest_run_dir(spark, str(tmp_path)) == snapshot_dir
        and spark.read.parquet(f"{tmp_path}/updates-1").count() == 10
    )
    assert tuple(table.read().selectExpr("count(*)", "sum(step)").first()) == (
        50_000,
        1 + 2 + 3 + 4 + 5 + 5,
    )


def test_uncommitted_upsert_is_ignored(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(2))
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/updates-1/upsert=1")
    table.upsert(spark.range(7, 8))
    assert sorted(table.read().collect()) == [(0,), (1,), (7,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(5))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(50).selectExpr("if(id = 49, raise_error('lost'), id) as id")
        )
    assert table.read().count() == 5
    table.replace(spark.range(2))
    assert table.read().count() == 2
    assert paths_before <= set(tmp_path.rglob("*"))


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = spark.range(0).selectExpr("'a' as part", "id")
    assert (
        overwrite_table(empty_df, str(tmp_path), "empty", ["part"]).dtypes
        == empty_df.dtypes
    )


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpoint(spark.range(3))
    shared_dir = get_shared_dir(spark)
    assert spark.conf.get("spark.checkpoint.dir", "") in shared_dir
    assert any(Path(shared_dir.removeprefix("file:")).glob("rdd-*"))


def test_default_output_dir_is_under_configured_root_and_logged(
    spark, tmp_path, caplog
):
    session = spark.newSession()
    session.conf.set("spark.cardiomill.output.dir", str(tmp_path))
    output_dir = resolve_output_dir(session, None)
    assert Path(output_dir).parent == tmp_path and output_dir in caplog.text


def test_lookup_reads_only_matching_buckets(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), ["id"], bucket_by=["id"])
    table.replace(spark.range(200).selectExpr("id", "0 as step"))
    table.upsert(spark.range(7, 8).selectExpr("id", "1 as step"))
    (target_bucket,) = (path.name for path in tmp_path.glob("updates-1/*/bucket=*"))
    other_files = [
        path
        for path in tmp_path.glob("*/bucket=*/*.parquet")
        if path.parent.name != target_bucket
    ]
    # Corrupt the other buckets so that the lookup fails if it reads any of them.
    for path in other_files:
        path.write_bytes(b"unreadable")
    assert len(other_files) == 7 and table.lookup(spark.range(7, 8)).collect() == [
        (7, 1)
    ]


def test_command_line(spark, tiny, tmp_path, capsys):
    main(["kfold_assign", tiny, "--output", str(tmp_path), "--set", "folds=3"])
    assert (
        read_stored_table(spark, tmp_path, "result").select("fold").distinct().count()
        == 3
    )
    with pytest.raises(SystemExit):
        main(["kfold_assign", tiny, "--output", str(tmp_path), "--set", "colour=red"])
    assert "no option colour" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}: " in help_text for name in discover_jobs())
