import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from cardiomill.sources.store import MAX_FILE_WRITERS_CONF, overwrite_table


def test_images_are_written_with_zstd_and_without_partition_sort(
    spark, tmp_path, monkeypatch
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(*args):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_CONF)))
        original_parquet(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    df = spark.range(50, numPartitions=1).selectExpr(
        "id", "string(id % 2) as side", "binary(string(id)) as image"
    )
    assert (
        sorted(
            overwrite_table(df, str(tmp_path), "images", ["side"])
            .select(df.columns)
            .collect()
        )
        == df.collect()
    )
    assert writer_limits[0] >= 2 and spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None
    codecs = [
        pq.read_metadata(path).row_group(0).column(1).compression
        for path in tmp_path.rglob("*.parquet")
    ]
    assert codecs == ["ZSTD", "ZSTD"]
