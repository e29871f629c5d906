"""All hosts, buckets and credentials in this module are synthetic test data. No network connections are made."""

import pyarrow.fs
import pytest

from cardiomill.llm.range_files import ObjectStoreConfig
from cardiomill.llm.warc_ranges import open_range

S3A_SETTINGS = {
    "fs.s3a.access.key": "general",
    "fs.s3a.secret.key": "hidden",
    "fs.s3a.endpoint.region": "eu-west-1",
    "fs.s3a.bucket.crawl.access.key": "own",
    "fs.s3a.bucket.crawl.endpoint": "https://store.example",
    "fs.azure.account.key.lake.dfs.example": "a2V5",
}


def test_reads_s3a_archive_with_per_bucket_session_config(spark, tmp_path, monkeypatch):
    session, calls = spark.newSession(), []
    for name, value in S3A_SETTINGS.items():
        session.conf.set(name, value)
    config = ObjectStoreConfig.of(session)
    assert config.locate("s3a://other/a.warc")[
        0
    ].region == "eu-west-1" and "hidden" not in repr(config)

    def fake_s3_filesystem(**options):
        calls.append(options)
        return pyarrow.fs.SubTreeFileSystem(str(tmp_path), pyarrow.fs.LocalFileSystem())

    monkeypatch.setattr(pyarrow.fs, "S3FileSystem", fake_s3_filesystem)
    (tmp_path / "crawl").mkdir()
    size = (tmp_path / "crawl/a b.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    assert (
        open_range("s3a://crawl/a%20b.warc", 0, size, config).record_at(0).block
        == b"hi"
    )
    endpoint_options = {
        "region": "eu-west-1",
        "endpoint_override": "https://store.example",
    }
    assert calls == [{"access_key": "own", "secret_key": "hidden", **endpoint_options}]


@pytest.mark.parametrize(
    ("file", "client", "arguments", "path"),
    [
        ("file:/x/a%25.warc", "LocalFileSystem", [], "/x/a%.warc"),
        ("gs://crawl/a.warc", "GcsFileSystem", [], "crawl/a.warc"),
        (
            "abfss://crawl@lake.dfs.example/a.warc",
            "AzureFileSystem",
            ["lake", "a2V5"],
            "crawl/a.warc",
        ),
        (
            "hdfs://name.example:8020/a.warc",
            "HadoopFileSystem",
            ["hdfs://name.example:8020", 0],
            "/a.warc",
        ),
        (
            "viewfs://cluster/a.warc",
            "HadoopFileSystem",
            ["viewfs://cluster", 0],
            "/a.warc",
        ),
        ("hdfs:/a.warc", "HadoopFileSystem", ["default", 0], "/a.warc"),
    ],
)
def test_resolves_filesystem_from_uri_scheme(
    monkeypatch, file, client, arguments, path
):
    monkeypatch.setitem(
        vars(pyarrow.fs), client, lambda *args, **kwargs: [*args, *kwargs.values()]
    )
    assert ObjectStoreConfig(S3A_SETTINGS).locate(file) == (arguments, path)
