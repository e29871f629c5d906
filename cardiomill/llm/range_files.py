"""Access from Python tasks to files that Spark wrote through Hadoop, using the same URI scheme and configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A config keys, without the `fs.s3a.` prefix, to PyArrow option names.
S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
S3_PREFIX = "fs.s3a."
AZURE_KEY_PREFIX = "fs.azure.account.key."


@dataclass(frozen=True)
class ObjectStoreConfig:
    """Hadoop object store `settings`. Falls back to the host's default credentials if none are configured."""

    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> ObjectStoreConfig:
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        props_by_prefix = {
            prefix: dict(hadoop_conf.getPropsWithPrefix(prefix))
            for prefix in (S3_PREFIX, AZURE_KEY_PREFIX)
        }
        return cls(
            {
                prefix + name: value
                for prefix, props in props_by_prefix.items()
                for name, value in props.items()
            }
        )

    def locate(self, uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Resolve a URI to a PyArrow file system and a path within it.

        Local files, S3, Google Cloud Storage and Azure use PyArrow's native clients. All other schemes go through
        `libhdfs` to the Hadoop connector specified in the executor's configuration files.
        """
        scheme, authority, path, *_ = urlsplit(uri)
        path = unquote(path)
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), path
        if scheme in ("s3", "s3a", "s3n"):
            return (
                pyarrow.fs.S3FileSystem(**self._s3_options(authority)),
                authority + path,
            )
        if scheme == "gs":
            return pyarrow.fs.GcsFileSystem(), authority + path
        if scheme in ("abfs", "abfss", "wasb", "wasbs"):
            container, _, host = authority.partition("@")
            account_key = self.settings.get(AZURE_KEY_PREFIX + host)
            return (
                pyarrow.fs.AzureFileSystem(
                    host.partition(".")[0], account_key=account_key
                ),
                container + path,
            )
        return (
            pyarrow.fs.HadoopFileSystem(
                f"{scheme}://{authority}" if authority else "default", port=0
            ),
            path,
        )

    def _s3_options(self, bucket: str) -> dict[str, str]:
        """Build the PyArrow S3 options for a bucket.

        Per-bucket settings override global ones. A role overrides access keys, as PyArrow does not accept both.
        """
        options = {
            option: value
            for prefix in (S3_PREFIX, f"{S3_PREFIX}bucket.{bucket}.")
            for name, option in S3_OPTIONS.items()
            if (value := self.settings.get(prefix + name))
        }
        if "role_arn" in options:
            options = {
                name: options[name]
                for name in options.keys()
                - {"access_key", "secret_key", "session_token"}
            }
        if not options.keys() & {"region", "endpoint_override"}:
            options["region"] = pyarrow.fs.resolve_s3_region(bucket)
        return options
