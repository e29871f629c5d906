"""Write web pages as WARC 1.1 archives, and read plain or gzipped archives in parallel byte ranges.

The first record boundary in a byte range cannot be determined locally, because a payload may contain bytes that look
like a record, or even a whole archive. However, each real record gives the offset of the next one. Tasks therefore
emit every candidate record with its successor, and only the records reachable from the start of the file are read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    replace,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardiomill.llm.corpus import deduplicate_by_id, coalesce_to_empty
from cardiomill.llm.joins import join_by_id, salted_join
from cardiomill.llm.range_files import ObjectStoreConfig
from cardiomill.llm.warc_ranges import HEADER_TERMINATOR, open_range
from cardiomill.runtime import checkpoint, ship_package, get_parallelism

# Defined by the WARC standard (ISO 28500); the base32 alphabet is from RFC 4648.
HEADER_FIELD_PATTERN = re.compile(
    r"^([\w-]+):[ \t]*([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)", re.MULTILINE
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = "file string, offset long, headers map<string, string>, http_headers map<string, string>, payload binary"
CANDIDATE_SCHEMA = "file string, offset long, successor long"
RANGES_PER_TASK = 16


def payload_digest(sha1: Column) -> Column:
    """Convert a hex SHA-1 to the base32 form used in WARC headers. Every 10 hex digits map to 8 base32 digits."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET
    )


def _build_record_id(id_col: str) -> Column:
    return concat(lit("<urn:page:"), col(id_col).cast("string"), lit(">"))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `write_warc`. Any other record id yields null."""
    return regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id` of each duplicate payload with `refers_to`, the largest id that has the same payload."""
    large_pages = pages.where(octet_length("html") >= min_bytes)
    digests = checkpoint(
        large_pages.selectExpr("page_id", "unhex(sha2(html, 256)) as digest")
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("size")
    )
    duplicates = salted_join(
        digests, checkpoint(groups.where("size > 1")), "digest", "size", by="page_id"
    )
    return duplicates.where("page_id != refers_to").select("page_id", "refers_to")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a new directory. Each task commits one archive.

    Among pages with identical html of at least `min_revisit_bytes` in UTF-8, the largest `page_id` is written as a
    response record and the rest as revisit records without a payload. Records are dated `captured_at` (default: now).

    Null html is treated as empty, and html is never truncated. A page without a URL gets a URI built from its id, and
    line breaks and spaces in URLs are percent-encoded. Rows are deduplicated by id, and rows with a null id are
    dropped. Empty input produces a directory with no records. Other columns are ignored.
    """
    pages = deduplicate_by_id(pages, "page_id").select(
        "page_id", "url", coalesce_to_empty("html").alias("html")
    )
    pages = join_by_id(
        pages, _find_duplicate_payloads(pages, min_revisit_bytes), "left", key="page_id"
    )
    is_revisit = col("refers_to").isNotNull()
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block = concat(
        format_string(http_template, octet_length("html")),
        when(is_revisit, "").otherwise(col("html")),
    )
    url = reduce(
        lambda acc, c: replace(acc, lit(c), lit(f"%{ord(c):02X}")),
        " \t\r\n",
        col("url"),
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": when(col("url") != "", url).otherwise(
            btrim(_build_record_id("page_id"), lit("<>"))
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _build_record_id("refers_to"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("block").cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    record = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), "block")
    records = pages.withColumns({"sha1": F.sha1("html"), "block": block}).select(
        record.alias("record")
    )
    records.write.text(output_dir, lineSep=HEADER_TERMINATOR.decode())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _find_candidates(
    access: ObjectStoreConfig, ranges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record's `offset` and `successor`, the offset where its chain leaves the range or ends.

    Pointer jumping is done within each range first, so the distributed phase has one hop per range, not per record.
    """
    for file, start, end in _iter_rows(ranges):
        if hops := open_range(file, start, end, access).hops():
            offsets, successors = np.array(hops).T + start
            next_indices = np.searchsorted(offsets, successors) % len(hops)
            pointers = np.where(
                offsets[next_indices] == successors, next_indices, np.arange(len(hops))
            )
            while (pointers[pointers] != pointers).any():
                pointers = pointers[pointers]
            yield pa.record_batch(
                {
                    "file": [file] * len(hops),
                    "offset": offsets,
                    "successor": successors[pointers],
                }
            )


def _find_reachable_offsets(
    starts: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Return the offsets reachable from `starts`. Each pointer-jumping pass doubles the known chain and jump length."""
    join_keys = ["file", "offset"]

    def select_successors(edges: DataFrame) -> DataFrame:
        return edges.selectExpr("file", "successor as offset")

    reachable, edges = starts, candidates.join(
        starts.union(select_successors(candidates)).distinct(), join_keys, "left_semi"
    )
    for _ in range(max_hops.bit_length()):
        edges = checkpoint(edges)
        reachable = checkpoint(
            reachable.union(
                select_successors(edges.join(reachable, join_keys, "left_semi"))
            )
        )
        next_edges = edges.toDF("file", "successor", "further")
        edges = edges.join(next_edges, ["file", "successor"]).selectExpr(
            *join_keys, "further as successor"
        )
    return reachable


def _fields(header: bytes) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, value in HEADER_FIELD_PATTERN.findall(header.decode(errors="replace"))
    }


def _read_records(
    file: str, start: int, end: int, access: ObjectStoreConfig
) -> Iterator[tuple]:
    """Yield records from a verified offset, stopping before the first one that starts at or after `end`."""
    archive = open_range(file, start, end, access)
    pos = 0
    while pos < end - start:
        record = archive.record_at(pos)
        if not record:
            raise ValueError(
                f"{file} has no complete WARC record at byte {start + pos}"
            )
        headers = _fields(record.header)
        http_header = b""
        payload = record.block
        if headers.get("content-type", "").startswith("application/http"):
            http_header, _, payload = payload.partition(HEADER_TERMINATOR)
        yield file, start + pos, headers, _fields(http_header), payload
        pos = record.successor


def read_warc(spark: SparkSession, path: str, range_bytes: int = 8 << 20) -> DataFrame:
    """Read the archives under `path` as one row per record: `file`, `offset`, `headers`, `http_headers`, `payload`.

    Header names are lower-cased. The payload is the record's block with any HTTP header removed. Regardless of file
    size, a task buffers only one range of `range_bytes` plus the remainder of its last record. Tasks open files with
    the session's settings for their URI scheme (see `ObjectStoreConfig`). A file named `*.gz` must have one gzip member
    per record, and its offsets refer to those members.

    Records nested in payloads are not returned. Empty files yield no records. A truncated or corrupt archive raises an
    error with the file name and byte offset, because later records cannot be distinguished from payload.
    """
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    access = ObjectStoreConfig.of(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            yield pa.record_batch(
                [*map(list, zip(*_read_records(*split, access)))], schema=schema
            )

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    starts_expr = f"explode(sequence(0L, length - 1, {range_bytes}L)) as start"
    ranges = files.selectExpr("_metadata.file_path as file", "length", starts_expr)
    ranges = checkpoint(
        ranges.selectExpr(
            "file", "start", f"least(start + {range_bytes}, length) as end"
        )
    )
    num_ranges, max_start = ranges.selectExpr(
        "count(*)", "coalesce(max(start), 0)"
    ).first()
    num_partitions = max(
        1,
        min(num_ranges, 2 * get_parallelism(spark)),
        math.ceil(num_ranges / RANGES_PER_TASK),
    )

    candidates = ranges.repartition(num_partitions).mapInArrow(
        partial(_find_candidates, access), CANDIDATE_SCHEMA
    )
    file_starts = ranges.where("start = 0").selectExpr("file", "start as offset")
    reachable = _find_reachable_offsets(
        file_starts, checkpoint(candidates), max_start // range_bytes
    )
    splits = reachable.withColumn(
        "start", expr(f"offset - offset % {range_bytes}")
    ).join(ranges, ["file", "start"])
    splits = splits.where("offset < end").select("file", "offset", "end")
    return splits.repartition(num_partitions).mapInArrow(read_partition, RECORD_SCHEMA)
