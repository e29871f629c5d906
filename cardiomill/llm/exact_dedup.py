"""Whitespace-insensitive exact deduplication using an extendible hash index. No Python runs on executors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    replace,
    struct,
)

from cardiomill.llm.corpus import (
    make_unique_path,
    deduplicate_by_id,
    coalesce_to_empty,
    written,
)
from cardiomill.llm.hash_index import ExtendibleHashIndex, build_index
from cardiomill.llm.joins import join_by_id, salted_join, exclude_documents

WHITESPACE = " \t\n\v\f\r"


def _normalised_text_bytes() -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, coalesce_to_empty()
    ).cast("binary")


def _resolve_hash_collisions(
    docs: DataFrame, entries: DataFrame, index: ExtendibleHashIndex, index_path: str
) -> DataFrame:
    """Return `keep_id` and `group_size` for documents that share a hash key, by comparing their normalised bytes.

    To limit skew, long collision chains are salted and pre-aggregated to one row per salt and distinct text. The
    partition that owns the key range compares only those rows, so it never receives every copy of a text.
    """
    shared_keys = index.buckets.filter("chain_length > 1")
    collisions = salted_join(
        entries.select("doc_id", "key"), shared_keys, "key", "chain_length", by="doc_id"
    )
    sort_key = struct((-length(coalesce_to_empty())).alias("brevity"), "doc_id")
    partial_groups = (
        join_by_id(docs, collisions.select("doc_id", "owner", "key", "salt"))
        .groupBy("key", "salt", "owner", _normalised_text_bytes().alias("bytes"))
        .agg(
            F.min(sort_key).alias("claim"),
            count("*").alias("copies"),
            collect_list("doc_id").alias("members"),
        )
    )
    partial_groups = written(
        partial_groups.withColumn("link", col("claim.doc_id")), f"{index_path}/chains"
    )
    window = Window.partitionBy("key", "owner", "bytes")
    groups = partial_groups.drop("members").repartitionById(index.owners, "owner")
    groups = groups.select(
        "link",
        F.min("claim").over(window)["doc_id"].alias("keep_id"),
        F.sum("copies").over(window).alias("group_size"),
    )
    resolved = partial_groups.select("link", "members").join(groups, "link")
    return resolved.select(explode("members").alias("doc_id"), "keep_id", "group_size")


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_capacity: int = 2048,
    key_bits: int = 62,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` (SHA-256 of the normalised text) per document.

    Texts are duplicates if their bytes match after removing ASCII whitespace. In each duplicate group, the text with
    the most code points is kept, with ties broken by smallest `doc_id`. The index is written to the new directory
    `index_dir`, which defaults to a path in the shared directory. Index keys are `key_bits`-bit hashes; fewer bits
    produce longer collision chains but the same result. A text is read a second time only if its key is shared.

    Null, empty and whitespace-only texts are duplicates of each other. Texts are compared in full, whatever their
    length. Rows are deduplicated by id, and rows with a null id are dropped. Empty input produces empty output. Other
    columns are ignored.
    """
    if not 1 <= key_bits <= 62 or bucket_capacity < 2:
        raise ValueError(
            "keys have 1 to 62 bits, and a bucket holds at least 2 of them"
        )
    index_path = index_dir or make_unique_path(docs.sparkSession, "hash-index")
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    entries = docs.select("doc_id", _normalised_text_bytes().alias("bytes")).selectExpr(
        "doc_id",
        f"shiftrightunsigned(xxhash64(bytes), {64 - key_bits}) as key",
        "unhex(sha2(bytes, 256)) as digest",
    )
    entries = written(entries, f"{index_path}/entries")
    index = build_index(entries, index_path, key_bits, bucket_capacity)
    return entries.join(
        _resolve_hash_collisions(docs, entries, index, index_path), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) as keep_id",
        "coalesce(group_size, 1L) as group_size",
        "coalesce(keep_id = doc_id, true) as kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per document kept by `find_exact_duplicates`, preserving all input columns."""
    return exclude_documents(
        deduplicate_by_id(docs), find_exact_duplicates(docs).filter("not kept")
    )
