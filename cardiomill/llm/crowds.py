"""Partition a large candidate group of texts without separating similar pairs, in time linear in the word count.

Texts with the same boilerplate often share a subtree of the forest without being similar, and tiled comparison would
check every pair. Prefix filtering (Bayardo, Ma and Srikant 2007) avoids this: at most 1 - threshold of a text's
shingles can be missing from a similar text, so with shingles ordered from rare to common, two similar texts must share
one of their first few. Boilerplate shingles sort last, so they do not connect unrelated texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, explode_outer, expr, row_number

from cardiomill.llm.components import merge_roots
from cardiomill.llm.corpus import iter_text_chunks
from cardiomill.llm.joins import salted_join
from cardiomill.llm.shingles import hash_shingles
from cardiomill.runtime import checkpoint, ship_package


def _build_postings(texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return one row per text and distinct `shingle`.

    `spare` is the number of the text's most frequent shingles that the prefix filter can skip.
    """
    ship_package(texts.sparkSession)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, counts = hash_shingles(chunk["text"], n)
            hash_lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(counts)).astype(np.int32), hashes.view(np.int64)
            )
            yield chunk.drop_columns("text").append_column("hashes", hash_lists)

    max_distance = 1 - Fraction(threshold).limit_denominator()
    max_missing_expr = f"bigint(size(hashes)) * {max_distance.numerator} div {max_distance.denominator} as may_lack"
    shingle_sets = texts.select("doc_id", "text").mapInArrow(
        hash_batches, "doc_id long, hashes array<long>"
    )
    shingle_sets = shingle_sets.selectExpr(
        "doc_id", max_missing_expr, "array_distinct(hashes) as shingles"
    )
    shingle_sets = shingle_sets.selectExpr(
        "doc_id", "int(size(shingles) - may_lack - 1) as spare", "shingles"
    )
    return shingle_sets.select(
        "doc_id", "spare", explode_outer("shingles").alias("shingle")
    )


def partition_by_similarity(texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return `doc_id` and `part`, such that texts whose word `n`-grams meet the Jaccard `threshold` share a `part`.

    `texts` must have one row per `doc_id` and no null `text`. A text that shares none of its prefix shingles cannot
    match any other text and is omitted. Hash collisions can only make a partition larger.
    """
    postings = _build_postings(texts, n, threshold)
    # Shingles that occur in the same set of texts get the same root, so a copied passage yields one edge, not hundreds.
    doc_freqs = postings.groupBy("shingle").agg(
        expr("count(*) as holders"), expr("bit_xor(xxhash64(doc_id)) as root")
    )
    shared_postings = salted_join(
        postings,
        checkpoint(doc_freqs.filter("holders > 1")),
        "shingle",
        "holders",
        by="doc_id",
    )
    freq_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    )
    prefix_edges = (
        shared_postings.withColumn("place", freq_rank)
        .filter("place > spare")
        .selectExpr("doc_id as node", "root")
    )
    return merge_roots(prefix_edges).toDF("doc_id", "part")
