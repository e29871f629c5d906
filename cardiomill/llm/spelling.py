"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

Two such words differ in only one position, so they share either their left or their right half. Those halves are the
blocking keys used to partition words across tasks, and each task searches an FM-index of its own words. Keys of skewed
blocks are extended until the blocks are small. Every pair is found and counted in exactly one task, so the pairs are
never materialised as a table.
"""

from __future__ import annotations

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    translate,
    when,
)

from cardiomill.llm.fm_index import BidirectionalFmIndex
from cardiomill.runtime import checkpoint, fits_broadcast, ship_package, get_parallelism

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
LETTERS_PER_INDEX = 1 << 18
SEARCHES_PER_BATCH = 4096
MAX_TASKS = 20_000


def ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only, leaving all other characters unchanged."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return `doc_id` and ASCII-lowercased `word` for every match in the full `text`. Null texts produce no rows."""
    matches = explode(regexp_extract_all("text", lit(pattern), 0))
    return docs.select("doc_id", matches.alias("word")).withColumn(
        "word", ascii_lower(col("word"))
    )


def _bisect_ranges(ranges: DataFrame) -> DataFrame:
    """Halve each range `first:last` in which a word of length `size` may differ, and hash the rest as its `key`."""
    midpoint = "int((first + last) div 2)"
    return (
        ranges.selectExpr(
            "word",
            "n",
            "size",
            f"stack(2, first, {midpoint}, {midpoint}, last) as (first, last)",
        )
        .filter("first < last")
        .withColumn(
            "key",
            expr(
                "xxhash64(size, first, last, left(word, first), right(word, size - last))"
            ),
        )
    )


def _add_blocking_keys(vocabulary: DataFrame, max_letters: int) -> DataFrame:
    """Assign blocking keys so that words at edit distance 1 share a key. `size` is the word's length or one more.

    A block exceeds `max_letters` only if it has at most two words, or if its words differ in a single position, in
    which case the alphabet size bounds their number.
    """
    with_sizes = vocabulary.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) as size"
    )
    keyed_dfs = []
    ranges = with_sizes.selectExpr("*", "0 as first", "size as last")
    is_skewed = expr(f"sum(size) > {max_letters} and count(*) > 2 as crowded")
    while True:
        halves = _bisect_ranges(ranges)
        blocks = halves.filter("last - first > 1").groupBy("key").agg(is_skewed)
        skewed_keys = checkpoint(blocks.filter("crowded").select("key"))
        if skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, keyed_dfs, halves)
        if fits_broadcast(skewed_keys):
            skewed_keys = broadcast(skewed_keys)
        keyed_dfs.append(halves.join(skewed_keys, "key", "left_anti"))
        ranges = checkpoint(halves.join(skewed_keys, "key", "left_semi"))


def _search_shard(rows: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word with a match under this shard's keys."""
    _, block_ids, block_sizes = np.unique(
        rows["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    if not len(rows := rows.filter(block_sizes[block_ids] > 1)):
        return pa.table({})
    words = rows.group_by(["word", "n"], use_threads=False).aggregate([])
    words = words.sort_by([("n", "descending"), ("word", "ascending")])
    index = BidirectionalFmIndex(words["word"].to_pylist())
    lengths = pc.utf8_length(words["word"]).to_numpy()
    query_rows = rows.filter(pc.equal(pc.utf8_length(rows["word"]), rows["size"]))
    queries = np.array(
        [
            pc.index_in(query_rows["word"], words["word"]),
            query_rows["first"],
            query_rows["last"],
        ]
    )
    counts = np.zeros(len(words), np.int64)
    best_ids = np.full(len(words), len(words))
    for start in range(0, len(query_rows), SEARCHES_PER_BATCH):
        pairs = index.one_error_matches(*queries[:, start : start + SEARCHES_PER_BATCH])
        # Equal-length pairs match in both directions. Insertions are found only as deletions from the longer word.
        word_ids, neighbour_ids = np.hstack(
            [pairs, pairs[::-1, lengths[pairs[0]] > lengths[pairs[1]]]]
        )
        np.add.at(counts, word_ids, 1)
        np.minimum.at(best_ids, word_ids, neighbour_ids)
    matched = words.filter(counts > 0)
    best_neighbours = words.take(best_ids[counts > 0])
    columns = [
        matched["word"],
        matched["n"],
        counts[counts > 0],
        best_neighbours["word"],
        best_neighbours["n"],
    ]
    return pa.table(columns, ["word", "n", "n_near", "near", "near_n"])


def find_edit_neighbours(
    vocabulary: DataFrame, letters_per_index: int = LETTERS_PER_INDEX
) -> DataFrame:
    """Count each word's neighbours at edit distance 1 as `n_near`.

    `vocabulary` must be a checkpointed table of distinct `word`s with counts `n`. `near` and `near_n` are the most
    frequent neighbour and its count, with ties broken by code-point order, or null if there is no neighbour.
    """
    spark = vocabulary.sparkSession
    ship_package(spark)
    keyed = _add_blocking_keys(vocabulary, letters_per_index)
    num_shards = max(
        math.ceil((keyed.agg(F.sum("size")).first()[0] or 0) / letters_per_index),
        get_parallelism(spark),
    )
    best_neighbour = expr(
        "min(if(n_near > 0, struct(-near_n, near, near_n), null)) as best"
    )
    return (
        keyed.withColumn("shard", pmod("key", num_shards).cast("int"))
        .repartitionById(min(num_shards, MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(
            _search_shard, "word string, n long, n_near long, near string, near_n long"
        )
        .unionByName(vocabulary.withColumn("n_near", lit(0)), allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best_neighbour)
        .select("word", "n", "n_near", "best.near", "best.near_n")
    )


def _propagate_roots(forms: DataFrame) -> DataFrame:
    """Propagate roots from forms to variants. Counts decrease geometrically along a chain, bounding the iterations.

    Joining on the form rather than the root avoids skew: each join key covers at most one word's neighbours.
    """
    resolved_dfs = [forms.filter("form is null").withColumn("root", col("word"))]
    pending = forms.filter("form is not null")
    while not pending.isEmpty():
        joined = checkpoint(
            pending.join(
                resolved_dfs[-1].selectExpr("word as form", "root").hint("merge"),
                "form",
                "left",
            )
        )
        resolved_dfs.append(joined.filter("root is not null"))
        pending = joined.filter("root is null").drop("root")
    return reduce(DataFrame.unionByName, resolved_dfs)


def group_spelling_variants(
    occurrences: DataFrame,
    min_letters: int = 5,
    min_count: int = 3,
    ratio: int = 2,
    letters_per_index: int = LETTERS_PER_INDEX,
) -> DataFrame:
    """Return one row per distinct `word` with at least `min_letters` code points and `min_count` occurrences (`n`).

    `n_near` counts the words that differ from it by one inserted, deleted or substituted code point. The most frequent
    of them, with ties broken by code-point order, is its `form` if `form_n` is at least `ratio` times `n`; otherwise
    both are null. `root` is the last word in the chain of forms, or the word itself if it has no form.

    Every row of `occurrences` is counted, including duplicates and rows without an id. Null words and all other columns
    are ignored, and empty input gives an empty result. Words may be of any length and script. `letters_per_index`
    controls task size and does not affect the result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or words could be forms of each other")
    words = occurrences.select("word").filter(length("word") >= max(min_letters, 1))
    vocabulary = checkpoint(
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )
    is_variant = col("near_n") >= ratio * col("n")
    forms = find_edit_neighbours(vocabulary, letters_per_index).select(
        "word",
        when(is_variant, col("near")).alias("form"),
        "n",
        "n_near",
        when(is_variant, col("near_n")).alias("form_n"),
    )
    return _propagate_roots(checkpoint(forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
