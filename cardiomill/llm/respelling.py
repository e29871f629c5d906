"""Spelling normalisation: replace each spelling variant with the root (canonical form) of its group.

The variants table grows with the corpus, so it is never broadcast. Word occurrences are prefiltered with a Bloom filter
of the variants, and only the remaining candidates are shuffled for the join with their roots, with frequent words
salted to avoid skew. The replacements are then joined back to each text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    left,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cardiomill.llm.joins import salted_join
from cardiomill.llm.spelling import LATIN_WORD_PATTERN, ascii_lower
from cardiomill.operators.key_filter import bloom_semi_join, bloom_anti_join
from cardiomill.runtime import checkpoint


def _match_case(original: Column, root: Column) -> Column:
    def ascii_upper(word: Column) -> Column:
        return translate(word, string.ascii_lowercase, string.ascii_uppercase)

    capitalised = concat(ascii_upper(left(root, lit(1))), substr(root, lit(2)))
    is_all_caps = original.rlike("[A-Z]{2}") & ~original.rlike("[a-z]")
    return (
        when(is_all_caps, ascii_upper(root))
        .when(original.rlike("^[A-Z]"), capitalised)
        .otherwise(root)
    )


def _find_replacements(
    keyed_df: DataFrame, roots_df: DataFrame, pattern: str
) -> DataFrame:
    """Return the `key` of each text that contains variants, with `changes`: an array of (word index, replacement)."""
    matches = regexp_extract_all("row.text", lit(pattern), 0)
    # Put the key inside the array. As a sibling column, the generated code would rehash the full text for every word.
    indexed_words = transform(
        matches,
        lambda word, index: struct("key", index.alias("place"), word.alias("written")),
    )
    words_df = keyed_df.select(inline(indexed_words)).withColumn(
        "word", ascii_lower(col("written"))
    )
    candidates_df = checkpoint(
        bloom_semi_join(words_df, roots_df.select("word")).distinct()
    )
    counts_df = checkpoint(
        candidates_df.groupBy("word").count().join(roots_df.hint("merge"), "word")
    )
    change = struct("place", _match_case(col("written"), col("root")).alias("word"))
    joined_df = salted_join(
        candidates_df.withColumn("spot", xxhash64("key", "place")),
        counts_df,
        "word",
        "count",
        by="spot",
    )
    return checkpoint(
        joined_df.groupBy("key").agg(collect_list(change).alias("changes"))
    )


def _apply_replacements(text: Column, changes: Column, pattern: str) -> Column:
    """Apply `changes` to `text`. Each replacement sorts just before its original word, avoiding per-word lookups."""

    def make_entry(index: Column, is_old: bool, word: Column) -> Column:
        return struct(
            index.alias("place"), lit(is_old).alias("is_old"), word.alias("word")
        )

    def first_word_per_index(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: ~entry.place.eqNullSafe(get(entries, i - 1).place)
        ).word

    old = transform(
        regexp_extract_all(text, lit(pattern), 0),
        lambda word, index: make_entry(index, True, word),
    )
    new = transform(
        changes, lambda change: make_entry(change.place, False, change.word)
    )
    words = transform(array(sort_array(concat(old, new))), first_word_per_index)[0]
    return array_join(
        zip_with(
            split(text, pattern), words, lambda sep, word: concat_ws("", sep, word)
        ),
        "",
    )


def normalise_spelling(
    docs: DataFrame, variants_df: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Replace each word in `text` that matches a `word` in `variants_df` with its `root`.

    `variants_df` is the output of `group_spelling_variants`, on this corpus or another. A rare but valid word that is
    one edit from a frequent word also counts as a variant, so filter the table first, for example by `form_n / n`. If a
    word is listed more than once, the first root in code-point order is used; rows with a null word or root are ignored.
    `pattern` must be the regex used to extract the words, and must not match the empty string.

    Replacements preserve the ASCII casing of capitalised and all-caps words. The text between words, null and empty
    texts, and all other columns are unchanged. Texts may be of any length. Duplicate rows and rows with a null id are
    rewritten like any other, and empty input gives empty output.
    """
    roots_df = checkpoint(
        variants_df.filter("word != root")
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    join_key = expr("unhex(sha2(concat_ws(':', xxhash64(doc_id), text), 256))")
    keyed_df = docs.select(join_key.alias("key"), struct("*").alias("row"))
    changes_df = _find_replacements(keyed_df, roots_df, pattern)
    text = col("row.text")
    new_text = when(col("changes").isNull(), text).otherwise(
        _apply_replacements(text, col("changes"), pattern)
    )
    candidates_df = bloom_semi_join(keyed_df, changes_df.select("key")).join(
        changes_df.hint("merge"), "key", "left"
    )
    unchanged_df = bloom_anti_join(keyed_df, changes_df.select("key")).select("row")
    return unchanged_df.union(
        candidates_df.select(col("row").withField("text", new_text))
    ).select("row.*")
