import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardiomill.llm import queries, spelling
from cardiomill.llm.fm_index import BidirectionalFmIndex, build_suffix_array
from cardiomill.llm.spelling import group_spelling_variants, extract_word_occurrences
from tests.llm import plain_texts
from tests.llm.texts import documents, make_edge_case_documents, make_edge_case_rows


def collect_variants(spark, words, **options):
    occurrences_df = spark.createDataFrame([(word,) for word in words], "word string")
    rows = group_spelling_variants(occurrences_df, **options).collect()
    assert len(rows) == len({row.word for row in rows})
    return {*map(tuple, rows)}


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 20))
def test_suffix_array_is_sorted(pattern, repeats):
    text = [*pattern * repeats, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ab\0\U0001f9ec", min_size=1, max_size=5),
        min_size=1,
        max_size=60,
        unique=True,
    )
)
def test_search_schemes_find_each_pair_exactly_once(words):
    halves = [
        (word_id, *span)
        for word_id, n in enumerate(map(len, words))
        for span in ((0, n // 2), (n // 2, n))
    ]
    matches = BidirectionalFmIndex(words).one_error_matches(
        *np.array([half for half in halves if half[1] < half[2]]).T
    )
    neighbours = plain_texts.build_edit_neighbourhoods(words)
    expected = [
        (word, other)
        for word in words
        for other in neighbours[word]
        if len(other) <= len(word)
    ]
    assert sorted((words[a], words[b]) for a, b in matches.T) == sorted(expected)


def test_canonical_form_requires_twice_the_count_and_ties_break_alphabetically(spark):
    # The misspellings are synthetic test data.
    counts = {
        "colour": 24,
        "color": 12,
        "colar": 6,
        "dolar": 3,
        "molar": 5,
        "solar": 6,
        "tiny": 9,
        "colours": 2,
    }
    assert collect_variants(
        spark, [None, *(word for word, count in counts.items() for _ in range(count))]
    ) == {
        ("colour", None, "colour", 24, 1, None),
        ("color", "colour", "colour", 12, 2, 24),
        ("colar", "color", "colour", 6, 4, 12),
        ("dolar", "colar", "colour", 3, 3, 6),
        ("molar", None, "molar", 5, 3, None),
        ("solar", None, "solar", 6, 3, None),
    }


def test_skewed_blocks_are_split_without_losing_neighbours(like_a_cluster):
    rng = random.Random(0)
    stems = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(1500)]
    words = [rng.choice(["", "anticounter", "anticounter"]) + stem for stem in stems]
    options = {"min_letters": 1, "min_count": 1}
    expected = plain_texts.find_spelling_variants(words, **options)
    assert (
        collect_variants(like_a_cluster, words, letters_per_index=400, **options)
        == expected
    )
    vocab_df = like_a_cluster.createDataFrame(
        [(word, 1) for word in set(words)], "word string, n long"
    )
    assert (
        max(
            block_size
            for _, block_size in spelling._add_blocking_keys(vocab_df, 400)
            .groupBy("key")
            .sum("size")
            .collect()
        )
        <= 400
    )


def test_handles_very_long_words(spark):
    word = "a" * 600 + "b" + "a" * 400
    words = [word] * 8 + [word[1:], word.replace("b", "c")] * 3
    assert collect_variants(spark, words) == plain_texts.find_spelling_variants(words)


def test_only_ascii_letters_are_lowercased(spark):
    words_df = extract_word_occurrences(
        documents(spark, ["ÉCOLE d'Été, x2Y ßİZ", None, ""], partitions=1)
    )
    assert [row.word for row in words_df.collect()] == [
        "École",
        "d",
        "Été",
        "x",
        "y",
        "ß",
        "z",
    ]


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark).selectExpr("*", "'extra' as word")
    words = [
        word
        for _, text, *_ in make_edge_case_rows()
        for word in re.findall(spelling.LATIN_WORD_PATTERN, text or "")
    ]
    variants_df = group_spelling_variants(
        extract_word_occurrences(docs).selectExpr("*", "7 as n", "'x' as form")
    )
    assert (
        {*map(tuple, variants_df.collect())}
        == plain_texts.find_spelling_variants(words)
        != set()
    )
    assert (
        group_spelling_variants(
            extract_word_occurrences(docs.filter("false"))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="ratio"):
        group_spelling_variants(extract_word_occurrences(docs), ratio=1)


def test_corpus_variants_match_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.SPELLING_VARIANTS_SQL).fetchall()
    assert (
        sorted(map(tuple, queries.spelling_variants(spark, small).collect()))
        == sorted(expected)
        != []
    )
