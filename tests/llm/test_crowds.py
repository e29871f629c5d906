from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from cardiomill.llm import jaccard_join
from cardiomill.llm.crowds import partition_by_similarity
from tests.llm.texts import collect_by_id, documents, mutate_text, generate_text

BOILERPLATE_PASSAGE = generate_text(0, 120)


def links(texts):
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    ]
    pairs = combinations(range(len(texts)), 2)
    return [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]


def make_boilerplate_corpus():
    """Build texts that share only boilerplate, near duplicates of ten of them, and twelve that are mostly boilerplate."""
    distinct_texts = [
        f"{BOILERPLATE_PASSAGE} {generate_text(n, 45)}" for n in range(1, 301)
    ]
    near_duplicates = [
        mutate_text(text, n, 1) for n, text in enumerate(distinct_texts[:10])
    ]
    return [
        *distinct_texts,
        *near_duplicates,
        *(f"{BOILERPLATE_PASSAGE} {generate_text(-n - 1000, n)}" for n in range(12)),
    ]


def test_partitioning_colocates_similar_pairs_and_ignores_shared_boilerplate(
    like_a_cluster,
):
    # Sharing 40 of 50 shingles is exactly at the threshold: the longer text has the most unshared shingles allowed.
    threshold_text = generate_text(900, 54)
    texts = [
        *make_boilerplate_corpus(),
        threshold_text,
        " ".join(threshold_text.split()[:44]),
        "",
        " ",
        "la " * 50,
        "la " * 9,
    ]
    partitions = collect_by_id(
        partition_by_similarity(documents(like_a_cluster, texts), 5, 0.8)
    )
    expected_pairs = links(texts)
    assert {(322, 323), (324, 325), (326, 327)} < set(expected_pairs)
    assert all(partitions[a].part == partitions[b].part for a, b in expected_pairs)
    assert set(partitions) == {n for pair in expected_pairs for n in pair}
    assert max(Counter(row.part for row in partitions.values()).values()) == 12


def test_splitting_large_group_preserves_pairs_and_reduces_tile_replication(
    spark, monkeypatch
):
    tile_row_counts = []
    original_tiles = jaccard_join._SimilaritySelfJoin._tiles

    def spy_tiles(*args):
        grouped = original_tiles(*args)
        tile_row_counts.append(grouped.count().agg(F.sum("count")).first()[0])
        return grouped

    monkeypatch.setattr(jaccard_join._SimilaritySelfJoin, "_tiles", spy_tiles)
    texts = make_boilerplate_corpus()
    actual = collect_by_id(
        jaccard_join.cluster_near_duplicates(documents(spark, texts), texts_per_block=4)
    )
    degrees = Counter(n for pair in links(texts) for n in pair)
    assert {n: row.n_links for n, row in actual.items()} == {
        n: degrees[n] for n in range(len(texts))
    }
    assert [actual[n].class_id for n in range(len(texts))] == [
        *range(300),
        *range(10),
        *[310] * 12,
    ]

    monkeypatch.setattr(jaccard_join, "BLOCKS_BEFORE_SPLIT", len(texts))
    assert (
        collect_by_id(
            jaccard_join.cluster_near_duplicates(
                documents(spark, texts), texts_per_block=4
            )
        )
        == actual
    )
    assert 10 * tile_row_counts[0] < tile_row_counts[1]
