import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cardiomill.llm import jaccard_join
from cardiomill.llm.components import merge_roots
from cardiomill.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from cardiomill.llm.lsh_forest import LshForest
from cardiomill.llm.queries import near_duplicates
from cardiomill.llm.shingles import hash_shingles
from tests.llm.texts import (
    LONG_TEXT,
    collect_by_id,
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_input_rows


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def brute_force_edges(texts):
    shingle_sets, edges = [*map(shingles, texts)], {}
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (
            union := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            edges[a, b] = overlap / union
    return edges


def components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def assert_clusters_match(clusters_df, texts):
    edges = brute_force_edges(texts)
    degrees = np.bincount(np.ravel([*edges]), minlength=len(texts))
    assert sorted(clusters_df.collect()) == [
        *zip(range(len(texts)), components(len(texts), edges), degrees)
    ]


@pytest.fixture(scope="module")
def crowd():
    """Return texts with near duplicates above and below the threshold, a transitive chain, exact duplicates,
    shared boilerplate, and a pair with a Jaccard similarity of exactly 0.8."""
    base = generate_text(0, 200)
    boilerplate = generate_text(1, 60)
    chain_words = generate_text(2, 400).split()
    return [
        *(mutate_text(base, n, 1 + n % 4) for n in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *[base] * 150,
        *(f"{boilerplate} {generate_text(100 + n, 1 + n)}" for n in range(40)),
        "a b c d e f g h",
        "A  b c d e f g h\ni",
    ]


def test_clusters_and_degrees_match_brute_force_across_tiles(like_a_cluster, crowd):
    assert_clusters_match(
        cluster_near_duplicates(documents(like_a_cluster, crowd), texts_per_block=16),
        crowd,
    )


def test_keeps_one_document_per_cluster(spark, crowd):
    deduped_df = drop_near_duplicates(documents(spark, crowd), texts_per_block=16)
    assert set(collect_by_id(deduped_df)) == set(
        components(len(crowd), brute_force_edges(crowd))
    )


@pytest.mark.parametrize("size", [200, 400])
def test_templated_documents_mostly_skip_tiled_comparison(spark, monkeypatch, size):
    tile_row_counts = []
    original_tiles = jaccard_join._SimilaritySelfJoin._tiles

    def spy_tiles(*args):
        grouped = original_tiles(*args)
        tile_row_counts.append(sum(row["count"] for row in grouped.count().collect()))
        return grouped

    monkeypatch.setattr(jaccard_join._SimilaritySelfJoin, "_tiles", spy_tiles)
    texts = [mutate_text(generate_text(0, 200), n, 2) for n in range(size)]
    assert_clusters_match(
        cluster_near_duplicates(documents(spark, texts), texts_per_block=32), texts
    )
    assert sum(tile_row_counts) < size


def test_near_identical_documents_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("a tile was verified")

    monkeypatch.setattr(jaccard_join, "_links", fail_if_called)
    actual = cluster_near_duplicates(
        documents(spark, [generate_text(0, 300) + " " * n for n in range(100)]),
        texts_per_block=8,
    )
    assert sorted(actual.collect()) == [(n, 0, 99) for n in range(100)]


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, crowd):
    first_ids = {crowd.index(text) for text in crowd}
    expected = {
        pair: similarity
        for pair, similarity in brute_force_edges(crowd).items()
        if first_ids.issuperset(pair)
    }
    assert expected[len(crowd) - 2, len(crowd) - 1] == 0.8
    actual = find_similar_pairs(documents(spark, crowd), texts_per_block=25).collect()
    assert sorted(actual) == [
        (*pair, similarity) for pair, similarity in sorted(expected.items())
    ]


def test_near_duplicates_query_matches_brute_force(spark, small):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(small, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert_clusters_match(near_duplicates(spark, small), texts)


@pytest.mark.parametrize(("recall", "shortest"), [(0.9, 8), (0.999, 6), (0.9999, 5)])
def test_lsh_prefixes_shorten_to_meet_target_recall_at_threshold(recall, shortest):
    forest = LshForest(recall=recall)
    word_lists = [generate_text(n, 54, 10**6).split() for n in range(1000)]
    texts = pa.array(
        [" ".join(part) for words in word_lists for part in (words[:-5], words[5:])]
    )
    collision_trees = forest.meeting_trees(
        forest.keys(*hash_shingles(texts, 5)), np.eye(len(texts), k=1, dtype=bool)
    )
    assert (
        min(forest.depths()) == shortest
        and (collision_trees.diagonal(1)[1::2] < 0).all()
    )
    assert (
        np.mean(collision_trees.diagonal(1)[::2] >= 0)
        >= forest.recall_at(shortest) - 0.01
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)


def test_merges_connected_components_across_tasks(spark):
    nodes = random.Random(0).sample(range(120), 120)
    edges = [*zip(nodes[:79], nodes[1:80]), *((nodes[80], leaf) for leaf in nodes[81:])]
    roots_df = spark.createDataFrame(
        [(node, min(edge)) for edge in edges for node in edge], "node long, root long"
    )
    assert sorted(merge_roots(roots_df, edges_per_task=20).collect()) == [
        *enumerate(components(120, edges))
    ]


def test_long_texts_are_compared_without_truncation(spark):
    same_prefix_text = f"{LONG_TEXT[: len(LONG_TEXT) // 4]} {generate_text(0, 30_000)}"
    actual = cluster_near_duplicates(
        documents(spark, [LONG_TEXT, mutate_text(LONG_TEXT, 0, 50), same_prefix_text])
    )
    assert sorted(actual.collect()) == [(0, 0, 1), (1, 0, 1), (2, 2, 0)]


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    actual = {
        key: (row.class_id, row.n_links)
        for key, row in collect_by_id(cluster_near_duplicates(docs)).items()
    }
    assert actual == {
        1: (1, 2),
        2: (1, 2),
        3: (1, 2),
        4: (4, 0),
        -5: (-5, 0),
        6: (6, 0),
        7: (7, 1),
        2**62 + 1: (7, 1),
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(collect_by_id(deduped_df)) == {
        1,
        4,
        -5,
        6,
        7,
    }
    assert cluster_near_duplicates(docs.limit(0)).collect() == []
