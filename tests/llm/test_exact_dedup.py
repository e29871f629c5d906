import random

import duckdb
import pytest

from cardiomill import runtime
from cardiomill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cardiomill.llm.hash_index import build_index
from cardiomill.llm.joins import salted_join
from cardiomill.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.texts import (
    LONG_TEXT,
    collect_by_id,
    documents,
    make_edge_case_documents,
)


def test_exact_duplicates_query_matches_duckdb(spark, small):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = conn.sql(EXACT_DUPLICATES_SQL)
        actual = exact_duplicates(spark, small)
        assert actual.columns == expected.columns and sorted(
            actual.collect()
        ) == sorted(expected.fetchall())


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé \t\n\xa0", k=rng.randint(0, 6))) for _ in range(400)
    ]
    normalized = [b"".join(text.encode().split()) for text in texts]
    actual = collect_by_id(find_exact_duplicates(documents(spark, texts)))
    for doc_id, content in enumerate(normalized):
        group = [other_id for other_id in range(400) if normalized[other_id] == content]
        keep_id = min(group, key=lambda other_id: (-len(texts[other_id]), other_id))
        assert (actual[doc_id].keep_id, actual[doc_id].group_size) == (
            keep_id,
            len(group),
        )
        assert actual[doc_id].kept == (keep_id == doc_id)


@pytest.mark.parametrize(("key_bits", "broadcast_rows"), [(62, 1000), (1, 0)])
def test_hash_collisions_are_resolved_by_byte_comparison(
    like_a_cluster, monkeypatch, key_bits, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = [
        "a b",
        "ab",
        "\va\fb\r",
        "a\tb",
        "a\xa0b",
        "AB",
        LONG_TEXT + "x",
        LONG_TEXT + "y",
        *["hot"] * 400,
        "h ot",
    ]
    actual = collect_by_id(
        find_exact_duplicates(documents(like_a_cluster, texts), key_bits=key_bits)
    )
    expected = [*[(2, 4)] * 4, (4, 1), (5, 1), (6, 1), (7, 1), *[(408, 401)] * 401]
    assert [
        (actual[n].keep_id, actual[n].group_size) for n in range(len(texts))
    ] == expected
    assert {n for n in actual if actual[n].kept} == {2, 4, 5, 6, 7, 408}


def test_hash_index_doubles_directory_and_splits_only_overflowing_buckets(
    spark, tmp_path
):
    keys = [0b0000, 0b0001, 0b0010, *[0b1100] * 50]
    index = build_index(
        spark.createDataFrame([(key,) for key in keys], "key long"),
        str(tmp_path),
        4,
        capacity=2,
    )
    slots = sorted(index.directory.select("slot", "bucket", "local_depth").collect())
    assert slots == [
        (0, 0, 3),
        (1, 1, 3),
        (2, 2, 2),
        (3, 2, 2),
        (4, 4, 1),
        (5, 4, 1),
        (6, 4, 1),
        (7, 4, 1),
    ]
    buckets_df = spark.read.parquet(f"{tmp_path}/buckets").select(
        "key", "bucket", "chain_length", "owner"
    )
    assert sorted(buckets_df.collect()) == [
        (0, 0, 1, 0),
        (1, 0, 1, 0),
        (2, 1, 1, 1),
        (12, 4, 50, 4),
    ]


def test_salted_join_distributes_skewed_key(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) as key")
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", "count", by="id"
    )
    sizes = [row["count"] for row in joined_df.groupBy("key", "salt").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 200


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    actual = {
        key: (row.keep_id, row.group_size)
        for key, row in collect_by_id(find_exact_duplicates(docs)).items()
    }
    assert actual == {
        1: (3, 3),
        2: (3, 3),
        3: (3, 3),
        4: (4, 1),
        -5: (-5, 1),
        6: (6, 1),
        7: (7, 2),
        2**62 + 1: (7, 2),
    }
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(collect_by_id(deduped_df)) == {
        3,
        4,
        -5,
        6,
        7,
    }
    assert find_exact_duplicates(docs.limit(0)).collect() == []
