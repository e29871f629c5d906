from collections import Counter

import pyarrow.parquet as pq

from cardiomill.functions.expressions import seeded_hash, uniform
from cardiomill.llm.queries import shard_assignment
from cardiomill.llm.sharding import assign_shards, write_shards
from tests.llm.texts import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
)

SOURCES = ["hot"] * 700 + ["books"] * 200 + [None] * 90 + [""] * 13


def assert_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, i) for s in range(num_shards) for i in range(counts[s])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1


def test_shards_and_their_prefixes_preserve_source_distribution(like_a_cluster):
    rows = assign_shards(
        documents(like_a_cluster, ["x"] * len(SOURCES), SOURCES)
    ).collect()
    assert_balanced_and_contiguous(rows, 8)
    for shard in range(8):
        for prefix_length in (30, 1000):
            counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            )
            assert all(
                abs(counts[s] - n * counts.total() / len(SOURCES)) < 2
                for s, n in Counter(SOURCES).items()
            )


def test_shard_order_matches_reference_interleaving(like_a_cluster):
    docs = documents(like_a_cluster, ["x"] * len(SOURCES), SOURCES)
    hashed_df = docs.selectExpr(
        "*",
        f"{seeded_hash(0, 'doc_id')} draw",
        f"{uniform(0, 'to_json(struct(source))')} phase",
    )
    shuffled, merged = sorted(hashed_df.collect(), key=lambda row: row.draw % 2**64), []
    for source, size in Counter(SOURCES).items():
        source_rows = (row for row in shuffled if row.source == source)
        merged += [
            ((rank + row.phase) / size, row.doc_id)
            for rank, row in enumerate(source_rows)
        ]
    actual = sorted(
        assign_shards(docs).collect(), key=lambda row: (row.shard, row.slot)
    )
    assert [row.doc_id for row in actual] == [doc_id for _, doc_id in sorted(merged)]


def test_slots_for_duplicate_or_null_ids_are_independent_of_input_order(spark):
    rows = [(doc_id, "web", f"text {n}") for doc_id in (None, 7) for n in range(20)]
    schema = "doc_id long, source string, text string"
    forward, backward = (
        assign_shards(spark.createDataFrame(rows[::step], schema)).collect()
        for step in (1, -1)
    )
    assert set(forward) == set(backward)


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    def collect_assignments(session, partitions, seed):
        docs = documents(session, ["x"] * len(SOURCES), SOURCES, partitions)
        return collect_by_id(assign_shards(docs, seed=seed))

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        collect_assignments(spark, 1, 0)
        == collect_assignments(other_session, 5, 0)
        != collect_assignments(spark, 1, 1)
    )


def test_single_row_sources_are_spread_across_shards(spark):
    rows = assign_shards(
        documents(spark, ["x"] * 1200, ["hot"] * 800 + [*map(str, range(400))]), 4
    ).collect()
    assert max(Counter(row.shard for row in rows if row.source != "hot").values()) < 130


def test_partitions_are_balanced_ranges_of_the_merged_order(spark):
    sharded_df = assign_shards(documents(spark, ["x"] * len(SOURCES), SOURCES), 3)
    rows = sorted(
        sharded_df.selectExpr(
            "shard", "slot", "spark_partition_id() as partition"
        ).collect()
    )
    partitions = [row.partition for row in rows]
    assert partitions == sorted(partitions)
    assert all(
        abs(size - len(SOURCES) / 8) < 4 for size in Counter(partitions).values()
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(documents(spark, [*map(str, range(50))]), f"{tmp_path}/shards", 2)
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == [*range(25)]


def test_handles_edge_case_and_empty_tables(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs, 20)
    assert sharded_df.columns == docs.columns and sharded_df.filter(
        "rank = 'extra'"
    ).count() == len(make_edge_case_rows())
    assert_balanced_and_contiguous(sharded_df.collect(), 20)
    assert assign_shards(docs.limit(0)).collect() == []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = {
        row.doc_id: row for row in shard_assignment(spark, str(tmp_path)).collect()
    }
    assert (report[1].size, report[1].text_crc32, report[-5].size, report[1].law) == (
        1,
        0,
        22,
        "rows",
    )
