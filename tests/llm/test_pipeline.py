from collections import Counter

import corpus_pipeline
from cardiomill.llm.corpus import SCHEMAS
from tests.llm.texts import (
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
)


def write_documents(docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.sparkSession.createDataFrame(
        [(None, None, 1), (1, 1, None)], SCHEMAS["labels"]
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The insult is synthetic test data. It makes the first text the one that both exact and near deduplication would keep.
    text = generate_text(0, 200)
    texts = [
        f"{text}. You idiot",
        text,
        f" {text}",
        mutate_text(text, 0, 2),
        generate_text(1, 100),
        generate_text(2, 100),
        generate_text(3, 100),
    ]
    data_dir = write_documents(documents(spark, texts, ["a"] * 5 + ["b"] * 2), tmp_path)
    pieces = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        for df in stage_dfs
    )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert (filtered_ids, exact_dedup_ids, near_dedup_ids) == (
        [1, 2, 3, 4, 5, 6],
        [2, 3, 4, 5, 6],
        [2, 4, 5, 6],
    )
    assert mixed_ids == [2, 2, 4, 4, 5, 6]
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == mixed_ids


def test_edge_case_rows_and_extra_columns_pass_through_all_stages(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    data_dir = write_documents(docs, tmp_path)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    packed_counts = Counter(row.doc_id for row in docs.filter("start = 0").collect())
    assert packed_counts[6] == packed_counts[7] == 2 and set(packed_counts) == {
        4,
        -5,
        6,
        7,
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_documents(documents(spark, []), tmp_path)
        ).collect()
        == []
    )
