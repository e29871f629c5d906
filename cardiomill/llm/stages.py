"""Corpus curation stages. Each takes a Spark session, the previous stage's documents and the data directory.

All stages except the last return the retained rows with every column unchanged, regardless of column names. Every stage
handles null, empty and very long texts, nulls in other columns, and empty input, for which it returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardiomill.llm.corpus import (
    make_unique_path,
    read_corpus_table,
    read_vocabulary,
    written,
)
from cardiomill.llm.exact_dedup import drop_exact_duplicates
from cardiomill.llm.jaccard_join import drop_near_duplicates
from cardiomill.llm.mixing import apply_mixture, plan_mixture
from cardiomill.llm.packing import pack_documents
from cardiomill.llm.queries import PACKING_VOCABULARY, train_lexicon
from cardiomill.llm.toxicity import drop_toxic

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scoring 0.7 or more with a lexicon trained on the labels in `data_dir`. Scoring is per row."""
    training_tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_lexicon(*training_tables))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Duplicate rows and rows with null ids are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by a similarity of 0.8 or more. Drop duplicate rows and null ids."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet source targets. Each id counts once; null ids are dropped."""
    return apply_mixture(docs, plan_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates and null ids, and return its chunks with ids and sequence positions."""
    return pack_documents(docs, read_vocabulary(PACKING_VOCABULARY))


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run named stages on the documents in `data_dir`. Each writes a new Parquet table that the next stage reads."""
    output_root = output_dir or make_unique_path(spark, "curation")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = written(stage(spark, docs, data_dir), f"{output_root}/{name}")
    return docs
