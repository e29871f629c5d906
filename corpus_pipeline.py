"""Build packed training sequences from raw documents: toxicity filtering, deduplication, source mixing and packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiomill.llm import stages

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("exact_dedup", stages.remove_exact_duplicates),
    ("near_dedup", stages.remove_near_duplicates),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Return the packed chunks of the documents in `sf_dir`. Each stage writes to a subdirectory of `output_dir`."""
    return stages.run_stages(spark, STAGES, sf_dir, output_dir)
