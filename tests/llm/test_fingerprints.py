import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from cardiomill.llm.fingerprints import POSITION_MASK, OrderMinHash, add_fingerprints
from tests.llm.texts import (
    LONG_TEXT,
    collect_by_id,
    documents,
    mutate_text,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def spark_hash(*values):
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            struct.pack("<Q", value) if isinstance(value, int) else value, state
        )
    return state


def reference_fingerprint(text, sketch):
    words = text.encode().split()
    occurrences = Counter()
    kmers = []
    for position in range(len(words)):
        kmer = spark_hash(*words[position : position + sketch.words]) & ~POSITION_MASK
        occurrence_hash = (
            spark_hash(kmer, struct.pack("<i", occurrences[kmer])) & ~POSITION_MASK
        )
        kmers.append((position, occurrence_hash if occurrences[kmer] else kmer))
        occurrences[kmer] += 1
    slot_hashes = []
    for slot in range(sketch.slots):
        rotation = ((slot << 64) // sketch.slots + (1 << 63)) & ~POSITION_MASK
        ranked = sorted(kmers, key=lambda kmer: (kmer[1] - rotation) % (1 << 64))
        selected = sorted((ranked * sketch.picks)[: sketch.picks])
        slot_hashes.append(f"{spark_hash(*(kmer for _, kmer in selected)) >> 48:04x}")
    return "".join(slot_hashes)


def similarity_to_first(spark, texts, sketch):
    fingerprints_df = add_fingerprints(documents(spark, texts), sketch)
    first = lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    return [
        row[1]
        for row in sorted(
            fingerprints_df.select(
                "doc_id", sketch.likeness(first, col("fingerprint"))
            ).collect()
        )
    ]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(words=1, picks=3, slots=10)]
)
def test_fingerprints_match_reference_implementation(spark, sketch):
    texts = [
        "one",
        "one two",
        "la " * 300,
        generate_text(0, 64, 5),
        generate_text(1, 700),
    ]
    actual = collect_by_id(add_fingerprints(documents(spark, texts), sketch))
    assert [actual[n].fingerprint for n in range(len(texts))] == [
        reference_fingerprint(text, sketch) for text in texts
    ]


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(0, 1000)
    texts = [
        text,
        *(mutate_text(text, 0, num_edits) for num_edits in (10, 100, 300)),
        generate_text(1, 1000),
    ]
    scores = similarity_to_first(spark, texts, OrderMinHash(slots=256))
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[1] > 0.85
        and scores[-1] < 0.01
    )


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = generate_text(0, 1000, 10**9).split()
    texts = [
        " ".join(variant)
        for variant in (words, words[500:] + words[:500], words * 2, words[::-1])
    ]
    scores = similarity_to_first(spark, texts, OrderMinHash(words=1, slots=256))
    assert scores == pytest.approx([1, 0.5, 0.25, 0], abs=0.1)


def test_query_plan_has_no_python_udf_or_shuffle(spark, tiny, capsys):
    add_fingerprints(spark.read.parquet(f"{tiny}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = add_fingerprints(docs).collect()
    actual = {row.doc_id: row.fingerprint for row in rows}
    assert (
        len(rows) == len(make_edge_case_rows()) and [*rows[0].asDict()] == docs.columns
    )
    assert (
        actual[1] == actual[2] == actual[3]
        and actual[7] == actual[2**62 + 1]
        and len(set(actual.values())) == 6
    )
    assert actual[4] == reference_fingerprint(LONG_TEXT, OrderMinHash())
    assert add_fingerprints(docs.limit(0)).collect() == []
