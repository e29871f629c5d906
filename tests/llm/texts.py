"""Small synthetic corpora for the tests."""

import random

from cardiomill.llm.corpus import SCHEMAS

LONG_TEXT = " ".join(f"w{i * 7919 % 50021}" for i in range(120_000))
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row rank n slice draw place stratum fraction salt salts key digest size count copies start length ids keys tree "
    "anchor class_id keep_id kept weight target score toxicity fingerprint n_tokens personal_data shard slot"
).split()


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(
        "".join("bcdfghjklm"[int(d)] + "a" for d in str(rng.randrange(vocab_size)))
        for _ in range(num_words)
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def documents(spark, texts, sources=None, partitions=3):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"]).repartition(partitions)


def make_edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, a duplicate text and three identical rows."""
    duplicate_row = (6, generate_text(6, 40), "en", "books", 0)
    return [
        (None, generate_text(0, 30), "en", "web", 0),
        (1, None, None, None, None),
        (2, "", "en", "", 0),
        (3, " \t\n", "en", None, 3),
        (4, LONG_TEXT, "en", "web", 0),
        (-5, "naïve 日本語 \U0001f9ec", "ja", "web", 0),
        *[duplicate_row] * 3,
        (7, generate_text(7, 40), "en", "books", 0),
        (2**62 + 1, generate_text(7, 40), "en", None, 0),
    ]


def make_edge_case_documents(spark):
    df = spark.createDataFrame(make_edge_case_rows(), SCHEMAS["documents"]).repartition(
        3
    )
    return df.selectExpr(
        "*",
        *(f"'extra' as `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"]),
        "map(1, 2) as lookup",
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
