"""Report queries that run each corpus operator with production settings on the full tables of a data directory.

The `*_SQL` constants are equivalent DuckDB queries, for the results that can be expressed in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    octet_length,
    sha1,
    sha2,
    substring_index,
    transform,
    when,
)

from cardiomill.llm.corpus import (
    make_unique_path,
    read_corpus_table,
    read_vocabulary,
    coalesce_to_empty,
)
from cardiomill.llm.exact_dedup import find_exact_duplicates
from cardiomill.llm.jaccard_join import cluster_near_duplicates
from cardiomill.llm.language import add_language, fit_language_model
from cardiomill.llm.language_spans import split_by_language
from cardiomill.llm.lexicon import Lexicon, learn_lexicon
from cardiomill.llm.mixing import plan_mixture
from cardiomill.llm.packing import pack_documents
from cardiomill.llm.periodic_runs import add_periodic_runs
from cardiomill.llm.personal_data import PII_PATTERNS, add_personal_data
from cardiomill.llm.respelling import normalise_spelling
from cardiomill.llm.sharding import assign_shards
from cardiomill.llm.spelling import group_spelling_variants, extract_word_occurrences
from cardiomill.llm.token_counts import add_token_counts
from cardiomill.llm.toxicity import TOXICITY_THRESHOLD, add_toxicity
from cardiomill.llm.warc import parse_page_id, payload_digest, read_warc, write_warc

PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"

EXACT_DUPLICATES_SQL = r"""
with normalised as (
    select doc_id, length(coalesce(text, '')) as code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as normal
    from documents
), grouped as (
    select doc_id, normal, count(*) over (partition by normal) as group_size,
           first_value(doc_id) over (partition by normal order by code_points desc, doc_id) as keep_id
    from normalised
)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, sha256(normal) as text_sha256 from grouped
"""

SPELLING_VARIANTS_SQL = """
with recursive words as (
    select translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as word, count(*) as n
    from (select unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) as run from documents)
    where length(run) >= 5 group by 1 having count(*) >= 3
), shortened as (
    select word, place, word[:place - 1] || word[place + 1:] as rest
    from (select word, unnest(generate_series(1, length(word))) as place from words)
), pairs as (
    select a.word, b.word as near from shortened a join shortened b using (place, rest) where a.word != b.word
    union select word, rest from shortened where rest in (select word from words)
    union select rest, word from shortened where rest in (select word from words)
), nearest as (
    select pairs.word, count(*) as n_near, first(near order by n desc, near) as near, max(n) as near_n
    from pairs join words on near = words.word group by 1
), forms as (
    select word, if(near_n >= 2 * n, near, null) as form, n, coalesce(n_near, 0) as n_near,
           if(near_n >= 2 * n, near_n, null) as form_n
    from words left join nearest using (word)
), roots as (
    select word, word as root from forms where form is null
    union all select forms.word, root from forms join roots on form = roots.word
)
select word, form, root, n, n_near, form_n from forms join roots using (word)
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def train_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Train a lexicon on the labelled documents, holding out a third of them by id."""
    return learn_lexicon(docs, labels.filter(f"not {HOLDOUT_CONDITION}"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, its `predicted` label, and whether it was `held_out` from training."""
    docs = _read_documents(spark, data_dir)
    return add_toxicity(
        docs, train_lexicon(docs, read_corpus_table(spark, data_dir, "labels"))
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} as held_out",
        "toxicity.score",
        f"int(toxicity.score >= {TOXICITY_THRESHOLD}D) as predicted",
        "size(toxicity.clauses) as n_clauses",
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's `shard`, `slot`, `size` and checksum. `law` names the balancing criterion: row count."""
    sized_df = _read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(coalesce_to_empty()).cast("long") + 1).alias("size"),
        crc32(coalesce_to_empty()).alias("text_crc32"),
    )
    return assign_shards(sized_df, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at Jaccard threshold 0.8 on five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII `spans`, plus per-kind counts and a digest of the regex matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_spans = F.filter("personal_data", lambda span: span.by_pattern)
    count_exprs = (
        f"bigint(size(filter(personal_data, s -> s.by_pattern and s.kind = '{k}'))) as n_{k}"
        for k in PII_PATTERNS
    )
    return add_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document and the size of each document's exact-duplicate group, ignoring whitespace."""
    groups_df = find_exact_duplicates(_read_documents(spark, data_dir))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory `archive_dir`, read them back, and summarise each record.

    Response records get their size and digest from the payload. Revisit records have none, so their headers are used.
    """
    output_dir = archive_dir or make_unique_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    header_size = col("http_headers")["content-length"].cast("long")
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return (
        read_warc(spark, output_dir)
        .withColumn("sha1", sha1("payload"))
        .select(
            parse_page_id(headers["warc-record-id"]).alias("page_id"),
            when(is_revisit, header_size)
            .otherwise(octet_length("payload"))
            .alias("payload_bytes"),
            when(is_revisit, header_digest)
            .otherwise(payload_digest(col("sha1")))
            .alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    chunks_df = pack_documents(
        _read_documents(spark, data_dir),
        read_vocabulary(PACKING_VOCABULARY, tokenizer_dir),
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the context length `limit`."""
    counts_df = add_token_counts(
        _read_documents(spark, data_dir),
        read_vocabulary(COUNTING_VOCABULARY, tokenizer_dir),
    )
    n_bytes = octet_length(coalesce_to_empty()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mixture of 150% of the corpus, cycling source weights 3, 1, 2."""
    return plan_mixture(_read_documents(spark, data_dir))


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `runs` of a repeated phrase, and its text with each run `collapsed` to one occurrence."""
    return add_periodic_runs(_read_documents(spark, data_dir)).select(
        "doc_id", "repetition.*"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with its more frequent `form` at edit distance 1 and the `root` of its variant group."""
    return group_spelling_variants(
        extract_word_occurrences(_read_documents(spark, data_dir))
    )


def respelt_documents(spark: SparkSession, data_dir: str, ratio: int = 50) -> DataFrame:
    """Correct likely typos in the documents: words one edit away from a word at least `ratio` times as frequent."""
    docs = _read_documents(spark, data_dir)
    return normalise_spelling(
        docs,
        group_spelling_variants(
            extract_word_occurrences(docs), min_count=1, ratio=ratio
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on the labels. A fifth of them are `held_out` by id."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 5 = 0")
    )
    predictions_df = add_language(docs, fit_language_model(docs.filter("not held_out")))
    return predictions_df.selectExpr(
        "doc_id", "held_out", "language.lang as lang_pred", "language.score"
    )


def language_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into monolingual passages, using a network trained on the documents' labels."""
    docs = _read_documents(spark, data_dir)
    return split_by_language(docs, fit_language_model(docs))
