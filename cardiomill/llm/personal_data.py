"""PII detection and redaction using regex patterns with checksum validation, supplemented by a semi-Markov CRF."""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache, lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, when, xxhash64

from cardiomill.llm.corpus import apply_text_udf
from cardiomill.llm.semi_crf import SemiCrf, Span, fit_semi_crf
from cardiomill.llm.span_examples import generate_synthetic_examples
from cardiomill.llm.span_features import extract_digits, is_ip_address, passes_luhn
from cardiomill.llm.span_search import SpanSearch

# Maps each kind to (regex, validator). The email regex consumes every possible local part, and the IP regex never
# starts in the middle of a number. Neither changes the results, but both avoid rescanning long character runs.
PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ip_address),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 16 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


@cache
def default_tagger() -> SemiCrf:
    """Return a tagger trained on the synthetic examples in `span_examples`. The first call takes a few seconds."""
    return fit_semi_crf(generate_synthetic_examples())


def fit_tagger(
    annotated_df: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> SemiCrf:
    """Train a tagger on the synthetic examples plus a seeded sample of at most `max_examples` annotated sentences.

    `annotated_df` must have `text` and `spans`, an array of (`kind`, `start`, `end`) structs. Rows with a null in either
    column are ignored. Custom kinds are detected anywhere in a text, just like the built-in ones.
    """
    sample_df = (
        annotated_df.select("text", "spans")
        .dropna()
        .orderBy(xxhash64(lit(seed), "text"))
        .limit(max_examples)
    )
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample_df.collect()
    ]
    return fit_semi_crf([*generate_synthetic_examples(), *examples], seed=seed)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches of each kind, excluding those that fail validation."""
    # Fast path: every valid match contains a digit or "@".
    if not any(char in text for char in "0123456789@"):
        return []
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@lru_cache(1)
def _get_span_search(tagger: SemiCrf) -> SpanSearch:
    return SpanSearch(tagger)


def find_spans(text: str, tagger: SemiCrf) -> list[tuple[str, int, int, bool]]:
    """Return all regex spans and the tagger spans that do not overlap them, as (kind, start, end, by_pattern)."""
    pattern_spans = find_pattern_spans(text)
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    tagger_spans = [
        span
        for span in _get_span_search(tagger)(text)
        if not any(covered[span.start : span.end])
    ]
    kind_order = [*PII_PATTERNS, *tagger.kinds]
    spans = [
        *((*span, True) for span in pattern_spans),
        *((*span, False) for span in tagger_spans),
    ]
    return sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1]))


def add_personal_data(docs: DataFrame, tagger: SemiCrf | None = None) -> DataFrame:
    """Add a `personal_data` column with the PII spans in the full `text`: `kind`, `start`, `end` and `by_pattern`.

    Offsets are in code points, end exclusive. Regexes detect emails, IP addresses, card numbers and international phone
    numbers, and their spans always take precedence. The tagger adds what they miss, such as spelt-out emails, local
    phone numbers, a card number right after a phone number, IPv6 and street addresses, IBANs, credentials and names
    after a title. Spans are sorted by kind, with the four regex kinds first, and then by start. No shuffle is needed.

    Null and empty texts have no spans. Runtime is linear in the text length. Rows are processed independently, so
    duplicate rows and null ids pass through, and empty input gives empty output. All columns are preserved, except that
    an existing `personal_data` column is overwritten.
    """
    tagger = tagger or default_tagger()

    def detect_pii(text: str) -> list[tuple]:
        return find_spans(text, tagger)

    return docs.withColumn(
        "personal_data",
        apply_text_udf(docs.sparkSession, lambda: detect_pii, SPANS_SCHEMA),
    )


def redact_personal_data(
    docs: DataFrame, kinds: Collection[str] | None = None, tagger: SemiCrf | None = None
) -> DataFrame:
    """Replace the PII spans in `text` with placeholders such as `[EMAIL]`, optionally only for the given `kinds`.

    Spans are detected as in `add_personal_data`. Overlapping spans are merged and use the placeholder of the one that
    starts first. Texts without spans, including null and empty ones, are unchanged. Duplicate rows, null ids and all
    other columns pass through, and empty input gives empty output. An unknown kind raises `ValueError`, since ignoring
    it would leave the data unredacted.
    """
    tagger = tagger or default_tagger()
    known_kinds = {*PII_PATTERNS, *tagger.kinds}
    target_kinds = known_kinds if kinds is None else set(kinds)
    if unknown_kinds := target_kinds - known_kinds:
        raise ValueError(
            f"unknown kinds {sorted(unknown_kinds)}; there are {sorted(known_kinds)}"
        )

    def redact(text: str) -> str:
        spans = sorted(
            (start, end, kind)
            for kind, start, end, _ in find_spans(text, tagger)
            if kind in target_kinds
        )
        parts, cursor = [], 0
        for start, end, kind in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return docs.withColumn(
        "text",
        when(
            isnotnull("text"),
            apply_text_udf(docs.sparkSession, lambda: redact, "string"),
        ),
    )
