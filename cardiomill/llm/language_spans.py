"""Segment text into language spans using the recurrent network's per-byte predictions.

Each word is scored by summing the language probabilities of its letters. The spans come from the word labelling that
maximises the total score minus a penalty per language switch, so a name or loanword does not start its own span. The
network is trained on monolingual windows, so it may misplace a boundary within the window that contains it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline_outer, transform

from cardiomill.llm.corpus import apply_chunk_udf
from cardiomill.llm.language import UNDETERMINED_LANGUAGE, LanguageModel

SWITCH_PENALTY_LETTERS = 15.0
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, lang: string, score: double, text: string>>"


def viterbi_decode(scores: np.ndarray, switch_cost: float) -> np.ndarray:
    """Return each row's label on the Viterbi path. Ties favour the current label, then the lowest index."""
    totals = np.zeros(scores.shape[1])
    switches = np.empty(scores.shape, bool)
    best_prev_labels = []
    for row, switched in zip(scores, switches):
        best_prev_labels.append(totals.argmax())
        switch_score = totals[best_prev_labels[-1]] - switch_cost
        np.less(totals, switch_score, out=switched)
        totals = np.maximum(totals, switch_score) + row
    labels = np.empty(len(scores), np.intp)
    label = totals.argmax()
    for step in reversed(range(len(scores))):
        labels[step] = label
        label = best_prev_labels[step] if switches[step, label] else label
    return labels


def _merge_adjacent_spans(
    labels: np.ndarray, starts: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge consecutive spans with the same label, summing their scores."""
    run_starts = np.flatnonzero(np.diff(labels, prepend=-1))
    return (
        labels[run_starts],
        starts[run_starts],
        np.add.reduceat(scores, run_starts, dtype=np.float64),
    )


def _detect_spans(
    model: LanguageModel, switch_letters: float, texts: Sequence[bytes]
) -> list[list[tuple]]:
    def segment_text(
        text: bytes, starts: np.ndarray, scores: np.ndarray
    ) -> list[tuple]:
        if not any(map(str.isalpha, decoded := text.decode())):
            return [(0, len(decoded), UNDETERMINED_LANGUAGE, 0.0, decoded)]
        _, starts, scores = _merge_adjacent_spans(scores.argmax(axis=1), starts, scores)
        labels, starts, scores = _merge_adjacent_spans(
            viterbi_decode(scores, switch_letters), starts, scores
        )
        spans, offset = [], 0
        for label, sums, start, end in zip(
            labels, scores, starts, [*starts[1:], len(text)]
        ):
            span_text = text[start:end].decode()
            spans.append(
                (
                    offset,
                    offset + len(span_text),
                    model.languages[label],
                    sums[label] / sums.sum(),
                    span_text,
                )
            )
            offset += len(span_text)
        return spans

    return [
        segment_text(text, *words)
        for text, words in zip(texts, model.word_votes(texts))
    ]


def _build_spans_column(
    docs: DataFrame, model: LanguageModel, switch_letters: float
) -> Column:
    if switch_letters <= 0:
        raise ValueError("switch_letters must be positive")
    return apply_chunk_udf(
        docs.sparkSession, partial(_detect_spans, model, switch_letters), SPANS_SCHEMA
    )


def add_language_spans(
    docs: DataFrame,
    model: LanguageModel,
    switch_letters: float = SWITCH_PENALTY_LETTERS,
) -> DataFrame:
    """Add `language_spans`, an ordered array of (`start`, `end`, `lang`, `score`) covering each row's full `text`.

    Offsets are in code points, and `end` is exclusive. The language switches only before a word whose most likely
    language differs from the previous word's, and only if switching is expected to label more than `switch_letters`
    additional letters correctly. `score` is the language's mean probability over the span's letters.

    Text that is null, empty or has no letters yields a single `und` span with a score of 0. Rows are processed
    independently, without a shuffle, so duplicate rows and null ids pass through, and empty input gives empty output.
    All columns are preserved, except that an existing `language_spans` is overwritten.
    """
    spans = _build_spans_column(docs, model, switch_letters)
    return docs.withColumn(
        "language_spans", transform(spans, lambda span: span.dropFields("text"))
    )


def split_by_language(
    docs: DataFrame,
    model: LanguageModel,
    switch_letters: float = SWITCH_PENALTY_LETTERS,
) -> DataFrame:
    """Return one row per span from `add_language_spans`: `doc_id`, `start`, `end`, `lang`, `score` and the span `text`.

    Concatenating a row's spans in `start` order reconstructs its text. All other columns are ignored.
    """
    return docs.select(
        "doc_id", inline_outer(_build_spans_column(docs, model, switch_letters))
    )
