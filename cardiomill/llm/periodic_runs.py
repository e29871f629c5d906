"""Detect consecutively repeated phrases (periodic runs) using the dictionary of basic factors.

The dictionary (Karp, Miller and Rosenberg 1972) assigns equal ids to equal factors of 1, 2, 4 … words, deriving each
id from the ids of its halves. The occurrences of a factor within a window of twice its length form an arithmetic
progression, whose step is the factor's smallest period. The gap to a factor's next occurrence is therefore a candidate
period whenever it is no longer than the factor, and candidates at adjacent words merge into a maximal run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, struct

from cardiomill.llm.corpus import apply_chunk_udf

MIN_WORDS = 6
MIN_REPEATS = 4
MAX_REPEATED_FRACTION = 0.2
REPETITION_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _iter_basic_factors(
    symbols: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each power-of-two length, the factor start positions, and the gaps to their next occurrences (0 if none).

    A unique factor cannot be half of a repeated one, so it is pruned from the dictionary. In prose, nearly all factors
    are pruned after three levels.
    """
    length = 1
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions):
        order = keys.argsort(kind="stable")
        sorted_positions = positions[order]
        equals_next = np.diff(keys[order]) == 0
        gaps = np.zeros(len(positions), np.int64)
        gaps[order[:-1]] = np.diff(sorted_positions) * equals_next
        yield length, positions, gaps

        equals_prev = np.append(False, equals_next)
        factor_ids = np.zeros(len(symbols) + length, np.int64)
        factor_ids[sorted_positions] = np.cumsum(~equals_prev) * (
            equals_prev | np.append(equals_next, False)
        )
        positions = positions[
            (factor_ids[positions] > 0) & (factor_ids[positions + length] > 0)
        ]
        keys = (
            factor_ids[positions] * (len(symbols) + 1) + factor_ids[positions + length]
        )
        length *= 2


def find_runs(
    symbols: np.ndarray, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> np.ndarray:
    """Return a sequence's maximal runs as (start, length, smallest period) rows, sorted by start and then period.

    Each period is detected only from the shortest factors that cover it, so each run is found once. These factors are
    less than twice as long as the period, so they recur in every run of three or more repeats.
    """
    runs_by_level = [np.empty((0, 3), np.int64)]
    for length, positions, gaps in _iter_basic_factors(symbols):
        is_candidate = (gaps > length // 2) & (gaps <= length)
        starts = positions[is_candidate]
        periods = gaps[is_candidate]
        first_idx = np.flatnonzero(
            (np.diff(starts, prepend=-2) != 1) | (np.diff(periods, prepend=0) != 0)
        )
        extension = np.diff(first_idx, append=len(starts)) - 1
        runs = np.column_stack(
            [
                starts[first_idx],
                periods[first_idx] + length + extension,
                periods[first_idx],
            ]
        )
        runs_by_level.append(
            runs[runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])]
        )
    runs = np.concatenate(runs_by_level)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _encode_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index, a symbol shared only by equal words in that text, and its end byte offset."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    starts, ends = (
        np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2).T
    )
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
        pa.py_buffer(data[~is_whitespace]),
    ]
    word_ids = (
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_indices = np.arange(len(texts)).repeat(
        np.diff(starts.searchsorted(text_starts))
    )
    return (
        text_indices,
        text_indices * len(starts) + word_ids,
        ends - text_starts[text_indices],
    )


def _without(text: bytes, byte_ranges: list[tuple[int, int]]) -> bytes:
    parts, position = [], 0
    for start, end in sorted(byte_ranges):
        parts.append(text[position:start])
        position = max(position, end)
    return b"".join([*parts, text[position:]])


def _find_repetitions(
    min_words: int, min_repeats: int, texts: list[bytes]
) -> list[tuple]:
    """Return (runs, collapsed text) for each text. The collapsed text is None if there are no runs."""
    text_indices, symbols, ends = _encode_words(texts)
    word_offsets = text_indices.searchsorted(np.arange(len(texts)))
    runs = [[] for _ in texts]
    removal_ranges = [[] for _ in texts]
    for start, length, period in find_runs(symbols, min_words, min_repeats).tolist():
        text_idx = text_indices[start]
        runs[text_idx].append((start - word_offsets[text_idx], length, period))
        removal_ranges[text_idx].append(
            (ends[start + period - 1], ends[start + length - 1])
        )
    return [
        (text_runs, _without(text, ranges) if text_runs else None)
        for text, text_runs, ranges in zip(texts, runs, removal_ranges)
    ]


def _build_repetition_column(
    docs: DataFrame, min_words: int, min_repeats: int
) -> Column:
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    repetition = apply_chunk_udf(
        docs.sparkSession,
        partial(_find_repetitions, min_words, min_repeats),
        REPETITION_SCHEMA,
    )
    return struct(
        repetition.runs.alias("runs"),
        coalesce(repetition.collapsed, "text").alias("collapsed"),
    )


def add_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add a `repetition` struct with the `runs` in each row's full `text` and the text `collapsed` to one phrase per run.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span of at least `min_words` words in
    which a phrase of `period` words repeats at least `min_repeats` times. Runs may overlap or nest, and are sorted by
    `start` and then `period`. Collapsing removes every word that lies in any run after that run's first phrase, along
    with the preceding whitespace. All other formatting is preserved.

    Null and blank texts have no runs and are unchanged. A text of n words needs at most log n sorts, regardless of
    period length. Rows are processed independently, without a shuffle, so duplicate rows and null ids pass through, and
    empty input gives empty output. All columns are preserved, except that an existing `repetition` is overwritten.
    """
    return docs.withColumn(
        "repetition", _build_repetition_column(docs, min_words, min_repeats)
    )


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Replace `text` with its collapsed form (see `add_periodic_runs`). Other columns are unchanged."""
    return docs.withColumn(
        "text", _build_repetition_column(docs, min_words, min_repeats).collapsed
    )


def drop_repetitive_documents(
    docs: DataFrame,
    max_share: float = MAX_REPEATED_FRACTION,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Drop rows where collapsing (see `add_periodic_runs`) would remove more than `max_share` of the text's bytes.

    Remaining rows are unchanged, and null and blank texts are kept. Rows are evaluated independently, so duplicates are
    either all kept or all dropped.
    """
    size = octet_length("text")
    collapsed_size = octet_length(
        _build_repetition_column(docs, min_words, min_repeats).collapsed
    )
    return docs.filter(coalesce(size - collapsed_size <= max_share * size, lit(True)))
