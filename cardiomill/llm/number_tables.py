"""Group equivalent segments in a long run of numbers so that the tagger scores only one segment per group.

With no letters in or before a segment, its features depend only on its shape, the classes of its two neighbouring
tokens and its checksums. A table has few distinct combinations of these, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from cardiomill.llm.span_features import MAX_TOKENS, Passage, is_ip_address

DIGITS_TO_NINES = str.maketrans("012345678", "9" * 9)
NUMBER_CLASSES = [*b"dnp"]
OPENING_CLASSES = [*b"dnp("]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _luhn_prefix_sums(text: str, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the digit count before each offset, and Luhn prefix sums with either even or odd positions doubled."""
    values = _to_code_points(text) - ord("0")
    is_digit = (values >= 0) & (values <= 9)
    digits = values[is_digit]
    digit_counts = np.append(0, is_digit.cumsum())[offsets]
    terms = np.where(
        np.arange(len(digits)) % 2 == [[0], [1]], 2 * digits - 9 * (digits > 4), digits
    )
    return digit_counts, np.pad(terms.cumsum(axis=1), ((0, 0), (1, 0)))[:, digit_counts]


def find_table_segments(
    passage: Passage, ends: range, is_candidate: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Return segments ending in `ends` that pass `is_candidate`, sorted by end. They and their cues must have no letters."""
    first_token = ends.start - MAX_TOKENS
    boundaries = [token.end() for token in passage.tokens[first_token - 1 : ends.stop]]
    text = passage.tokens[first_token].string[boundaries[0] : boundaries[-1]]
    offsets = np.array(boundaries) - boundaries[0]
    masked_text = text.translate(DIGITS_TO_NINES)
    shape_to_id = {}
    word_spans = zip(
        passage.words[first_token : ends.stop], offsets.tolist(), offsets[1:].tolist()
    )
    token_shapes = (
        (masked_text[start:end], word.count(".") == 3 and is_ip_address(word))
        for word, start, end in word_spans
    )
    token_shapes = np.array(
        [shape_to_id.setdefault(shape, len(shape_to_id)) for shape in token_shapes]
    )
    classes, (digit_counts, luhn_sums) = _to_code_points(
        passage.classes[first_token - 1 : ends.stop]
    ), _luhn_prefix_sums(text, offsets)
    class_ids, end = _numbered(classes), np.array(ends) - first_token
    end = end[np.isin(classes[end], NUMBER_CLASSES)]

    segments, segment_shapes = [], class_ids[end + 1]
    for size in range(1, MAX_TOKENS + 1):
        start = end - size
        segment_shapes = _numbered(
            segment_shapes * len(shape_to_id) + token_shapes[start]
        )
        passes_luhn = (
            luhn_sums[digit_counts[end] % 2, end]
            - luhn_sums[digit_counts[end] % 2, start]
        ) % 10 == 0
        is_valid_start = np.isin(classes[start + 1], OPENING_CLASSES)
        keys, starts = (
            (segment_shapes * len(classes) + class_ids[start]) * 2 + passes_luhn
        )[is_valid_start], start[is_valid_start] + first_token
        _, representatives, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        group_passes = np.array(
            [
                is_candidate(index, index + size)
                for index in starts[representatives].tolist()
            ],
            bool,
        )
        segments += [
            (index, index + size) for index in starts[group_passes[group_ids]].tolist()
        ]
    return sorted(segments, key=lambda segment: segment[::-1])
