"""A bidirectional FM-index (Lam et al. 2009) over one task's words, with vectorized batch search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

END, DELIMITER = 0, 1
LEFT, RIGHT = 0, 1
STEP_BY_DIRECTION = {LEFT: -1, RIGHT: 1}


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique 0 sentinel.

    Uses generalized prefix doubling: each round sorts by as many ranks from the previous round as fit in 63 bits.
    """
    ranks, prefix_len = text.astype(np.int64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros_like(ranks)
        for offset in range(0, min(63 // bits * prefix_len, len(text)), prefix_len):
            keys <<= bits
            keys[: len(text) - offset] |= ranks[offset:]
        order = keys.argsort()
        ranks[order] = np.append(0, np.cumsum(np.diff(keys[order]) > 0))
        if ranks[order[-1]] == len(text) - 1:
            return order
        prefix_len *= 63 // bits


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a text, stored as a wavelet matrix for rank queries over suffix ranges."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            rank1 = np.append(0, is_set.cumsum()).astype(np.int32)
            self._levels.append((bit, rank1, len(symbols) - int(rank1[-1])))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        _, last_level_starts, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self._to_rank = counts.cumsum() - counts - last_level_starts

    def step(
        self, low: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward-search step. Return each new suffix range and the count of smaller symbols in the old."""
        num_smaller = 0
        for bit, rank1, num_zeros in self._levels:
            is_set = symbols >> bit & 1
            ones_before = rank1[low]
            ones = rank1[low + size] - ones_before
            num_smaller = num_smaller + is_set * (size - ones)
            low = np.where(is_set, num_zeros + ones_before, low - ones_before)
            size = np.where(is_set, ones, size - ones)
        return low + self._to_rank[symbols], size, num_smaller

    def distinct(
        self, low: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each range, as parallel arrays of range index and symbol."""
        idx = np.arange(len(low))
        symbol = np.zeros(len(low), np.int64)
        for bit, rank1, num_zeros in self._levels:
            ones_before = rank1[low]
            ones = rank1[low + size] - ones_before
            children = np.hstack(
                [
                    (idx, symbol, low - ones_before, size - ones),
                    (idx, symbol | 1 << bit, num_zeros + ones_before, ones),
                ]
            )
            idx, symbol, low, size = children[:, children[3] > 0]
        return idx, symbol


class BidirectionalFmIndex:
    """An index of distinct, delimited words, built forward and backward so a match can be extended at either end.

    Search states are the columns of a matrix. Its rows are the match's first suffix rank in the text, the same rank in
    the reversed text, the number of matching suffixes, the text position of the next symbol, and the query index.
    """

    def __init__(self, words: Sequence[str]):
        self._lengths = np.array([*map(len, words)])
        char_ids = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
            return_inverse=True,
        )[1]
        offsets = np.append(0, self._lengths.cumsum())
        self._text = np.insert(char_ids + DELIMITER + 1, offsets, DELIMITER).astype(
            np.int32
        )
        self._starts = offsets + np.arange(len(offsets)) + 1
        forward = np.append(self._text, END)
        backward = np.append(self._text[::-1], END)
        suffix_array = build_suffix_array(forward)
        self._sides = _BurrowsWheelerTransform(
            forward[suffix_array - 1]
        ), _BurrowsWheelerTransform(backward[build_suffix_array(backward) - 1])
        self._word_of_rank = self._starts.searchsorted(suffix_array[: len(offsets) + 1])

    def one_error_matches(
        self, words: np.ndarray, edit_start: np.ndarray, edit_end: np.ndarray
    ) -> np.ndarray:
        """Find the words that `words` become after one substitution or deletion in `edit_start:edit_end`.

        Returns two rows: query word indices and matching word indices.

        The edit range must lie within one half of the word. The other half is matched exactly, from the middle out to
        its delimiter. The search then reverses direction and matches the half with the edit. Only the last character
        in a run of equal characters can be deleted, so every pair has a unique edit position.
        """
        starts = self._starts[words]
        half = self._lengths[words] // 2
        matches = [np.empty((5, 0), np.int64)]
        for exact_dir, edit_dir, in_scheme in (
            (LEFT, RIGHT, edit_start >= half),
            (RIGHT, LEFT, edit_start < half),
        ):
            query = np.flatnonzero(in_scheme)
            initial_pos = {LEFT: starts + half - 1, RIGHT: starts + half}
            searches = np.array(
                np.broadcast_arrays(
                    0, 0, len(self._text) + 1, initial_pos[exact_dir][query], query
                )
            )
            searches = self._to_delimiter(searches, exact_dir)
            searches[3] = initial_pos[edit_dir][searches[4]]
            matches.append(
                self._to_delimiter(
                    self._with_error(
                        searches, edit_dir, starts + edit_start, starts + edit_end
                    ),
                    edit_dir,
                )
            )
        rank, *_, query = np.hstack(matches)
        return np.array([words[query], self._word_of_rank[rank]])

    def _extended(
        self, searches: np.ndarray, direction: int, symbols: np.ndarray
    ) -> np.ndarray:
        extended = searches.copy()
        extended[direction], extended[2], num_smaller = self._sides[direction].step(
            searches[direction], searches[2], symbols
        )
        extended[1 - direction] += num_smaller
        extended[3] += STEP_BY_DIRECTION[direction]
        return extended

    def _to_delimiter(self, searches: np.ndarray, direction: int) -> np.ndarray:
        """Return the searches that match exactly up to and including the next delimiter in `direction`."""
        completed = [searches[:, :0]]
        while searches.size:
            symbols = self._text[searches[3]]
            searches = self._extended(searches, direction, symbols)
            completed.append(searches[:, (searches[2] > 0) & (symbols == DELIMITER)])
            searches = searches[:, (searches[2] > 0) & (symbols != DELIMITER)]
        return np.hstack(completed)

    def _with_error(
        self, searches: np.ndarray, direction: int, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return every extension that matches exactly and then applies one edit at a text position in `start:end`."""
        edited = [searches[:, :0]]
        while (searches := searches[:, self._text[searches[3]] != DELIMITER]).size:
            position, query = searches[3:]
            editable = searches[:, (position >= start[query]) & (position < end[query])]
            chars = self._text[editable[3]]
            deletions = editable[:, chars != self._text[editable[3] + 1]]
            deletions[3] += STEP_BY_DIRECTION[direction]
            idx, symbol = self._sides[direction].distinct(
                editable[direction], editable[2]
            )
            is_mismatch = (symbol > DELIMITER) & (symbol != chars[idx])
            edited += [
                deletions,
                self._extended(
                    editable[:, idx[is_mismatch]], direction, symbol[is_mismatch]
                ),
            ]
            searches = self._extended(searches, direction, self._text[position])
        return np.hstack(edited)
