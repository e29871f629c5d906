"""Word n-gram shingles for a batch of texts: hashed for signatures, and dictionary-encoded for exact verification.

Texts are lowercased and split on whitespace. A text with fewer than n words, or none, yields a single shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The Fibonacci hashing multiplier, and one odd multiplier for each byte position within a word.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
BYTE_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=256, dtype=np.uint64
) | np.uint64(1)
SHINGLES_PER_MATMUL = 2048


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words in order and the word count per text. A blank text yields one empty word."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    return word_lists.flatten(), pc.list_value_length(word_lists).to_numpy().astype(
        np.int64
    )


def _shingle_windows(
    word_values: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the shingle count per text and one array of word values per shingle position, zero-padding short texts."""
    shingle_counts = np.maximum(word_counts - n + 1, 1)
    pad_lengths = np.maximum(n - word_counts, 0)
    padded = np.insert(word_values, np.repeat(np.cumsum(word_counts), pad_lengths), 0)
    starts = np.arange(shingle_counts.sum()) + np.repeat(
        np.arange(len(word_counts)) * (n - 1), shingle_counts
    )
    return shingle_counts, (padded[offset:][starts] for offset in range(n))


def hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles in order, including duplicates, and the shingle count per text."""
    words, word_counts = _split_words(texts)
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
    data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
    byte_positions = np.arange(len(data)).astype(np.uint8) - np.repeat(
        offsets[:-1].astype(np.uint8), np.diff(offsets)
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASH_MULTIPLIERS.take(byte_positions) * data, out=prefix_sums[1:])
    shingle_counts, columns = _shingle_windows(
        np.diff(prefix_sums[offsets]), word_counts, n
    )
    hashes = np.zeros(shingle_counts.sum(), np.uint64)
    for column in columns:
        hashes = (
            (hashes ^ (hashes >> np.uint64(29))) + column + GOLDEN_RATIO_64
        ) * GOLDEN_RATIO_64
    return hashes, shingle_counts


def majority_digest(texts: pa.Array, n: int) -> bytes:
    """Return a digest of the majority shingle set (see `ShingleSets.majority`), independent of which texts produced it."""
    hashes, shingle_counts = hash_shingles(texts, n)
    hashes_per_text = [*map(np.unique, np.split(hashes, shingle_counts.cumsum()))]
    unique_hashes, doc_freqs = np.unique(
        np.concatenate(hashes_per_text), return_counts=True
    )
    return hashlib.sha256(
        unique_hashes[doc_freqs > max(len(texts) / 2, 1)].tobytes()
    ).digest()


class ShingleSets:
    """Exact shingle sets for a batch of texts, with their `sizes` and the number of shingles `shared` with other texts."""

    def __init__(self, texts: pa.Array, n: int):
        words, word_counts = _split_words(texts)
        words = words.dictionary_encode()
        shingle_counts, columns = _shingle_windows(
            words.indices.to_numpy().astype(np.int64) + 1, word_counts, n
        )
        base = len(words.dictionary) + 1
        codes = next(columns)
        for column in columns:
            if (int(codes.max()) + 1) * base * len(texts) >= 1 << 63:
                codes = (
                    pa.array(codes)
                    .dictionary_encode()
                    .indices.to_numpy()
                    .astype(np.int64)
                )
            codes = codes * base + column
        codes = pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
        postings = np.sort(
            codes * len(texts) + np.repeat(np.arange(len(texts)), shingle_counts)
        )
        codes, text_ids = np.divmod(
            postings[np.diff(postings, prepend=-1) > 0], len(texts)
        )
        is_shared = np.bincount(codes)[codes] > 1
        self._codes = codes[is_shared]
        self._owners = text_ids[is_shared]
        self.sizes = np.bincount(text_ids, minlength=len(texts))
        self.shared = np.bincount(self._owners, minlength=len(texts))

    def majority(self, text_mask: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the size of the majority shingle set and each text's overlap with it.

        The set holds the shingles that occur in more than half of the texts selected by `text_mask`, and in at least two.
        """
        doc_freqs = np.bincount(self._codes, text_mask[self._owners])
        is_majority = doc_freqs > max(text_mask.sum() / 2, 1)
        return int(is_majority.sum()), np.bincount(
            self._owners[is_majority[self._codes]], minlength=len(text_mask)
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each (left, right) pair, using blockwise products of the incidence matrix."""
        text_mask = np.zeros(len(self.sizes), bool)
        text_mask[left] = text_mask[right] = True
        text_ids = self._owners[text_mask[self._owners]]
        codes = self._codes[text_mask[self._owners]]
        columns = np.cumsum(np.diff(codes, prepend=codes[:1]) > 0)
        splits = np.flatnonzero(np.diff(columns // SHINGLES_PER_MATMUL)) + 1
        overlaps = np.zeros((len(text_mask), len(text_mask)), np.int32)
        for block_text_ids, block_columns in zip(
            np.split(text_ids, splits), np.split(columns % SHINGLES_PER_MATMUL, splits)
        ):
            in_block = np.bincount(block_text_ids, minlength=len(text_mask)) > 0
            block = np.zeros(
                (in_block.sum(), block_columns.max(initial=0) + 1), np.float32
            )
            block[np.cumsum(in_block)[block_text_ids] - 1, block_columns] = 1
            overlaps[np.ix_(in_block, in_block)] += (block @ block.T).astype(np.int32)
        return overlaps[left, right].astype(np.int64)
