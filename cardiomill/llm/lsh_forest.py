"""A MinHash LSH forest (Bawa, Condie and Ganesan 2005) for a similarity threshold and a target recall.

Each text has one 64-bit key per tree: a path of short labels, each derived from a different MinHash value. The sorted
keys form a prefix trie in which every node is a contiguous range. Texts with Jaccard similarity s share a prefix of d
labels with probability at least s^d, so shorter prefixes give higher recall but more false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


@dataclass(frozen=True)
class LshForest:
    """`recall` is the minimum probability of finding a pair exactly at `threshold`; it rises with similarity."""

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 24
    height: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and 2 <= self.height <= 16
        ):
            raise ValueError(
                "threshold is in (0, 1], recall in (0, 1), and height from 2 to 16"
            )
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def recall_at(self, depth: int) -> float:
        return 1 - (1 - self.threshold**depth) ** self.trees

    def depths(self) -> Iterator[int]:
        """Yield prefix lengths from the leaves upwards, ending with the first one that reaches the target recall."""
        for depth in range(self.height, 0, -1):
            yield depth
            if self.recall_at(depth) >= self.recall:
                return

    def bits_below(self, depth: int) -> int:
        """Return the right shift, in bits, that truncates a key to its first `depth` labels."""
        return (self.height - depth) * (64 // self.height)

    def similar_enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using integer arithmetic so that exact ties pass."""
        min_similarity = Fraction(self.threshold).limit_denominator()
        return (
            overlap * min_similarity.denominator
            >= (size_sum - overlap) * min_similarity.numerator
        )

    def keys(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one row of keys per text from the concatenated shingle hashes and the per-text shingle counts."""
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.height, self.trees), dtype=np.uint32
        )
        multipliers |= np.uint32(1)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(counts) - counts
        permuted = np.empty_like(hashes)
        keys = np.zeros((len(counts), self.trees), np.uint64)
        label_bits = 64 // self.height
        for level in multipliers:
            minhashes = [
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), starts
                )
                for multiplier in level
            ]
            # MinHash values are small, so multiply again to mix their low bits into the high bits.
            keys = keys << np.uint64(label_bits) | (
                np.stack(minhashes, axis=1) * level
            ) >> np.uint32(32 - label_bits)
        return keys

    def meeting_trees(self, keys: np.ndarray, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the first tree in which each pair of texts shares its longest prefix, or -1 if they never collide.

        All tries are traversed bottom-up in lockstep. A text's prefixes are shortened only while it has an unmatched
        pair in `candidate_mask`, and never beyond the depth at which the target recall is reached.
        """
        order = np.argsort(keys, axis=0)
        tries = np.take_along_axis(keys, order, axis=0)
        diff_bits = tries ^ np.roll(tries, 1, axis=0)
        match_trees = np.full(candidate_mask.shape, -1, np.int16)
        node_ids = np.empty(keys.shape, np.int32)
        for depth in self.depths():
            pending = candidate_mask & (match_trees < 0)
            left = np.flatnonzero(pending.any(axis=1))
            right = np.flatnonzero(pending.any(axis=0))
            if not len(left):
                break
            np.put_along_axis(
                node_ids,
                order,
                np.cumsum(diff_bits >> np.uint64(self.bits_below(depth)) > 0, axis=0),
                axis=0,
            )
            active_idx = np.ix_(left, right)
            pending = pending[active_idx]
            active_matches = match_trees[active_idx]
            for tree, (left_nodes, right_nodes) in enumerate(
                zip(node_ids[left].T.copy(), node_ids[right].T.copy())
            ):
                collisions = pending & (left_nodes[:, None] == right_nodes)
                np.putmask(active_matches, collisions, tree)
                pending ^= collisions
            match_trees[active_idx] = active_matches
        return match_trees
