"""Count tokens for a SentencePiece BPE model by merging with a heap and a linked list, without producing token ids."""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cardiomill.llm.corpus import apply_text_udf

# SentencePiece encodes a space as U+2581. It never follows another character in a piece, so words merge independently.
WORD = re.compile("▁*[^▁]+|▁+")
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 40
# A heap entry packs a pair's rank (high bits) and its left symbol's position (low bits), so the leftmost wins ties.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
PROBE_TEXT = (
    "  Byte-pair merging\tisn't  guesswork: 1,234 naïve <s> tokenizations \U0001f9ec\n"
)


class TokenCounter(dict):
    """Lazily populated cache of per-word token counts, cleared when it reaches `MAX_CACHED_WORDS` entries."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(scores.values()), reverse=True), start=1
            )
        }
        self._ranks = {
            piece: rank_by_score[score] << POSITION_BITS
            for piece, score in scores.items()
        }
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._normalise = processor.normalize
        if not all(map(WORD.fullmatch, scores)) or self.count(PROBE_TEXT) != len(
            processor.encode(PROBE_TEXT)
        ):
            raise ValueError(
                "expected a byte-pair model with byte fallback whose pieces do not span words"
            )

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, WORD.findall(self._normalise(text))))

    def __missing__(self, word: str) -> int:
        num_symbols = len(word)
        if not self._alphabet.issuperset(word):
            num_symbols = sum(
                1 if character in self._alphabet else len(character.encode())
                for character in word
            )
        num_tokens = num_symbols - self._merges(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = num_tokens
        return num_tokens

    def _merges(self, word: str) -> int:
        """Count BPE merges, always merging the lowest-ranked adjacent pair. Symbols are identified by start offset.

        `pair_ranks` holds the current rank of the pair starting at each symbol. Heap entries that disagree are stale.
        """
        get_rank, size = self._ranks.get, len(word)
        pair_ranks = [*map(get_rank, map(add, word, word[1:])), None]
        heap = [rank | left for left, rank in enumerate(pair_ranks) if rank]
        heapify(heap)
        next_links = [*range(1, size + 1)]
        prev_links = [*range(-1, size)]
        num_merges = 0
        while heap:
            entry = heappop(heap)
            left = entry & POSITION_MASK
            if pair_ranks[left] != entry - left:
                continue
            num_merges += 1
            right = next_links[left]
            next_links[left] = next_pos = next_links[right]
            prev_links[next_pos] = left
            pair_ranks[right] = None
            pair_ranks[left] = rank = (
                get_rank(word[left : next_links[next_pos]]) if next_pos < size else None
            )
            if rank:
                heappush(heap, rank | left)
            if left:
                prev_pos = prev_links[left]
                pair_ranks[prev_pos] = rank = get_rank(word[prev_pos:next_pos])
                if rank:
                    heappush(heap, rank | prev_pos)
        return num_merges


@lru_cache(maxsize=1)
def _get_token_counter(model: bytes) -> TokenCounter:
    """Return one counter per Python worker, so that its word cache is reused across tasks."""
    return TokenCounter(model)


def add_token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count of each row's full `text`. `model` is a `.model` file's contents.

    The count is the number of initial symbols minus the number of merges. A symbol is a character, or each byte of an
    out-of-vocabulary character. BOS and EOS tokens are not counted, and strings such as `<s>` are ordinary text.

    Null and empty texts count as 0. A word of n characters takes O(n log n) time, with no length limit. Rows are
    processed independently, so duplicate rows and null ids pass through, and empty input gives an empty result. All
    columns are preserved, except that an existing `n_tokens` is overwritten.
    """
    _get_token_counter(model)
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(
            docs.sparkSession, lambda: _get_token_counter(model).count, "long"
        ),
    )
