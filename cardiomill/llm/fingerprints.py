"""Order MinHash fingerprints (Marçais et al. 2019) as Spark SQL expressions, with no shuffle or Python UDFs.

Standard MinHash treats a text as a set. Order MinHash also numbers the occurrences of each k-mer and encodes the
relative order of the selected k-mers, so, like edit distance, it is sensitive to repeated or reordered passages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Matches a word of up to 32 characters, or a single character of an East Asian script written without spaces.
WORD = r"[^\s\x{2E80}-\x{9FFF}]{1,32}+|\S"
# Each k-mer is packed into a long (hash in the high bits, position in the low bits), so a plain sort orders by both.
POSITION_BITS = 28
POSITION_MASK = (1 << POSITION_BITS) - 1
DIGITS_PER_SLOT = 4


def _bind_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once. Spark would otherwise re-evaluate it on every lambda call."""
    return get(transform(array(value), lambda bound_value: body(bound_value)), 0)


def _kmer_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~POSITION_MASK)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(POSITION_MASK)


def _with_binary_search(
    values: Column, body: Callable[[Column, Callable[[Column], Column]], Column]
) -> Column:
    """Call `body` with the sorted values and a binary search function that counts the values below a bound."""

    def apply_body(sorted_values: Column) -> Column:
        def count_below(strides: Column, bound: Column) -> Column:
            def advance(count: Column, stride: Column) -> Column:
                return when(
                    get(sorted_values, count + stride - 1) < bound, count + stride
                ).otherwise(count)

            return aggregate(strides, lit(0), advance)

        powers_of_two = lit([1 << bit for bit in reversed(range(POSITION_BITS))])
        strides = F.filter(powers_of_two, lambda stride: stride <= size(sorted_values))
        return _bind_value(
            strides,
            lambda strides: body(
                sorted_values, lambda bound: count_below(strides, bound)
            ),
        )

    return _bind_value(sort_array(values), apply_body)


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of `slots` values, each hashing `picks` k-mers of `words` words in document order.

    Slot j ranks the k-mers by their hash minus j / `slots` of the hash range, with wraparound. Each rotation is a
    uniformly random permutation and all of them share one sort, so a text of n words costs O(n log n) regardless of
    the number of slots.
    """

    words: int = 2
    picks: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if min(self.words, self.picks, self.slots) < 1:
            raise ValueError("words, picks and slots must be positive")

    def _kmers(self, words: Column) -> Column:
        def encode_kmer(word: Column, position: Column) -> Column:
            next_words = (
                get(words, position + offset) for offset in range(1, self.words)
            )
            return _kmer_hash(xxhash64(word, *next_words)).bitwiseOR(position)

        return when(size(words) > 0, transform(words, encode_kmer)).otherwise(
            array(lit(0).cast("long"))
        )

    @staticmethod
    def _number_occurrences(
        kmers: Column, count_below: Callable[[Column], Column]
    ) -> Column:
        """Rehash each repeated k-mer with its number of earlier occurrences, which sorting places just before it."""

        def rehash_if_repeated(kmer: Column, index: Column) -> Column:
            occurrence_hash = _kmer_hash(
                xxhash64(_kmer_hash(kmer), index - count_below(_kmer_hash(kmer)))
            )
            is_repeat = get(kmers, index - 1) >= _kmer_hash(kmer)
            return when(
                is_repeat, occurrence_hash.bitwiseOR(_kmer_position(kmer))
            ).otherwise(kmer)

        return transform(kmers, rehash_if_repeated)

    def _signature(
        self, kmers: Column, count_below: Callable[[Column], Column]
    ) -> Column:
        def hash_slot(start_index: Column) -> Column:
            selected = (
                get(kmers, (start_index + offset) % size(kmers))
                for offset in range(self.picks)
            )
            structs = (
                struct(
                    _kmer_position(kmer).alias("position"),
                    _kmer_hash(kmer).alias("hash"),
                )
                for kmer in selected
            )
            tuple_hash = xxhash64(sort_array(array(*structs))["hash"])
            return lpad(
                F.hex(shiftrightunsigned(tuple_hash, 64 - 4 * DIGITS_PER_SLOT)),
                DIGITS_PER_SLOT,
                "0",
            )

        rotations = [
            ((slot << 64) // self.slots - (1 << 63)) & ~POSITION_MASK
            for slot in range(self.slots)
        ]
        start_indices = transform(
            array(*(lit(start).cast("long") for start in rotations)), count_below
        )
        return lower(array_join(transform(start_indices, hash_slot), ""))

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint as four hex digits per slot. Every word starts a k-mer, so the last are shorter."""
        words = regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)
        return _with_binary_search(
            _with_binary_search(
                _bind_value(words, self._kmers), self._number_occurrences
            ),
            self._signature,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching slots, from 0 to 1."""

        def split_slots(fingerprint: Column) -> Column:
            return regexp_extract_all(fingerprint, lit("." * DIGITS_PER_SLOT), 0)

        matches = zip_with(split_slots(left), split_slots(right), lambda x, y: x == y)
        return size(array_remove(matches, False)) / self.slots


def add_fingerprints(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `fingerprint` column computed from each row's full `text`.

    Texts with the same words in the same order get the same fingerprint, as do null, empty and whitespace-only texts.
    Rows are processed independently, so duplicate rows and null ids pass through, and empty input produces empty
    output. All columns are preserved, except that an existing `fingerprint` column is overwritten.
    """
    return docs.withColumn("fingerprint", sketch.fingerprint(col("text")))
