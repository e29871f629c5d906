"""Pack tokenised documents into fixed-length training sequences by solving a cutting-stock problem."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardiomill.functions.arrow import create_local_dataframe
from cardiomill.llm.corpus import (
    make_unique_path,
    small_batches,
    iter_text_chunks,
    coalesce_to_empty,
    written,
)
from cardiomill.llm.cutting_stock import Pattern, plan_patterns
from cardiomill.llm.token_ids import ID_TYPE, encoder
from cardiomill.operators.ordering import slice_randomly, with_ranks
from cardiomill.runtime import ship_package

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
# Pieces of one length ranked in [`first_rank`, `end_rank`) are placed in groups of `abreast`, every `stride` tokens from `base`.
SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, abreast long, base long, stride long"
)
ID_BYTES = ID_TYPE.itemsize


def tokenise_and_split(
    docs: DataFrame, tokenizer: bytes, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each row's `text`, append `end_id`, and split the ids into pieces of `capacity` plus any remainder."""
    ship_package(docs.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(PIECES_SCHEMA))

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        end_token = np.array([end_id], ID_TYPE)
        for chunk in iter_text_chunks(batches):
            pieces = []
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()
            ):
                ids = np.concatenate([encode(text), end_token], dtype=ID_TYPE)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    pieces.append(
                        (doc_id, start, len(piece), piece.tobytes(), len(ids))
                    )
            yield pa.record_batch([*map(list, zip(*pieces))], schema=schema)

    return docs.select("doc_id", coalesce_to_empty().alias("text")).mapInArrow(
        tokenise_batches, PIECES_SCHEMA
    )


def _count_padding(pattern: Pattern, capacity: int) -> int:
    return 0 if pattern.tokens.bit_count() == 1 else capacity - pattern.tokens


def _lay_out_slots(
    patterns: list[Pattern], capacity: int, max_padding: float
) -> Iterator[tuple[int, ...]]:
    """Yield `SLOTS_SCHEMA` rows for a global token stream in which sequence s starts at s × `capacity`.

    While padding exceeds `max_padding` of the tokens, the most heavily padded sequences are unpacked. Their pieces are
    concatenated at the end of the stream, where they are split at sequence boundaries.
    """
    excess_padding = sum(
        p.repeats * (_count_padding(p, capacity) - max_padding * p.tokens)
        for p in patterns
    )
    next_rank = Counter()
    overflow_counts = Counter()
    base = 0
    for pattern in sorted(
        patterns, key=lambda pattern: -_count_padding(pattern, capacity)
    ):
        padding = _count_padding(pattern, capacity)
        num_unpacked = (
            min(pattern.repeats, int(excess_padding // padding) + 1)
            if excess_padding > 0 and padding
            else 0
        )
        excess_padding -= num_unpacked * padding
        num_packed = pattern.repeats - num_unpacked
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            if num_packed:
                yield length, next_rank[length], next_rank[
                    length
                ] + num_packed * per_sequence, per_sequence, base + offset, capacity
            next_rank[length] += num_packed * per_sequence
            overflow_counts[length] += num_unpacked * per_sequence
            offset += length * per_sequence
        base += num_packed * capacity
    for length, count in sorted((+overflow_counts).items()):
        yield length, next_rank[length], next_rank[length] + count, 1, base, length
        base += length * count


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and its `offset`.

    `tokenizer` is the content of a `tokenizers` JSON file, and `ids` are little-endian unsigned 32-bit integers. Texts
    are tokenised once and materialised in the shared directory. Only the histogram of piece lengths is collected to the
    driver to plan the patterns. Pieces are then ranked per length in seeded random order, slice by slice, and a piece's
    rank determines its slot in a pattern. The broadcast plan has a few patterns per length, regardless of corpus size.

    Documents are split only at multiples of `capacity`, unless the pieces pack so poorly that padding would exceed
    `max_padding` of the tokens. In that case just enough pieces are split once more.

    A null or empty text becomes the single id `end_id`. Every row is packed, including duplicates (which mixtures rely
    on) and rows with a null id. Empty input gives empty output. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    spark = docs.sparkSession
    with small_batches(spark):
        pieces = written(
            tokenise_and_split(docs, tokenizer, capacity, end_id),
            make_unique_path(spark, "pieces"),
        )
    patterns = plan_patterns(dict(pieces.groupBy("length").count().collect()), capacity)
    slots = create_local_dataframe(
        spark, SLOTS_SCHEMA, _lay_out_slots(patterns, capacity, max_padding)
    )

    ranked = with_ranks(
        slice_randomly(pieces, seed, "doc_id", "start"),
        ["length"],
        ["draw", "doc_id", "start", "ids"],
    )
    position_expr = "base + (rank - first_rank) div abreast * stride + (rank - first_rank) % abreast * length"
    assigned = ranked.join(broadcast(slots), "length").where(
        "first_rank <= rank and rank < end_rank"
    )
    sequence_id_expr = f"explode(sequence(position div {capacity}, (position + length - 1) div {capacity})) as sequence_id"
    parts = assigned.selectExpr("*", f"{position_expr} as position").selectExpr(
        "*", sequence_id_expr
    )
    parts = parts.selectExpr(
        "*",
        f"greatest(sequence_id * {capacity} - position, 0) as skipped",
        f"least((sequence_id + 1) * {capacity} - position, length) as reached",
    )
    return parts.selectExpr(
        "doc_id",
        "start + skipped as start",
        "reached - skipped as length",
        f"substring(ids, int(skipped) * {ID_BYTES} + 1, int(reached - skipped) * {ID_BYTES}) as ids",
        "doc_tokens",
        "sequence_id",
        f"(position + skipped) % {capacity} as offset",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `tokens`, `ids` and the ordered piece `lengths`.

    `ids` are padded to `capacity` with `pad_id`, unless `tokens` is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), parts
    )
    byte_length_expr = (
        f"int(if(bit_count(tokens) = 1, tokens, {capacity})) * {ID_BYTES}"
    )
    concat_expr = "aggregate(parts.ids, x'', (joined, part) -> concat(joined, part))"
    padded_ids_expr = f"rpad({concat_expr}, {byte_length_expr}, x'{np.array(pad_id, ID_TYPE).tobytes().hex()}') as ids"
    return sequences.selectExpr(
        "sequence_id", "tokens", padded_ids_expr, "parts.length as lengths"
    )
