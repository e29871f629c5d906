import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardiomill.llm.corpus import read_vocabulary
from cardiomill.llm.cutting_stock import (
    plan_patterns,
    price_columns,
    solve_lp_relaxation,
)
from cardiomill.llm.packing import assemble_sequences, pack_documents
from cardiomill.llm.queries import PACKING_VOCABULARY, packed_pieces
from cardiomill.llm.token_ids import Encoder, encoder
from tests.llm.texts import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import read_input_rows

VOCABULARY = read_vocabulary(PACKING_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_buffer(VOCABULARY)


def encode_with_eos(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_sizes(pieces, capacity):
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == [*range(len(sizes))] and max(sizes.values()) <= capacity
    return [*sizes.values()]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            ["<|endoftext|>", "  ", "\n\n", "'ll", "'LL", " 12", "\x1c\x85\xa0"]
        )
    )
)
def test_token_ids_match_reference_tokenizer(parts):
    assert (
        encoder(VOCABULARY).ids("".join(parts)).tolist()
        == encode_with_eos("".join(parts))[:-1]
    )


def test_token_ids_match_reference_for_all_tokens_characters_and_long_runs():
    tokens = "\n".join(
        REFERENCE_TOKENIZER.decode_batch(
            [[token_id] for token_id in range(REFERENCE_TOKENIZER.get_vocab_size())]
        )
    )
    characters = "".join(
        f"{chr(code)}'s" for code in range(0x33500) if not 0xD800 <= code < 0xE000
    )
    for text in (tokens, characters, " " * 1_100_000 + "x", "ab" * 100_000):
        assert np.array_equal(encoder(VOCABULARY).ids(text), encode_with_eos(text)[:-1])


def test_other_tokenizer_types_fall_back_to_tokenizers_library():
    tokenizer_json = read_vocabulary("word_bpe_49k.json")
    expected = (
        Tokenizer.from_buffer(tokenizer_json)
        .encode("Some  WORDS", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json).ids("Some  WORDS").tolist() == expected


def test_column_pricing_matches_brute_force():
    sizes = np.array([3, 4, 7, 9])
    prices = np.array([0.1, -0.2, 0.36, 0.45])
    feasible = np.array(
        [c for c in itertools.product(range(8), repeat=4) if sizes @ c <= 22]
    )
    columns = price_columns(sizes, prices, 22)
    assert (columns @ sizes <= 22).all()
    np.testing.assert_allclose(
        columns @ prices,
        [(feasible[feasible[:, i] > 0] @ prices).max() for i in range(4)],
    )


def test_column_generation_finds_optimum_missed_by_first_fit():
    # Six of 51 + 26 + 23 and three of 27 + 27 + 23 + 23 fill nine sequences; first-fit decreasing needs eleven.
    histogram = {23: 12_000, 26: 6000, 27: 6000, 51: 6000}
    _, repeats = solve_lp_relaxation(*np.array([*histogram.items()]).T, 100)
    assert repeats.sum() == pytest.approx(9000)
    assert sum(pattern.repeats for pattern in plan_patterns(histogram, 100)) == 9000


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 10) | st.integers(1, 10**11)),
    st.sampled_from([7, 50]),
)
def test_patterns_cover_length_histogram_exactly(histogram, num_classes):
    planned_counts = Counter()
    for pattern in plan_patterns(histogram, 50, num_classes):
        assert pattern.tokens <= 50 and pattern.repeats > 0
        planned_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert planned_counts == histogram


def test_packs_all_corpus_tokens_with_low_padding(like_a_cluster, small):
    ids = {
        row["doc_id"]: np.array(encode_with_eos(row["text"]), "<u4")
        for row in read_input_rows(small, "documents")
    }
    pieces = packed_pieces(like_a_cluster, small).collect()
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert len(sequence_sizes(pieces, 2048)) * 2048 < 1.012 * token_counts.total()
    assert all(piece.start % 2048 == 0 for piece in pieces)


@pytest.mark.parametrize(("max_padding", "sequences"), [(0.0, 55), (1.0, 100)])
def test_splits_documents_only_as_needed_to_meet_max_padding(
    spark, max_padding, sequences
):
    text = " a b c d e f g h i j"
    packed_df = pack_documents(
        documents(spark, [text] * 100), VOCABULARY, capacity=20, max_padding=max_padding
    )
    pieces = sorted(packed_df.collect())
    assert len(sequence_sizes(pieces, 20)) == sequences
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == encode_with_eos(text) * 100
    )


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b", 13)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    (sequence,) = assemble_sequences(
        pack_documents(documents(spark, [text]), VOCABULARY, 16), 16, 7
    ).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == encode_with_eos(text) + [7] * padding
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    expected = Counter()
    actual = Counter()
    pieces = pack_documents(docs, VOCABULARY).collect()
    for row in make_edge_case_rows():
        expected.update(
            (row[0], position, token_id)
            for position, token_id in enumerate(encode_with_eos(row[1]))
        )
    for piece in pieces:
        actual.update(
            (piece.doc_id, *indexed_token)
            for indexed_token in enumerate(
                np.frombuffer(piece.ids, "<u4").tolist(), piece.start
            )
        )
    assert actual == expected and sum(sequence_sizes(pieces, 2048)) == expected.total()
    assert pack_documents(docs.limit(0), VOCABULARY).collect() == []
