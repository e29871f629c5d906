import itertools
import random

import numpy as np
import pytest

from cardiomill.llm import language, queries
from cardiomill.llm.corpus import read_corpus_table
from cardiomill.llm.gru import PAD_ID, BiGru
from cardiomill.llm.language import LanguageModel, add_language, fit_language_model
from cardiomill.llm.language_spans import (
    add_language_spans,
    viterbi_decode,
    split_by_language,
)
from tests.llm.texts import collect_by_id, documents, make_edge_case_documents
from tests.support import read_input_rows

# Synthetic languages. The first two have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "ελ": ["αβ", "γδ"],
}


def generate_text(lang, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def labelled(spark, num_partitions=3):
    rows = [
        (generate_text(lang, seed), lang) for lang in SYLLABLES for seed in range(30)
    ]
    rows += [(None, "up"), ("12 34", "digits"), ("abc", None)]
    return spark.createDataFrame(rows, "text string, lang string").repartition(
        num_partitions
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark), steps=60, batch_size=16)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    gru = BiGru.random(3, 2, rng)
    return gru.with_parameters(gru.parameters + rng.normal(0, 0.5, len(gru.parameters)))


def reference_probabilities(network, text):
    def iter_logits(direction, symbols):
        state = np.zeros(3)
        weights = network.recurrent[:, direction]
        for symbol in symbols:
            gate_inputs = network.inputs[:, direction, symbol]
            update, reset = 1 / (
                1 + np.exp(-2 * (gate_inputs[:2] + state @ weights[:2]))
            )
            state = (1 - update) * state + update * np.tanh(
                gate_inputs[2] + reset * (state @ weights[2])
            )
            yield network.outputs[direction] @ state

    exp_logits = np.exp(
        np.array([*iter_logits(0, text)])
        + np.array([*iter_logits(1, text[::-1])])[::-1]
        + network.bias
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_batched_forward_pass_matches_reference_regardless_of_padding(network):
    windows = np.array([[*b"hello"], [*b"hi", PAD_ID, PAD_ID, PAD_ID]])
    unpadded, padded = network.probabilities(windows.T).T
    np.testing.assert_allclose(unpadded, reference_probabilities(network, b"hello"))
    np.testing.assert_allclose(padded[:2], reference_probabilities(network, b"hi"))


def test_backpropagation_through_time_matches_finite_differences(network):
    windows = np.array([[*b"abcab"], [*b"cab", PAD_ID, PAD_ID]]).T
    labels = np.array([0, 1])
    weights = network.parameters
    gradient = network.gradient(windows, labels)[1]
    for direction in np.random.default_rng(1).normal(size=(20, len(weights))):
        net_plus, net_minus = (
            network.with_parameters(weights + step * direction)
            for step in (1e-6, -1e-6)
        )
        slope = (
            net_plus.gradient(windows, labels)[0]
            - net_minus.gradient(windows, labels)[0]
        ) / 2e-6
        assert gradient @ direction == pytest.approx(slope, abs=1e-7)


def test_distinguishes_languages_that_differ_only_in_letter_order(spark, model):
    expected = [*SYLLABLES] * 10
    actual = collect_by_id(
        add_language(
            documents(
                spark,
                [generate_text(lang, 100 + n, 6) for n, lang in enumerate(expected)],
            ),
            model,
        )
    )
    assert model.languages == ["down", "up", "ελ"]
    assert [actual[doc_id].language.lang for doc_id in range(len(expected))] == expected
    assert all(
        sum(row.language.probabilities.values()) == pytest.approx(1)
        for row in actual.values()
    )


def test_labels_every_byte_and_pools_over_full_text(spark, model):
    prefix = generate_text("up", 1, 10_000) + " "
    suffix = generate_text("down", 2, 30_000)
    text = (prefix + suffix).encode()
    probs = model.byte_probabilities(text)
    assert np.mean(probs.argmax(axis=1) == (np.arange(len(text)) < len(prefix))) > 0.98
    prediction = (
        add_language(documents(spark, [prefix + suffix]), model).first().language
    )
    assert prediction.lang == "down" and prediction.score == pytest.approx(
        0.75, abs=0.05
    )
    assert prediction.score == pytest.approx(
        probs[np.frombuffer(text, np.uint8) != 32, 0].mean(), abs=1e-5
    )


def test_sample_size_is_bounded_and_fit_is_independent_of_partitioning(spark, model):
    refitted = fit_language_model(labelled(spark, 1), steps=60, batch_size=16)
    assert np.array_equal(refitted.network.parameters, model.network.parameters)
    assert 20 < len(language._sample_training_windows(labelled(spark), 50, 1, 0)) <= 50


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = make_edge_case_documents(spark).selectExpr("*", "1 as language")
    result = add_language(docs, model)
    rows = result.collect()
    assert result.columns == docs.columns and len(rows) == docs.count()
    assert {row.doc_id for row in rows if tuple(row.language) == ("und", 0, {})} == {
        1,
        2,
        3,
    }
    assert all(0 <= row.language.score <= 1 for row in rows)
    assert (
        add_language(documents(spark, ["12 € … \U0001f9ec"]), model)
        .first()
        .language.lang
        == "und"
    )
    assert add_language(docs.filter("false"), model).collect() == []


@pytest.mark.parametrize(
    ("known", "expected"), [("false", "und"), ("lang = 'up'", "up")]
)
def test_model_trained_on_zero_or_one_language(spark, known, expected):
    result = add_language(
        documents(spark, ["cba"]), fit_language_model(labelled(spark).filter(known))
    )
    assert result.first().language.lang == expected


def test_accuracy_on_held_out_documents(spark, small):
    labels = {row["doc_id"]: row["lang"] for row in read_input_rows(small, "documents")}
    predictions = collect_by_id(queries.predicted_languages(spark, small))
    is_correct = [
        row.lang_pred == labels[key] for key, row in predictions.items() if row.held_out
    ]
    assert (
        predictions.keys() == labels.keys()
        and len(is_correct) > 150
        and np.mean(is_correct) > 0.95
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    assert loaded.languages == model.languages
    assert np.array_equal(
        loaded.byte_probabilities(b"abc fed"), model.byte_probabilities(b"abc fed")
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_score_matches_brute_force(seed):
    votes = np.random.default_rng(seed).integers(0, 6, (6, 3))
    switch_cost = 1 + seed % 4

    def score_path(labels):
        return votes[np.arange(6), labels].sum() - switch_cost * np.count_nonzero(
            np.diff(labels)
        )

    assert score_path(viterbi_decode(votes, switch_cost)) == max(
        map(score_path, itertools.product(range(3), repeat=6))
    )


def test_word_votes_equal_sum_of_letter_probabilities(model):
    texts = [
        b"",
        b" abc  fed\n",
        generate_text("ελ", 0, 9000).encode(),
        b"a" * 96,
        b"12",
        b"abc" * 20_000,
        b"",
    ]
    for text, (starts, votes) in zip(texts, model.word_votes(texts), strict=True):
        is_space = [text[pos : pos + 1].isspace() for pos in range(len(text))]
        assert starts.tolist() == [
            n
            for n in range(len(text))
            if not n or (is_space[n - 1] and not is_space[n])
        ]
        letter_probs = (
            model.byte_probabilities(text) * language.IS_LETTER[[*text]][:, None]
        )
        expected = [
            letter_probs[start:end].sum(axis=0)
            for start, end in itertools.pairwise([*starts, len(text)])
        ]
        np.testing.assert_allclose(
            votes, np.reshape(expected, (-1, 3)), rtol=1e-3, atol=1e-4
        )


def test_splits_on_language_switches_but_not_loanwords(spark, model):
    parts = [
        generate_text("ελ", 1) + "\n",
        f"{generate_text('up', 2)} fed {generate_text('up', 3)} ",
        generate_text("down", 4, 20_000),
    ]
    spans_df = split_by_language(documents(spark, ["".join(parts)]), model)
    rows = sorted(spans_df.collect())
    assert [row.lang for row in rows] == ["ελ", "up", "down"]
    assert "".join(row.text for row in rows) == "".join(parts)
    assert [row.end for row in rows] == [
        *itertools.accumulate(len(row.text) for row in rows)
    ]
    boundaries = [*itertools.accumulate(map(len, parts))]
    assert [row.end for row in rows] == pytest.approx(
        boundaries, abs=language.WINDOW_BYTES
    )
    assert (
        spans_df._jdf.queryExecution().sparkPlan().toString().count("on_batches(") == 1
    )


def test_spans_cover_full_text_of_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark).selectExpr("*", "1 as language_spans")
    result = add_language_spans(docs, model)
    rows = add_language(result, model).collect()
    assert result.columns == docs.columns and len(rows) == docs.count()
    for row in rows:
        starts, ends, langs, scores = zip(*row.language_spans)
        assert (*starts, len(row.text or "")) == (0, *ends)
        assert (
            len(langs) > 1
            or (langs[0], pytest.approx(scores[0], abs=1e-4)) == row.language[:2]
        )
    assert split_by_language(docs.filter("false"), model).collect() == []
    with pytest.raises(ValueError, match="switch_letters"):
        add_language_spans(docs, model, 0)


def test_detects_boundary_between_concatenated_held_out_documents(spark, small):
    trained_model = fit_language_model(
        read_corpus_table(spark, small, "documents").filter("doc_id % 5 != 0")
    )
    held_out = [
        row
        for row in read_input_rows(small, "documents")
        if row["doc_id"] % 5 == 0 and len(row["text"] or "") > 300
    ]
    pairs = [(a, b) for a, b in itertools.pairwise(held_out) if a["lang"] != b["lang"]]
    predictions = collect_by_id(
        add_language_spans(
            documents(spark, [f"{a['text']} {b['text']}" for a, b in pairs]),
            trained_model,
        )
    )
    accuracies = []
    for doc_id, (a, b) in enumerate(pairs):
        labels = np.repeat([a["lang"], b["lang"]], [len(a["text"]) + 1, len(b["text"])])
        num_correct = sum(
            (labels[start:end] == lang).sum()
            for start, end, lang, _ in predictions[doc_id].language_spans
        )
        accuracies.append(num_correct / len(labels))
    assert len(accuracies) > 50 and np.mean(accuracies) > 0.9
