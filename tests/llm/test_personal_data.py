"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardiomill.llm.personal_data import (
    add_personal_data,
    default_tagger,
    find_spans,
    fit_tagger,
    find_pattern_spans,
    redact_personal_data,
)
from cardiomill.llm.queries import personal_data_spans
from cardiomill.llm.semi_crf import SemiCrf, Span, expectations, fit_semi_crf
from cardiomill.llm.span_examples import generate_synthetic_examples
from cardiomill.llm.span_features import TOKEN_PATTERN, Passage
from cardiomill.llm.span_search import SpanSearch
from tests.llm.texts import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_input_rows


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def enumerate_segmentations(start, end, candidates):
    """Yield every segmentation of the range `start` to `end` into `(start, end, label)` candidate segments."""
    if start == end:
        yield []
    for candidate in candidates:
        if candidate[0] == start:
            yield from (
                [candidate, *rest]
                for rest in enumerate_segmentations(candidate[1], end, candidates)
            )


TEXT_FRAGMENTS = [
    *"a.@_+- (é",
    "b.c",
    "a@b.c",
    "1",
    "256",
    "0007",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+12 345",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_long_character_runs_take_linear_time():
    text = "a" * 300_000 + " " + "1" * 300_000 + ".1.1.1 x@y.z"
    assert [span[:3] for span in find_spans(text, default_tagger()) if span[3]] == [
        ("email", len(text) - 5, len(text))
    ]


def test_expectations_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(1, 4, 2, 3))
    transitions = rng.normal(size=(3, 3))
    candidates = [
        (s, s + n, label)
        for s in range(4)
        for n in (1, 2)
        for label in range(3)
        if s + n <= 4
    ]
    segment_counts = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    normalizer = 0
    for segmentation in enumerate_segmentations(0, 4, candidates):
        starts, ends, labels = np.array(segmentation).T
        segment_idx = (0, starts, ends - starts - 1, labels)
        transition_idx = ([0, *labels[:-1]], labels)
        normalizer += (
            weight := np.exp(
                scores[segment_idx].sum() + transitions[transition_idx].sum()
            )
        )
        segment_counts[segment_idx] += weight
        np.add.at(transition_counts, transition_idx, weight)
    for actual, expected in zip(
        expectations(scores, transitions), (segment_counts, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected / normalizer, atol=1e-12)


@pytest.mark.parametrize("seed", range(5))
def test_decode_returns_highest_scoring_segmentation(seed):
    passage = Passage([*TOKEN_PATTERN.finditer("call 12 34 Ab x9")])
    rng = np.random.default_rng(seed)
    names = sorted(
        {name for segment in passage.segments() for name in passage.features(*segment)}
    )
    features = {name: index for index, name in enumerate(names, 1)}
    model = SemiCrf(
        "pq",
        features,
        rng.normal(size=(len(names) + 1, 2)),
        3 * rng.normal(size=(3, 3)),
    )
    candidate_scores = {(start, start + 1, 0): 0 for start in range(5)}
    for segment in passage.segments():
        label_scores = model.weights[
            [features[name] for name in passage.features(*segment)]
        ].sum(axis=0)
        candidate_scores |= {
            (*segment, 1): label_scores[0],
            (*segment, 2): label_scores[1],
        }

    def score_segmentation(segmentation):
        labels = [0, *(label for _, _, label in segmentation), 0]
        return (
            sum(map(candidate_scores.get, segmentation))
            + model.transitions[labels[:-1], labels[1:]].sum()
        )

    best = max(enumerate_segmentations(0, 5, candidate_scores), key=score_segmentation)
    assert model.decode(passage) == [
        ("pq"[label - 1], *passage.characters(s, e)) for s, e, label in best if label
    ]


def test_tagger_precision_and_recall_on_held_out_examples():
    true_positives = num_predicted = num_expected = 0
    for text, spans in generate_synthetic_examples(500, seed=1):
        predicted = default_tagger().decode(Passage([*TOKEN_PATTERN.finditer(text)]))
        true_positives = true_positives + len(set(predicted) & set(spans))
        num_predicted = num_predicted + len(predicted)
        num_expected = num_expected + len(spans)
    assert true_positives > 0.94 * max(num_predicted, num_expected)


# These addresses, numbers and credentials are synthetic test data.
@pytest.mark.parametrize(
    ("text", "added"),
    [
        (
            "write to jane at example dot com today",
            [("email", "jane at example dot com")],
        ),
        (
            "ring (212) 555-0188 or ask Dr. Jane Roe about it",
            [("phone", "(212) 555-0188"), ("person", "Jane Roe")],
        ),
        (
            "use +1 (212) 555-0188 4111111111111111 now",
            [("card", "4111111111111111"), ("phone", "+1 (212) 555-0188")],
        ),
        ("set password=00aa11bb22cc33dd44 first", [("secret", "00aa11bb22cc33dd44")]),
        ("Version 2.0 of 2019-03-14 cost $12.50 at 10:45, see page 12", []),
        ("the number 4111111111111112 fails its checksum", []),
        ("she lives at 12 Elm Street today", [("address", "12 Elm Street")]),
        ("in 2019 New York had 40 Big Parks", []),
        (
            "host 2001:db8:85a3::8a2e:370:7334 is up at 12:30:45",
            [("ip", "2001:db8:85a3::8a2e:370:7334")],
        ),
        (
            "pay to DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("the password: required", []),
    ],
)
def test_tagger_finds_spans_missed_by_regexes_without_false_positives(text, added):
    assert [
        (kind, text[start:end])
        for kind, start, end, _ in find_spans(text, default_tagger())
    ] == added


# These names and credentials are synthetic test data.
@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("ask DR. Jane Roe about it", "person", "Jane Roe"),
        ("ask dr. Jane Roe about it", "person", "Jane Roe"),
        ("name: Jane Roe", "person", "Jane Roe"),
        ("password=CorrectHorseBattery", "secret", "CorrectHorseBattery"),
        ("password=correcthorsebattery", "secret", "correcthorsebattery"),
        (
            "send Bearer QwErTyUiOpAsDfGhJkLzXcVb along",
            "secret",
            "QwErTyUiOpAsDfGhJkLzXcVb",
        ),
        (
            "the bearer of it sent Bearer abcdefghijklmnop along",
            "secret",
            "abcdefghijklmnop",
        ),
    ],
)
def test_detects_case_insensitive_cues_and_secrets_without_digits(text, kind, value):
    for full_text in (text, f"page 12 {'and so on ' * 20}{text}"):
        assert [
            (k, full_text[start:end])
            for k, start, end, _ in find_spans(full_text, default_tagger())
        ] == [(kind, value)]


def labelling_score(tagger, passage, spans):
    segments = {passage.characters(*segment): segment for segment in passage.segments()}
    labels, prev_end, score = [0], 0, 0
    for kind, *char_offsets in spans:
        (start, end), label = segments[*char_offsets], tagger.kinds.index(kind)
        score += sum(
            tagger.weights[tagger.features.get(name, 0), label]
            for name in passage.features(start, end)
        )
        labels = [*labels, *[0] * (start - prev_end), label + 1]
        prev_end = end
    labels += [0] * (len(passage.tokens) - prev_end + 1)
    return score + tagger.transitions[labels[:-1], labels[1:]].sum()


@pytest.mark.parametrize("noise", [0, 0.3, 1.5])
def test_pruned_search_matches_full_decode(noise):
    rng, tagger = np.random.default_rng(0), default_tagger()
    weights = np.vstack([tagger.weights[0], rng.normal(tagger.weights[1:], noise)])
    tagger = replace(
        tagger, weights=weights, transitions=rng.normal(tagger.transitions, noise)
    )
    # Synthetic fragments of names and credentials.
    fragments = [
        *"DR dr name Jane Roe password Bearer AKIAXY sk-Ab ghp_x a@b at dot the é _ 12".split(),
        *".:=\"'()[]@",
    ]
    separators = ["", " ", " ", " ", "\n", " " * 30]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(20))
        for _ in range(150)
    ]
    for text, _ in generate_synthetic_examples(150, seed=2):
        texts += text, text.upper(), text.lower(), re.sub("[0-9]", "x", text)
    search = SpanSearch(tagger)
    for text in [*texts, " ".join(texts[-200:]), ""]:
        assert search(text) == tagger.decode(Passage([*TOKEN_PATTERN.finditer(text)]))

    # Numeric tables produce many tied segmentations, so compare scores rather than spans.
    numbers = [
        *"0 7 42 555 4111 1111 1112 10.0.0.1 10.0.0.999 555-0188 +1 4111111111111111 3.14".split(),
        *"(),;€",
    ]
    for vocab_size in (2, 7, len(numbers), len(numbers)):
        table = "".join(
            rng.choice(numbers[:vocab_size]) + rng.choice([" ", " ", " ", "\n"])
            for _ in range(150)
        )
        for text in (table, f"password: {table} Elm Street {table}."):
            passage = Passage([*TOKEN_PATTERN.finditer(text)])
            expected_candidates = [
                segment
                for segment in passage.segments()
                if search._scores_enough(passage, *segment)
            ]
            assert [*search._contenders(passage)] == expected_candidates
            actual_score, best_score = (
                labelling_score(tagger, passage, spans)
                for spans in (search(text), tagger.decode(passage))
            )
            assert actual_score == pytest.approx(best_score, rel=1e-12)


@pytest.mark.parametrize(("separator", "below"), [(" ", 10), (",", 10_000)])
def test_numeric_table_is_scored_once_per_shape(monkeypatch, separator, below):
    numbers = [*map(str, np.random.default_rng(0).integers(below, size=20_000))]
    text = separator.join([*numbers[:9000], "; 4111 1111 1111 1111 ;", *numbers[9000:]])
    search = SpanSearch(default_tagger())
    original_features = Passage.features
    calls = []
    monkeypatch.setattr(
        Passage, "features", lambda *args: calls.append(1) or original_features(*args)
    )
    assert [(kind, text[start:end]) for kind, start, end in search(text)] == [
        ("card", "4111 1111 1111 1111")
    ]
    assert len(calls) < len(numbers) / 4


@pytest.mark.filterwarnings("error")
def test_all_training_spans_are_candidate_segments():
    fit_semi_crf(generate_synthetic_examples(), epochs=0)
    with pytest.warns(UserWarning, match="1 annotated spans"):
        fit_semi_crf([("ask jane roe", [Span("person", 4, 12)])], epochs=0)


def test_learns_new_entity_type_from_annotations(spark):
    rows = [
        (f"ward MRN-{n * 7919:07d} {generate_text(n, 3)}", [("record", 5, 16)])
        for n in range(80)
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    tagger = fit_tagger(spark.createDataFrame(rows, schema))
    assert find_spans("in ward MRN-7654321 today", tagger) == [("record", 8, 19, False)]


def test_query_reports_all_regex_spans_and_no_spans_for_clean_texts(spark, small):
    actual = collect_by_id(personal_data_spans(spark, small))
    for doc in read_input_rows(small, "documents"):
        row, spans = actual[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        kinds = [kind for kind, _, _ in spans]
        assert all(
            row[f"n_{kind}"] == kinds.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert ("secret" in row.spans) == bool(
            re.search('AKIA|password=|token = "', doc["text"])
        )
        assert (
            not row.spans
            or spans
            or "secret" in row.spans
            or re.search("[0-9]{4}", doc["text"])
        )


def test_redaction_replaces_full_spans_and_preserves_other_text(spark):
    expected = {
        "é a@b.c or ask Dr. Jane Roe about it": "é [EMAIL] or ask Dr. [PERSON] about it",
        "mail root@10.0.0.1.example.org now": "mail [EMAIL] now",
        "nothing on page 12": "nothing on page 12",
        "": "",
        None: None,
    }
    docs = documents(spark, [*expected])
    assert [
        row.text for row in redact_personal_data(docs).orderBy("doc_id").collect()
    ] == [*expected.values()]
    assert (
        collect_by_id(redact_personal_data(docs, ["email"]))[0].text
        == "é [EMAIL] or ask Dr. Jane Roe about it"
    )
    with pytest.raises(ValueError, match="e-mail"):
        redact_personal_data(docs, ["e-mail"])


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    docs = docs.withColumn("text", F.replace("text", lit(" w"), lit(",")))
    result = add_personal_data(docs)
    assert result.columns == docs.columns and len(rows := result.collect()) == len(
        make_edge_case_rows()
    )
    assert all(row.personal_data == [] for row in rows)
    assert add_personal_data(docs.limit(0)).collect() == []
    assert (
        redact_personal_data(docs).orderBy("doc_id").collect()
        == docs.orderBy("doc_id").collect()
    )
    assert redact_personal_data(docs.limit(0)).collect() == []
