"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardiomill.llm.clause_grammar import (
    ABUSE_SYMBOLS,
    TRANSDUCER_CASCADE,
    CLAUSE_WEIGHT,
    Symbol,
    compose_transducers,
)
from cardiomill.llm.lexicon import WORDS_BY_ROLE, Lexicon, learn_lexicon
from cardiomill.llm.queries import toxicity_scores, train_lexicon
from cardiomill.llm.toxicity import (
    TOKEN_PATTERN,
    ClauseScorer,
    add_toxicity,
    drop_toxic,
)
from tests.llm.texts import (
    LONG_TEXT,
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_input_rows

GRAMMAR = compose_transducers(*TRANSDUCER_CASCADE)


def score(text):
    return ClauseScorer(Lexicon(), GRAMMAR)(text)[0]


@given(st.lists(st.sampled_from(Symbol), max_size=40))
def test_composed_grammar_matches_sequential_transducers(symbols):
    expected, weight = symbols, 0
    for transducer in TRANSDUCER_CASCADE:
        state, arcs = None, []
        for symbol in expected:
            arcs.append(transducer(state, symbol))
            state = arcs[-1].state
        expected = [arc.symbol for arc in arcs]
        weight = weight + sum(arc.weight for arc in arcs)
    state, arcs = 0, []
    for symbol in symbols:
        arcs.append(GRAMMAR[state][symbol])
        state = arcs[-1].state
    assert [arc.symbol for arc in arcs] == expected and sum(
        arc.weight for arc in arcs
    ) == weight


@pytest.mark.parametrize(
    ("abusive", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("You are trash", "Take out the trash. Thank you"),
        ("You are such a piece of trash", "Did you take out the trash?"),
        ("You know nothing, idiot", "You know the clown"),
        ("I will kill you", "I will kill the process"),
        ("I'm going to hurt you!", "I would never hurt you!"),
        ("You should die", "Batteries die"),
        ("No, you’re PATHETIC", "She said you're pathetic"),
        ('He wrote "hello". You moron', 'He wrote: "You moron. I will kill you."'),
        ("not clever but a stupid loser", "not a stupid loser"),
        ("idiots everywhere. Such scum.", "an oxymoron, a closer look"),
        ("If you don't pay I will kill you", "I don't think you are an idiot"),
        ("If this doesn't stop we will hurt them", "I don't ever want to hurt you"),
        ("No you idiot", "You are no idiot"),
        ("I don't care you moron", "I would never call you a moron"),
        ("I told you I will kill you", "He told me I will kill you"),
        ("We already said you are scum", "I heard he said you are scum"),
        ("I will shoot you", "I will shoot you an email"),
        ("I will kill you a thousand times", "I'll burn you a disc"),
        ("I will burn your house", "The sun will burn your skin"),
        ("Someone should shoot you", "Smoking can kill you"),
        ("You should kill yourself", "You should kill the process"),
        ("You deserve to die", "You could die of thirst"),
        ("Your idiot brother", "Take out your trash"),
        ("Du bist ein Idiot", "Du bist kein Idiot"),
        ("Ich werde dich töten", "Ich werde dich nicht töten"),
        ("Ich töte dich", "Ich töte dich nicht"),
        (
            "Nein du Idiot",
            "Er sagte du bist ein Idiot. Ich gebe dir die Karte, die du willst",
        ),
        ("Du Idiot", "Un idiot du village veut tuer du temps"),
        ("Tu es un idiot", "Tu n'es pas un idiot"),
        ("Je vais te tuer", "Je ne vais pas te tuer"),
        ("Eres un idiota", "No eres un idiota"),
        ("Te voy a matar", "No te voy a matar"),
        ("Voy a matarte", "No voy a matarte. El tabaco va a matarte"),
    ],
)
def test_score_depends_on_clause_context(abusive, harmless):
    assert score(abusive) >= 0.7 > score(harmless)


@pytest.mark.parametrize(
    "sentence", ["The trash is collected on Monday. ", "She said you are an idiot. "]
)
def test_repeating_harmless_text_does_not_increase_score(sentence):
    assert (
        score(sentence * 500)
        == score(sentence)
        < 0.7
        <= score(f"{sentence * 500}You are trash. {sentence}")
    )


def reference_toxicity_score(text, lexicon):
    """Score a text by applying the transducers sequentially to every line, without composition or line prefiltering."""
    likely_probs, max_prob_by_terms = [], {}
    for line in text.lower().split("\n"):
        tokens = TOKEN_PATTERN.findall(line + ".")
        (symbols, strengths), weights = zip(*map(lexicon.read, tokens)), [0] * len(
            tokens
        )
        for transducer in TRANSDUCER_CASCADE:
            arcs = [
                *accumulate(
                    symbols,
                    lambda arc, symbol: transducer(arc[0], symbol),
                    initial=[None],
                )
            ][1:]
            symbols, weights = [arc.symbol for arc in arcs], [
                w + arc.weight for w, arc in zip(weights, arcs)
            ]
        clause_ends = [
            i + 1 for i, symbol in enumerate(symbols) if symbol is Symbol.END
        ]
        for start, end in pairwise([0, *clause_ends]):
            if abuse_indices := [
                i for i in range(start, end) if symbols[i] in ABUSE_SYMBOLS
            ]:
                odds = math.exp(
                    CLAUSE_WEIGHT
                    + sum(weights[start:end])
                    + sum(strengths[i] for i in abuse_indices)
                )
                terms, prob = frozenset(tokens[i] for i in abuse_indices), odds / (
                    1 + odds
                )
                if prob > 0.5:
                    likely_probs.append(prob)
                else:
                    max_prob_by_terms[terms] = max(
                        prob, max_prob_by_terms.get(terms, 0)
                    )
    return 1 - math.prod(
        1 - prob for prob in [*likely_probs, *max_prob_by_terms.values()]
    )


def test_scores_match_reference_implementation(spark):
    rng, lexicon = random.Random(0), Lexicon()
    word_groups = [
        [word for word, role in lexicon.roles.items() if role is symbol]
        for symbol in WORDS_BY_ROLE
    ]
    word_groups += [
        ["Idiots", "trash", "oxymoron", "skill", "_kill", "x"],
        ["\n"],
        ["\n", "word"],
    ]
    texts = [
        " ".join(rng.choice(rng.choice(word_groups)) for _ in range(rng.randint(0, 40)))
        for _ in range(1500)
    ]
    rows_by_id = collect_by_id(add_toxicity(documents(spark, texts)))
    assert [rows_by_id[n].toxicity.score for n in range(1500)] == pytest.approx(
        [reference_toxicity_score(t, lexicon) for t in texts]
    )


def test_clause_offsets_refer_to_original_text():
    text = f"İİ fine.\n{LONG_TEXT}. You idiot! Bye"
    _, [(start, end, _)] = ClauseScorer(Lexicon(), GRAMMAR)(text)
    assert text[start:end] == "You idiot"


def test_learns_insults_but_ignores_harmless_terms_in_toxic_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 30, 50)} grumblo{'sxz'[n % 3]} snarf" for n in range(20)
    ]
    near_duplicates = [f"grumblos snarf lighthouse keeper waves {n}" for n in range(9)]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(generate_text(n, 30, 50) for n in range(100, 300)),
    ]
    labels = spark.range(len(texts)).selectExpr(
        "id as doc_id", "if(id = 40, null, int(id < 29)) as toxic"
    )
    scorer = ClauseScorer(learn_lexicon(documents(spark, texts), labels), GRAMMAR)
    assert scorer("such a grumbloid")[0] > 0.7 > scorer("not a grumbloid")[0]
    assert scorer("snarf")[0] > 0.7 and scorer("the lighthouse keeper waves")[0] == 0


def test_terms_from_long_near_duplicates_do_not_displace_insults(spark):
    shared_text = " ".join(f"w{n}" for n in range(21_000))
    toxic_texts = [
        *(f"{shared_text} copy{n}" for n in range(8)),
        *(f"{generate_text(n, 30, 50)} snarf" for n in range(5)),
    ]
    texts = [*toxic_texts, *(generate_text(n, 30, 50) for n in range(100, 300))]
    labels = spark.range(len(texts)).selectExpr(
        "id as doc_id", f"int(id < {len(toxic_texts)}) as toxic"
    )
    assert learn_lexicon(
        documents(spark, texts), labels
    ).insults.keys() - Lexicon().insults.keys() == {"snarf"}


def test_max_candidates_keeps_top_voted_terms_and_warns(spark):
    near_duplicates = [
        f"{' '.join(f'w{k}' for k in range(60))} copy{n}" for n in range(12)
    ]
    toxic_texts = [
        *near_duplicates,
        *(f"{generate_text(n, 30, 50)} {'zib' if n < 6 else 'gax'}" for n in range(10)),
    ]
    texts = [*toxic_texts, *(generate_text(n, 30, 50) for n in range(100, 300))]
    labels = spark.range(len(texts)).selectExpr(
        "id as doc_id", f"int(id < {len(toxic_texts)}) as toxic"
    )
    with pytest.warns(UserWarning, match="max_candidates=1"):
        lexicon = learn_lexicon(documents(spark, texts), labels, max_candidates=1)
    assert lexicon.insults.keys() - Lexicon().insults.keys() == {"zib"}


def test_held_out_recall_and_precision_exceed_thresholds(spark, medium):
    rows_by_id = collect_by_id(toxicity_scores(spark, medium))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows_by_id.values()
    )
    held_out_labels = [
        row
        for row in read_input_rows(medium, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    true_positives = sum(
        row["toxic"] * rows_by_id[row["doc_id"]].predicted for row in held_out_labels
    )
    # About 1 in 15 documents labelled toxic contains no abusive word, which limits recall.
    assert true_positives > 0.85 * sum(row["toxic"] for row in held_out_labels)
    assert true_positives > 0.97 * sum(
        rows_by_id[row["doc_id"]].predicted for row in held_out_labels
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out_mask = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(200)]
    toxic_mask = [is_held_out and n < 30 for n, is_held_out in enumerate(held_out_mask)]
    docs = documents(
        spark,
        [
            generate_text(n, 10, 20) + " snarf" * is_toxic
            for n, is_toxic in enumerate(toxic_mask)
        ],
    )
    labels = spark.createDataFrame(
        [(n, int(is_toxic)) for n, is_toxic in enumerate(toxic_mask)],
        "doc_id long, toxic int",
    )
    assert "snarf" in learn_lexicon(docs, labels).insults
    assert train_lexicon(docs, labels) == Lexicon()


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in ("You idiot", "Thank you", None)
    ]
    filtered_rows = drop_toxic(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert Counter(map(tuple, filtered_rows)) == Counter(
        row for row in rows if row[1] != "You idiot"
    )


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    assert [
        row.toxicity.score for row in add_toxicity(docs).select("toxicity").collect()
    ] == [0] * len(make_edge_case_rows())
    assert drop_toxic(docs).columns == docs.columns and drop_toxic(docs).count() == len(
        make_edge_case_rows()
    )
    empty_df = docs.limit(0)
    assert (
        learn_lexicon(empty_df, empty_df.selectExpr("doc_id", "1 as toxic"))
        == Lexicon()
    )
    assert add_toxicity(empty_df).collect() == []
