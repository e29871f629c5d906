"""Toxicity scoring with a weighted finite-state grammar that scores whole clauses rather than individual words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from cardiomill.llm.clause_grammar import (
    ABUSE_SYMBOLS,
    TRANSDUCER_CASCADE,
    CLAUSE_WEIGHT,
    HARM_SYMBOLS,
    Arc,
    Symbol,
    compose_transducers,
)
from cardiomill.llm.corpus import apply_text_udf, small_batches
from cardiomill.llm.joins import join_by_id
from cardiomill.llm.lexicon import WORD, Lexicon, normalise_text

TOXICITY_THRESHOLD = 0.7
TOKEN_PATTERN = re.compile(rf'{WORD.pattern}|[.!?;,:"“”„«»]')
TOKEN_CACHE_SIZE = 1 << 17
TOXICITY_SCHEMA = "struct<score: double, clauses: array<struct<start: long, end: long, probability: double>>>"


class Clause(NamedTuple):
    start: int
    end: int
    probability: float
    abusive_words: frozenset[str]


def _noisy_or(clauses: list[Clause]) -> float:
    high_probs, low_probs_by_words = [], {}
    for *_, probability, words in clauses:
        if probability > 0.5:
            high_probs.append(probability)
        else:
            low_probs_by_words[words] = max(
                probability, low_probs_by_words.get(words, 0.0)
            )
    return 1.0 - math.prod(
        1 - probability for probability in (*high_probs, *low_probs_by_words.values())
    )


class ClauseScorer:
    """Runs the composed grammar over a text, line by line."""

    def __init__(self, lexicon: Lexicon, grammar: list[list[Arc]]):
        self._grammar = grammar
        self._read = lru_cache(TOKEN_CACHE_SIZE)(lexicon.read)
        # Prefilter: a clause can only match if it contains one of these terms, so other lines skip tokenisation.
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (
            *lexicon.insults,
            *(
                word
                for word, role in lexicon.roles.items()
                if role in ABUSE_SYMBOLS + HARM_SYMBOLS
            ),
        ):
            self._triggers.add_word(term.rstrip("*"))
        self._triggers.make_automaton()

    def _may_match(self, line: str) -> bool:
        hits = self._triggers.iter(line) if len(self._triggers) else ()
        return any(
            end_index < length or not line[end_index - length].isalnum()
            for end_index, length in hits
        )

    def _clauses(self, line: str, offset: int) -> Iterator[Clause]:
        state = 0
        start = None
        log_odds = CLAUSE_WEIGHT
        abusive_words = set()
        for token in TOKEN_PATTERN.finditer(line + "."):
            input_symbol, term_weight = self._read(token[0])
            state, output_symbol, arc_weight = self._grammar[state][input_symbol]
            log_odds += arc_weight
            if start is None:
                start = token.start()
            if output_symbol in ABUSE_SYMBOLS:
                log_odds += term_weight
                abusive_words.add(token[0])
            elif output_symbol is Symbol.END:
                if abusive_words:
                    probability = (1 + math.tanh(log_odds / 2)) / 2
                    yield Clause(
                        offset + start,
                        offset + token.start(),
                        probability,
                        frozenset(abusive_words),
                    )
                start = None
                log_odds = CLAUSE_WEIGHT
                abusive_words = set()

    def __call__(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        clauses, offset = [], 0
        for line in normalise_text(text).split("\n"):
            if self._may_match(line):
                clauses += self._clauses(line, offset)
            offset += len(line) + 1
        return _noisy_or(clauses), [
            (start, end, probability) for start, end, probability, _ in clauses
        ]


@cache
def _grammar() -> list[list[Arc]]:
    """Compose the grammar once per Python worker, which is cheaper than serialising its table with every task."""
    return compose_transducers(*TRANSDUCER_CASCADE)


def _build_toxicity_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    return apply_text_udf(
        spark, lambda: ClauseScorer(lexicon, _grammar()), TOXICITY_SCHEMA
    )


def add_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add `toxicity`: a `score` from 0 to 1 for each row's full `text`, and the matched `clauses` that explain it.

    Each clause has code-point offsets (end exclusive) and the probability that it is abusive. The score is the
    probability that at least one clause is abusive, so "you are an idiot" scores high, while "you are not an idiot" and
    "he called me an idiot" score low. Clauses with a probability of at most 0.5 count once per distinct set of abusive
    words, so a long article about trash is not flagged just because of its length. No shuffle is needed.

    Null and empty texts, and texts of any length without a match, score 0. Rows are processed independently, so
    duplicate rows and null ids pass through, and empty input gives an empty result. All columns are preserved, except
    that an existing `toxicity` is overwritten.
    """
    return docs.withColumn(
        "toxicity", _build_toxicity_column(docs.sparkSession, lexicon)
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, unchanged.

    Texts are scored eagerly and are not rescored when the result is read. Toxic rows are removed by an anti-join on a
    hash of `doc_id` and `text`, so rows with duplicate or null ids are still filtered by their own text.
    """
    spark = docs.sparkSession
    digest = expr(
        "unhex(sha2(concat(nvl(string(doc_id), ''), ':', nvl(text, '')), 256)) as digest"
    )
    toxic_digests = docs.filter(
        _build_toxicity_column(spark, lexicon)["score"] >= threshold
    ).select(digest)
    with small_batches(spark):
        return join_by_id(
            docs.select(digest, struct("*").alias("row")),
            toxic_digests,
            "left_anti",
            "digest",
        ).select("row.*")
