"""Lexicon for the clause grammar: a small built-in vocabulary in four languages, plus insults learnt from labels."""

from __future__ import annotations

import math
import re
import warnings
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from heapq import nsmallest
from statistics import median
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from cardiomill.llm.clause_grammar import CLAUSE_WEIGHT, Symbol
from cardiomill.llm.corpus import apply_text_udf, small_batches, coalesce_to_empty
from cardiomill.runtime import checkpoint, ship_package

# Word lists per symbol, in the order English, German, French, Spanish.
WORDS_BY_ROLE = {
    Symbol.VIOLENCE: (
        "behead choke hang hurt kill lynch murder rape stab strangle torture",
        "erschießen erstechen erwürgen töte töten umbringen",
        "égorger étrangler tue tuer tuerai",
        "apuñalar estrangular matar mataré",
    ),
    Symbol.HANDLING: ("burn punch shoot",),
    Symbol.DEATH: ("die rot",),
    Symbol.THREAT: ("", "", "", "mataros matarte"),
    Symbol.SPEAKER: ("i i'd i'll i'm i've we we'll we're", "ich wir", "j'ai je", "yo"),
    Symbol.OWN_VERB: ("", "", "", "quiero vamos voy"),
    Symbol.INTENT: (
        "can could going gonna may might shall to wanna want will would",
        "werde werden wird",
        "va vais veux",
    ),
    Symbol.DUTY: ("deserve deserves must ought should",),
    Symbol.TARGET: (
        "her him them y'all you you're yourself yourselves",
        "",
        "toi tu",
        "tú usted",
    ),
    Symbol.VOCATIVE: ("", "du"),
    Symbol.OBJECT: ("", "dich euch", "te vous", "eres"),
    Symbol.POSSESSIVE: ("your yours", "dein deine", "votre", "tus"),
    Symbol.LINK: (
        "all am are complete just like little look of piece really so sound such total utter were",
        "bist seid",
        "es êtes n'es",
        "muy tan",
    ),
    Symbol.ARTICLE: ("a an some", "ein eine", "un une", "una"),
    Symbol.NEGATOR: (
        "ain't aren't didn't doesn't don't isn't neither never no nobody nor not wasn't won't wouldn't",
        "kein keine keinen",
        "",
        "nunca",
    ),
    Symbol.DENIAL: ("", "nicht nie niemals", "jamais pas"),
    Symbol.OPINION: ("believe call consider mean say saying think", "", "", "creo"),
    Symbol.REPORTING: (
        "called calls claimed posted quoted said says screamed shouted told tweeted wrote yelled",
        "nannte sagt sagte schrieb",
        "dit écrit traité",
        "dice dijo escribió llamó",
    ),
    Symbol.QUOTE: ('" “ ” „ « »',),
    Symbol.PAUSE: (", :",),
    Symbol.END: (". ! ? ; but", "aber sondern", "mais", "pero sino"),
}
# Keyed by log-odds weight. One insult alone puts a clause near 50%, and two are decisive. For the first list, any
# mention of a person in the clause is also decisive. The second list has benign uses, so it must target that person.
INSULTS_BY_WEIGHT = {
    1.8: "asshole* bastard* bitch* cretin* dumbass* idiot* imbecil* moron morons moronic scumbag*",
    1.4: "clown clowns disgusting dumb filthy jerk loser losers pathetic scum stupid* trash ugly vermin worthless",
}

WORD = re.compile(r"\w+(?:'\w+)?")
STEM_LENGTHS = range(4, 9)
MIN_PRECISION = 0.8
MIN_LIFT = 4
MIN_SUPPORT = 2.5
FLOAT_TOLERANCE = 1e-6
PRIOR_CLEAN_DOCUMENTS = 1.5
FALSE_NEGATIVE_COST = 2
SKETCH_SIZE = 9
COVERED_WEIGHT_DECAY = 0.85
CONFIDENCE_RANGE = (0.55, 0.95)


def get_word_terms(word: str) -> list[str]:
    """Return the lookup terms for a lowercase word: the word itself and its stems with a `*` wildcard."""
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def normalise_text(text: str) -> str:
    """Lowercase text and normalise apostrophes, preserving length. Only the dotted capital I would otherwise expand."""
    return text.replace("İ", "i").replace("’", "'").lower()


@dataclass(frozen=True)
class Lexicon:
    """`roles` maps words to grammar symbols. `insults` maps words, and stems such as `idiot*`, to log-odds weights."""

    roles: Mapping[str, Symbol] = field(
        default_factory=lambda: {
            word: role
            for role, lists in WORDS_BY_ROLE.items()
            for word in " ".join(lists).split()
        }
    )
    insults: Mapping[str, float] = field(
        default_factory=lambda: {
            word: weight
            for weight, words in INSULTS_BY_WEIGHT.items()
            for word in words.split()
        }
    )

    def read(self, token: str) -> tuple[Symbol, float]:
        if token in self.roles:
            return self.roles[token], 0.0
        weights = [
            self.insults[term] for term in get_word_terms(token) if term in self.insults
        ]
        return (Symbol.INSULT, max(weights)) if weights else (Symbol.WORD, 0.0)


def _extract_terms(text: str) -> set[str]:
    return {
        term
        for word in set(WORD.findall(normalise_text(text)))
        for term in get_word_terms(word)
    }


def _count_terms(
    votes: Mapping[int, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_label, support = {False: Counter(), True: Counter()}, Counter()
        for text, toxic, example_id in zip(
            batch["text"], batch["toxic"].to_pylist(), batch["example"].to_pylist()
        ):
            counts_by_label[toxic].update(terms := _extract_terms(text.as_py()))
            if toxic:
                support.update(dict.fromkeys(terms, votes[example_id]))
        for toxic, counts in counts_by_label.items():
            if counts:
                gain = [
                    float(support[term] if toxic else -FALSE_NEGATIVE_COST * n)
                    for term, n in counts.items()
                ]
                columns = [[*counts], [toxic] * len(counts), [*counts.values()], gain]
                yield pa.record_batch(columns, ["term", "toxic", "n", "gain"])


def _candidates(
    examples: DataFrame, votes: Mapping[int, float], limit: int | None
) -> dict[str, int]:
    """Map terms that occur mostly in toxic examples to their clean example counts, most specific terms first.

    `votes` holds the sample weights of the toxic examples. A term's gain only decreases as other terms are selected,
    so terms that start below `MIN_SUPPORT` can safely be pruned.
    """
    num_toxic, num_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(not toxic)"
    ).first()
    counts = examples.mapInArrow(
        partial(_count_terms, votes), "term string, toxic boolean, n long, gain double"
    )
    agg_exprs = (
        "sum(if(toxic, n, 0)) as hits",
        "sum(if(toxic, 0, n)) as misses",
        "sum(gain) as gain",
    )
    counts = counts.groupBy("term").agg(*map(expr, agg_exprs))
    candidates = counts.filter(
        f"hits >= greatest({MIN_SUPPORT}, {MIN_PRECISION} * (hits + misses))"
        f" and hits * {num_clean + 1} >= {MIN_LIFT * num_toxic} * (misses + 1) and gain >= {MIN_SUPPORT - FLOAT_TOLERANCE}"
    )
    if limit is not None:
        candidates = candidates.orderBy(F.round("gain", 6).desc(), "term").limit(
            limit + 1
        )
    rows = candidates.select("term", "misses").collect()
    if limit is not None and len(rows) > limit:
        warnings.warn(
            f"more than max_candidates={limit} terms could be insults; some are left out",
            stacklevel=3,
        )
        rows.pop()
    return dict(
        sorted(rows, key=lambda row: (row.term.endswith("*"), -len(row.term), row.term))
    )


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _minhash_sketch(text: str) -> list[int]:
    """Return the bottom-k hashes of a text's word trigrams. Near-duplicates share most of them."""
    words = text.encode().split()
    return nsmallest(
        SKETCH_SIZE,
        {
            crc32(b" ".join(words[start : start + 3]))
            for start in range(len(words) or 1)
        },
    )


def _inverse_duplicate_weights(sketches: list[list[int]]) -> np.ndarray:
    """Weight each example by the inverse of its estimated near-duplicate count, including itself."""
    hash_counts = Counter(value for sketch in sketches for value in sketch)
    return np.array([1 / median(map(hash_counts.get, sketch)) for sketch in sketches])


def _select_terms_greedily(
    candidates: dict[str, int], example_terms: pa.ListArray, weights: np.ndarray
) -> dict[str, float]:
    """Greedily select terms that cover the toxic examples. `example_terms` lists the candidate indices in each example.

    Selecting a term decays the `weights` of the examples that contain it, so words that merely co-occur with an insult
    lose support. Confidence is capped by the precision estimated from examples with exactly one selected term.
    """
    terms = [*candidates]
    clean_counts = np.array([*candidates.values()], float)
    example_ids = pc.list_parent_indices(example_terms).to_numpy()
    term_ids = example_terms.flatten().to_numpy()
    cover_counts = np.zeros(len(example_terms))
    eligible = np.ones(len(terms), bool)
    confidences = {}
    while True:
        support = np.bincount(
            term_ids,
            (weights * COVERED_WEIGHT_DECAY**cover_counts)[example_ids],
            len(terms),
        )
        gains = np.where(eligible, support - FALSE_NEGATIVE_COST * clean_counts, 0)
        best = gains.argmax()
        if gains[best] < MIN_SUPPORT:
            break
        confidences[best] = support[best] / (
            support[best] + clean_counts[best] + PRIOR_CLEAN_DOCUMENTS
        )
        cover_counts[example_ids[term_ids == best]] += 1
        eligible &= [
            not (_stem_matches(term, terms[best]) or _stem_matches(terms[best], term))
            for term in terms
        ]
        eligible[best] = False
    single_term_hits = np.sum(cover_counts == 1) + 1
    max_confidence = np.clip(
        single_term_hits / (single_term_hits + clean_counts[[*confidences]].sum()),
        *CONFIDENCE_RANGE,
    )
    probs = {
        terms[term_id]: min(confidence, max_confidence)
        for term_id, confidence in confidences.items()
    }
    return {
        term: math.log(prob / (1 - prob)) - CLAUSE_WEIGHT
        for term, prob in probs.items()
    }


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    max_examples: int = 10_000,
    seed: int = 0,
    max_candidates: int | None = None,
) -> Lexicon:
    """Extend `base` with insults, in any language, that distinguish the toxic documents in `labels` (`doc_id`, `toxic`).

    Trains on a seeded sample of at most `max_examples` labelled documents, weighted so that duplicates count once. Null
    labels and ids are ignored, and a document with any toxic label is toxic. Returns `base` if there are no examples.

    Every term with enough support is evaluated. To save memory, set `max_candidates` to keep only that many of the
    highest-gain terms. A warning is issued if any are dropped.
    """
    spark = docs.sparkSession
    ship_package(spark)
    doc_labels = (
        labels.filter("toxic is not null")
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) as toxic"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = checkpoint(
        doc_labels.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_examples)
    )
    examples = docs.select("doc_id", coalesce_to_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = checkpoint(examples.withColumn("example", monotonically_increasing_id()))
    toxic_df = examples.filter("toxic")
    with small_batches(spark):
        sketches = dict(
            toxic_df.select(
                "example", apply_text_udf(spark, lambda: _minhash_sketch, "array<long>")
            ).collect()
        )
        weights = dict(
            zip(sketches, _inverse_duplicate_weights([*sketches.values()]).tolist())
        )
        candidates = _candidates(examples, weights, max_candidates)
    if not candidates:
        return base
    term_to_id = {term: term_id for term_id, term in enumerate(candidates)}

    def encode_terms(text: str) -> list[int]:
        return [term_to_id[term] for term in _extract_terms(text) if term in term_to_id]

    keys, example_terms = (
        toxic_df.select(
            "example", apply_text_udf(spark, lambda: encode_terms, "array<int>")
        )
        .toArrow()
        .columns
    )
    learnt = _select_terms_greedily(
        candidates,
        example_terms.combine_chunks(),
        np.array([weights[key] for key in keys.to_pylist()]),
    )
    return replace(base, insults={**base.insults, **learnt})
