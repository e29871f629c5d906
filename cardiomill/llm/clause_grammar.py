"""A weighted finite-state grammar for detecting abusive clauses, composed of five small transducers.

Each transducer reads one symbol per token, emits one symbol for the next transducer, and adds a log-odds weight.
Transducers are implemented as transition functions from a state and a symbol to an `Arc`. The initial state is None.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from enum import IntEnum
from typing import NamedTuple


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATOR = 5
    REPORTING = 6
    QUOTE = 7
    PAUSE = 8
    END = 9
    THREAT = 10
    LINK = 11
    SPEAKER = 12
    POSSESSIVE = 13
    ARTICLE = 14
    # An object pronoun that precedes its verb: "te", "dich".
    OBJECT = 15
    # A violent verb that can also mean giving or sending: "shoot you an email".
    HANDLING = 16
    DEATH = 17
    DUTY = 18
    # A verb that extends negation scope to the following clause: "I don't think you …".
    OPINION = 19
    # A negator that may also follow its verb: "nicht", "pas".
    DENIAL = 20
    # A verb with an implicit first-person subject, so a preceding negator applies to its clause: "no voy a …".
    OWN_VERB = 21
    # Counts as a target only directly before an insult, because it is also a common word in another language: "du".
    VOCATIVE = 22


class Arc(NamedTuple):
    state: Hashable
    symbol: Symbol
    weight: float = 0.0


type Transducer = Callable[[Hashable, Symbol], Arc]

ABUSE_SYMBOLS = (Symbol.INSULT, Symbol.THREAT)
HARM_SYMBOLS = (Symbol.VIOLENCE, Symbol.HANDLING, Symbol.DEATH)
BOUNDARY_SYMBOLS = (Symbol.PAUSE, Symbol.END)
# Maximum number of intervening words between the parts of a pattern.
NEGATION_WINDOW = 2
THREAT_WINDOW = 1
# Weights in log-odds. CLAUSE_WEIGHT is the base score of a matched clause.
CLAUSE_WEIGHT = -1.5
REPEATED_ABUSE_WEIGHT = 0.5
THREAT_WEIGHT = 1.0
INTENT_WEIGHT = 2.0
TARGET_WEIGHT = 0.75
AIM_WEIGHT = 1.25
REPORTED_WEIGHT = -4.5
RETRACTED_WEIGHT = -6.0


def negation(state: tuple[int, bool] | None, symbol: Symbol) -> Arc:
    """Rewrite abusive symbols as plain words within the scope of a negator: "not a stupid idiot".

    A new subject ends the scope, as in "if you don't pay I will …", unless it follows an opinion or reporting verb.
    """
    if symbol in (Symbol.NEGATOR, Symbol.DENIAL):
        return Arc((NEGATION_WINDOW, False), symbol)
    if symbol is Symbol.OWN_VERB:
        return Arc(state, Symbol.SPEAKER)
    if state is None or symbol in BOUNDARY_SYMBOLS:
        return Arc(None, symbol)
    remaining, scope_extended = state
    if symbol in ABUSE_SYMBOLS or symbol in HARM_SYMBOLS:
        return Arc(state, Symbol.WORD)
    if symbol in (Symbol.OPINION, Symbol.REPORTING):
        return Arc((NEGATION_WINDOW, True), symbol)
    if symbol in (Symbol.SPEAKER, Symbol.TARGET):
        return Arc((remaining, False) if scope_extended else None, symbol)
    if symbol is Symbol.WORD:
        return Arc((remaining - 1, scope_extended) if remaining else None, symbol)
    return Arc(state, symbol)


def threat(state: tuple[frozenset, int] | None, symbol: Symbol) -> Arc:
    """Emit a threat when a violent verb targets a person or a person is told to die. Violence alone is not a threat.

    The weight is higher if the speaker is the subject, and only then does a possessive ("your house") count as a
    target. What another subject will or can do is treated as a prediction: "the sun will burn you". The token after a
    threat can still retract it.
    """
    seen, remaining = state or (frozenset(), 0)
    by_speaker = seen & {Symbol.SPEAKER}
    verb = seen & {Symbol.VIOLENCE, Symbol.HANDLING}

    def partial_match(*context: Symbol) -> Arc:
        return Arc(
            (frozenset(context), THREAT_WINDOW),
            Symbol.VOCATIVE if symbol is Symbol.OBJECT else symbol,
        )

    def emit_threat(has_intent: bool, *context: Symbol) -> Arc:
        return Arc(
            (frozenset({Symbol.THREAT, *context}), 0),
            Symbol.THREAT,
            THREAT_WEIGHT + INTENT_WEIGHT * has_intent,
        )

    if Symbol.THREAT in seen:
        retracted = symbol is Symbol.DENIAL or (
            symbol is Symbol.ARTICLE and Symbol.HANDLING in seen
        )
        return threat(None, symbol)._replace(weight=RETRACTED_WEIGHT * retracted)
    match symbol:
        case Symbol.TARGET | Symbol.OBJECT if verb:
            return emit_threat(bool(by_speaker), *verb)
        case Symbol.POSSESSIVE if verb and by_speaker:
            return emit_threat(True)
        case Symbol.VIOLENCE | Symbol.HANDLING if seen == {
            Symbol.SPEAKER,
            Symbol.OBJECT,
        }:
            return emit_threat(True)
        case Symbol.DEATH if Symbol.DUTY in seen:
            return emit_threat(True)
        case Symbol.THREAT:
            return emit_threat(True) if by_speaker else Arc(None, Symbol.WORD)
        case Symbol.VIOLENCE | Symbol.HANDLING:
            return (
                Arc(None, symbol)
                if Symbol.INTENT in seen
                else partial_match(symbol, *by_speaker)
            )
        case Symbol.SPEAKER | Symbol.OBJECT:
            return partial_match(symbol, *seen & {Symbol.SPEAKER, Symbol.OBJECT})
        case Symbol.TARGET:
            return partial_match(symbol)
        case Symbol.DUTY:
            return (
                partial_match(symbol)
                if Symbol.TARGET in seen
                else partial_match(*by_speaker)
            )
        case Symbol.INTENT:
            return partial_match(
                *seen & {Symbol.SPEAKER, Symbol.OBJECT, Symbol.DUTY} or [symbol]
            )
        case Symbol.LINK:
            return Arc(state, symbol)
    return Arc(
        (seen, remaining - 1) if remaining and symbol not in BOUNDARY_SYMBOLS else None,
        symbol,
    )


def insult(insulted: bool | None, symbol: Symbol) -> Arc:
    """Pass insults through and add weight for each repeat within a clause. Base weights come from the lexicon."""
    if symbol is Symbol.INSULT:
        return Arc(True, symbol, REPEATED_ABUSE_WEIGHT if insulted else 0.0)
    return Arc(None if symbol is Symbol.END else insulted, symbol)


def target(seen: frozenset | None, symbol: Symbol) -> Arc:
    """Add a small weight when a clause contains both abuse and a person, and more when the abuse is directed at them.

    Threats are always directed, as is `target link* insult`: "you are such a clown", but not "you took out the trash".
    """
    if symbol is Symbol.END:
        return Arc(None, symbol)
    prev_flags = seen or frozenset()
    next_flags = (
        prev_flags
        if symbol in (Symbol.LINK, Symbol.ARTICLE)
        else prev_flags - {"addressing"}
    )
    if symbol is Symbol.TARGET:
        next_flags |= {"person", "addressing"}
    elif symbol is Symbol.VOCATIVE:
        next_flags |= {"addressing"}
    elif symbol is Symbol.POSSESSIVE:
        next_flags |= {"person"}
    elif symbol is Symbol.THREAT or (
        symbol is Symbol.INSULT and "addressing" in prev_flags
    ):
        next_flags |= {"person", "abuse", "aimed"}
    elif symbol is Symbol.INSULT:
        next_flags |= {"abuse"}

    def score(flags: frozenset) -> float:
        return TARGET_WEIGHT * ({"person", "abuse"} <= flags) + AIM_WEIGHT * (
            "aimed" in flags
        )

    return Arc(next_flags or None, symbol, score(next_flags) - score(prev_flags))


def reported_speech(voice: str | None, symbol: Symbol) -> Arc:
    """Down-weight abuse after a reporting verb, until the end of the clause or of the quotation it introduces.

    Self-reported speech, as in "I already told you …", is not down-weighted.
    """
    if symbol is Symbol.QUOTE:
        return Arc("quoted" if voice == "reported" else None, symbol)
    if voice == "quoted" or (voice == "reported" and symbol is not Symbol.END):
        return Arc(voice, symbol, REPORTED_WEIGHT if symbol in ABUSE_SYMBOLS else 0.0)
    if symbol is Symbol.REPORTING:
        return Arc(None if voice else "reported", symbol)
    if voice == "own" and symbol in (Symbol.WORD, Symbol.LINK):
        return Arc("still own", symbol)
    return Arc("own" if symbol is Symbol.SPEAKER else None, symbol)


def compose_transducers(*cascade: Transducer) -> list[list[Arc]]:
    """Compose the cascade into one transition table of arcs, indexed by state id and symbol. The initial state is 0."""
    states = [(None,) * len(cascade)]
    state_ids, table = {states[0]: 0}, []
    for state in states:
        table.append([])
        for symbol in Symbol:
            next_state, weight = (), 0.0
            for transducer, substate in zip(cascade, state):
                substate, symbol, arc_weight = transducer(substate, symbol)
                next_state = (*next_state, substate)
                weight = weight + arc_weight
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            table[-1].append(Arc(state_ids[next_state], symbol, weight))
    return table


TRANSDUCER_CASCADE = (negation, threat, insult, target, reported_speech)
