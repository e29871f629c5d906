"""Exact full-text decoding that prunes a segment only when the model's weights prove it cannot be optimal.

Relabelling an entity as outside tokens gives another valid labelling. A segment can therefore be pruned if, for every
entity type, it scores below those outside tokens even with the most favourable neighbouring labels. Digit-free segments
are first checked against upper bounds on their score, which are cheap because they can be cached. In numeric tables,
segments with identical features are scored once.
"""

from __future__ import annotations

import re
from ast import literal_eval
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np

from cardiomill.llm.number_tables import find_table_segments
from cardiomill.llm.semi_crf import SemiCrf, Span
from cardiomill.llm.span_features import (
    CUE_TOKENS,
    MAX_LENGTH_FEATURE,
    MAX_TOKENS,
    RUN,
    MAX_SHAPE_LENGTH,
    TOKEN_PATTERN,
    PREFIX_FEATURE_CLASSES,
    Passage,
    cue_features,
    edge_features,
    is_candidate_segment,
)

# No segment contains two consecutive lowercase words, so each falls within one region matched by this pattern.
CANDIDATE_REGION_PATTERN = re.compile("w?(?:[^w]w?)++")
NUMBER_TABLE_PATTERN = re.compile(r"[dnp\W]{40,}")
DIGIT_CLASS_PATTERN = re.compile("[dpnex]")
WORD_SHAPES = str.maketrans("bowW", "aaaa")
CUE_FEATURE_PATTERN = re.compile(r"(cue|cues|cue and form) \[(.*?)\](.*)")
DIGIT_FREE_FEATURES = ("bias", "luhn False", "octets False", "closing ")
NO_CUE = " "
FLOAT_TOLERANCE = 1e-6
CACHE_SIZE = 1 << 16
MAX_CACHED_REGION_LENGTH = 24

# A segment's context: (previous token class, segment token classes, next token class).
type Setting = tuple[str, str, str]
# (start, end, context). The context is None unless the segment is digit-free.
type Candidate = tuple[int, int, Setting | None]


def _coarsen_shape(family: str, shape: str) -> str:
    """Reduce a shape or outline to what can be derived from the token classes alone."""
    compact = "".join(shape.split())
    return RUN.sub(r"\1", compact) if family == "outline" else compact


def _iter_feature_groups(name: str) -> Iterator[tuple]:
    """Yield the groups a feature belongs to. Features within a group are mutually exclusive for a segment."""
    family, _, value = name.partition(" ")
    if cue_match := CUE_FEATURE_PATTERN.fullmatch(name):
        yield cue_match[1], cue_match[3]
    elif family == "opening":
        yield (family,)
    elif family in ("shape", "outline") and "9" not in value:
        yield (family,)
        yield family, (
            None if len(value) == MAX_SHAPE_LENGTH else _coarsen_shape(family, value)
        )


class SpanSearch:
    """Pruned decoder that returns the same spans as running `SemiCrf.decode` on all tokens of a text."""

    def __init__(self, model: SemiCrf):
        self._model, trans = model, model.transitions
        self._favour = (
            (trans[:, 1:] - trans[:, :1]).max(axis=0)
            + (trans[1:] - trans[0]).max(axis=1)
            + FLOAT_TOLERANCE
        )
        # Unknown features have weight 0, so each group's upper bound is at least 0.
        self._most, cues = defaultdict(float), {""}
        for name, feature_id in model.features.items():
            for group in _iter_feature_groups(name):
                self._most[group] = np.maximum(
                    self._most[group], model.weights[feature_id]
                )
            if cue_match := CUE_FEATURE_PATTERN.fullmatch(name):
                cues.update(literal_eval(f"[{cue_match[2]}]"))
        # Encode each known cue as a single character. The empty cue represents all out-of-vocabulary words.
        self._marks = {
            cue: chr(code_point)
            for code_point, cue in enumerate(sorted(cues), ord(NO_CUE) + 1)
        }
        self._cues = {code: cue for cue, code in self._marks.items()}
        self._bound = lru_cache(CACHE_SIZE)(self._bound)
        self._may_win = lru_cache(CACHE_SIZE)(self._may_win)
        self._at_end = lru_cache(CACHE_SIZE)(self._at_end)
        self._in_short_stretch = lru_cache(CACHE_SIZE)(self._in_short_stretch)

    def _weights(self, names: Iterable[str]) -> np.ndarray:
        return self._model.weights.take(
            [self._model.features.get(name, 0) for name in names], axis=0
        )

    def _allowance(self, num_tokens: int) -> np.ndarray:
        """Return, per entity type, the maximum transition score gain of an entity over `num_tokens` outside tokens."""
        return self._favour - (num_tokens - 1) * self._model.transitions[0, 0]

    def _bound(self, context: Setting) -> np.ndarray:
        """Return per-type upper bounds on a digit-free segment's score margin, excluding length, prefix and cues."""
        classes = context[1]
        fixed_features = [
            f"classes {classes}",
            f"digits 0 False {classes[0]}",
            *DIGIT_FREE_FEATURES,
        ]
        bound = self._allowance(len(classes)) + self._weights(
            [*fixed_features, *edge_features(*context)]
        ).sum(axis=0)
        for family in ("shape", "outline"):
            untruncated = self._most.get(
                (family, _coarsen_shape(family, classes.translate(WORD_SHAPES))), 0
            )
            bound += (
                self._most[(family,)]
                if "h" in classes
                else np.maximum(untruncated, self._most[family, None])
            )
        return bound

    def _marks_of(self, words: Iterable[str]) -> str:
        get_code = self._marks.get
        unknown_code = self._marks[""]
        return "".join(
            [
                get_code(word.lower(), unknown_code) if word[-1].isalpha() else NO_CUE
                for word in words
            ]
        )

    def _may_win(
        self,
        context: Setting,
        cue_codes: str | None = None,
        length_and_prefix: tuple[int, int] | None = None,
    ) -> bool:
        """Check whether a segment survives pruning, given its encoded cues, length bucket and prefix feature id.

        Omitted arguments are assumed to take their highest-scoring values.
        """
        prev_class, classes, _ = context
        cue_names = cue_features(
            [self._cues[code] for code in cue_codes or ""], prev_class, classes, classes
        )
        if cue_codes is None:
            cue_bound = sum(
                self._most.get(group, 0)
                for name in cue_names
                for group in _iter_feature_groups(name)
            )
        else:
            cue_bound = self._weights(cue_names).sum(axis=0)
        if length_and_prefix:
            lengths, prefix_bound = (
                length_and_prefix[:1],
                self._model.weights[length_and_prefix[1]],
            )
        else:
            lengths = range(MAX_LENGTH_FEATURE + 1)
            prefix_bound = (
                self._most[("opening",)]
                if classes in PREFIX_FEATURE_CLASSES
                else self._weights(["opening "])[0]
            )
        length_weights = self._weights(
            f"length {length} {classes}" for length in lengths
        )
        return (
            self._bound(context) + cue_bound + prefix_bound + length_weights
        ).max() >= 0

    def _at_end(
        self, classes: str, next_class: str
    ) -> list[tuple[int, Setting | None]]:
        """Return (size, context) for each unpruned suffix of `classes`. The context is None unless it is digit-free."""
        candidates = []
        for start in range(max(0, len(classes) - MAX_TOKENS), len(classes)):
            prev_class = classes[start - 1 : start]
            suffix = classes[start:]
            if is_candidate_segment(prev_class, suffix):
                if DIGIT_CLASS_PATTERN.search(suffix):
                    candidates.append((len(suffix), None))
                elif self._may_win(context := (prev_class, suffix, next_class)):
                    candidates.append((len(suffix), context))
        return candidates

    def _ending_in(self, classes: str, ends: range) -> list[Candidate]:
        return [
            (end - size, end, context)
            for end in ends
            for size, context in self._at_end(
                classes[max(0, end - MAX_TOKENS - 1) : end], classes[end : end + 1]
            )
        ]

    def _in_short_stretch(
        self, classes: str, region_start: int, region_end: int
    ) -> list[Candidate]:
        return self._ending_in(classes, range(region_start + 1, region_end + 1))

    def _scores_enough(self, passage: Passage, start: int, end: int) -> bool:
        return (
            self._weights(passage.features(start, end)).sum(axis=0)
            + self._allowance(end - start)
        ).max() >= 0

    def _candidates(self, passage: Passage) -> Iterator[Candidate]:
        classes = passage.classes
        score_filter = partial(self._scores_enough, passage)
        for region in CANDIDATE_REGION_PATTERN.finditer(classes):
            cursor, region_end = region.span()
            if region_end - cursor <= MAX_CACHED_REGION_LENGTH:
                offset = max(cursor - 1, 0)
                cached = self._in_short_stretch(
                    classes[offset : region_end + 1],
                    cursor - offset,
                    region_end - offset,
                )
                for start, end, context in cached:
                    yield offset + start, offset + end, context
                continue
            for table in NUMBER_TABLE_PATTERN.finditer(classes, cursor, region_end):
                interior = range(table.start() + CUE_TOKENS + MAX_TOKENS, table.end())
                yield from self._ending_in(classes, range(cursor + 1, interior.start))
                yield from (
                    (*segment, None)
                    for segment in find_table_segments(passage, interior, score_filter)
                )
                cursor = interior.stop - 1
            yield from self._ending_in(classes, range(cursor + 1, region_end + 1))

    def _contenders(self, passage: Passage) -> Iterator[tuple[int, int]]:
        """Yield the segments that may be part of the optimal labelling, ordered by end."""
        encoded_words = self._marks_of(passage.words)
        for start, end, context in self._candidates(passage):
            if context:
                cue_codes = encoded_words[max(0, start - CUE_TOKENS) : start].replace(
                    NO_CUE, ""
                )[-2:]
                if not self._may_win(context, cue_codes):
                    continue
                length_and_prefix = passage.length(
                    start, end
                ), self._model.features.get(passage.opening(start, end), 0)
                if not self._may_win(context, cue_codes, length_and_prefix):
                    continue
            if self._scores_enough(passage, start, end):
                yield start, end

    def __call__(self, text: str) -> list[Span]:
        passage = Passage([*TOKEN_PATTERN.finditer(text)])
        groups = []
        # A token not covered by any remaining segment is labelled outside, so its two sides decode independently.
        min_start = len(passage.tokens) + 1
        for start, end in reversed([*self._contenders(passage)]):
            if end < min_start:
                groups.append([])
            groups[-1].append((start, end))
            min_start = min(min_start, start)
        return [
            span
            for group in reversed(groups)
            for span in self._model.choose(passage, group[::-1])
        ]
