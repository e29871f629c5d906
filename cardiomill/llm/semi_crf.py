"""A semi-Markov conditional random field (Sarawagi and Cohen 2004) over the segments of a passage.

A labelling segments a passage into entities of up to `MAX_TOKENS` tokens and single outside tokens, which have label 0.
Its score is the sum of the entities' feature weights and the transition weights between adjacent labels.
"""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from cardiomill.llm.span_features import MAX_TOKENS, TOKEN_PATTERN, Passage

IMPOSSIBLE_SCORE = -1e9
MIN_FEATURE_COUNT = 3
BATCH_SIZE = 64
LEARNING_RATE = 0.7
WEIGHT_DECAY = 1e-3


class Span(NamedTuple):
    """An entity span with code-point offsets, end exclusive."""

    kind: str
    start: int
    end: int


type Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True, eq=False)
class SemiCrf:
    """A semi-CRF model. `weights` has a row per feature id and a column per kind. Row 0, for unknown features, is zero."""

    kinds: Sequence[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def _numbered(self, passage: Passage, segment: tuple[int, int]) -> list[int]:
        return [self.features.get(name, 0) for name in passage.features(*segment)]

    def _scored_segments(
        self, passage: Passage, candidates: Sequence[tuple[int, int]], offset: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """For each end position, yield its segments' starts relative to `offset` and per-kind scores, or None."""
        prev_end = offset
        for end, group in groupby(candidates, key=itemgetter(1)):
            segments = list(group)
            scores = self.weights[
                [self._numbered(passage, segment) for segment in segments]
            ].sum(axis=1)
            yield from [None] * (end - prev_end - 1)
            yield np.array(segments)[:, 0] - offset, scores
            prev_end = end

    def decode(self, passage: Passage) -> list[Span]:
        """Return the entities of the best labelling, decoding boundaries and kinds jointly in one Viterbi pass."""
        return self.choose(passage, [*passage.segments()])

    def choose(
        self, passage: Passage, candidates: Sequence[tuple[int, int]]
    ) -> list[Span]:
        """Like `decode`, but restrict entities to `candidates`, which must be sorted by ascending end position."""
        if not candidates:
            return []
        offset = min(candidates)[0]
        seq_len = candidates[-1][1] - offset
        num_labels = len(self.transitions)
        entry_scores = np.empty((seq_len + 1, num_labels))
        best_starts, prev_labels = np.zeros((2, seq_len + 1, num_labels), np.int32)
        entry_scores[0] = self.transitions[0]
        for end, scored in enumerate(
            self._scored_segments(passage, candidates, offset), start=1
        ):
            best_scores = np.full(num_labels, IMPOSSIBLE_SCORE)
            best_scores[0], best_starts[end] = entry_scores[end - 1, 0], end - 1
            if scored:
                path_scores = entry_scores[scored[0], 1:] + scored[1]
                best_scores[1:], best_starts[end, 1:] = (
                    path_scores.max(axis=0),
                    scored[0][path_scores.argmax(axis=0)],
                )
            transition_scores = best_scores[:, None] + self.transitions
            entry_scores[end], prev_labels[end] = transition_scores.max(
                axis=0
            ), transition_scores.argmax(axis=0)
        spans, end, label = [], seq_len, 0
        while end:
            label = prev_labels[end, label]
            start = best_starts[end, label]
            if label:
                spans.append(
                    Span(
                        self.kinds[label - 1],
                        *passage.characters(offset + start, offset + end),
                    )
                )
            end = start
        return spans[::-1]


def expectations(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm.

    `scores` is indexed by passage, start, length - 1 and label.
    """
    batch_size, seq_len, max_segment_len, num_labels = scores.shape
    alpha, beta = np.full(
        (2, batch_size, seq_len + max_segment_len, num_labels), IMPOSSIBLE_SCORE
    )
    alpha_start, beta_start = np.empty((2, batch_size, seq_len, num_labels))
    alpha[:, 0, 0] = beta[:, seq_len] = 0
    for start in range(seq_len):
        alpha_start[:, start] = np.logaddexp.reduce(
            alpha[:, start, :, None] + transitions, axis=1
        )
        alpha_window = alpha[:, start + 1 : start + 1 + max_segment_len]
        np.logaddexp(
            alpha_window,
            alpha_start[:, start, None] + scores[:, start],
            out=alpha_window,
        )
    segment_beta = np.empty_like(scores)
    for start in reversed(range(seq_len)):
        segment_beta[:, start] = (
            scores[:, start] + beta[:, start + 1 : start + 1 + max_segment_len]
        )
        beta_start[:, start] = np.logaddexp.reduce(segment_beta[:, start], axis=1)
        beta[:, start] = np.logaddexp.reduce(
            transitions + beta_start[:, start, None], axis=2
        )
    log_z = beta[:, 0, 0, None, None, None]
    transition_probs = np.exp(
        alpha[:, :seq_len, :, None] + transitions + beta_start[:, :, None] - log_z
    )
    return np.exp(alpha_start[:, :, None] + segment_beta - log_z), transition_probs.sum(
        axis=(0, 1)
    )


class _TrainingInstance:
    """An example's candidate segments, features and gold labels. `missed` counts gold spans that match no candidate."""

    def __init__(self, example: Example, kinds: Sequence[str]):
        text, spans = example
        passage = Passage([*TOKEN_PATTERN.finditer(text)])
        gold_labels = {
            (span.start, span.end): kinds.index(span.kind) + 1 for span in spans
        }
        segments = [*passage.segments()]
        self.size = len(passage.tokens)
        self.names = [passage.features(*segment) for segment in segments]
        self.segments = np.array(
            [(*s, gold_labels.get(passage.characters(*s), 0)) for s in segments], int
        ).reshape(-1, 3)
        self.missed = len(gold_labels) - np.count_nonzero(self.segments[:, 2])

    def labelling(self, seq_len: int) -> list[int]:
        """Return the gold label sequence, prefixed with an outside label and padded with more to `seq_len` tokens."""
        labels, prev_end = [0], 0
        for start, end, label in self.segments[self.segments[:, 2] > 0]:
            labels = [*labels, *[0] * (start - prev_end), label]
            prev_end = end
        return labels + [0] * (seq_len - prev_end)


def _compute_gradients(
    model: SemiCrf, batch: list[_TrainingInstance], feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients for the weights and transitions: expected minus observed counts."""
    seq_len = max(instance.size for instance in batch) + 1
    num_labels = len(model.transitions)
    starts, ends, gold_labels = np.concatenate(
        [instance.segments for instance in batch]
    ).T
    indices = (
        np.repeat(
            np.arange(len(batch)), [len(instance.segments) for instance in batch]
        ),
        starts,
        ends - starts - 1,
    )
    scores = np.full((len(batch), seq_len, MAX_TOKENS, num_labels), IMPOSSIBLE_SCORE)
    scores[:, :, 0, 0] = 0
    scores[*indices, 1:] = model.weights[feature_ids].sum(axis=1)
    marginals, transition_grad = expectations(scores, model.transitions)
    for instance in batch:
        gold_sequence = instance.labelling(seq_len)
        np.subtract.at(transition_grad, (gold_sequence[:-1], gold_sequence[1:]), 1)
    errors = (marginals[indices] - np.eye(num_labels)[gold_labels])[:, 1:].repeat(
        feature_ids.shape[1], axis=0
    )
    weight_grad = np.stack(
        [
            np.bincount(feature_ids.ravel(), error, len(model.weights))
            for error in errors.T
        ],
        axis=1,
    )
    weight_grad[0] = 0
    return weight_grad, transition_grad


def fit_semi_crf(
    examples: Sequence[Example], epochs: int = 4, seed: int = 0
) -> SemiCrf:
    """Train a semi-CRF on short annotated texts by maximising the conditional likelihood with AdaGrad.

    Warns about annotated spans that are not candidate segments, since the model can never predict them.
    """
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    instances = [_TrainingInstance(example, kinds) for example in examples]
    if num_missed := sum(instance.missed for instance in instances):
        warnings.warn(
            f"{num_missed} annotated spans are no candidate segments and are not learnt",
            stacklevel=2,
        )
    instances = [instance for instance in instances if instance.names]
    counts = Counter(
        name for instance in instances for name in set().union(*instance.names)
    )
    features = {
        name: i
        for i, name in enumerate(
            sorted(k for k in counts if counts[k] >= MIN_FEATURE_COUNT), start=1
        )
    }
    feature_ids = [
        np.array(
            [[features.get(name, 0) for name in names] for names in instance.names]
        )
        for instance in instances
    ]

    model = SemiCrf(
        kinds,
        features,
        np.zeros((len(features) + 1, len(kinds))),
        np.zeros((len(kinds) + 1,) * 2),
    )
    params = model.weights, model.transitions
    squared_grad_sums = [np.ones_like(param) for param in params]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(instances))
        for batch_start in range(0, len(order), BATCH_SIZE):
            batch = order[batch_start : batch_start + BATCH_SIZE]
            grads = _compute_gradients(
                model,
                [instances[i] for i in batch],
                np.concatenate([feature_ids[i] for i in batch]),
            )
            for param, grad, squared_grad_sum in zip(params, grads, squared_grad_sums):
                grad += WEIGHT_DECAY * param
                squared_grad_sum += grad**2
                param -= LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return model
