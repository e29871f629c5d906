"""Brute-force reference implementations of the word-level operators."""

from collections import Counter, defaultdict
from itertools import groupby


def runs(words, min_words=6, min_repeats=4):
    """Return repeated runs as (start, length, period) tuples, found by testing every period at every position."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def get_remaining_words(words, repeated_runs):
    dropped_indices = {
        i
        for start, length, period in repeated_runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def build_edit_neighbourhoods(words):
    """Map each word to its neighbours at edit distance 1 by enumerating all substitutions and deletions."""
    words, neighbours = set(words), defaultdict(set)
    alphabet = {"", *"".join(words)}
    for word in words:
        edits = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in alphabet
        }
        for other in (edits & words) - {word}:
            neighbours[word].add(other)
            neighbours[other].add(word)
    return neighbours


def find_spelling_variants(occurrences, min_letters=5, min_count=3):
    """Return a set of (word, form, root, n, n_near, form_n) tuples."""
    counts = {
        word: count
        for word, count in Counter(occurrences).items()
        if len(word) >= min_letters and count >= min_count
    }
    neighbours = build_edit_neighbourhoods(counts)
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return {
        (
            word,
            forms.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word in counts
    }
