"""Spark SQL expression builders. Each takes and returns SQL strings, for use in `selectExpr`, `where` or `expr`."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def is_finite(value: str) -> str:
    """Return a predicate that is false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, double({value}), null)"


def array_literal(values: Iterable, element_type: str = "double") -> str:
    """Build a numeric array that Catalyst parses as one token and constant-folds to one literal, at any length."""
    csv_values = ",".join(map(repr, np.asarray(values).tolist()))
    elements = f"split('{csv_values}', ',')" if csv_values else "array()"
    return f"cast({elements} as array<{element_type}>)"


def seeded_hash(seed: int, *keys: str) -> str:
    """Hash the seed and keys to 64 pseudo-random bits. The result is deterministic across task retries."""
    return f"xxhash64({int(seed)}L, {', '.join(keys)})"


def uniform(seed: int, *keys: str) -> str:
    """Return a deterministic uniform sample from [0, 1)."""
    return f"(shiftrightunsigned({seeded_hash(seed, *keys)}, 11) / {2**53}D)"


def bind_variable(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`. The value is evaluated once, even if a lambda in `body` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def array_diff(values: str) -> str:
    """Return the differences between consecutive array elements."""
    shifted_slices = "slice(series, 2, size(series)), slice(series, 1, greatest(size(series) - 1, 0))"
    return bind_variable(
        "series",
        values,
        f"zip_with({shifted_slices}, (later, earlier) -> later - earlier)",
    )


def array_mean(values: str) -> str:
    """Return the mean of an array, or null if it is empty. The array must not contain nulls."""
    return bind_variable(
        "terms",
        values,
        "try_divide(aggregate(terms, 0D, (total, term) -> total + term), size(terms))",
    )


def array_summary(values: str) -> str:
    """Return `[mean, population stddev, median]` of an array's non-null elements, or three nulls if it has none."""
    stddev = f"sqrt({array_mean('transform(ordered, item -> pow(item - centre, 2))')})"
    median = "(get(ordered, int((size(ordered) - 1) div 2)) + get(ordered, int(size(ordered) div 2))) / 2"
    summary = bind_variable(
        "centre", array_mean("ordered"), f"array(centre, {stddev}, {median})"
    )
    return bind_variable("ordered", f"sort_array(array_compact({values}))", summary)
