"""Language identification with a byte-level recurrent network trained on the corpus's own labels.

Each text is split into windows of `WINDOW_BYTES`, and a bidirectional network classifies every byte in each window.
Texts of any length therefore take linear time and bounded memory. A text's probabilities are the mean over its letter
bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    element_at,
    expr,
    lit,
    map_from_arrays,
    struct,
    when,
)

from cardiomill.functions.arrow import create_local_dataframe
from cardiomill.functions.expressions import seeded_hash, uniform
from cardiomill.llm.corpus import apply_chunk_udf
from cardiomill.llm.gru import PAD_ID, VOCAB_SIZE, BiGru
from cardiomill.ml.descent import Adam

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 96
WINDOWS_PER_BATCH = 256
MODEL_SCHEMA = "languages array<string>, units int, parameters array<float>"
# Mask of ASCII letters and all non-ASCII bytes, since any of the latter could be part of a letter.
IS_LETTER = np.array(
    [
        chr(byte).isalpha() if byte < 128 else byte != PAD_ID
        for byte in range(VOCAB_SIZE)
    ],
    np.float32,
)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded windows, one per row, and each window's text index. Empty texts have no windows."""
    window_counts = np.array([-(-len(text) // WINDOW_BYTES) for text in texts])
    symbols = np.full(window_counts.sum() * WINDOW_BYTES, PAD_ID, np.uint16)
    for text, start in zip(
        texts, (window_counts.cumsum() - window_counts) * WINDOW_BYTES
    ):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols.reshape(-1, WINDOW_BYTES), np.arange(len(texts)).repeat(
        window_counts
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier. The network's labels are the `languages`, sorted by code point."""

    languages: list[str]
    network: BiGru

    def _labelled(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            yield batch, self.network.probabilities(windows[batch].T)

    def byte_probabilities(self, text: bytes) -> np.ndarray:
        """Return per-byte language probabilities for one text, which show where a mixed text switches language."""
        batch_probs = [
            probs.T.reshape(-1, len(probs))
            for _, probs in self._labelled(_split_into_windows([text])[0])
        ]
        return np.concatenate([np.empty((0, len(self.languages))), *batch_probs])[
            : len(text)
        ]

    def text_probabilities(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's language probabilities averaged over its letters, or all zeros if it has no letters."""
        windows, text_indices = _split_into_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch, probs in self._labelled(windows):
            np.add.at(
                sums,
                text_indices[batch],
                np.einsum("lpw,pw->wl", probs, IS_LETTER.take(windows[batch].T)),
            )
        return [*(sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9))]

    def word_votes(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each text, the byte offsets of its words and the language probabilities summed over each word.

        Only letters contribute. A word includes its trailing ASCII whitespace, and the first word starts at offset 0.
        """
        windows, text_indices = _split_into_windows(texts)
        symbols = windows.ravel()
        text_offsets = (
            text_indices.searchsorted(np.arange(len(texts) + 1)) * WINDOW_BYTES
        )
        is_blank = (
            (symbols == 32) | ((symbols >= 9) & (symbols <= 13)) | (symbols == PAD_ID)
        )
        word_starts = np.union1d(
            np.flatnonzero(is_blank[:-1] & ~is_blank[1:]) + 1,
            text_offsets[text_offsets < len(symbols)],
        )
        word_scores = np.zeros((len(word_starts), len(self.languages)), np.float32)
        for batch, probs in self._labelled(windows):
            letter_probs = (probs * IS_LETTER.take(windows[batch].T)).T.reshape(
                -1, len(probs)
            )
            batch_offset = batch.start * WINDOW_BYTES
            word_slice = slice(
                word_starts.searchsorted(batch_offset, "right") - 1,
                word_starts.searchsorted(batch_offset + len(letter_probs)),
            )
            word_scores[word_slice] += np.add.reduceat(
                letter_probs, np.maximum(word_starts[word_slice] - batch_offset, 0)
            )
        for text_offset, (start, end) in zip(
            text_offsets, pairwise(word_starts.searchsorted(text_offsets))
        ):
            yield word_starts[start:end] - text_offset, word_scores[start:end]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table so it can be reused on unlabelled corpora."""
        row = self.languages, self.network.inputs.shape[-1], self.network.parameters
        create_local_dataframe(spark, MODEL_SCHEMA, [row]).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        languages, units, parameters = (
            spark.read.schema(MODEL_SCHEMA).parquet(path).first()
        )
        template = BiGru.random(units, len(languages), np.random.default_rng(0))
        return cls(
            languages, template.with_parameters(np.array(parameters, np.float32))
        )


def _sample_training_windows(
    docs: DataFrame, max_windows: int, windows_per_text: int, seed: int
) -> list:
    """Sample random windows from random texts, as rows of `lang` and `window`.

    Each language's share is proportional to the square root of its document count. This boosts rare languages while
    keeping a higher prior for common ones on ambiguous text. Sampling is by content hash, so a large group of
    duplicates carries no more weight than a single copy.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    if not (lang_counts := dict(labelled.groupBy("lang").count().collect())):
        return []
    scale = (
        max_windows
        / windows_per_text
        / sum(count**0.5 for count in lang_counts.values())
    )
    sample_rates = map_from_arrays(
        lit([*lang_counts]), lit([scale / count**0.5 for count in lang_counts.values()])
    )
    offset_expr = f"int({uniform(seed, 'draw', 'pick')} * ceil(length(bytes) / {WINDOW_BYTES})) * {WINDOW_BYTES}"
    return (
        labelled.selectExpr(
            "lang", "binary(text) as bytes", f"{uniform(seed, 'text')} as draw"
        )
        .filter(col("draw") < sample_rates[col("lang")])
        .selectExpr("*", f"explode(sequence(1, {windows_per_text})) as pick")
        .selectExpr(
            "lang", f"substring(bytes, {offset_expr} + 1, {WINDOW_BYTES}) as window"
        )
        .distinct()
        .orderBy(expr(seeded_hash(seed, "lang", "window")))
        .take(max_windows)
    )


def fit_language_model(
    docs: DataFrame,
    max_windows: int = 20_000,
    windows_per_text: int = 8,
    units: int = 16,
    steps: int = 300,
    batch_size: int = 64,
    learning_rate: float = 0.03,
    seed: int = 13,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null `lang` and a letter in `text`. No other column is read.

    Training uses a bounded sample: at most `max_windows` windows, with up to `windows_per_text` from anywhere in each
    sampled text. The result is independent of row order and ids. Increase `units` and `steps` for many or closely
    related languages. If no rows qualify, the model's only label is `und`.
    """
    sample = _sample_training_windows(docs, max_windows, windows_per_text, seed)
    rng = np.random.default_rng(seed)
    languages = sorted({row.lang for row in sample}) or [UNDETERMINED_LANGUAGE]
    network = BiGru.random(units, len(languages), rng)
    if len(languages) > 1:
        windows = _split_into_windows([row.window for row in sample])[0]
        labels = np.array([languages.index(row.lang) for row in sample])
        optimizer = Adam(network.parameters)
        for step in range(steps):
            batch = rng.integers(len(windows), size=batch_size)
            _, gradient = network.gradient(windows[batch].T, labels[batch])
            optimizer = optimizer.step(
                gradient / max(float(np.sqrt(np.sum(gradient**2))), 1),
                learning_rate * (1 - step / steps),
            )
            network = network.with_parameters(optimizer.weights)
    return LanguageModel(languages, network)


def add_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `language` struct with the predicted `lang` of the full `text`, its `score` and a `probabilities` map.

    Ties resolve to the first language. Null texts and texts without letters get `und`, a score of 0 and an empty map.
    Only `text` is read, and rows are scored independently without a shuffle, so duplicate rows and null ids pass
    through and empty input stays empty. All columns are preserved, except that an existing `language` is overwritten.
    """
    probs = apply_chunk_udf(
        docs.sparkSession, model.text_probabilities, "array<double>"
    )
    languages = lit(model.languages)
    predicted_lang = element_at(
        languages, array_position(probs, array_max(probs)).cast("int")
    )

    def build_language_struct(
        lang: Column, score: Column, probabilities: Column
    ) -> Column:
        return struct(
            lang.alias("lang"),
            score.alias("score"),
            probabilities.alias("probabilities"),
        )

    prediction = build_language_struct(
        predicted_lang, array_max(probs), map_from_arrays(languages, probs)
    )
    undetermined = build_language_struct(
        lit(UNDETERMINED_LANGUAGE), lit(0.0), create_map().cast("map<string, double>")
    )
    return docs.withColumn(
        "language", when(_has_letter(), prediction).otherwise(undetermined)
    )
