"""Encode text to the same token ids as the `tokenizers` library, using `tiktoken` when it is known to be equivalent."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenizer regex of byte-level models, and the bytes that their vocabulary files store without remapping.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
ID_TYPE = np.dtype("<u4")


def _is_plain_byte_level(spec: dict) -> bool:
    """Check for a byte-level BPE tokenizer with the standard regex, no extra options and merges in token id order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    options = [spec["normalizer"], pre_tokenizer["add_prefix_space"]]
    options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(options) and merged_ids == sorted(set(merged_ids))


def _build_tiktoken_encoding(spec: dict) -> tiktoken.Encoding:
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


class Encoder:
    """Encodes text using a `tokenizers` JSON definition, without adding special tokens, padding or truncating.

    Plain byte-level BPE vocabularies use `tiktoken`, which produces the same ids about six times as fast.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        spec = json.loads(definition)
        self._ranked = (
            _build_tiktoken_encoding(spec) if _is_plain_byte_level(spec) else None
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _general_ids(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def ids(self, text: str) -> np.ndarray:
        if self._ranked is None:
            return self._general_ids(text)
        try:
            return self._ranked.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million whitespace characters.
            return self._general_ids(text)


@lru_cache(maxsize=1)
def encoder(definition: bytes) -> Encoder:
    """Return an encoder, cached per Python worker."""
    return Encoder(definition)
