"""Candidate segment generation and segment-level feature extraction for the PII tagger."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator, Sequence

MAX_TOKENS = 9
CUE_TOKENS = 4
HEX_GROUP = r"[0-9a-fA-F]{1,4}\b"
TOKEN_PATTERN = re.compile(
    rf"\+?\w++(?:[.@%+/-]++\w++|:(?::|{HEX_GROUP}::?){HEX_GROUP}(?:::?{HEX_GROUP})*+)*+|\S"
)
# A token's class is the name of the first group that fully matches it. Any other token is its own class.
TOKEN_CLASS_PATTERN = re.compile(
    r"(?P<a>at)|(?P<o>dot)|(?P<d>[0-9]+)|(?P<p>\+[0-9./-]+)|(?P<n>[0-9][0-9./-]+)|(?P<e>[^@]+@.+)"
    r"|(?P<w>[^\W0-9]+)|(?P<h>[^0-9]{3,})|(?P<x>..+)"
)
# A segment cannot contain two consecutive lowercase words, or start or end with stray punctuation.
SEGMENT_PATTERN = re.compile(r"(?!.*ww)(?![aow]$)(?=[\w(]).*\w")
# A single lowercase word is a candidate only as a value following one of these classes. "b" is the class of "Bearer".
VALUE_PREFIX_CLASSES = ("=", ":", '"', "b")
DIGIT, LETTERS, NOT_DIGITS, RUN = (
    re.compile(p) for p in ("[0-9]", r"[^\W0-9]+", "[^0-9]+", r"(.)\1+")
)
PREFIX_FEATURE_CLASSES = ("x", "W", "h", "w")
MAX_SHAPE_LENGTH = 24
MAX_LENGTH_FEATURE = 12


def extract_digits(text: str) -> str:
    return NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_ip_address(text: str) -> bool:
    """Check for an IPv4 address: four decimal octets of at most 255, with any number of leading zeros."""
    octets = [octet.lstrip("0").rjust(3, "0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet.isdecimal() and octet <= "255" for octet in octets
    )


def is_ipv6_address(text: str) -> bool:
    try:
        return text.count(":") > 1 and bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def _classify_token(token: str) -> str:
    # Fast path: most tokens are plain words and don't need the regex.
    if token.isalpha() and token not in ("at", "dot"):
        lower = token.lower()
        return "b" if lower == "bearer" else "w" if token == lower else "W"
    match = TOKEN_CLASS_PATTERN.fullmatch(token)
    if not match:
        return token
    return "W" if match.lastgroup == "w" and token != token.lower() else match.lastgroup


def is_candidate_segment(prev_class: str, classes: str) -> bool:
    return bool(SEGMENT_PATTERN.fullmatch(classes)) or (
        classes == "w" and prev_class in VALUE_PREFIX_CLASSES
    )


def edge_features(prev_class: str, classes: str, next_class: str) -> list[str]:
    return [f"left {prev_class} {classes[0]}", f"right {classes[-1]} {next_class}"]


def cue_features(
    cues: list[str], prev_class: str, classes: str, form: str
) -> list[str]:
    return [
        f"cue {cues[-1:]}",
        f"cue and form {cues[-1:]} {prev_class} {form}",
        f"cues {cues} {classes[0]}",
    ]


class Passage:
    """A sequence of consecutive tokens from one text. Segment indices are zero-based and relative to the passage."""

    def __init__(self, tokens: Sequence[re.Match]):
        self.tokens = tokens
        self.words = [*map(re.Match.group, tokens)]
        self.classes = "".join(map(_classify_token, self.words))

    def segments(self) -> Iterator[tuple[int, int]]:
        """Yield (start, exclusive end) for each candidate segment of up to `MAX_TOKENS` tokens, ordered by end."""
        for end in range(1, len(self.tokens) + 1):
            for start in range(max(0, end - MAX_TOKENS), end):
                if is_candidate_segment(
                    self.classes[start - 1 : start], self.classes[start:end]
                ):
                    yield start, end

    def characters(self, start: int, end: int) -> tuple[int, int]:
        return self.tokens[start].start(), self.tokens[end - 1].end()

    def cues(self, start: int) -> list[str]:
        """Return the last two words among the `CUE_TOKENS` tokens before `start`, lowercased."""
        return [
            word.lower()
            for word in self.words[max(0, start - CUE_TOKENS) : start]
            if word[-1].isalpha()
        ][-2:]

    def length(self, start: int, end: int) -> int:
        return min(
            (self.tokens[end - 1].end() - self.tokens[start].start()) // 4,
            MAX_LENGTH_FEATURE,
        )

    def opening(self, start: int, end: int) -> str:
        return f"opening {self.words[start][:4] if self.classes[start:end] in PREFIX_FEATURE_CLASSES else ''}"

    def features(self, start: int, end: int) -> list[str]:
        """Return the segment-level features, such as shape and checksum, and the surrounding context features.

        `span_search` computes an upper bound on each feature's weight, so any new feature needs a bound there too.
        """
        text = self.tokens[start].string[slice(*self.characters(start, end))]
        classes = self.classes[start:end]
        digits = extract_digits(text)
        shape = DIGIT.sub("9", LETTERS.sub("a", text))
        is_numeric = "a" not in shape
        prev_class = self.classes[start - 1 : start]
        next_class = self.classes[end : end + 1]
        form = "numeric" if is_numeric else classes
        return [
            "bias",
            f"classes {classes}",
            f"shape {shape[:MAX_SHAPE_LENGTH]}",
            f"outline {RUN.sub(r'\1', shape)[:MAX_SHAPE_LENGTH]}",
            f"digits {min(len(digits), 20)} {is_numeric} {classes[0]}",
            f"luhn {is_numeric and 13 <= len(digits) <= 19 and ('yes' if passes_luhn(digits) else 'no')}",
            f"octets {(is_numeric and is_ip_address(text)) or (bool(digits) and is_ipv6_address(text))}",
            f"closing {self.words[end - 1].lower() if digits and classes[-1] == 'W' else ''}",
            f"length {self.length(start, end)} {form}",
            self.opening(start, end),
            *edge_features(prev_class, classes, next_class),
            *cue_features(self.cues(start), prev_class, classes, form),
        ]
