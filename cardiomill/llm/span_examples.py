"""Synthetic training examples for the PII tagger: templates filled with random values, surrounded by random words."""

from __future__ import annotations

import re
import string
import textwrap
from random import Random

from cardiomill.llm.semi_crf import Example, Span
from cardiomill.llm.span_features import extract_digits, passes_luhn

# In a format, # is a random digit and <...> is a placeholder defined in `_ExampleGenerator`.
PII_FORMATS = {
    "email": [
        "<word>@<word>.com",
        "<word>.##@<word>#.<word>.org",
        "<Word>.<Word>@<word>.co.uk",
        "<word>+<word>@<word>.io",
        "<word> at <word> dot com",
        "<word> dot <word> at <word> dot org",
        "<word> [at] <word> [dot] net",
        "<word>(at)<word>.com",
        "<word>.<word> [at] <word>.org",
        "<word> @ <word>.com",
    ],
    "ip": [
        "<octet>.<octet>.<octet>.<octet>",
        "<octet>.<octet>.<octet>.<octet>",
        "2###:<quad>::<quad>",
        "fe80::<quad>",
        "2###:<quad>:<quad>::<quad>:<quad>:<quad>",
        "2###:<quad>:<quad>:<quad>:<quad>:<quad>:<quad>:<quad>",
    ],
    "iban": [
        "<CC>## #### #### #### #### ##",
        "<CC>## <CC><CC> #### #### #### ##",
        "<CC>## #### #### #### #### #### ###",
        "<CC>## #### #### #### #### ####",
        "<CC>####################",
        "<CC>##<CC><CC>##############",
    ],
    "address": [
        "<count> <Word> <way>",
        "<count> <Word> <way>",
        "<count> <Word> <Word> <way>",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "34#############",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## (0) ### ######",
        "+## # ## ## ## ##",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
    ],
    "national_id": ["###-##-####"],
    "secret": [
        "AKIA<key>",
        "ghp_<token>",
        "sk-<token>",
        "ghp_<letters>",
        "sk-<letters>",
    ],
}
# These formats count as PII only when preceded by one of their context cues.
CUED_FORMATS = {
    "person": (
        ["Mr. ", "Mrs ", "Ms. ", "Dr. ", "Prof. ", "my name is ", "Name: "],
        ["<Word>", "<Word> <Word>"],
    ),
    "secret": (
        [
            "password=",
            "password: ",
            'token = "',
            'secret: "',
            "api_key=",
            "Bearer ",
            "token=",
        ],
        [
            "<hex>",
            "<token>",
            "<Word>##",
            "<letters>",
            "<Word><Word><Word>",
            "<word><word>",
        ],
    ),
}
NON_PII_FORMATS = [
    "#",
    "##",
    "19##",
    "20##",
    "######",
    "#.#",
    "Version #.#",
    "v#.##.#",
    "#.#.##",
    "$##.##",
    "#,###,###",
    "##:##",
    "20##-##-##",
    "##/##/20##",
    "19##-20##",
    "(20##)",
    "## %",
    "+##",
    "ISBN 978-#-###-#####-#",
    "order #########",
    "commit <hex>",
    "<word>#",
    "<word>.<word>",
    "https://<word>.com/###",
    "@<word>",
    "<Word> <Word>",
    "at <word>",
    "the dot <word>",
    "9##.###.#.##",
    "## ## ##",
    "password <word>",
    "name is <word>",
    "<word> @ ##",
    "<broken card>",
    "<broken card>",
    "Dr. <word>",
    "<Word>-<Word> #.#",
    "<word> is <Word>",
    "is. <Word>",
    "<word>=<word>",
    "<word>: <word>",
    '"<word>"',
    "<word>: <Word>",
    "<Word><Word><Word>",
    "<word>_<Word><Word>",
    "<Word><word><word><word>",
    "<word><word>-<word><word>",
    "<word> at <word> at <word>",
    "<word> at <word> at <word> at <word>",
    "<Word> <word> <Word> at <Word> <word> <Word>",
    "the bearer of",
    "a bearer bond",
    "bearer and",
    "##:##:##",
    "<CC>##",
    "<count> <Word>",
    "<count> <Word> <Word>",
    "<count> <Word> <Word>",
    "<count> <Word> <Word> <Word>",
    "<numbers>",
    "<numbers>",
    "<lucky numbers>",
    "<lucky numbers>",
    "password: <state>",
    "password=<state>",
    "token=<state>",
]
STREET_SUFFIXES = "Avenue Boulevard Drive Lane Road Street".split()
# Status values that appear in forms and logs in place of a credential.
STATUS_WORDS = "empty expired invalid missing none null required".split()
FILLER_WORDS = "a and at by call card for from in is it mail number of on or phone see the to was with".split()
DEFAULT_EXAMPLE_COUNT = 5000


class _ExampleGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._parts = {
            "#": lambda: self._draw(string.digits, 1, 1),
            "<word>": lambda: self._draw(string.ascii_lowercase, 3, 12),
            "<Word>": lambda: self._draw(string.ascii_lowercase, 3, 12).title(),
            "<octet>": lambda: str(
                self._random.randrange(self._random.choice([10, 100, 256]))
            ),
            "<hex>": lambda: self._draw("0123456789abcdef", 12, 44),
            "<key>": lambda: self._draw(string.ascii_uppercase + "234567", 16, 16),
            "<token>": lambda: self._draw(string.ascii_letters + string.digits, 20, 44),
            "<letters>": lambda: self._draw(string.ascii_letters, 20, 44),
            "<count>": lambda: self._draw(string.digits, 1, 4),
            "<quad>": lambda: self._draw("0123456789abcdef", 1, 4),
            "<CC>": lambda: self._draw(string.ascii_uppercase, 2, 2),
            "<way>": lambda: self._random.choice(STREET_SUFFIXES),
            "<state>": lambda: self._random.choice(STATUS_WORDS),
            "<numbers>": self._numbers,
            "<lucky numbers>": self._lucky_numbers,
            "<broken card>": lambda: self._card(valid=False),
        }

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _fill(self, formats: list[str]) -> str:
        return re.sub(
            "#|<[^>]+>",
            lambda match: self._parts[match[0]](),
            self._random.choice(formats),
        )

    def _card(self, valid: bool) -> str:
        body = self._fill(PII_FORMATS["card"])[:-1]
        return body + self._random.choice(
            [d for d in string.digits if passes_luhn(extract_digits(body) + d) == valid]
        )

    def _numbers(self) -> str:
        separator = self._random.choice([" ", " ", ",", ", ", ";"])
        max_digits = self._random.randint(1, 5)
        decimals = self._random.choice(["", "", ".#", ".##"])
        integers = [
            self._draw(string.digits, 1, max_digits)
            for _ in range(self._random.randint(3, 8))
        ]
        return separator.join(self._fill([integer + decimals]) for integer in integers)

    def _lucky_numbers(self) -> str:
        """Generate a hard negative: fixed-width numbers containing a Luhn-valid run, as 10% of random runs are."""
        digits = extract_digits(self._card(valid=True))
        width = self._random.choice(
            [size for size in (3, 5, 8) if len(digits) % size == 0]
        )
        prefix, suffix = (self._fill(["", "#" * width, "#" * width]) for _ in range(2))
        return self._random.choice([" ", ",", ",", ", ", ";"]).join(
            textwrap.wrap(prefix + digits + suffix, width)
        )

    def _filler(self) -> str:
        formats = [
            "<word>",
            "<word>",
            "<word>,",
            "<word>.",
            "<Word>",
            self._random.choice(FILLER_WORDS),
        ]
        return "".join(
            self._fill(formats) + " " for _ in range(self._random.randint(0, 2))
        )

    def _item(self) -> tuple[str | None, str, str]:
        """Sample an (entity type, preceding cue, value) tuple. The entity type is None for non-PII values."""
        sample = self._random.random()
        if sample < 0.4:
            return None, "", self._fill(NON_PII_FORMATS)
        if sample < 0.6:
            kind, (cues, formats) = self._random.choice([*CUED_FORMATS.items()])
            return kind, self._random.choice(cues), self._fill(formats)
        (kind,) = self._random.choices(
            [*PII_FORMATS], [3 + len(formats) for formats in PII_FORMATS.values()]
        )
        return (
            kind,
            "",
            self._card(valid=True) if kind == "card" else self._fill(PII_FORMATS[kind]),
        )

    def example(self) -> Example:
        text, spans = "", []
        for _ in range(self._random.randint(1, 2)):
            kind, cue, value = self._item()
            text += self._filler() + cue
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + (
                '" '
                if cue.endswith('"')
                else self._random.choice([" ", " ", " ", ". ", ", "])
            )
        return text + self._filler(), spans


def generate_synthetic_examples(
    count: int = DEFAULT_EXAMPLE_COUNT, seed: int = 0
) -> list[Example]:
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]
