"""Synthetic labelled sentences for bootstrapping the PII model.

All names, numbers and credentials are generated from random syllables and digits. Add labelled rows from your own
corpus to train the model on the formats that it uses.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from overpaint.llm.pii import passes_luhn

# Format templates for each PII kind. Placeholders: 9 = digit, A = uppercase letter, w = word, W = capitalised word,
# x = hex digit, z = letter or digit, Z = uppercase letter or digit. Text in braces is literal.
_STREET_SUFFIXES = ("Street", "Road", "Avenue", "Lane", "Drive")
_FORMATS = {
    "email": (
        "w@w.{com}",
        "w.w@w.{org}",
        "w.99@w9.w.{com}",
        "w_w9@w.{net}",
        "w [{at}] w [{dot}] {com}",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 99999999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
    ),
    "card": (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "999999999999999",
    ),
    "name": ("W W", "W W", "W W", "W A. W", "W W-W"),
    "address": tuple(
        f"{number} W {{{suffix}}}"
        for number in ("99", "999", "9999")
        for suffix in _STREET_SUFFIXES
    ),
    "id": ("999-99-9999", "999-99-9999", "AA" + "9" * 20, "AA99AAAA" + "9" * 14),
    "birthdate": ("99/99/{19}99", "{19}99-99-99", "99.99.{19}99", "99 W {19}99"),
    "secret": (
        "x" * 40,
        "x" * 32,
        "z" * 16,
        "z" * 24,
        "z" * 40,
        "w_" + "z" * 32,
        "AAAA" + "Z" * 16,
    ),
}
# Context that precedes each PII kind. An empty prefix means the value is identifiable by its shape alone.
_CONTEXT_PREFIXES = {
    "email": ("", "", "", "write to ", "Email: "),
    "ip": ("", "", "", "from host ", "IP "),
    "phone": ("", "", "", "call ", "Phone: ", "Tel. "),
    "card": ("", "", "", "card number ", "Card: "),
    "name": (
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Dear ",
        "my name is ",
        "Name: ",
        "contact ",
        "signed by ",
    ),
    "address": ("", "lives at ", "Address: ", "ship to "),
    "id": ("", "", "SSN ", "account ", "ID: "),
    "birthdate": ("born on ", "born ", "DOB: ", "date of birth: ", "date of birth is "),
    "secret": (
        'token = "',
        "token: ",
        "api_key=",
        'secret = "',
        "password: ",
        'password = "',
        "Bearer ",
        "key = ",
    ),
}
# Templates for text that only resembles PII, and for the context words above when no PII follows them.
_HARD_NEGATIVES = (
    *(
        "W W",
        "W W W W W W",
        "W. W W. W",
        "{the} AAA W W W",
        "{by} W W",
        "{is} W W",
        "AAAA!! AA!! AAAAAA!!",
    ),
    *(
        " ".join("W" * 24),
        " ".join("A" * 12),
        "A. A. W",
        "W. A. W",
        "W. A W",
        "W, W, A, W",
    ),
    *(
        "w | W | w",
        "W.%%% W",
        "A.*** W.&&& W",
        "w$$$ w&&& w###",
        "wwwww",
        "w_w",
        "w-w",
        "w.w",
        "w = 99",
        'w = "w"',
    ),
    *(
        "9",
        "99",
        "999 w",
        "9999",
        "999999",
        "9,999",
        "9.9",
        "{version} 9.99.9",
        "AA AA-AA 9.9",
        "$99.99",
        "99%",
    ),
    *(
        "99:99",
        "{in 19}99",
        "{on} 99/99/{20}99",
        "{20}99-99-99",
        "99 W {20}99",
        "9999-9999",
        "999 999 9999 99 9999",
    ),
    *(
        "99 W W",
        "{order} 99999999",
        "{commit} " + "x" * 40,
        "x" * 32,
        "{https://}w.{example.com}/w/9999",
    ),
    *(
        "{contact} w",
        "{dear} w",
        "{the name is} w",
        "{born} w",
        "{token} w",
        "{key} w",
        "{secret} w",
        "{password} w",
    ),
    *("{signed by} w", "{the street}", "w {road}", "{at} w", "{call} w"),
)
_COMMON_WORDS = "the of and to in a is it that for on with as was by at from be this are de la que der die und".split()
_SYLLABLES = [
    onset + vowel
    for onset in ("", *"bdfghklmnprstvw", "ch", "th")
    for vowel in (*"aeioué", "en", "er")
]


def build_synthetic_dataset(
    spark: SparkSession, num_examples: int = 2400, seed: int = 42
) -> DataFrame:
    """Build a ``text, spans`` DataFrame of synthetic sentences that mix nine kinds of PII with hard negatives."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(generate_synthetic_examples(num_examples, seed)))
    )


def generate_synthetic_examples(num_examples: int, seed: int) -> Iterator[dict]:
    """Yield labelled rows for :func:`build_synthetic_dataset`."""
    rng = random.Random(seed)
    for _ in range(num_examples):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.randint(1, 4)):
            if rng.random() < 0.55:
                text += _render_format(rng, rng.choice(_HARD_NEGATIVES))
            else:
                kind = rng.choice(list(_CONTEXT_PREFIXES))
                prefix = rng.choice(_CONTEXT_PREFIXES[kind])
                value = _generate_pii_value(rng, kind)
                spans.append(
                    {
                        "kind": kind,
                        "start": len(text + prefix),
                        "end": len(text + prefix + value),
                    }
                )
                text += prefix + value + '"' * prefix.endswith('"')
            text += rng.choice((" ", " ", " ", ", ", ". "))
            text += _generate_filler(rng, opens_sentence=text.endswith(". "))
        yield {"text": text.rstrip(), "spans": spans}


def _generate_pii_value(rng: random.Random, kind: str) -> str:
    if kind == "ip":
        return ".".join(
            str(rng.randrange(rng.choice((10, 256, 256, 256)))) for _ in range(4)
        )
    template = rng.choice(_FORMATS[kind])
    while True:
        value = _render_format(rng, template)
        if kind != "card" or passes_luhn(re.sub(r"\D", "", value)):
            return value


def _render_format(rng: random.Random, template: str) -> str:
    alphabets = {
        "9": string.digits,
        "A": string.ascii_uppercase,
        "x": string.digits + "abcdef",
        "z": string.ascii_letters + string.digits,
        "Z": string.ascii_uppercase + string.digits,
    }

    def expand_placeholder(match: re.Match) -> str:
        if match[0] in alphabets:
            return rng.choice(alphabets[match[0]])
        return match[1] or (
            _generate_word(rng, 2).capitalize()
            if match[0] == "W"
            else _generate_word(rng, 1)
        )

    return re.sub(r"{([^}]+)}|[9AxzZwW]", expand_placeholder, template)


def _generate_word(rng: random.Random, min_syllables: int) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(min_syllables, 4)))


def _generate_filler(rng: random.Random, opens_sentence: bool = True) -> str:
    text = ""
    for _ in range(rng.randint(0, 5)):
        word = (
            rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _generate_word(rng, 1)
        )
        punctuation = rng.choices(("", ",", "."), (12, 1, 2))[0]
        repeats = rng.randint(4, 20) if rng.random() < 0.02 else 1
        text += (
            f"{word.capitalize() if opens_sentence else word}{punctuation} " * repeats
        )
        opens_sentence = punctuation == "."
    return text
