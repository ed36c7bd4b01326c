"""PII detection using regexes for four kinds of PII and a conditional random field (CRF) for what they miss.

The CRF labels each token in a line based on its shape, such as ``999-99-9999`` or ``Aaaaa``, the neighbouring tokens
and their shapes, and the punctuation between them. It is trained on a small table of labelled texts.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.llm.crf import Crf, fit_crf
from overpaint.llm.texts import (
    CharacterBuffer,
    decoded,
    map_texts,
    combine_hashes,
    runs,
    hash_spans,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "array<struct<kind string, start int, end int, by_pattern boolean>>"

# Maps each token attribute to the offsets at which it is read, relative to the token being labelled.
_FEATURE_TEMPLATES = {
    "word": (-3, -2, -1, 0, 1),
    "shape": (-1, 0, 1),
    "outline": (-1, 0, 1),
    "sized": (0,),
    "gap": (-1, 0),
}
# Rarer values are treated as out-of-vocabulary, so the model learns how to handle unseen tokens.
_MIN_OCCURRENCES = 4

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL)
_EMAIL_LATER = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV4_ADDRESS = re.compile(rf"{_OCTET}(?:\.{_OCTET}){{3}}")

Span = tuple[str, int, int]


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF with BIO labels: 0 is outside any span; kind ``k`` uses ``2k + 1`` (B) and ``2k + 2`` (I)."""

    kinds: tuple[str, ...]
    vocabularies: dict[str, np.ndarray]
    crf: Crf


def fit_pii_model(
    labelled_df: DataFrame,
    max_examples: int = 5000,
    max_bytes: int = 8 << 20,
    seed: int = 42,
) -> PiiModel:
    """Train a PII model on rows of ``text`` and ``spans``, a list of ``kind, start, end`` with code point offsets.

    Samples at most ``max_examples`` rows by content hash and raises ``ValueError`` if the sampled text exceeds
    ``max_bytes``. Null texts are skipped and null spans label no tokens. A model trained on no examples predicts no
    spans.
    """
    examples = labelled_df.filter("text is not null").select("text", "spans")
    sample = examples.orderBy(F.xxhash64(F.lit(seed), "text", "spans")).limit(
        max_examples
    )
    if (sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > max_bytes:
        raise ValueError(
            f"The examples hold more than {max_bytes} bytes; label passages rather than whole documents"
        )
    return _train_model(sample.toArrow().to_pylist(), seed)


def _train_model(examples: list[dict], seed: int) -> PiiModel:
    tokens = _Words([example["text"] for example in examples])
    spans = [
        (span["kind"], offset + span["start"], offset + span["end"])
        for offset, example in zip(tokens.characters.bounds, examples)
        for span in example["spans"] or []
        if span and None not in span.values()
    ]
    kinds = tuple(
        dict.fromkeys([*PATTERN_KINDS, *sorted({kind for kind, _, _ in spans})])
    )
    labels = np.zeros(len(tokens.starts), int)
    for kind, start, end in spans:
        token_start = np.searchsorted(tokens.ends, start, "right")
        token_end = np.searchsorted(tokens.starts, end)
        labels[token_start:token_end] = (
            2 * kinds.index(kind)
            + 1
            + (np.arange(token_start, token_end) > token_start)
        )

    vocabularies = {}
    for name, values in tokens.observed.items():
        unique_values, counts = np.unique(values, return_counts=True)
        vocabularies[name] = unique_values[counts >= _MIN_OCCURRENCES]
    features, num_features = tokens.features(vocabularies)
    crf = fit_crf(
        features, labels, tokens.lengths, (num_features, 2 * len(kinds) + 1), seed=seed
    )
    return PiiModel(kinds, vocabularies, crf)


def detect_pii(documents: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add or replace the ``spans`` column with detected PII as ``kind, start, end, by_pattern`` structs.

    Offsets are in code points with an exclusive end. Spans are sorted by start, then kind.

    For each kind, the regexes find leftmost non-overlapping matches: email addresses, IPv4 addresses, card numbers of
    12 to 19 digits that pass the Luhn check, and phone numbers of 9 to 15 digits with a leading plus. All of these are
    kept. The model adds spans that they do not fully cover, and its addresses and numbers go through the same validation.

    Null or empty text has no spans, and texts are never truncated. Returns one row per input row, including duplicates,
    without a shuffle, so empty input gives empty output.
    """
    # The model is small enough to broadcast: a few weights per recurring value in a training set of bounded size.
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return documents.withColumn(
        "spans",
        map_texts(
            lambda texts: _detect_spans(decoded(texts), model_bc.value),
            SPANS_SCHEMA,
            text,
        ),
    )


def redact_pii(text: Column | str, spans: Column | str = "spans") -> Column:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans merge and use the first one's kind."""

    def redact_text(original: str, text_spans: list[dict] | None) -> str:
        parts, position = [], 0
        for span in text_spans or []:
            if span["start"] >= position:
                parts += [
                    original[position : span["start"]],
                    f"<{span['kind'].upper()}>",
                ]
            position = max(position, span["end"])
        return "".join([*parts, original[position:]])

    return map_texts(
        lambda texts, spans_by_text: list(
            map(redact_text, decoded(texts), spans_by_text)
        ),
        "string",
        text,
        spans,
    )


def _detect_spans(texts: list[str], model: PiiModel) -> list[list[tuple]]:
    tokens = _Words(texts)
    spans_by_text: list[list[tuple]] = [[] for _ in texts]
    for text_index in np.unique(
        tokens.characters.owners(np.flatnonzero(tokens.characters.among(b"9@")))
    ):
        spans_by_text[text_index] = [
            (*span, True) for span in _find_pattern_spans(texts[text_index])
        ]

    covered = np.zeros(tokens.characters.bounds[-1], bool)
    for offset, spans in zip(tokens.characters.bounds.tolist(), spans_by_text):
        for _, start, end, _ in spans:
            covered[offset + start : offset + end] = True
    for text_index, kind, start, end in _find_model_spans(tokens, model):
        offset = int(tokens.characters.bounds[text_index])
        if not covered[start:end].all() and _is_valid(
            kind, texts[text_index][start - offset : end - offset]
        ):
            spans_by_text[text_index].append(
                (kind, start - offset, end - offset, False)
            )
    return [
        sorted(spans, key=lambda span: (span[1], model.kinds.index(span[0]), span[2]))
        for spans in spans_by_text
    ]


def _find_model_spans(
    tokens: "_Words", model: PiiModel
) -> Iterator[tuple[int, str, int, int]]:
    """Yield ``(text_index, kind, start, end)`` for each predicted span, with offsets into the character buffer."""
    labels = model.crf.decode(tokens.features(model.vocabularies)[0], tokens.lengths)
    tagged = np.flatnonzero(labels)
    kind_ids = (labels[tagged] - 1) // 2
    continues_span = (
        (labels[tagged] % 2 == 0)
        & (tokens.places[tagged] > 0)
        & ((labels[tagged - 1] - 1) // 2 == kind_ids)
    )
    starts = tokens.starts[tagged[~continues_span]]
    ends = tokens.ends[tagged[~np.roll(continues_span, -1)]]
    shapes = tokens.characters.shapes
    text_indices = tokens.characters.owners(starts)
    for text_index, kind_id, start, end in zip(
        text_indices, kind_ids[~continues_span], starts.tolist(), ends.tolist()
    ):
        has_opening_paren = (
            shapes[start - 1 : start] == b"(" and b")" in shapes[start:end]
        )
        yield text_index, model.kinds[kind_id], start - has_opening_paren, end


def _find_pattern_spans(text: str) -> Iterator[Span]:
    matches = {"email": _find_emails(text)} | {
        kind: pattern.finditer(text) for kind, pattern in _NUMBER_PATTERNS.items()
    }
    return (
        (kind, *match.span())
        for kind in matches
        for match in matches[kind]
        if _is_valid(kind, match[0])
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches in linear time by matching only at the previous match's end or the start of a local part."""
    position = 0
    while text.find("@", position) >= 0:
        if not (
            match := _EMAIL_HERE.match(text, position)
            or _EMAIL_LATER.search(text, position)
        ):
            return
        position = match.end()
        yield match


def passes_luhn(digits: str) -> bool:
    """Return whether a digit string ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    digits = re.sub(r"[^0-9]+", "", value)
    validators: dict[str, Callable[[], bool]] = {
        "email": lambda: bool(re.search(r"@|\bat\b", value)),
        "ip": lambda: bool(_IPV4_ADDRESS.fullmatch(value)),
        "card": lambda: 12 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }
    return kind not in validators or validators[kind]()


class _Words:
    """A tokenized batch of texts, with one sequence per line. Punctuation between two alphanumerics stays in a token."""

    def __init__(self, texts: Sequence[str]):
        self.characters = characters = CharacterBuffer(texts)
        is_alnum = characters.among(b"Aa9")
        is_connector = np.roll(is_alnum, 1) & characters.among(
            b".-_@/%'"
        ) | characters.among(b"+")
        self.starts, self.ends = starts, ends = runs(
            is_alnum | is_connector & np.roll(is_alnum, -1)
        )
        lengths = np.diff(
            np.searchsorted(starts, np.flatnonzero(characters.among(b"\n"))), prepend=0
        )
        self.lengths = lengths[lengths > 0]
        self.places = np.arange(len(starts)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        self.left = np.repeat(lengths, lengths) - self.places - 1

        # The outline is a coarse token shape: the first character's class plus a bitmask of the remaining classes.
        classes = characters.classes(
            {b"A": 1, b"a": 2, b"9": 4, b"@": 8, b".": 16, b"-/": 32, b"+_%": 64}
        )
        tail_classes = classes.copy()
        tail_classes[starts] = 0
        tail_bitmasks = np.bitwise_or.reduceat(
            tail_classes, np.column_stack([starts, ends]).ravel()
        )[::2]
        outline = classes[starts].astype(np.uint64) << 8 | tail_bitmasks
        token_lengths = ends - starts
        self.observed = {
            "word": hash_spans(characters.folded, starts, ends),
            "shape": hash_spans(characters.shapes, starts, ends),
            "outline": outline,
            "sized": combine_hashes(outline, np.minimum(token_lengths // 4, 8)),
            "gap": hash_spans(
                characters.shapes,
                ends,
                np.where(self.left > 0, np.roll(starts, -1), ends),
            ),
        }

    def features(self, vocabularies: dict[str, np.ndarray]) -> tuple[np.ndarray, int]:
        """Return a matrix with one feature ID per token and template, and the total number of features.

        Each template reserves its first two IDs: one for padding beyond the line and one for out-of-vocabulary values.
        """
        columns, num_features = [], 0
        for name, offsets in _FEATURE_TEMPLATES.items():
            value_ids = (
                pc.index_in(self.observed[name], pa.array(vocabularies[name]))
                .fill_null(-1)
                .to_numpy()
                + 2
            )
            for offset in offsets:
                in_line = self.left >= offset if offset > 0 else self.places >= -offset
                columns.append(num_features + np.roll(value_ids, -offset) * in_line)
                num_features += len(vocabularies[name]) + 2
        return np.array(columns).T, num_features
