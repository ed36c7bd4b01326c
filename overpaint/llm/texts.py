"""How the corpus operators reach whole texts: a column function over Arrow batches, and words as NumPy arrays."""

import functools
import json
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from overpaint.runtime import ship_package

# Bytes of text that a routine handles at once. A longer text is handled whole.
_SLICE_BYTES = 2 << 20
_ODD_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_texts(
    routine: Callable[..., Sequence],
    returns: str,
    text: Column | str,
    *others: Column | str
) -> Column:
    """A column of type ``returns``, with the value that a routine gives each of a list of UTF-8 texts.

    A null text arrives as an empty one. The values of ``others`` follow as further lists.
    """
    ship_package(SparkSession.active())
    kind = DataType.fromDDL(returns)
    layout = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def per_text(*columns: pa.Array) -> pa.Array:
        parts = (
            routine(*(column[rows].to_pylist() for column in columns))
            for rows in _batch_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.array([], layout), *(pa.array(part, layout) for part in parts)]
        )

    return per_text(F.coalesce(text, F.lit("")).cast("binary"), *others)


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def decoded(texts: Sequence[bytes]) -> list[str]:
    """UTF-8 texts as strings. Bytes that are not valid become the replacement character."""
    return [text.decode(errors="replace") for text in texts]


def word_count(text: Column | str) -> Column:
    """The number of stretches between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def array_literal(values: list, kind: str) -> Column:
    """A constant array of any element type. It is one node of the plan, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def pack_rows(frame: DataFrame, **columns: Column) -> DataFrame:
    """Each row folded into the struct ``row``, beside working columns whose names then cannot clash with its own."""
    return frame.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(frame: DataFrame, *results: str) -> DataFrame:
    """The rows that :func:`packed` folded, and the columns ``results``, which replace any of the same name."""
    own = (
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in results
    )
    return frame.select(*(F.col("row")[name].alias(name) for name in own), *results)


@functools.cache
def _build_character_tables() -> np.ndarray:
    """The shape and the folded form of each character of the basic plane, as the two bytes of one number."""

    def shape(character: str) -> str:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return "A" if category in ("Lu", "Lt") else "a"
        if category == "Nd":
            return "9"
        if character.isspace():
            return "\n" if character == "\n" else " "
        return character if character.isascii() and character.isprintable() else "\x7f"

    def folded(character: str) -> int:
        code = ord(character.lower()[0])
        return code if code < 128 else 128 + code % 127

    return np.array(
        [(ord(shape(each)), folded(each)) for each in map(chr, range(1 << 16))],
        np.uint8,
    ).view("<u2")[:, 0]


class CharacterBuffer:
    """Texts laid end to end, each closed by a line feed, at one byte per code point.

    ``shapes`` has ``A`` for a capital, ``a`` for another letter, ``9`` for a digit, a space or a line feed for white
    space, ASCII punctuation as it is, and DEL for anything else. ``folded`` is the text without case.
    """

    def __init__(self, texts: Sequence[str]):
        codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32
        )
        both = _build_character_tables().take(codes, mode="clip")
        self.shapes = both.astype(np.uint8).tobytes()
        self.folded = (both >> 8).astype(np.uint8).tobytes()
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def classes(self, values: Mapping[bytes, int], default: int = 0) -> np.ndarray:
        """For each character, the value of the key that lists its shape."""
        table = {shape: value for shapes, value in values.items() for shape in shapes}
        return np.frombuffer(
            self.shapes.translate(
                bytes(table.get(shape, default) for shape in range(256))
            ),
            np.uint8,
        )

    def among(self, shapes: bytes) -> np.ndarray:
        """Which characters have one of some shapes."""
        return self.classes({shapes: 1}).view(bool)

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """The number of the text in which each of some ascending places lies."""
        return np.repeat(
            np.arange(len(self.bounds) - 1),
            np.diff(np.searchsorted(starts, self.bounds)),
        )


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of true values starts and ends."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's length and of its first and last eight bytes, enough to tell words apart."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    taken = np.minimum(lengths, 8)
    mask = _LOW_BYTE_MASKS[taken]
    return combine_hashes(
        combine_hashes(words[starts] & mask, lengths), words[ends - taken] & mask
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two integer arrays, element by element."""
    value = first.astype(np.uint64, copy=False) * _ODD_MULTIPLIERS[0]
    value ^= value >> 29
    value += second.astype(np.uint64, copy=False)
    value *= _ODD_MULTIPLIERS[1]
    return value ^ (value >> 32)
