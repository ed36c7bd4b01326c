"""Additive multiset fingerprints that can be updated and aggregated without rereading the text.

Each paragraph is hashed to a vector of 16-bit lanes, and a text's fingerprint is the sum of its paragraph vectors
modulo 2^16 (the lattice hash of Bellare and Micciancio, 1997). The hash is order-independent: inserting a paragraph
adds its vector, deleting one subtracts it, and a table's fingerprint is the sum of its row fingerprints.

The leading lanes hold a uniformly distributed checksum that distinguishes different texts. It is wide enough to guard
against accidental collisions, but not adversarial ones. The remaining lanes hold a count sketch (Charikar, Chen and
Farach-Colton, 2002) of the paragraph's shingles, which supports similarity estimates even for edits within a paragraph.

A paragraph is a non-empty line, compared byte for byte. A shingle is the 16 bytes from the start of a word, truncated
at the end of the paragraph.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.functions.arrow import to_arrow, to_numpy
from overpaint.llm.texts import map_texts, hash_spans
from overpaint.runtime import ship_package

CHECK_LANES, SKETCH_LANES = 64, 192
LANES = CHECK_LANES + SKETCH_LANES
EMPTY_FINGERPRINT = bytes(2 * LANES)

_PHRASE_BYTES = 16
# Scripts written without spaces use at least three UTF-8 bytes per character; treat each such character as a word.
_FIRST_WIDE_LEAD_BYTE = 0xE0
_PARAGRAPHS_PER_BATCH = 1 << 12


def fingerprint(text: Column | str) -> Column:
    """Compute the 512-byte fingerprint of a text. It is all zeros if the text is null or has no paragraphs."""
    return map_texts(_compute_fingerprints, "binary", text)


def with_fingerprint(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the ``fingerprint`` column, which is :data:`EMPTY_FINGERPRINT` for null or empty text.

    Texts are never truncated. Returns one row per input row, including duplicates, so empty input gives empty output.
    """
    return documents.withColumn("fingerprint", fingerprint(text))


def update_fingerprint(
    stored: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a stored fingerprint by adding the paragraphs of ``inserted`` and subtracting those of ``deleted``.

    Null is treated as empty text in all three arguments. There is no way to verify that the deleted paragraphs existed.
    """
    return _make_lane_udf(
        lambda current, added, removed: _lanes_to_binary(current + added - removed),
        "binary",
    )(stored, fingerprint(inserted), fingerprint(deleted))


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the shingle overlap of two texts, from 0 to 1, using their fingerprints.

    Equal fingerprints score exactly 1; otherwise the standard error is at most 0.07. Null is treated as empty text.
    A shingle repeated over 30,000 times overflows the sketch, which affects only this estimate.
    """
    return _make_lane_udf(_compute_similarity, "double")(first, second)


def aggregate_fingerprints(
    df: DataFrame, by: Sequence[str] = (), column: str = "fingerprint"
) -> DataFrame:
    """Sum the fingerprints in each group. Copies of a corpus give the same result regardless of their layout.

    Each task shuffles one partial sum per group, so groups can be any size. Returns exactly one row if ``by`` is empty.
    """
    lanes = _make_lane_udf(
        lambda values: to_arrow(values.astype(np.int32)), "array<int>"
    )(column)
    sum_exprs = (
        f"format_string('%04x', nvl(sum(_lanes[{lane}]), 0) % 65536)"
        for lane in range(LANES)
    )
    grouped = df.select(*by, lanes.alias("_lanes")).groupBy(*by)
    return grouped.agg(F.expr(f"unhex(concat({', '.join(sum_exprs)}))").alias(column))


def _compute_fingerprints(texts: list[bytes]) -> pa.Array:
    sums = np.zeros((len(texts), LANES), np.uint16)
    for text_indices, paragraphs in _paragraph_batches(texts):
        starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        sums[text_indices[starts]] += np.add.reduceat(
            _hash_paragraphs(paragraphs), starts, dtype=np.uint16
        )
    return _lanes_to_binary(sums)


def _paragraph_batches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    split_texts = [list(filter(None, text.split(b"\n"))) for text in texts]
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, split_texts)))
    paragraphs = [
        paragraph for text_paragraphs in split_texts for paragraph in text_paragraphs
    ]
    for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
        yield text_indices[start : start + _PARAGRAPHS_PER_BATCH], paragraphs[
            start : start + _PARAGRAPHS_PER_BATCH
        ]


def _hash_paragraphs(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        hashlib.shake_128(paragraph).digest(2 * CHECK_LANES) for paragraph in paragraphs
    )
    return np.hstack(
        [
            np.frombuffer(digests, "<u2").reshape(-1, CHECK_LANES),
            _compute_sketches(paragraphs),
        ]
    )


def _compute_sketches(paragraphs: list[bytes]) -> np.ndarray:
    """Build one count sketch row per paragraph. Each shingle's hash selects a lane and an increment of 1 or -1."""
    content = b"\n".join([*paragraphs, b""])
    codes = np.frombuffer(content, np.uint8)
    is_whitespace = codes <= ord(" ")
    starts = np.flatnonzero(
        np.roll(is_whitespace, 1) & ~is_whitespace | (codes >= _FIRST_WIDE_LEAD_BYTE)
    )
    paragraph_ends = np.flatnonzero(codes == ord("\n"))
    paragraph_indices = np.searchsorted(paragraph_ends, starts)
    hashes = hash_spans(
        content,
        starts,
        np.minimum(starts + _PHRASE_BYTES, paragraph_ends[paragraph_indices]),
    )
    flat_indices = paragraph_indices * SKETCH_LANES + (hashes % SKETCH_LANES).astype(
        np.int64
    )
    lanes = np.zeros(len(paragraphs) * SKETCH_LANES, np.uint16)
    np.add.at(lanes, flat_indices, 2 * (hashes >> 63).astype(np.uint16) - 1)
    return lanes.reshape(-1, SKETCH_LANES)


def _compute_similarity(first: np.ndarray, second: np.ndarray) -> pa.Array:
    left, right = (
        lanes[:, CHECK_LANES:].view(np.int16).astype(np.int64)
        for lanes in (first, second)
    )
    similarity = (
        2
        * (left * right).sum(axis=1)
        / np.maximum((left * left + right * right).sum(axis=1), 1)
    )
    return pa.array(np.where((first == second).all(axis=1), 1.0, similarity.clip(0, 1)))


def _lanes_to_binary(lanes: np.ndarray) -> pa.Array:
    return to_arrow(lanes.astype(">u2").view(np.uint8))


def _make_lane_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that decodes each fingerprint column to a matrix of shape ``(rows, LANES)``."""
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def lane_udf(*columns: pa.Array) -> pa.Array:
        return func(
            *(
                to_numpy(column.fill_null(EMPTY_FINGERPRINT))
                .view(">u2")
                .astype(np.uint16)
                for column in columns
            )
        )

    return lane_udf
