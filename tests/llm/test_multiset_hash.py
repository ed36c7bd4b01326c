"""Tests for additive multiset fingerprints over paragraphs."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from overpaint.llm import multiset_hash, queries
from overpaint.llm.multiset_hash import EMPTY_FINGERPRINT, fingerprint
from tests.llm import plain
from tests.llm.made_up import generate_prose, words


def make_text_df(spark, *texts):
    return spark.createDataFrame(
        [(text, "old") for text in texts], "text string, fingerprint string"
    )


def collect_fingerprints(spark, *texts):
    return [
        bytes(row.fingerprint)
        for row in multiset_hash.with_fingerprint(make_text_df(spark, *texts)).collect()
    ]


def phrase_hash(phrase):
    def mix64(first, second):
        value = first * 0x9E3779B97F4A7C15 % 2**64
        value = ((value ^ value >> 29) + second) * 0xC2B2AE3D27D4EB4F % 2**64
        return value ^ value >> 32

    head, tail = (int.from_bytes(part, "little") for part in (phrase[:8], phrase[-8:]))
    return mix64(mix64(head, len(phrase)), tail)


def summed_lane_by_lane(text):
    lanes = [0] * 256
    for paragraph in filter(None, text.encode().split(b"\n")):
        digest = hashlib.shake_128(paragraph).digest(128)
        vector = [
            int.from_bytes(digest[offset : offset + 2], "little")
            for offset in range(0, 128, 2)
        ] + [0] * 192
        for match in re.finditer(rb"(?<![^\0- ])[^\0- ]|[\xe0-\xff]", paragraph):
            hash_value = phrase_hash(paragraph[match.start() : match.start() + 16])
            vector[64 + hash_value % 192] += 1 if hash_value >> 63 else -1
        lanes = [(lane + value) % 2**16 for lane, value in zip(lanes, vector)]
    return b"".join(lane.to_bytes(2) for lane in lanes)


def test_fingerprint_matches_reference_sum_including_large_texts(spark):
    texts = [
        "é 😀\n\nb",
        "\n".join(map(str, range(17_000))),
        "x" * 100_000,
        " \t",
        generate_prose(random.Random(0), 300),
    ]
    assert collect_fingerprints(spark, *texts) == list(map(summed_lane_by_lane, texts))


def test_fingerprint_ignores_paragraph_order_but_detects_duplicates_and_edits(spark):
    original, reordered, *others = collect_fingerprints(
        spark, "a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC", "a b\nc", ""
    )
    assert original == reordered and len({original, *others}) == 5
    assert collect_fingerprints(spark, None, "", "\n\n") == [EMPTY_FINGERPRINT] * 3


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        ("a\nb\nb", "x\ny", "b", "a\nb\nx\ny"),
        (None, "x", None, "x"),
        ("a", None, "a", ""),
    ]
    df = spark.createDataFrame(
        edits, "old string, inserted string, deleted string, new string"
    )
    updated = multiset_hash.update_fingerprint(
        F.when(F.isnotnull("old"), fingerprint("old")), "inserted", "deleted"
    )
    assert all(
        bytes(actual) == bytes(expected)
        for actual, expected in df.select(updated, fingerprint("new")).collect()
    )


def test_aggregate_fingerprint_matches_concatenated_paragraphs(spark):
    df = multiset_hash.with_fingerprint(
        make_text_df(spark, "a\nb", None, "c", "a")
    ).withColumn("group", F.lit(None))
    (expected,) = collect_fingerprints(spark, "c\nb\na\na")
    assert [
        bytes(row.fingerprint)
        for row in multiset_hash.aggregate_fingerprints(df, ["group"]).collect()
    ] == [expected]
    assert (
        bytes(
            multiset_hash.aggregate_fingerprints(df.filter("false")).first().fingerprint
        )
        == EMPTY_FINGERPRINT
    )


@pytest.mark.parametrize(
    "alphabet",
    ["abcdefgh  ", "山川日月火水木金土人"],
    ids=["with spaces", "without spaces"],
)
def test_similarity_reflects_partial_overlap_within_a_paragraph(spark, alphabet):
    rng = random.Random(0)
    segments = (
        ["".join(rng.choices(alphabet, k=300)) for _ in range(3)] for _ in range(100)
    )
    edits = [
        (0, prefix + deleted, prefix + inserted, inserted)
        for prefix, deleted, inserted in segments
    ]
    versions = spark.createDataFrame(
        edits, "doc_id long, text string, edited_text string, next_text string"
    )
    rows = queries.compare_versions(versions).collect()
    assert sum(row.near_edited for row in rows) / len(rows) == pytest.approx(
        0.5, abs=0.04
    )
    assert all(row.near_next < row.near_edited for row in rows)


def test_similarity_tracks_fraction_of_shared_text(spark):
    rng = random.Random(0)
    original, replacement = (
        [" ".join(words(rng, 30)) for _ in range(20)] for _ in range(2)
    )
    edits = [
        (n, "\n".join(original), "\n".join(original[:n] + replacement[n:]), None)
        for n in range(0, 21, 5)
    ]
    schema = "doc_id long, text string, edited_text string, next_text string"
    *rows, empty_row = queries.compare_versions(
        spark.createDataFrame([*edits, (-1, None, None, "")], schema)
    ).collect()
    assert [row.near_edited for row in rows] == pytest.approx(
        [0, 0.25, 0.5, 0.75, 1], abs=0.17
    )
    assert [row.near_next for row in rows] == [0] * 5 and rows[-1].near_edited == 1
    assert [row.edited_sha256 for row in rows] == [
        plain.sha256(edit[2]) for edit in edits
    ]
    assert tuple(empty_row) == (
        -1,
        0,
        plain.sha256(""),
        EMPTY_FINGERPRINT.hex(),
        EMPTY_FINGERPRINT.hex(),
        1,
        1,
    )
    assert queries.compare_versions(spark.createDataFrame([], schema)).isEmpty()
