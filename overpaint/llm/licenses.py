"""Detect license notices with MinHash LSH over overlapping windows, and verify candidates by shingle containment.

A notice is a tiny part of a document, so whole-document similarity is too low to detect it. Texts are therefore split
into windows with 50% overlap, and notices into chunks short enough that any occurrence fits in a single window. This
puts a lower bound on the Jaccard similarity of a true match, and the bands are chosen to reach a target collision
probability at that bound.

The texts are scanned once and never shuffled, and only built-in Spark functions are used.
"""

import math
import random
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from overpaint.llm.license_notices import NOTICES, Notice
from overpaint.llm.texts import array_literal

# Bounds the broadcast notice index, which has about eight rows of three numbers per word.
_MAX_NOTICE_WORDS = 100_000


@dataclass(frozen=True)
class LshSettings:
    """Settings for windowing and MinHash LSH."""

    # The shortest notices have three words.
    shingle_words: int = 3
    window: int = 16
    containment: float = 0.8
    # Minimum probability that a notice chunk shares a band with a window that meets the containment threshold.
    collision: float = 0.99

    @property
    def stride(self) -> int:
        """Number of shingles between the starts of consecutive windows."""
        return self.window // 2

    @property
    def piece(self) -> int:
        """Chunk size: the maximum number of consecutive shingles guaranteed to fit in one window."""
        return self.window - self.stride + 1

    @property
    def count(self) -> int:
        """Number of single-row bands needed for a one-shingle chunk to reach the target collision probability."""
        return math.ceil(math.log1p(-self.collision) / math.log1p(-1 / self.window))

    def collision_probability(self, num_shingles: int, rows_per_band: int) -> float:
        """Return the minimum probability that a chunk and a window containing it collide in at least one band."""
        overlap = math.ceil(self.containment * num_shingles - 1e-9)
        return (
            1
            - (1 - (overlap / (self.window + num_shingles - overlap)) ** rows_per_band)
            ** self.count
        )

    @property
    def selective_from(self) -> int:
        """Minimum chunk size that meets the collision target with two-row bands, which give few false positives."""
        too_short = [
            size
            for size in range(1, self.piece + 1)
            if self.collision_probability(size, 2) < self.collision
        ]
        return max(too_short, default=0) + 1


def find_notices(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    settings: LshSettings = LshSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 42,
) -> DataFrame:
    """Return one row of ``doc_id, license, family, containment, near_word`` per notice found in a document.

    ``containment`` is the fraction of the notice's distinct shingles found in its candidate passages (each a window
    plus its neighbours), and ``near_word`` is the word offset of the first such window. Case, punctuation and line
    breaks are ignored. Null and empty texts match nothing, texts are never truncated, and rows with the same key count
    as one document. Other columns are ignored, and an empty input produces no matches.
    """
    shingled_notices = _shingle_notices(documents.sparkSession, notices, settings)
    salts = array_literal(
        random.Random(seed).sample(range(2**63 - 1), settings.count), "array<bigint>"
    )

    def build_passages(shingles: Column) -> Column:
        padded = F.concat(
            F.array_repeat(F.lit(None).cast("long"), settings.window), shingles
        )
        starts = _stride_offsets(F.size(shingles), settings.stride)
        return _evaluate_once(
            padded,
            lambda arr: F.transform(
                starts, lambda start: F.slice(arr, start + 1, 3 * settings.window)
            ),
        )

    windows = documents.select(
        F.col(key).alias("doc_id"),
        F.posexplode(
            _evaluate_once(_shingle_hashes(F.col(text), settings), build_passages)
        ).alias("window", "passage"),
    )
    banded, second_row = _min_hashes(
        windows, "passage", range(settings.window, 2 * settings.window), salts
    )
    candidates = (
        banded.join(
            F.broadcast(_build_band_index(shingled_notices, settings, salts)),
            "first_row",
        )
        .filter(F.coalesce(F.col("second_row") == second_row, F.lit(True)))
        .select("doc_id", "window", "passage", "notice")
        .distinct()
    )

    distinct_shingles = shingled_notices.select(
        "notice", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    notice_metadata = shingled_notices.select(
        "notice",
        "license",
        "family",
        F.size(F.array_distinct("shingles")).alias("size"),
    )
    return (
        candidates.select(
            "doc_id", "window", "notice", F.explode("passage").alias("shingle")
        )
        .join(F.broadcast(distinct_shingles), ["notice", "shingle"])
        .groupBy("doc_id", "notice")
        .agg(
            F.size(F.collect_set("shingle")).alias("shared"),
            (F.min("window") * settings.stride).alias("near_word"),
        )
        .join(F.broadcast(notice_metadata), "notice")
        .select(
            "doc_id",
            "license",
            "family",
            (F.col("shared") / F.col("size")).alias("containment"),
            "near_word",
        )
        .filter(F.col("containment") >= settings.containment)
    )


def resolve_document_licenses(
    documents: DataFrame, matches: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id, licenses, containment`` per distinct key, keeping the best-matching licenses of each family.

    Ties are all included, and the list is sorted. Unmatched documents get an empty list and a containment of 0.
    """
    default_rows = documents.select(
        F.col(key).alias("doc_id"), F.lit(0.0).alias("containment")
    )
    combined = matches.unionByName(default_rows, allowMissingColumns=True).repartition(
        "doc_id"
    )
    is_best_match = F.col("containment") == F.max("containment").over(
        Window.partitionBy("doc_id", "family")
    )
    return (
        combined.withColumn("license", F.when(is_best_match, F.col("license")))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )


def _shingle_notices(
    spark: SparkSession, notices: Sequence[Notice], settings: LshSettings
) -> DataFrame:
    word_counts = [len(re.findall(r"[^\W_]+", notice.text)) for notice in notices]
    if sum(word_counts) > _MAX_NOTICE_WORDS:
        raise ValueError(
            f"One scan takes notices of {_MAX_NOTICE_WORDS} words in all; unite the matches of several"
        )
    if any(count < settings.shingle_words for count in word_counts):
        raise ValueError(f"A notice needs at least {settings.shingle_words} words")
    rows = array_literal(
        [vars(notice) for notice in notices],
        "array<struct<license string, family string, text string>>",
    )
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(rows).alias("notice", "wording")
    )
    return indexed.select(
        "notice",
        "wording.*",
        _shingle_hashes(F.col("wording.text"), settings).alias("shingles"),
    )


def _build_band_index(
    shingled_notices: DataFrame, settings: LshSettings, salts: Column
) -> DataFrame:
    """Return ``first_row, second_row, notice`` per band of each chunk. ``second_row`` is null for single-row bands.

    The last chunk of a notice is shifted back so that it is full length.
    """
    last_start = F.greatest(F.size("shingles") - settings.piece, F.lit(0))
    starts = _stride_offsets(F.size("shingles"), settings.piece)
    slices = F.transform(
        starts,
        lambda start: F.slice(
            "shingles", F.least(start, last_start) + 1, settings.piece
        ),
    )
    chunks = shingled_notices.select("notice", F.explode(slices).alias("piece"))
    banded, second_row = _min_hashes(chunks, "piece", range(settings.piece), salts)
    use_two_rows = F.size("piece") >= settings.selective_from
    return banded.select(
        "first_row", F.when(use_two_rows, second_row).alias("second_row"), "notice"
    )


def _min_hashes(
    df: DataFrame, shingles_col: str, indices: range, salts: Column
) -> tuple[DataFrame, Column]:
    """MinHash the elements at ``indices``. Return a row per band with ``first_row``, and the second hash's expression.

    With the elements as columns and the bands as rows, Spark generates code for one tight loop, whereas higher-order
    array functions would be interpreted. Missing elements default to the first one, which does not affect the minimum.
    """
    fallback = F.get(shingles_col, indices[0])
    members = {
        f"member_{index}": F.coalesce(F.get(shingles_col, index), fallback, F.lit(0))
        for index in indices
    }

    def min_hash(salt_col: str) -> Column:
        return F.least(
            *(F.xxhash64(F.col(name).bitwiseXOR(F.col(salt_col))) for name in members)
        )

    banded = df.withColumns(members).select("*", F.explode(salts).alias("salt"))
    return banded.withColumns(
        {"first_row": min_hash("salt"), "other_salt": F.xxhash64("salt")}
    ), min_hash("other_salt")


def _shingle_hashes(text: Column, settings: LshSettings) -> Column:
    """Return the 64-bit hashes of the text's word shingles, in order."""

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                *(
                    F.get(words, start + offset)
                    for offset in range(settings.shingle_words)
                )
            )

        return F.transform(
            _stride_offsets(F.size(words) - settings.shingle_words + 1, 1),
            hash_shingle_at,
        )

    return _evaluate_once(
        F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), hash_shingles
    )


def _stride_offsets(stop: Column, step: int) -> Column:
    """Return the multiples of ``step`` in ``[0, stop)``, or null if there are none."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing the optimizer from re-evaluating ``value`` for each array element."""
    return F.transform(F.array(value), func)[0]
