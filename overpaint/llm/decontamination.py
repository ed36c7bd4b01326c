"""Detect benchmark questions and answers in a corpus using single-pass Aho-Corasick n-gram matching.

The benchmark and corpus share the same normalization: ASCII letters are lowercased, and non-alphanumeric ASCII
characters become word separators. The automaton indexes every word n-gram in the benchmark. Matches in the normalized
text are mapped back to code point offsets in the original, so they can be displayed or removed.

Each word is encoded as one symbol, so an n-gram needs one state per word rather than one per character. The alphabet
is small to keep transitions fast, so symbols can collide and each match is verified against the actual words.
"""

import functools
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.llm.texts import map_texts, pack_rows, runs, unpack_rows
from overpaint.runtime import materialize

OVERLAP_SCHEMA = (
    "struct<n_words bigint, n_hit bigint, items array<string>, "
    "passages array<struct<start int, end int, first_word int, end_word int>>>"
)

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
# Symbols assigned to benchmark words, and the symbol for out-of-vocabulary words.
_ALPHABET = bytes(range(64, 128)).decode()
_UNKNOWN = " "


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    text: str = "text",
    item: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Add or replace an ``overlap`` struct column with fields ``n_words``, ``n_hit``, ``items`` and ``passages``.

    ``n_words`` is the word count, and ``n_hit`` counts the words covered by a benchmark n-gram of ``window_words``
    words. ``items`` holds the matching item ids as sorted strings, with a null id as the empty string. ``passages``
    holds the contiguous spans of matched words as end-exclusive code point and word offsets.

    N-grams are built separately for each ``item_texts`` column, such as a question and an answer. A text shorter than
    ``window_words`` produces a single n-gram, or none if it has no words. Null texts have no words. Items are
    deduplicated, and an empty benchmark matches nothing. Each document row produces exactly one output row,
    regardless of length or duplicates.

    An automaton uses about 100 times the size of its texts in each Python worker. A benchmark larger than
    ``automaton_bytes`` is split into shards of about that size, each requiring one materialized pass over the corpus.
    Sharding does not change the result.
    """
    texts = F.explode(
        F.array(*(F.col(name).cast("string").cast("binary") for name in item_texts))
    )
    item_ids = F.coalesce(F.col(item).cast("string"), F.lit(""))
    items = (
        benchmark.select(item_ids.alias("item"), texts.alias("text"))
        .dropna()
        .distinct()
    )
    total_size = items.agg(F.sum(F.length("item") + F.length("text"))).first()[0] or 1
    num_shards = math.ceil(total_size / automaton_bytes)

    scanned = documents
    prev_overlap = F.lit(None).cast(OVERLAP_SCHEMA)
    for shard_index in range(num_shards):
        shard = items.filter(
            F.pmod(F.xxhash64("item", "text"), F.lit(num_shards)) == shard_index
        ).collect()
        broadcast_items = documents.sparkSession.sparkContext.broadcast(
            [(item_id, bytes(content)) for item_id, content in shard]
        )
        scanned = (materialize(scanned) if shard_index else scanned).withColumn(
            "overlap", _scan(broadcast_items, window_words, text, prev_overlap)
        )
        prev_overlap = F.col("overlap")
    return scanned


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving the input columns."""
    packed = pack_rows(documents, text=F.col(text))
    return unpack_rows(
        find_benchmark_overlap(packed, benchmark, window_words).filter(
            "overlap.n_hit = 0"
        )
    )


def _scan(
    items: Broadcast, window_words: int, text: str, prev_overlap: Column
) -> Column:
    def scan(texts: list[bytes], prev_overlaps: list[dict | None]) -> list[dict]:
        automaton = _get_automaton(items, window_words)
        return [
            _compute_overlap(automaton, content, overlap)
            for content, overlap in zip(texts, prev_overlaps)
        ]

    return map_texts(scan, OVERLAP_SCHEMA, text, prev_overlap)


class _Automaton:
    """An Aho-Corasick index of benchmark n-grams and the ids of the items that contain them."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window_words: int):
        self.symbols: dict[bytes, str] = {}
        self.owners: dict[bytes, list[str]] = {}
        self.states = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for item_id, content in items:
            self._add(
                item_id, content.translate(_NORMALIZATION_TABLE).split(), window_words
            )
        self.states.make_automaton()

    def _add(self, item_id: str, words: list[bytes], window_words: int) -> None:
        symbols = self.symbols
        encoded = "".join(
            symbols.setdefault(word, _ALPHABET[len(symbols) % len(_ALPHABET)])
            for word in words
        )
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            self.states.add_word(encoded[start : start + length])
            self.owners.setdefault(b" ".join(words[start : start + length]), []).append(
                item_id
            )

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(start, end, ngram)`` for each match, using end-exclusive word offsets."""
        if not self.owners:
            return
        for last, length in self.states.iter(
            "".join(map(self.symbols.get, words, repeat(_UNKNOWN)))
        ):
            first = last + 1 - length
            if (ngram := b" ".join(words[first : last + 1])) in self.owners:
                yield first, last + 1, ngram


@functools.lru_cache(maxsize=1)
def _get_automaton(items: Broadcast, window_words: int) -> _Automaton:
    """Return the automaton for the broadcast items, built once per worker and cached."""
    return _Automaton(items.value, window_words)


def _compute_overlap(
    automaton: _Automaton, content: bytes, prev_overlap: dict | None
) -> dict:
    normalized = content.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    match_mask = np.zeros(len(words), bool)
    matched_ngrams = set()
    for first_word, end_word, ngram in automaton.hits(words):
        match_mask[first_word:end_word] = True
        matched_ngrams.add(ngram)
    if not matched_ngrams:
        return prev_overlap or {
            "n_words": len(words),
            "n_hit": 0,
            "items": [],
            "passages": [],
        }

    item_ids = {
        item_id for ngram in matched_ngrams for item_id in automaton.owners[ngram]
    }
    if prev_overlap:
        item_ids.update(prev_overlap["items"])
        for passage in prev_overlap["passages"]:
            match_mask[passage["first_word"] : passage["end_word"]] = True

    # Normalization preserves byte offsets, so these word boundaries also apply to the original text.
    starts, ends = runs(np.frombuffer(normalized, np.uint8) != 32)
    first_words, end_words = runs(match_mask)
    code_points = np.concatenate(
        [[0], np.cumsum(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)]
    )
    bounds = (
        code_points[starts[first_words]],
        code_points[ends[end_words - 1]],
        first_words,
        end_words,
    )
    fields = ("start", "end", "first_word", "end_word")
    passages = [
        dict(zip(fields, passage)) for passage in np.column_stack(bounds).tolist()
    ]
    return {
        "n_words": len(words),
        "n_hit": int(match_mask.sum()),
        "items": sorted(item_ids),
        "passages": passages,
    }
