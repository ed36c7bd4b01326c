"""Feature extraction for the quality ranker: character, word and line statistics, plus a hashed bag of words."""

from collections.abc import Sequence

import numpy as np

from overpaint.llm.texts import CharacterBuffer, combine_hashes, runs, hash_spans

VOCABULARY_BINS = 512
NUM_STATISTICS = 27

_CHARACTER_CLASSES = {
    b"a": 1,
    b"A": 2,
    b"9": 3,
    b" ": 4,
    b".?": 5,
    b",;:": 6,
    b"!": 7,
    b"\n": 8,
}


def extract_text_features(texts: Sequence[str]) -> np.ndarray:
    """Return one independent feature row per text: its statistics, then square roots of its hashed term frequencies."""
    characters = CharacterBuffer(texts)
    num_texts = len(texts)
    starts, ends = runs(~characters.among(b" \n"))
    text_indices = characters.owners(starts)
    lengths = ends - starts
    hashes = hash_spans(characters.folded, starts, ends)
    classes = characters.classes(_CHARACTER_CLASSES)
    first_class = classes[starts]
    last_class = classes[ends - 1]
    word_counts = np.bincount(text_indices, minlength=num_texts)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, num_texts) / np.maximum(word_counts, 1)

    # Hash each word with the previous one to form bigrams, without crossing text boundaries.
    has_prev = np.diff(text_indices, prepend=-1) == 0
    prev_hashes = np.where(has_prev, np.roll(hashes, 1), 0)
    distinct_words, top_word_count = _repetition_stats(hashes, text_indices, num_texts)
    distinct_bigrams, top_bigram_count = _repetition_stats(
        combine_hashes(prev_hashes, hashes), text_indices, num_texts
    )
    ratios = [
        *_character_ratios(classes, characters.bounds),
        *_line_ratios(texts),
        *(
            mean_per_word(mask)
            for mask in (
                lengths <= 2,
                lengths <= 4,
                lengths > 15,
                hashes == prev_hashes,
            )
        ),
        *(
            mean_per_word(mask)
            for mask in (
                first_class == 2,
                first_class == 0,
                last_class == 0,
                last_class == 5,
                last_class == 6,
            )
        ),
        *(
            (word_counts - distinct) / np.maximum(word_counts, 1)
            for distinct in (distinct_words, distinct_bigrams)
        ),
        *(
            np.maximum(count - 1, 0) / np.maximum(word_counts, 1)
            for count in (top_word_count, top_bigram_count)
        ),
    ]
    length_features = [
        np.log1p(word_counts),
        np.log1p(mean_per_word(lengths)),
        1 / np.sqrt(1 + word_counts),
    ]

    flat_indices = text_indices * VOCABULARY_BINS + (hashes % VOCABULARY_BINS).astype(
        int
    )
    term_counts = np.bincount(
        flat_indices, minlength=num_texts * VOCABULARY_BINS
    ).reshape(num_texts, VOCABULARY_BINS)
    return np.column_stack(
        [
            *ratios,
            *length_features,
            np.sqrt(term_counts / np.maximum(word_counts, 1)[:, None]),
        ]
    ).astype(np.float32)


def _character_ratios(classes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Return the fraction of each text's characters in each class, except the newline class."""
    lengths = np.maximum(np.diff(bounds) - 1, 1)
    return [
        np.add.reduceat(classes == class_id, bounds[:-1], dtype=np.int32) / lengths
        for class_id in range(8)
    ]


def _line_ratios(texts: Sequence[str]) -> np.ndarray:
    """Return the fractions of characters in duplicate lines, lines with terminal punctuation, and short lines."""

    def compute_ratios(text: str) -> list[float]:
        lines = text.split("\n")
        total = sum(map(len, lines))
        terminated_chars = sum(
            len(line) for line in lines if line.endswith((".", "?", '"'))
        )
        short_chars = sum(len(line) for line in lines if len(line) < 30)
        return [
            count / max(total, 1)
            for count in (
                total - sum(map(len, set(lines))),
                terminated_chars,
                short_chars,
            )
        ]

    return np.reshape(list(map(compute_ratios, texts)), (-1, 3)).T


def _repetition_stats(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes in each text and the count of its most frequent hash."""
    unique_keys, counts = np.unique(
        text_indices << 40 | (hashes >> 24).astype(np.int64), return_counts=True
    )
    max_counts = np.zeros(num_texts, int)
    np.maximum.at(max_counts, unique_keys >> 40, counts)
    return np.bincount(unique_keys >> 40, minlength=num_texts), max_counts
