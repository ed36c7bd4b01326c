"""Pluggable interfaces for text embedding and generation, with default implementations that need no language model.

Both kinds of function are pickled and sent to the executors. One that wraps a model should load it lazily.
"""

import re
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np

from overpaint.schemas import EMBEDDING_SIZE

# Encodes texts as a matrix with one embedding per text.
TextEncoder = Callable[[Sequence[str]], np.ndarray]
# Generates a response to a prompt within the given token limit.
TextWriter = Callable[[str, int], str]

# Translation table that keeps letters, digits and all non-ASCII bytes, and maps word separators to zero.
_WORD_BYTES = bytes(
    value if value > 127 or chr(value).isalnum() else 0 for value in range(256)
)
_HASH_BASE = 0x9E3779B97F4A7C15

_FINDING = re.compile(
    r"^- (Style|Artist|Genre|Hidden layer|Confidence): (.*)$", re.MULTILINE
)
_TOP_CONTEXT = re.compile(r"context:\n- (.*?) \(relevance: ", re.DOTALL)
# The default writer has no vocabulary, so each word and each punctuation mark counts as one token.
_TOKEN = re.compile(r"\w+|[^\w\s]")


def hashed_words(texts: Sequence[str]) -> np.ndarray:
    """Embed lowercased texts as L2-normalized, hashed bag-of-words vectors. Similarity is lexical, not semantic."""
    text_indices, hashes = _word_hashes(texts)
    term_keys, counts = np.unique(text_indices << 32 | hashes, return_counts=True)
    weights = 1 + np.log(counts)

    # Each half of a word's hash selects a bucket and a sign in one half of the vector, so full collisions are rare.
    vectors = np.zeros((len(texts), EMBEDDING_SIZE))
    for half, hash_bits in enumerate((term_keys & 0xFFFF, term_keys >> 16 & 0xFFFF)):
        buckets = (term_keys >> 32) * EMBEDDING_SIZE + (
            (half << 16 | hash_bits) * EMBEDDING_SIZE >> 17
        )
        vectors += np.bincount(
            buckets, np.where(hash_bits & 1, weights, -weights), vectors.size
        ).reshape(vectors.shape)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and a 32-bit polynomial hash of its bytes, in input order."""
    encoded = [b" " + text.lower().encode() for text in texts]
    text_bytes = np.frombuffer(b"".join(encoded).translate(_WORD_BYTES), np.uint8)
    word_starts = np.flatnonzero((text_bytes[1:] > 0) & (text_bytes[:-1] == 0)) + 1
    powers = np.full(len(text_bytes), _HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(
        len(text_bytes), pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    # Weight bytes by their position in the batch, then divide out each word's offset so its hash is position-independent.
    hashes = (
        np.add.reduceat(text_bytes * powers, word_starts) * inverse_powers[word_starts]
    )
    for _ in range(2):
        hashes = (hashes ^ hashes >> 29) * _HASH_BASE
    text_ends = np.cumsum([len(text) for text in encoded])
    return np.searchsorted(text_ends, word_starts, side="right"), (hashes >> 32).astype(
        np.int64
    )


def restate_findings(prompt: str, max_tokens: int) -> str:
    """Generate a templated explanation using only the prompt's findings and its top-ranked context.

    Like any ``TextWriter``, it respects ``max_tokens``. The output is truncated at a sentence boundary.
    """
    findings = dict(reversed(_FINDING.findall(prompt)))
    style, artist, genre = (
        findings[name] or "unknown" for name in ("Style", "Artist", "Genre")
    )
    context_match = _TOP_CONTEXT.search(prompt)
    context_suffix = (
        f": {context_match[1]}" if context_match and context_match[1] else " nothing."
    )
    sentences = (
        f"The model reads this painting's style as {style} and its genre as {genre}.",
        f"It gives the artist as {artist}.",
        f"{findings['Hidden layer'].capitalize()}, with the chance of one put at {findings['Confidence']}.",
        *re.split(r"(?<=\.) ", f"The collection's records add{context_suffix}"),
    )
    totals = accumulate(len(_TOKEN.findall(sentence)) for sentence in sentences)
    return " ".join(
        " ".join(sentence.split())
        for sentence, total in zip(sentences, totals)
        if total <= max_tokens
    )
