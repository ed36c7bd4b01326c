"""Naive row-by-row reference implementations of the corpus operators."""

import hashlib
import re
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import xxhash

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_terms = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return (
            12 <= len(digits) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )
    return pii_type == "email" or 9 <= len(digits) <= 15


def find_pattern_spans(text):
    matches = [
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def conversation_digest(turns):
    """Return the counts and checksums for a conversation's ordered ``(role, text)`` turns."""
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return {
        "n_turns": len(turns),
        "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        "loss_chars": len(assistant_text),
        "loss_sha256": sha256(assistant_text),
    }


def simhash(text, shingle_size=3):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbors, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbors[src].append(dst)
        neighbors[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return component_ids


def find_near_duplicate_clusters(fingerprints, max_distance=2):
    """Cluster unsigned fingerprints, keyed by ID, by comparing the Hamming distance of all pairs."""
    ids = list(fingerprints)
    hashes = np.array(list(fingerprints.values()), np.uint64)
    neighbor_indices = (
        np.flatnonzero(np.bitwise_count(hashes ^ value) <= max_distance)
        for value in hashes
    )
    return components(
        ids,
        [
            (doc_id, ids[i])
            for doc_id, indices in zip(ids, neighbor_indices)
            for i in indices
        ],
    )


def tokenize_benchmark_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def index_benchmark_ngrams(items, ngram_size=10):
    """Build an inverted index from each n-gram to the IDs of the ``(id, text)`` items that contain it."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_benchmark_text(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(str(item_id))
    return dict(ngram_index)


def overlap(text, ngram_index, ngram_sizes):
    """Return a text's word count, the positions of its matched words and the IDs of the matching benchmark items."""
    words = tokenize_benchmark_text(text)
    matched_positions = set()
    item_ids = set()
    for ngram_size in ngram_sizes:
        for start in range(len(words) - ngram_size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                matched_positions.update(range(start, start + ngram_size))
                item_ids |= matched_ids
    return len(words), sorted(matched_positions), sorted(item_ids)


def compute_mixture_targets(
    sizes, weights=(3, 1, 2), budget=Fraction(3, 2), max_epochs=2
):
    """Compute a target for each source in ``sizes``, redistributing the budget until no target exceeds its cap."""
    source_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget
            * source_weights[source]
            / sum(source_weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            over_cap := [
                source
                for source in uncapped
                if targets[source] > max_epochs * sizes[source]
            ]
        ):
            return capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def plan_uses_python(df):
    return bool(
        re.search(
            "Python|Arrow|Pandas|ExistingRDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
