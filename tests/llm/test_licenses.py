"""Test LSH license detection against brute-force shingle containment over all notice and text pairs."""

import random
import re

import pytest

from overpaint.llm import licenses, queries
from overpaint.llm.license_notices import NOTICES, Notice
from tests.llm import plain
from tests.llm.made_up import words
from tests.support import collect_by_key, read_rows

DECLARATIONS = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "All-Rights-Reserved",
    "under the MIT License": "MIT",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Apache License, Version 2.0": "Apache-2.0",
}


def shingles(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


@pytest.mark.parametrize(
    "bands", [licenses.LshSettings(), licenses.LshSettings(window=30, collision=0.999)]
)
def test_lsh_bands_meet_target_collision_probability_for_all_chunk_sizes(bands):
    for size in range(1, bands.piece + 1):
        assert (
            bands.collision_probability(size, 1 + (size >= bands.selective_from))
            >= bands.collision
        )


def test_find_notices_matches_brute_force_with_random_offsets_and_edits(spark):
    rng, texts = random.Random(0), []
    for notice in NOTICES:
        for _ in range(6):
            tokens = notice.text.upper().split()
            if len(tokens) > 20:
                tokens[rng.randrange(len(tokens))] = "changed"
            texts.append(
                "\n# ".join(
                    [
                        *words(rng, rng.randrange(40)),
                        *tokens,
                        *words(rng, rng.randrange(40)),
                    ]
                )
            )
    containment_scores = (
        (
            doc_id,
            notice.license,
            len(shingles(text) & shingles(notice.text)) / len(shingles(notice.text)),
        )
        for doc_id, text in enumerate(texts)
        for notice in NOTICES
    )
    expected = {match for match in containment_scores if match[2] >= 0.8}
    matches = licenses.find_notices(
        spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    )
    actual = {(row.doc_id, row.license, row.containment) for row in matches.collect()}
    assert (
        len(expected) >= len(texts)
        and actual <= expected
        and len(actual) >= 0.99 * len(expected)
    )


def test_keeps_best_match_per_license_family_and_deduplicates_rows(spark):
    text = "Licensed under the GNU General Public License, version 2. Parts: Apache License, Version 2.0."
    documents = spark.createDataFrame(
        [(None, text), (None, text), (1, "the license")], "doc_id long, text string"
    )
    rows = licenses.resolve_document_licenses(
        documents, licenses.find_notices(documents)
    ).collect()
    assert {row.doc_id: row.licenses for row in rows} == {
        None: ["Apache-2.0", "GPL-2.0"],
        1: [],
    }
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.find_notices(documents, [Notice("X", "X", "too short")])


def test_detects_corpus_licenses_without_python_udfs(spark, any_corpus):
    result = queries.detect_licenses(spark, any_corpus)
    assert not plain.plan_uses_python(result)
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(any_corpus, "documents")
    }
    assert {
        doc_id: row["licenses"]
        for doc_id, row in collect_by_key(result, "doc_id").items()
    } == {
        doc_id: ",".join(
            sorted(
                license_id
                for declaration, license_id in DECLARATIONS.items()
                if declaration in text
            )
        )
        for doc_id, text in texts.items()
    }
