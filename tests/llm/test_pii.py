"""Test PII patterns against reference regexes, and the CRF against path enumeration and held-out sentences.

All names, numbers and credentials are synthetic.
"""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from overpaint.llm import pii, queries
from overpaint.llm.crf import Crf
from overpaint.llm.pii_examples import (
    generate_synthetic_examples,
    build_synthetic_dataset,
)
from tests.llm import plain
from tests.llm.made_up import generate_low_quality_text, generate_prose
from tests.support import collect_by_key, read_rows

SEQUENCE_LENGTHS = np.array([3, 1, 5, 3])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(build_synthetic_dataset(spark))


def collect_pii_spans(spark, model, texts):
    documents = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    return [row.spans for row in pii.detect_pii(documents, model).collect()]


def make_random_crf():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)), rng.normal(size=3))
    return crf, rng.integers(6, size=(12, 2)), rng.integers(3, size=12)


def compute_path_scores(crf, features):
    emissions = crf.weights[features].sum(axis=1)

    def score_path(path):
        transition_score = sum(
            crf.transitions[transition] for transition in pairwise(path)
        )
        return (
            crf.initial[path[0]]
            + emissions[range(len(path)), path].sum()
            + transition_score
        )

    return {path: score_path(path) for path in product(range(3), repeat=len(features))}


def split_sequences(values):
    return np.split(values, np.cumsum(SEQUENCE_LENGTHS)[:-1])


def test_viterbi_finds_highest_scoring_path():
    crf, features, _ = make_random_crf()
    best_paths = [
        max(scores := compute_path_scores(crf, seq), key=scores.get)
        for seq in split_sequences(features)
    ]
    assert (
        list(map(tuple, split_sequences(crf.decode(features, SEQUENCE_LENGTHS))))
        == best_paths
    )


def test_gradient_matches_finite_differences_of_brute_force_loss():
    crf, features, labels = make_random_crf()

    def compute_loss():
        scored = (
            (compute_path_scores(crf, seq), tuple(path))
            for seq, path in zip(split_sequences(features), split_sequences(labels))
        )
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[path]
            for scores, path in scored
        )

    gradient = crf.gradient(features, labels, SEQUENCE_LENGTHS)
    baseline_loss = compute_loss()
    for name, values in vars(crf).items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                getattr(gradient, name)[index], abs=1e-4
            )
            values[index] -= 1e-6


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a_.@-+() 1é😀",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(3000)]
    for text, spans in zip(texts, collect_pii_spans(spark, model, texts)):
        assert [
            span[:3] for span in spans if span.by_pattern
        ] == plain.find_pattern_spans(text)


def test_long_near_matches_are_scanned_in_linear_time(spark, model):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "+1" + "(" * 300_000,
        "1." * 100_000 + " a@b.c",
    ]
    assert [
        sum(span.by_pattern for span in spans)
        for spans in collect_pii_spans(spark, model, texts)
    ] == [0, 0, 0, 25_001]


def test_precision_and_recall_on_held_out_sentences(spark, model):
    examples = list(generate_synthetic_examples(500, seed=1))
    expected = {
        (doc_id, *span.values())
        for doc_id, example in enumerate(examples)
        for span in example["spans"]
    }
    results = collect_pii_spans(spark, model, [example["text"] for example in examples])
    predicted = {
        (doc_id, *span[:3]) for doc_id, spans in enumerate(results) for span in spans
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_model_detects_pii_missed_by_patterns(spark, model):
    text = (
        "Yesterday Dr. Mara Quill moved to 221 Alder Street and left (555) 010-0199 as a number.\n"
        'The form shows SSN 000-12-3456, ann@example.com and token = "3e5cb3f9186ce4f749644b4847d287be561795be" too.\n'
        "The General Public License, version 3, dates from 2007."
    )
    detections = pii.detect_pii(
        spark.createDataFrame([(text, 7)], "text string, spans int"), model
    )
    assert detections.select(pii.redact_pii("text")).first()[0].split("\n") == [
        "Yesterday Dr. <NAME> moved to <ADDRESS> and left <PHONE> as a number.",
        'The form shows SSN <ID>, <EMAIL> and token = "<SECRET>" too.',
        "The General Public License, version 3, dates from 2007.",
    ]


def test_no_false_positives_on_clean_text(spark, model):
    rng = random.Random(0)
    texts = [
        None,
        "",
        *(generate_prose(rng, 300) for _ in range(200)),
        *(generate_low_quality_text(rng, kind) for kind in range(3)),
    ]
    assert not any(collect_pii_spans(spark, model, texts)) and collect_pii_spans(
        spark, model, [None, " ?"]
    ) == [[], []]


def test_untrained_model_yields_only_pattern_spans(spark):
    untrained = pii.fit_pii_model(build_synthetic_dataset(spark, 5).filter("false"))
    assert collect_pii_spans(spark, untrained, ["Dr. Mara Quill, a@b.c"]) == [
        [("email", 16, 21, True)]
    ]


def test_corpus_pii_counts_and_digests_match_reference(spark, any_corpus):
    rows = collect_by_key(queries.summarize_pii(spark, any_corpus), "doc_id")
    documents = read_rows(any_corpus, "documents")
    assert len(rows) == len(documents)
    for document in documents:
        # The reference regexes take quadratic time on long words, so skip texts that cannot match.
        could_match = set(document["text"] or "") & set("@0123456789")
        row, spans = rows[document["doc_id"]], (
            plain.find_pattern_spans(document["text"]) if could_match else []
        )
        serialized = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == plain.sha256(",".join(serialized)) and set(
            serialized
        ) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in pii.PATTERN_KINDS
        )
