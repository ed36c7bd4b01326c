"""Test automaton-based decontamination against a brute-force n-gram lookup. All benchmark items are synthetic."""

import random

import pytest

from overpaint.llm import queries
from overpaint.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tests.llm import plain
from tests.support import collect_by_key, read_rows


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 300], ids=["one automaton", "several passes"]
)
def test_finds_overlapping_ngrams_with_original_text_offsets(spark, automaton_bytes):
    rng = random.Random(0)

    def make_text(word_count):
        words = rng.choices(["a", "B", "ab", "é", "É", "😀", "7"], k=word_count)
        return "".join(word + rng.choice([" ", ",\n", "_"]) for word in words)

    items = [(i, make_text(rng.randint(2, 9))) for i in range(40)]
    texts = [make_text(size) for size in range(150)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(
        [(text, 0) for text in texts], "text string, overlap int"
    )
    rows = find_benchmark_overlap(
        documents, benchmark, 4, automaton_bytes=automaton_bytes
    ).collect()
    assert len(rows) == 150
    for original, overlap in rows:
        word_count, hits, item_ids = plain.overlap(
            original, plain.index_benchmark_ngrams(items, 4), range(1, 5)
        )
        assert (overlap.n_words, overlap.n_hit, overlap.items) == (
            word_count,
            len(hits),
            item_ids,
        )
        assert [
            index
            for passage in overlap.passages
            for index in range(passage.first_word, passage.end_word)
        ] == hits
        for start, end, first_word, end_word in overlap.passages:
            assert original[start:end] == original[start:end].strip(" ,\n_")
            assert (
                plain.tokenize_benchmark_text(original[start:end])
                == plain.tokenize_benchmark_text(original)[first_word:end_word]
            )


def test_questions_and_answers_are_indexed_separately(spark):
    benchmark = spark.createDataFrame(
        [(None, "Why is it so?", "Just because")], "name string, q string, a string"
    )
    documents = spark.createDataFrame(
        ["WHY is it... so", "so just", "unjust because", "just because"], "string"
    )
    rows = find_benchmark_overlap(
        documents, benchmark, text="value", item="name", item_texts=["q", "a"]
    ).collect()
    assert [(row.overlap.n_hit, row.overlap.items) for row in rows] == [
        (4, [""]),
        (0, []),
        (0, []),
        (2, [""]),
    ]


def test_symbol_collisions_do_not_cause_false_matches(spark):
    vocabulary = [f"w{i}" for i in range(500)]
    items = [(1, " ".join(vocabulary)), (2, "w7"), (3, "w1 w2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([f"w1 {word}" for word in vocabulary], "string")
    matches = (
        find_benchmark_overlap(documents, benchmark, text="value")
        .filter("overlap.n_hit > 0")
        .collect()
    )
    assert {row.value: row.overlap.items for row in matches} == {
        "w1 w7": ["2"],
        "w1 w2": ["3"],
    }


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [(None, 1), ("fine", 2), ("fine", 2), ("a leaked answer", 3)]
    documents = spark.createDataFrame(rows, "text string, overlap int")
    benchmark = spark.createDataFrame(
        [(1, "Leaked answer")], "item_id long, text string"
    )
    assert (
        list(map(tuple, drop_contaminated(documents, benchmark).collect())) == rows[:3]
    )
    assert drop_contaminated(documents, benchmark.filter("false")).count() == 4


def test_corpus_overlap_matches_reference(spark, any_corpus):
    ngrams = plain.index_benchmark_ngrams(
        (row["item_id"], row["text"]) for row in read_rows(any_corpus, "benchmark")
    )
    rows = collect_by_key(
        queries.compute_benchmark_overlap(spark, any_corpus), "doc_id"
    )
    lengths = set(map(len, ngrams))
    assert any(row["contaminated"] for row in rows.values()) == bool(rows)
    for document in read_rows(any_corpus, "documents"):
        word_count, hits, item_ids = plain.overlap(document["text"], ngrams, lengths)
        expected = [
            word_count,
            len(hits),
            len(item_ids),
            plain.sha256(",".join(item_ids)),
            bool(hits),
        ]
        assert list(rows.pop(document["doc_id"]).values())[1:6] == expected
    assert not rows
