"""End-to-end tests checking that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter, defaultdict

import corpus_pipeline
from overpaint.llm.queries import read_corpus_table
from overpaint.runtime import materialize
from tests.llm import plain
from tests.support import collect_rows, read_rows


def test_each_stage_handles_edge_cases_and_duplicate_rows(spark, odd_corpus):
    documents = read_corpus_table(spark, odd_corpus, "documents")
    df = documents.union(documents.filter("doc_id = 0"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == documents.columns
        df = materialize(stage(spark, df, odd_corpus))
        stage_outputs.append(collect_rows(df))
    filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs

    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(odd_corpus, "labels")
        if row["doc_id"] < 100
    }
    label_counts = Counter(
        labels.get(doc_id) for doc_id in {row["doc_id"] for row in filtered}
    )
    assert label_counts[0] == 0 and label_counts[1] >= 78

    clusters = plain.find_near_duplicate_clusters(
        {row["doc_id"]: plain.simhash(row["text"]) for row in filtered}
    )
    assert (
        sorted(row["doc_id"] for row in deduplicated)
        == sorted(set(clusters.values()))
        != sorted(clusters)
    )

    ngrams = plain.index_benchmark_ngrams(
        (row["item_id"], row["text"]) for row in read_rows(odd_corpus, "benchmark")
    )
    clean_ids = [
        row["doc_id"]
        for row in deduplicated
        if not plain.overlap(row["text"], ngrams, (2, 10))[1]
    ]
    assert sorted(row["doc_id"] for row in decontaminated) == sorted(clean_ids) and len(
        decontaminated
    ) < len(deduplicated)

    sizes = defaultdict(list)
    sampled_words = Counter()
    for row in decontaminated:
        sizes[row["source"]].append(len(plain.split_on_whitespace(row["text"])))
    for row in mixed:
        sampled_words[row["source"]] += len(plain.split_on_whitespace(row["text"]))
    targets = plain.compute_mixture_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    assert all(
        abs(sampled_words[source] - target) <= max(sizes[source]) / 2
        for source, target in targets.items()
    )
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert set(copy_counts.values()) == {1, 2} and all(
        row in decontaminated for row in mixed
    )

    assert Counter(row["doc_id"] for row in sharded) == copy_counts
    for shard, count in Counter(row["shard"] for row in sharded).items():
        assert sorted(row["slot"] for row in sharded if row["shard"] == shard) == list(
            range(count)
        )


def test_cli_writes_eight_balanced_shards(spark, data_dir, tmp_path):
    corpus_pipeline.main([data_dir, str(tmp_path)])
    sizes = (
        spark.read.parquet(str(tmp_path))
        .selectExpr("shard", "octet_length(text) as size")
        .groupBy("shard")
    )
    totals = [total for _, total in sizes.sum("size").collect()]
    assert len(totals) == 8 and max(totals) < 1.2 * min(totals)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
