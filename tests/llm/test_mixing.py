"""Test mixture targets against iterative capping, and check the quotas and distribution of tree-based sharding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from overpaint.functions.draws import uniform
from overpaint.llm import mixing, queries
from tests.llm import plain
from tests.support import collect_by_key, collect_rows, session_settings, read_rows


def test_targets_match_iterative_capping_and_redistribution():
    rng = random.Random(0)
    for count in range(1, 60):
        sizes = {
            f"{index:02}": rng.choice([0, 1, 10, 1000]) * rng.randint(1, 9)
            for index in range(count)
        }
        targets = mixing.compute_capped_targets(
            list(sizes.values()),
            ([3, 1, 2] * count)[:count],
            1.5 * sum(sizes.values()),
            2,
        )
        assert targets == pytest.approx(
            [float(plain.compute_mixture_targets(sizes)[name]) for name in sizes]
        )


def test_assigns_each_block_once_with_hypergeometric_shard_counts(spark):
    quotas = np.array([30_000, 0, 9_999, 1])
    num_shards = 333
    assignments = mixing.assign_blocks_to_shards(
        spark, quotas, num_shards, seed=1
    ).collect()
    expected_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected_blocks
    assert set(Counter(row.shard for row in assignments).values()) == {120, 121}
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_number == 0]
    )
    assert first_source_counts.var() == pytest.approx(120 * 0.75 * 0.25, rel=0.25)


def test_named_weights_yield_shuffled_shards_and_partition_independent_sample(
    spark, nothing_is_small
):
    source_expr = "case id % 6 when 0 then 'small' when 1 then null when 2 then 'unlisted' else 'hot' end as source"
    documents = spark.range(6000).selectExpr(
        "id as doc_id", source_expr, "10 as size", "'own' as unit", "'old' as shard"
    )
    weights = {"hot": 1, "small": 6, None: 1}

    def collect_mix(df, num_shards):
        return collect_rows(
            mixing.mix_sources(
                df, weights, F.col("size"), budget=0.75, shards=num_shards
            ).rows
        )

    rows = collect_mix(documents, 5)
    rows_by_shard = defaultdict(list)
    assert Counter(row["source"] for row in rows) == {
        "small": 2000,
        "hot": 1250,
        None: 1250,
    }
    assert {row["unit"] for row in rows} == {"own"}
    for row in sorted(rows, key=lambda row: row["position"]):
        rows_by_shard[row["shard"]].append(row)
    for shard in rows_by_shard.values():
        assert [row["position"] for row in shard] == list(range(len(shard))) and len(
            shard
        ) == pytest.approx(900, rel=0.05)
        assert 0.3 < np.mean([row["source"] == "small" for row in shard[:200]]) < 0.6
    sample = {(row["doc_id"], row["epoch"]) for row in rows}
    assert len(sample) == 4500 and sample == {
        (row["doc_id"], row["epoch"])
        for row in collect_mix(documents.repartition(7), 2)
    }


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_shard_positions_match_global_sort_for_any_partition_count(
    spark, nothing_is_small, partitions
):
    documents = spark.range(2000).selectExpr("id as doc_id", "'only' as source")
    sort_key = uniform(42, "shard order", "struct(source, doc_id)", "epoch")
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        rows = collect_rows(
            mixing.mix_sources(
                documents, [1], F.lit(1), budget=1.5, shards=1
            ).rows.orderBy(sort_key)
        )
    assert [row["position"] for row in rows] == list(range(3000))


def test_samples_duplicates_together_and_skips_null_or_zero_sizes(spark):
    rows = [(None, "a", 5), (None, "a", 5), (1, "a", None), (2, "b", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.mix_sources(documents, [1], F.col("size"), budget=5)
    assert [(source.name, source.size, source.target) for source in mix.sources] == [
        ("a", 10, 20),
        ("b", 0, 0),
    ]
    assert Counter((row.doc_id, row.epoch) for row in mix.rows.collect()) == {
        (None, 0): 2,
        (None, 1): 2,
    }
    assert mix.rows.select("shard", "position").distinct().count() == 2


def test_short_documents_replace_long_document_that_overshoots_target(
    spark, nothing_is_small
):
    size_expr = "if(id % 101 = 0, 1000, 10) as size"
    documents = spark.range(20 * 101).selectExpr(
        "id as doc_id", "id div 101 as source", size_expr
    )
    rows = collect_rows(
        mixing.mix_sources(documents, [1], F.col("size"), budget=1.25).rows
    )
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
    assert [
        sum(row["size"] for row in rows if row["source"] == source)
        for source in range(20)
    ] == [2500] * 20


def test_selects_closest_document_or_none_when_all_exceed_target(spark):
    rows = [(1, "a", 190), (2, "a", 110), (3, "a", 150), (4, "b", 350)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.mix_sources(documents, [1], F.col("size"), budget=0.25)
    assert [source.target for source in mix.sources] == [100, 100]
    assert [row.doc_id for row in mix.rows.collect()] == [2]


def test_source_totals_are_within_half_a_document_of_target(spark, any_corpus):
    rows = collect_by_key(queries.summarize_source_mix(spark, any_corpus), "doc_id")
    rows_by_source = defaultdict(list)
    for document in read_rows(any_corpus, "documents"):
        rows_by_source[document["source"]].append(rows.pop(document["doc_id"]))
        assert rows_by_source[document["source"]][-1]["size"] == len(
            plain.split_on_whitespace(document["text"])
        )
    assert not rows
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in plain.compute_mixture_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert all(
            (row["first_shard"] in range(8)) == (row["taken"] > 0)
            for row in source_rows
        )
        assert all(
            (row["earliest_position"] is None) == (row["taken"] == 0)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
