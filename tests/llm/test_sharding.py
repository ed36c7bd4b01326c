"""Test that shards are balanced, sorted and contiguously numbered across key and size distributions."""

import zlib
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from overpaint.llm import queries
from overpaint.llm.sharding import assign_shards
from tests.llm import plain
from tests.support import collect_by_key, collect_rows, read_rows


def shard_records(records, num_shards, **options):
    return assign_shards(
        records,
        num_shards,
        key=F.col("key"),
        identity=F.col("id"),
        size=F.col("size"),
        **options,
    )


def assert_balanced_and_contiguous(rows, num_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    sizes = [row["size"] for row in rows]
    target = sum(sizes) / num_shards
    assert rows_by_shard.keys() <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row["slot"] for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert abs(
            sum(row["size"] for row in rows_by_shard[shard]) - target
        ) <= 0.005 * target + max(sizes, default=0)


def test_only_hot_key_is_split_across_shards(spark):
    key_expr = "if(id % 3 = 0, 'hot', if(id = 1, null, string(id div 6))) as key"
    records = spark.range(60_000).selectExpr(
        "id", key_expr, "1 + pmod(xxhash64(id), 9) * if(id < 9000, 5, 1) as size"
    )
    rows = sorted(
        collect_rows(shard_records(records, 7)),
        key=lambda row: (row["shard"], row["slot"]),
    )
    assert sorted(row["id"] for row in rows) == list(range(60_000))
    assert_balanced_and_contiguous(rows, 7)
    keys = [row["key"] or "" for row in rows]
    assert keys == sorted(keys)
    split_keys = {
        prev["key"]
        for prev, curr in pairwise(rows)
        if prev["key"] == curr["key"] and not curr["slot"]
    }
    assert split_keys == {"hot"}
    assert collect_by_key(shard_records(records.repartition(5), 7), "id") == {
        row["id"]: row for row in rows
    }


def test_key_at_shard_boundary_is_not_split_within_tolerance(spark):
    records = spark.range(1000).selectExpr(
        "id", "if(id between 493 and 507, 493, id) as key", "1 as size"
    )
    for key_tolerance, expected_shards in ((0.04, 1), (0.0, 2)):
        sharded = shard_records(records, 2, key_tolerance=key_tolerance)
        assert (
            sharded.filter("key = 493").select("shard").distinct().count()
            == expected_shards
        )


def test_handles_duplicate_rows_null_sizes_and_column_name_collisions(spark):
    schema = "id long, key long, size long, shard string, row string"
    records = spark.createDataFrame(
        [(None, None, None, "old", "own")] * 3 + [(1, 1, -5, "old", "own")], schema
    )
    rows = sorted(
        shard_records(records, 8, scatter=True).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [(row.id, row.row, row.slot) for row in rows] == [
        *((None, "own", slot) for slot in range(3)),
        (1, "own", 0),
    ]
    assert [
        tuple(row)[-2:] for row in shard_records(records.limit(1), 1).collect()
    ] == [(0, 0)]


def test_assigns_every_document_to_a_shard_without_python_udfs(spark, any_corpus):
    result = queries.compute_shard_assignments(spark, any_corpus)
    assert not plain.plan_uses_python(result)
    rows = collect_by_key(result, "doc_id")
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(any_corpus, "documents")
    }
    actual = {doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows.items()}
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert_balanced_and_contiguous(rows.values(), 8)
