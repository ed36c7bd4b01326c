"""Test SimHash fingerprints against a bitwise reference, and near-duplicate clusters against all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from overpaint.llm import queries, simhash
from overpaint.llm.components import find_connected_components
from tests.llm import plain
from tests.support import collect_by_key, read_rows


@pytest.mark.parametrize(
    "pivots",
    [
        simhash.PivotSearchSettings(),
        simhash.PivotSearchSettings(radius=3, agreeing_bands=1, slice_size=40),
    ],
)
def test_near_duplicate_edges_reproduce_brute_force_clusters_on_dense_input(
    spark, pivots
):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    bit_flips = [
        (centre, rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres
        for _ in range(6)
    ]
    bit_flips += [
        (centres[2], rng.sample(range(0, 64, 3), rng.randint(2, 7)))
        for _ in range(1500)
    ]
    unsigned = np.array(
        sorted({centre ^ sum(1 << bit for bit in bits) for centre, bits in bit_flips}),
        np.uint64,
    )
    signed = unsigned.view(np.int64).tolist()
    edges = simhash.find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), pivots
    ).collect()
    assert plain.components(signed, edges) == plain.find_near_duplicate_clusters(
        dict(zip(signed, unsigned)), pivots.radius
    )


def test_finds_connected_components_spanning_multiple_tasks(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:250]),
    ]
    edges += [tuple(rng.sample(nodes[250:], 2)) for _ in range(80)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (None, 3)], "node long, root long"
    )
    expected = {
        node: root
        for node, root in plain.components(nodes, edges).items()
        if node != root
    }
    assert sorted(
        find_connected_components(edges_df, links_per_task=80).collect()
    ) == sorted(expected.items())


def test_corpus_fingerprints_and_clusters_match_reference(spark, any_corpus):
    fingerprints = {
        row["doc_id"]: plain.simhash(row["text"])
        for row in read_rows(any_corpus, "documents")
    }
    clusters = plain.find_near_duplicate_clusters(fingerprints)
    assert collect_by_key(
        queries.find_near_duplicates(spark, any_corpus), "doc_id"
    ) == {
        key: {
            "doc_id": key,
            "fingerprint": f"{bits:016x}",
            "component_id": clusters[key],
        }
        for key, bits in fingerprints.items()
    }


def test_deduplication_keeps_one_full_row_per_cluster_without_post_join_shuffle(
    spark, nothing_is_small
):
    rows = [
        (2, "a b c"),
        (1, "A  b\tc"),
        (1, "A  b\tc"),
        (None, "a b c"),
        (None, "alone"),
        (5, None),
        (6, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "7 as fingerprint", "8 as id"
    )
    result = simhash.drop_near_duplicates(documents)
    post_join_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Join")[0]
    )
    assert "Exchange" not in post_join_plan
    deduplicated = result.collect()
    assert sorted(map(tuple, deduplicated), key=repr) == [
        (1, "A  b\tc", 7, 8),
        (5, None, 7, 8),
        (None, "alone", 7, 8),
    ]
