"""Tests that class caps, samples, splits and batches are correctly sized, unbiased and independent of partitioning."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from overpaint.operators import sampling
from overpaint.queries import catalog, catalog_sql, datasets
from overpaint.settings import SplitShares
from tests.support import (
    collect_by_key,
    collect_rows,
    run_sql,
    session_settings,
    read_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a null class (a third of the rows), two medium classes and two single-row classes."""
    return spark.range(9002).selectExpr(
        "id", "case when id >= 9000 then id when id % 3 > 0 then id % 3 end as class"
    )


def collect_with_silver_style_counts(result_df, data_dir):
    rows = collect_by_key(result_df, "phash")
    silver_by_phash = {
        row["phash"]: (row["filename"], row["style"])
        for row in run_sql(catalog_sql.SILVER, data_dir)
    }
    assert {
        phash: (row["filename"], row["style"]) for phash, row in rows.items()
    } == silver_by_phash
    return list(rows.values()), Counter(style for _, style in silver_by_phash.values())


def test_large_style_is_capped_at_exactly_3000_rows(spark, large_dir):
    rows, style_counts = collect_with_silver_style_counts(
        catalog.cap_per_style(spark, large_dir), large_dir
    )
    assert max(style_counts.values()) > 3000
    assert all(row["style_rows"] == style_counts[row["style"]] for row in rows)
    capped_counts = Counter(row["style"] for row in rows if row["kept"])
    assert capped_counts == {
        style: min(count, 3000) for style, count in style_counts.items()
    }


def test_class_cap_is_uniform_and_independent_of_partitioning(spark, skewed):
    sampled_ids = {
        row.id
        for row in sampling.mark_capped(skewed, "class", ["id"], 1000)
        .filter("kept")
        .collect()
    }
    assert len(sampled_ids) == 3002
    assert np.histogram(list(sampled_ids), 6, (0, 9000))[0] == pytest.approx(
        [500] * 6, abs=70
    )
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert {
            row.id
            for row in sampling.cap_per_class(
                skewed.repartition(5), "class", ["id"], 1000
            ).collect()
        } == sampled_ids
    assert {
        row.id
        for row in sampling.cap_per_class(
            skewed, "class", ["id"], 1000, seed=1
        ).collect()
    } != sampled_ids


def test_exact_split_sizes(spark, any_dir):
    rows, style_counts = collect_with_silver_style_counts(
        catalog.exact_stratified_split(spark, any_dir), any_dir
    )
    split_counts = Counter((row["style"], row["split"]) for row in rows)
    for style, total in style_counts.items():
        train = 4 * total // 5
        val = (total - train) // 2
        assert [split_counts[style, split] for split in ("train", "val", "test")] == [
            train,
            val,
            total - train - val,
        ]


def test_exact_split_supports_custom_ratios(skewed):
    split_df = sampling.with_stratified_split(
        skewed, "class", ["id"], SplitShares(0.5, 0.3)
    ).filter("class is null")
    assert Counter(row.split for row in split_df.collect()) == {
        "train": 1500,
        "val": 900,
        "test": 600,
    }


def test_stratified_sample(spark, any_dir):
    known_styles = {
        entry["label"]
        for entry in read_rows(any_dir, "label_maps")
        if entry["task"] == "style"
    }
    rows, style_counts = collect_with_silver_style_counts(
        catalog.stratified_sample(spark, any_dir), any_dir
    )
    assert all(
        row["fraction"] == (0.8 if row["style"] in known_styles else 0) for row in rows
    )
    sample_counts = Counter(row["style"] for row in rows if row["sampled"])
    assert sample_counts.keys() <= known_styles
    assert all(
        abs(sample_counts[style] - 0.8 * style_counts[style])
        <= 4 * math.sqrt(0.16 * style_counts[style]) + 1
        for style in known_styles
    )


def test_batches_cover_each_split_and_shuffle_only_train(spark, any_dir):
    ids_by_split = defaultdict(list)
    assignments = defaultdict(list)
    for pair in read_rows(any_dir, "training_pairs"):
        ids_by_split[pair["split"]].append(pair["id"])
    for row in sorted(
        collect_rows(datasets.assign_batches(spark, any_dir)),
        key=lambda row: row["ordinal"],
    ):
        assignments[row["split"], row["epoch"]].append(row)
    assert assignments.keys() == {
        (split, epoch) for split in ids_by_split for epoch in (1, 2)
    }

    for (split, _), rows in assignments.items():
        split_size, assigned_ids = len(ids_by_split[split]), [row["id"] for row in rows]
        batch_sizes = Counter(ordinal // 32 for ordinal in range(split_size))
        expected = [
            (split_size, ordinal, ordinal // 32, batch_sizes[ordinal // 32])
            for ordinal in range(split_size)
        ]
        assert [tuple(row.values())[3:] for row in rows] == expected
        assert sorted(assigned_ids) == sorted(ids_by_split[split])
        assert (assigned_ids == sorted(assigned_ids)) == (split != "train")
    epoch1_positions, epoch2_positions = (
        np.argsort([row["id"] for row in assignments["train", epoch]])
        for epoch in (1, 2)
    )
    correlations = np.corrcoef(
        [epoch1_positions, epoch2_positions, np.arange(len(epoch1_positions))]
    )
    assert abs(correlations - np.eye(3)).max() < 4 / math.sqrt(len(epoch1_positions))
