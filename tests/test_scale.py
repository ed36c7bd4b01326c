"""Scalability tests for skew handling, bounded collects and query plan structure."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from overpaint.operators import cleaning
from overpaint.operators.batches import map_batches, sum_partitions
from overpaint.operators.deliveries import get_current_deliveries
from overpaint.operators.joins import lookup_join
from overpaint.operators.labels import decode_labels
from overpaint.operators.ranking import with_position, with_random_position
from overpaint.queries import catalog, datasets, metrics, retrieval
from overpaint.runtime import spread
from overpaint.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, session_settings

JVM_ONLY_QUERIES = [
    catalog.csv_header_check,
    catalog.csv_malformed_records,
    catalog.unseen_delivered_rows,
    catalog.duplicate_hash_groups,
    catalog.approx_catalog_profile,
    catalog.silver_rejects,
    catalog.cap_per_style,
    catalog.encode_labels,
    catalog.vocabulary_drift,
    datasets.sample_pairs,
    datasets.pair_leakage_audit,
    datasets.assign_batches,
    metrics.decode_predictions,
    metrics.task_metrics,
    metrics.detection_metrics,
    metrics.best_trials,
    retrieval.context_chunks,
]


@pytest.fixture
def hot_rows(spark, nothing_is_small):
    """Yield a DataFrame where half the rows share a null key, with AQE disabled so Spark cannot mitigate the skew."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield spark.range(0, 60_000, numPartitions=48).selectExpr(
            "id", "if(id % 2 = 0, null, id % 1000) as key"
        )


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        df.select(F.spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_executed_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_salts_hot_key_and_matches_unsalted_join(spark, hot_rows, how):
    df = hot_rows.select("key")
    lookup_df = spark.range(500).selectExpr("nullif(id, 0) as key", "id + 7 as value")
    unsalted_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).select(
        df.key, "value"
    )
    salted_df = lookup_join(df, lookup_df, ["key"], how)
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())
    assert (
        get_max_partition_fraction(salted_df)
        < 0.3
        < 0.5
        < get_max_partition_fraction(unsalted_df)
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark, data_dir):
    paths_df = read_table(spark, data_dir, "released_works").selectExpr(
        "filename as path"
    )
    images_df = read_table(spark, data_dir, "artwork_images")
    assert "SortMergeJoin" not in get_executed_plan(
        lookup_join(paths_df, images_df, ["path"])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "SortMergeJoin" in get_executed_plan(
            lookup_join(paths_df, images_df, ["path"])
        )


def test_positions_match_window_row_number_without_partition_skew(hot_rows):
    window = Window.partitionBy("key")
    position = F.row_number().over(window.orderBy(F.desc("id"))) - 1
    expected_df = hot_rows.withColumns(
        {"group_rows": F.count("*").over(window), "position": position}
    )
    ranked_df = with_position(hot_rows, ["key"], [F.desc("id")])
    assert_same_rows(collect_rows(ranked_df), collect_rows(expected_df))
    assert (
        get_max_partition_fraction(ranked_df)
        < 0.4
        < 0.5
        < get_max_partition_fraction(expected_df)
    )


def test_random_positions_are_contiguous_without_partition_skew(hot_rows):
    shuffled_df = with_random_position(hot_rows, ["key"], ["id"], 1, "test")
    assert sorted(
        row.position for row in shuffled_df.collect() if row.key is None
    ) == list(range(30_000))
    assert get_max_partition_fraction(shuffled_df) < 0.2


def test_tree_aggregation_sums_many_partitions(spark):
    def count_and_sum(batches):
        return sum(
            (np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches),
            np.zeros(2),
        )

    assert sum_partitions(
        spark.range(0, 50, numPartitions=70), 70, 2, count_and_sum
    ).tolist() == [50, 1225]


def test_map_batches_limits_batch_size_for_large_outputs(spark):
    def get_batch_size(batch):
        return {"together": np.full(len(batch), len(batch))}

    batch_sizes_df = map_batches(
        spark.range(0, 500, numPartitions=1),
        get_batch_size,
        "together int",
        values_per_row=3 * 224 * 224,
    )
    assert batch_sizes_df.selectExpr("count(*)", "max(together) < 20").first() == (
        500,
        True,
    )


def test_only_small_inputs_are_repartitioned_for_parallelism(spark):
    assert "Exchange" in get_executed_plan(spread(spark.range(10), "id"))
    assert "Exchange" not in get_executed_plan(spread(spark.range(10**12), "id"))


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_relational_queries_avoid_python_udfs_and_use_equi_joins(
    spark, data_dir, nothing_is_small, query
):
    assert not re.search(
        "Python|InArrow|CartesianProduct|NestedLoop",
        get_executed_plan(query(spark, data_dir)),
    )


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, data_dir
):
    _, pre_shuffle_plan = get_executed_plan(
        cleaning.clean_catalog(read_table(spark, data_dir, "artworks"))
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert (
        "PushedFilters: [IsNotNull(subset), Not(EqualTo(subset,uncertain artist))]"
        in pre_shuffle_plan
    )


def test_cap_per_style_scans_catalog_once(spark, data_dir):
    capped_df = catalog.cap_per_style(spark, data_dir)
    capped_df.collect()
    assert (
        get_executed_plan(capped_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_self_paired_mixup_rows_bypass_join(spark, data_dir, nothing_is_small):
    node = metrics.mixup_losses(spark, data_dir)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Union":
        node = node.children().head()
    joined_plan, self_paired_plan = (
        node.children().apply(i).toString() for i in (0, 1)
    )
    assert "Join" not in self_paired_plan and re.search(
        r"Join (?s:.*)NOT \(partner_id#\d+L <=> score_id", joined_plan
    )


def test_decode_labels_uses_salted_join_for_large_vocabulary(
    spark, data_dir, nothing_is_small
):
    predictions_df = spark.range(10).selectExpr("int(id % 2) as style_idx")
    plan = get_executed_plan(
        decode_labels(
            predictions_df, read_table(spark, data_dir, "label_maps"), ["style"]
        )
    )
    shuffles = re.findall("Exchange hashpartitioning.*style_idx.*", plan)
    assert shuffles and all("salt" in shuffle for shuffle in shuffles)


def test_current_deliveries_are_selected_without_shuffling_file_contents(
    spark, data_dir
):
    final_stage_plan = get_executed_plan(
        get_current_deliveries(read_table(spark, data_dir, "catalog_files"))
    ).split("Exchange")[0]
    assert "BroadcastHashJoin" in final_stage_plan and "FileScan" in final_stage_plan


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (metrics.detection_metrics, "_logits"),
        (metrics.task_metrics, "heatmap"),
        (metrics.accuracy_by_opacity, "composite"),
        (datasets.mask_coverage, "composite"),
        (datasets.augment_flip, "mask_image"),
        (retrieval.retrieval_queries, "embedding"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, data_dir, query, unread):
    schemas = re.findall("ReadSchema: .*", get_executed_plan(query(spark, data_dir)))
    assert schemas and not any(unread in schema for schema in schemas)
