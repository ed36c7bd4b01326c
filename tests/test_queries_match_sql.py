"""Tests comparing every SQL-expressible query with DuckDB on generated and handwritten edge-case tables."""

import pytest

from overpaint.queries import (
    catalog,
    catalog_sql,
    datasets,
    datasets_sql,
    metrics,
    metrics_sql,
    retrieval,
    retrieval_sql,
    streams,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, run_sql

REFERENCE_SQL_BY_QUERY = {
    catalog.land_raw_files: catalog_sql.LANDED_FILES,
    catalog.csv_header_check: catalog_sql.HEADER_FINDINGS,
    catalog.csv_malformed_records: catalog_sql.MALFORMED_RECORDS,
    catalog.unseen_delivered_rows: catalog_sql.UNSEEN_RECORDS,
    catalog.quality_report: catalog_sql.QUALITY_REPORT,
    catalog.null_counts: catalog_sql.NULL_COUNTS,
    catalog.ranked_distributions: catalog_sql.RANKED_DISTRIBUTIONS,
    catalog.duplicate_hash_groups: catalog_sql.DUPLICATE_HASH_GROUPS,
    catalog.silver_clean: catalog_sql.SILVER,
    catalog.silver_table_refresh: catalog_sql.CLEANING_COUNTS,
    catalog.silver_rejects: catalog_sql.REJECTED_ROWS,
    catalog.silver_merge: catalog_sql.SILVER_CHANGES,
    catalog.preview_rows: catalog_sql.SILVER_PREVIEW,
    catalog.build_vocabularies: catalog_sql.VOCABULARIES,
    catalog.encode_labels: catalog_sql.ENCODED_LABELS,
    catalog.vocabulary_drift: catalog_sql.VOCABULARY_DRIFT,
    catalog.publish_gold_labels: catalog_sql.PUBLISHED_WORKS,
    catalog.split_balance: catalog_sql.SPLIT_BALANCE,
    catalog.artist_profiles: catalog_sql.ARTIST_PROFILES,
    datasets.picture_coverage: datasets_sql.PICTURE_COVERAGE,
    datasets.pair_leakage_audit: datasets_sql.PAIR_LEAKS,
    datasets.mask_coverage: datasets_sql.MASK_COVERAGE,
    datasets.manifest_targets: datasets_sql.MANIFEST_TARGETS,
    metrics.decode_predictions: metrics_sql.DECODED_PREDICTIONS,
    metrics.task_metrics: metrics_sql.TASK_METRICS,
    metrics.class_report: metrics_sql.CLASS_REPORT,
    metrics.confusion_counts: metrics_sql.CONFUSION_COUNTS,
    metrics.detection_metrics: metrics_sql.DETECTION_METRICS,
    metrics.accuracy_by_opacity: metrics_sql.ACCURACY_BY_OPACITY,
    metrics.example_losses: metrics_sql.EXAMPLE_LOSSES,
    metrics.batch_losses: metrics_sql.BATCH_LOSSES,
    metrics.mixup_losses: metrics_sql.MIXUP_LOSSES,
    metrics.epoch_losses: metrics_sql.EPOCH_LOSSES,
    metrics.early_stop_summary: metrics_sql.EARLY_STOPS,
    metrics.best_trials: metrics_sql.BEST_TRIALS,
    retrieval.context_chunks: retrieval_sql.CHUNKS,
    retrieval.upsert_vectors: retrieval_sql.INDEX_RECORDS,
    retrieval.stale_chunks: retrieval_sql.STALE_CHUNKS,
    retrieval.retrieval_queries: retrieval_sql.QUERY_TEXTS,
    retrieval.retrieve_context: retrieval_sql.NEAREST_CHUNKS,
    retrieval.context_blocks: retrieval_sql.CONTEXT_BLOCKS,
    retrieval.grounded_prompts: retrieval_sql.PROMPTS,
    streams.stream_bronze_ingest: catalog_sql.ALL_DELIVERED_RECORDS,
    streams.stream_silver_upsert: catalog_sql.SILVER,
    streams.stream_vector_upserts: retrieval_sql.INDEX_RECORDS,
    streams.stream_context_blocks: retrieval_sql.CONTEXT_ANSWERS,
    streams.stream_daily_accuracy: metrics_sql.DAILY_ACCURACY,
    streams.stream_early_stop: metrics_sql.EARLY_STOPS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_generated_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_dir, nothing_is_small, query
):
    expected = run_sql(REFERENCE_SQL_BY_QUERY[query], odd_dir)
    assert expected
    assert_same_rows(collect_rows(query(spark, odd_dir)), expected)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir), REFERENCE_SQL_BY_QUERY[query], empty_dir
    )
