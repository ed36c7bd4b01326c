"""Test that streaming queries match their batch equivalents regardless of input order, batching and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest

from overpaint.operators.chunks import get_latest_records
from overpaint.operators.search import prepare_index
from overpaint.plans.context_index import index_table, rejected_writes
from overpaint.plans.silver import read_silver
from overpaint.queries import catalog_sql, metrics_sql, models, retrieval_sql, streams
from overpaint.sources.models import load_model
from overpaint.sources.tables import read_table, get_table_location
from overpaint.streaming import catalog, monitoring, serving
from overpaint.streaming.files import Feed
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_rows,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed_roughly(odd_dir, tmp_path):
    """Stream a shuffled table as four files, simulating a crash after the first two and backdating the last two.

    The crash occurs after a micro-batch writes its output but before Spark commits it, so the batch is replayed.
    """

    def run(table_name, start_query):
        rows = read_rows(odd_dir, table_name)
        random.Random(1).shuffle(rows)
        source = Feed(
            str(tmp_path / "input"), str(tmp_path / "checkpoint"), files_per_batch=1
        )
        (tmp_path / "input").mkdir()
        for part in (0, 1):
            pq.write_table(
                to_arrow_table(table_name, rows[part::4]),
                tmp_path / "input" / f"{part}.parquet",
            )
        start_query(source).awaitTermination()
        commit_files = [
            path
            for path in (tmp_path / "checkpoint" / "commits").iterdir()
            if path.name.lstrip(".")[0] == "1"
        ]
        assert commit_files
        for path in commit_files:
            path.unlink()
        for part in (2, 3):
            pq.write_table(
                to_arrow_table(table_name, rows[part::4]),
                tmp_path / "input" / f"{part}.parquet",
            )
            os.utime(tmp_path / "input" / f"{part}.parquet", (1e9, 1e9))
        start_query(source).awaitTermination()

    return run


def test_bronze_matches_batch(spark, odd_dir, feed_roughly, output):
    feed_roughly(
        "catalog_files", lambda source: catalog.ingest_deliveries(spark, source, output)
    )
    assert_matches_sql(
        spark.read.parquet(output), catalog_sql.ALL_DELIVERED_RECORDS, odd_dir
    )


def test_silver_matches_batch(spark, odd_dir, feed_roughly, output):
    feed_roughly(
        "artworks", lambda source: catalog.maintain_silver(spark, source, output)
    )
    assert_matches_sql(read_silver(spark, output), catalog_sql.SILVER, odd_dir)


def test_predictions_match_batch(
    spark, odd_dir, feed_roughly, output, nothing_is_small
):
    model = load_model(spark, get_table_location(odd_dir, "model_weights"))
    vocabularies_df = read_table(spark, odd_dir, "label_maps")
    feed_roughly(
        "uploads",
        lambda source: serving.predict_uploads(
            spark, source, model, vocabularies_df, output
        ),
    )
    assert_same_rows(
        collect_rows(serving.read_responses(spark, output)),
        collect_rows(models.predict_uploads(spark, odd_dir)),
    )


def test_full_table_predictions_match_batch(spark, data_dir):
    assert_same_rows(
        collect_rows(streams.stream_predict_uploads(spark, data_dir)),
        collect_rows(models.predict_uploads(spark, data_dir)),
    )


def test_index_matches_batch(spark, odd_dir, feed_roughly, output):
    feed_roughly(
        "chunk_writes", lambda source: serving.maintain_index(spark, source, output)
    )
    assert_matches_sql(
        index_table(spark, output).read().drop("written_at"),
        retrieval_sql.INDEX_RECORDS,
        odd_dir,
    )
    rejected_ids = [
        row.write_id for row in rejected_writes(spark, output).read().collect()
    ]
    assert len(rejected_ids) == len(set(rejected_ids)) > 0


def test_context_retrieval_matches_batch(spark, odd_dir, feed_roughly, output):
    index = prepare_index(
        get_latest_records(read_table(spark, odd_dir, "chunk_writes")), ["text"]
    )
    feed_roughly(
        "context_requests",
        lambda source: serving.retrieve_context(spark, source, index, output),
    )
    assert_matches_sql(
        serving.get_context_answers_table(spark, output).read(),
        retrieval_sql.CONTEXT_ANSWERS,
        odd_dir,
    )


def test_daily_accuracy_matches_batch(spark, odd_dir, feed_roughly, output):
    feed_roughly(
        "scored_examples",
        lambda source: monitoring.track_daily_accuracy(spark, source, output),
    )
    assert_matches_sql(
        monitoring.get_daily_accuracy_table(spark, output).read(),
        metrics_sql.DAILY_ACCURACY,
        odd_dir,
    )


def test_early_stopping_matches_batch(spark, odd_dir, feed_roughly, output):
    feed_roughly(
        "run_metrics",
        lambda source: monitoring.watch_early_stopping(spark, source, output),
    )
    assert_matches_sql(
        monitoring.get_run_status_table(spark, output).read(),
        metrics_sql.EARLY_STOPS,
        odd_dir,
    )


def test_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, odd_dir, tmp_path, output
):
    original_conf = spark.conf.getAll
    query = monitoring.track_daily_accuracy(
        spark,
        Feed(
            get_table_location(odd_dir, "scored_examples"), str(tmp_path / "checkpoint")
        ),
        output,
    )
    query.awaitTermination()
    assert any(
        "rocksdb" in name
        for name in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert spark.conf.getAll == original_conf
