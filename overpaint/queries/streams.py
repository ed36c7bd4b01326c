"""Queries that run a streaming job over all available data in a standard table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from overpaint.operators.chunks import get_latest_records
from overpaint.operators.search import prepare_index
from overpaint.plans.context_index import index_table
from overpaint.plans.silver import read_silver
from overpaint.runtime import scratch_location
from overpaint.schemas import STREAMED_BRONZE
from overpaint.sources.models import load_model
from overpaint.sources.tables import read_parquet, read_table, get_table_location
from overpaint.streaming import catalog, monitoring, serving
from overpaint.streaming.files import Feed


def _feed_and_output(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[Feed, str]:
    scratch_dir = scratch_location(spark, "stream")
    return (
        Feed(get_table_location(data_dir, table_name), f"{scratch_dir}/checkpoint"),
        f"{scratch_dir}/output",
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records of each incoming catalog file to the bronze table."""
    source, output_location = _feed_and_output(spark, data_dir, "catalog_files")
    catalog.ingest_deliveries(spark, source, output_location).awaitTermination()
    return read_parquet(spark, output_location, STREAMED_BRONZE)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming catalog rows into the silver table."""
    source, output_location = _feed_and_output(spark, data_dir, "artworks")
    catalog.maintain_silver(spark, source, output_location).awaitTermination()
    return read_silver(spark, output_location)


def stream_predict_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run inference on incoming images, producing one response per upload."""
    source, output_location = _feed_and_output(spark, data_dir, "uploads")
    model = load_model(spark, get_table_location(data_dir, "model_weights"))
    serving.predict_uploads(
        spark, source, model, read_table(spark, data_dir, "label_maps"), output_location
    ).awaitTermination()
    return serving.read_responses(spark, output_location)


def stream_vector_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming chunks into the context index, handling late and duplicate writes."""
    source, output_location = _feed_and_output(spark, data_dir, "chunk_writes")
    serving.maintain_index(spark, source, output_location).awaitTermination()
    return index_table(spark, output_location).read().drop("written_at")


def stream_context_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve context for each incoming request."""
    source, output_location = _feed_and_output(spark, data_dir, "context_requests")
    index = prepare_index(
        get_latest_records(read_table(spark, data_dir, "chunk_writes")), ["text"]
    )
    serving.retrieve_context(spark, source, index, output_location).awaitTermination()
    return serving.get_context_answers_table(spark, output_location).read()


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's daily accuracy metrics as scored examples arrive."""
    source, output_location = _feed_and_output(spark, data_dir, "scored_examples")
    monitoring.track_daily_accuracy(spark, source, output_location).awaitTermination()
    return monitoring.get_daily_accuracy_table(spark, output_location).read()


def stream_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's best epoch and early stopping status as its metrics arrive."""
    source, output_location = _feed_and_output(spark, data_dir, "run_metrics")
    monitoring.watch_early_stopping(spark, source, output_location).awaitTermination()
    return monitoring.get_run_status_table(spark, output_location).read()
