"""Streaming jobs that serve prediction and retrieval requests and maintain the context index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from overpaint.operators import prompts
from overpaint.operators.scoring import PictureModel, build_upload_responses
from overpaint.operators.search import VectorIndex
from overpaint.plans.context_index import upsert_chunks
from overpaint.runtime import spread
from overpaint.schemas import (
    CHUNK_WRITES,
    CONTEXT_ANSWERS,
    CONTEXT_REQUESTS,
    RESPONSES,
    UPLOADS,
)
from overpaint.sources.keyed_table import KeyedTable
from overpaint.streaming.files import Feed, deduplicate_stream


def predict_uploads(
    spark: SparkSession,
    source: Feed,
    model: PictureModel,
    vocabularies_df: DataFrame,
    responses_location: str,
) -> StreamingQuery:
    """Append one response per request, ignoring duplicate requests.

    Each micro-batch is scored with the batch job's logic, so JPEG files are decoded and frequent labels are salted.
    """
    uploads_df = deduplicate_stream(
        source.read(spark, UPLOADS).select("request_id", "content"), "request_id"
    )

    def predict_batch(batch_df: DataFrame) -> DataFrame:
        return build_upload_responses(batch_df, model, vocabularies_df).drop(
            "hidden_probability"
        )

    return source.append_each_batch(uploads_df, predict_batch, responses_location)


def read_responses(spark: SparkSession, responses_location: str) -> DataFrame:
    """Read the table written by :func:`predict_uploads`."""
    return spark.read.schema(RESPONSES).parquet(
        responses_location, recursiveFileLookup=True
    )


def maintain_index(
    spark: SparkSession, source: Feed, index_location: str
) -> StreamingQuery:
    """Upsert chunk writes into the context index, quarantining those without a valid embedding."""
    return source.for_each_batch(
        source.read(spark, CHUNK_WRITES),
        lambda batch_df: upsert_chunks(batch_df, index_location),
    )


def get_context_answers_table(spark: SparkSession, answers_location: str) -> KeyedTable:
    """Return the table written by :func:`retrieve_context`."""
    return KeyedTable(spark, answers_location, CONTEXT_ANSWERS, ["request_id"])


def retrieve_context(
    spark: SparkSession, source: Feed, index: VectorIndex, answers_location: str
) -> StreamingQuery:
    """Upsert each request's context block, retrieved from a static index whose hits include their text.

    The upsert is idempotent: a duplicate request writes the same answer to the same row, so the stream is stateless.
    """

    def upsert_answers(batch_df: DataFrame) -> None:
        queries_df = batch_df.select(
            "request_id", prompts.query_text().alias("query_text"), "embedding"
        )
        queries_df = spread(queries_df.dropDuplicates(["request_id"]), "request_id")
        answers_df = index.nearest(queries_df, prompts.HITS_PER_REQUEST).select(
            "request_id",
            "query_text",
            F.expr("size(hits) as hits"),
            prompts.context_block().alias("context"),
            F.expr("get(hits, 0).chunk_id as best_chunk_id"),
            F.expr("get(hits, 0).score as best_score"),
        )
        get_context_answers_table(batch_df.sparkSession, answers_location).upsert(
            answers_df
        )

    return source.for_each_batch(source.read(spark, CONTEXT_REQUESTS), upsert_answers)
