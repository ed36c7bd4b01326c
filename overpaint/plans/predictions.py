"""Batch inference with a saved model on the image store and on uploads, with optional generated narratives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.functions.language import (
    TextEncoder,
    TextWriter,
    hashed_words,
    restate_findings,
)
from overpaint.functions.pictures import is_valid_image
from overpaint.functions.vectors import is_valid_embedding
from overpaint.operators import prompts
from overpaint.operators.chunks import with_embeddings
from overpaint.operators.joins import lookup_join
from overpaint.operators.scoring import (
    PictureModel,
    build_upload_responses,
    score_pictures,
    build_upload_reports,
)
from overpaint.plans.context_index import open_index
from overpaint.plans.gold import read_vocabularies
from overpaint.plans.reports import report_skipped
from overpaint.runtime import materialize, run_concurrently, spread
from overpaint.schemas import PICTURE_STORE, UPLOADS
from overpaint.sources import exports
from overpaint.sources.models import load_image_model
from overpaint.sources.tables import read_parquet, write_parquet


def score_store(
    spark: SparkSession, store_location: str, model_location: str
) -> DataFrame:
    """Return the logits of all five heads for each valid image in the store. Invalid images are skipped and logged."""
    images_df = read_parquet(spark, store_location, PICTURE_STORE)
    model, _ = run_concurrently(
        spark,
        lambda: load_image_model(spark, model_location),
        lambda: report_skipped(
            images_df, is_valid_image("image"), "path", "pictures as unreadable"
        ),
    )
    return score_pictures(spread(images_df, "path"), "image", model)


def _load_upload_inputs(
    spark: SparkSession,
    uploads_location: str,
    model_location: str,
    vocabulary_location: str,
) -> tuple[DataFrame, PictureModel, DataFrame]:
    model = load_image_model(spark, model_location)
    vocabularies_df = read_vocabularies(spark, vocabulary_location)
    return read_parquet(spark, uploads_location, UPLOADS), model, vocabularies_df


def predict_uploads(
    spark: SparkSession,
    uploads_location: str,
    model_location: str,
    vocabulary_location: str,
    output_location: str,
) -> DataFrame:
    """Build one prediction response per request, write the responses as JSON, and return them."""
    responses_df = build_upload_responses(
        *_load_upload_inputs(
            spark, uploads_location, model_location, vocabulary_location
        )
    )
    return exports.store_json(responses_df.drop("hidden_probability"), output_location)


def write_upload_reports(
    spark: SparkSession,
    uploads_location: str,
    model_location: str,
    vocabulary_location: str,
    output_location: str,
) -> DataFrame:
    """Write each request's report, including its overlay image, as Parquet and return the reports."""
    reports_df = build_upload_reports(
        *_load_upload_inputs(
            spark, uploads_location, model_location, vocabulary_location
        )
    )
    write_parquet(reports_df, output_location)
    return read_parquet(spark, output_location, reports_df.schema)


def explain_uploads(
    spark: SparkSession,
    uploads_location: str,
    model_location: str,
    vocabulary_location: str,
    index_location: str,
    output_location: str,
    encoder: TextEncoder = hashed_words,
    writer: TextWriter = restate_findings,
) -> DataFrame:
    """Like :func:`predict_uploads`, but add each prediction's nearest chunks, prompt and narrative.

    If retrieval or text generation fails for a request, its prediction is kept and its narrative contains the error.
    """
    responses_df = build_upload_responses(
        *_load_upload_inputs(
            spark, uploads_location, model_location, vocabulary_location
        )
    )
    has_prediction = F.isnull("error")
    with_query_df = responses_df.withColumn(
        "query_text", F.when(has_prediction, prompts.query_text())
    )
    predictions_df, index = run_concurrently(
        spark,
        lambda: materialize(with_query_df),
        lambda: open_index(spark, index_location),
    )

    # There are far fewer label combinations than requests, so deduplicate the queries before embedding and searching.
    queries_df = predictions_df.filter(has_prediction).select("query_text").distinct()
    embeddings_df = with_embeddings(
        queries_df, "query_text", encoder, failures="failure"
    ).withColumn(
        "failure",
        F.coalesce(
            "failure",
            F.when(
                ~is_valid_embedding("embedding"), "the query has no usable embedding"
            ),
        ),
    )
    hits_df = materialize(index.nearest(embeddings_df, prompts.HITS_PER_REQUEST))

    retrieval_succeeded = has_prediction & F.isnull("failure")
    prompts_df = lookup_join(
        spread(predictions_df, "request_id"),
        hits_df,
        ["query_text"],
        keys_from=predictions_df,
    ).select(
        *(name for name in predictions_df.columns if name != "hidden_probability"),
        F.expr("hits.chunk_id as chunk_ids"),
        F.expr("hits.score as scores"),
        F.when(
            retrieval_succeeded, prompts.prompt("hidden_detected", "hidden_probability")
        ).alias("prompt"),
        "failure",
    )
    narratives_df = prompts.with_narratives(prompts_df, writer).withColumn(
        "narrative",
        F.coalesce(
            F.concat(F.lit(prompts.NARRATIVE_ERROR_PREFIX), "failure"), "narrative"
        ),
    )
    return exports.store_json(narratives_df.drop("failure"), output_location)
