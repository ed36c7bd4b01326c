"""Evaluation of a saved model on the test split."""

from pyspark.sql import DataFrame, SparkSession

from overpaint.functions.pictures import is_valid_image
from overpaint.operators import metrics, scoring
from overpaint.operators.pairs import class_targets
from overpaint.plans.reports import publish_report, report_skipped
from overpaint.plans.synthesis import read_pairs
from overpaint.runtime import materialize, run_concurrently, spread
from overpaint.sources import exports
from overpaint.sources.models import load_image_model


def evaluate(
    spark: SparkSession, model_location: str, pairs_location: str, report_location: str
) -> DataFrame:
    """Score the test pairs, write accuracy, weighted F1 and AUC as JSON, and return the metrics.

    If there is no saved model, the job fails before writing any output.
    """
    model = load_image_model(spark, model_location)
    pairs_df = read_pairs(spark, pairs_location).filter("split = 'test'")
    test_df = pairs_df.select("id", "split", "composite", *class_targets())
    classified_df = scoring.classify_pictures(spread(test_df, "id"), "composite", model)
    predictions_df, skipped = run_concurrently(
        spark,
        lambda: materialize(classified_df),
        lambda: report_skipped(
            test_df,
            is_valid_image("composite"),
            "id",
            "test pairs with an unreadable composite",
        ),
    )
    report_df = exports.store_json(
        metrics.evaluation_report(predictions_df, ["split"]).drop("split"),
        report_location,
    )
    publish_report(
        spark,
        report_location,
        "evaluation",
        {"model": model_location, "skipped_pairs": skipped},
    )
    return report_df
