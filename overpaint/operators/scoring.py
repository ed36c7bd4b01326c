"""Batch inference on images, image files and feature vectors, and decoding of model outputs."""

import math
from collections.abc import Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from overpaint.functions import pixels, resampling
from overpaint.functions.arrow import to_numpy, to_nullable_arrow
from overpaint.functions.logits import predicted_class, probabilities, probability
from overpaint.functions.losses import sigmoid
from overpaint.functions.network import Network
from overpaint.functions.pictures import is_valid_image
from overpaint.operators.batches import map_batches
from overpaint.operators.joins import lookup_join
from overpaint.operators.labels import decode_labels
from overpaint.operators.ranking import top_n_per_group
from overpaint.runtime import materialize, spread
from overpaint.schemas import CLASS_TASKS, LOGITS, RESPONSES, TASKS
from overpaint.sources.picture_files import ImageBatchFn, map_image_files

_LOGIT_COLUMNS = dict(zip(TASKS, LOGITS.names))
# Blur scale as a fraction of the image size, so that saliency maps highlight regions rather than single pixels.
_SALIENCY_BLUR = 1 / 16


class PictureModel(Protocol):
    """Model interface for scoring. Implementations are pickled and sent to the executors."""

    @property
    def side(self) -> int:
        """Side length of the square input, in pixels."""

    def logits(self, inputs: np.ndarray) -> Mapping[str, np.ndarray]:
        """Return a logit matrix per task for normalized inputs of shape (batch, 3, side, side)."""


def _logit_schema(tasks: Sequence[str]) -> StructType:
    return StructType([LOGITS[_LOGIT_COLUMNS[task]] for task in tasks])


def _compute_logit_columns(
    model: PictureModel, inputs: np.ndarray, tasks: Sequence[str]
) -> dict[str, np.ndarray]:
    logits = model.logits(inputs)
    shapes = {task: -1 if task == "hidden" else (len(inputs), -1) for task in tasks}
    return {
        _LOGIT_COLUMNS[task]: logits[task].astype(np.float32).reshape(shape)
        for task, shape in shapes.items()
    }


def score_pictures(
    df: DataFrame, image_col: str, model: PictureModel, tasks: Sequence[str] = TASKS
) -> DataFrame:
    """Replace an image column with the logits for ``tasks``. Rows with an invalid image are dropped."""

    def score_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return _compute_logit_columns(
            model, pixels.to_model_inputs(batch[image_col], model.side), tasks
        )

    valid_df = df.filter(is_valid_image(image_col))
    return map_batches(
        valid_df,
        score_batch,
        _logit_schema(tasks),
        drops=[image_col],
        values_per_row=3 * model.side**2,
    )


def classify_pictures(df: DataFrame, image_col: str, model: PictureModel) -> DataFrame:
    """Like :func:`score_pictures`, but add only the ``<task>_idx`` columns and ``hidden_logit``.

    This avoids transferring the large logit arrays out of the Python worker.
    """

    def classify_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        logits = _compute_logit_columns(
            model,
            pixels.to_model_inputs(batch[image_col], model.side),
            [*CLASS_TASKS, "hidden"],
        )
        return logits | {
            f"{task}_idx": logits[f"{task}_logits"].argmax(axis=1)
            for task in CLASS_TASKS
        }

    added_schema = (
        "".join(f"{task}_idx int, " for task in CLASS_TASKS) + "hidden_logit float"
    )
    valid_df = df.filter(is_valid_image(image_col))
    return map_batches(
        valid_df,
        classify_batch,
        added_schema,
        drops=[image_col],
        values_per_row=3 * model.side**2,
    )


def with_features(df: DataFrame, image_col: str, model: Network) -> DataFrame:
    """Replace an image column with ``features`` from the model's encoder, or null for invalid images."""

    def encode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        valid_mask = to_numpy(batch["readable"])
        if not valid_mask.any():
            return {"features": pa.nulls(len(batch))}
        features = model.features(
            pixels.to_model_inputs(batch[image_col].filter(valid_mask), model.side)
        )
        return {"features": to_nullable_arrow(features.astype(np.float32), valid_mask)}

    flagged_df = df.withColumn("readable", is_valid_image(image_col))
    row_size = 3 * model.side**2
    return map_batches(
        flagged_df,
        encode_batch,
        "features array<float>",
        drops=[image_col, "readable"],
        values_per_row=row_size,
    )


def score_features(df: DataFrame, model: Network) -> DataFrame:
    """Replace ``features`` with the logits from every model head. Rows with null features are dropped."""
    tasks = list(model.heads)

    def score_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return _compute_logit_columns(
            model, to_numpy(batch["features"]).astype(np.float64), tasks
        )

    valid_df = df.filter("features is not null")
    num_outputs = sum(model.heads.values())
    return map_batches(
        valid_df,
        score_batch,
        _logit_schema(tasks),
        drops=["features"],
        values_per_row=num_outputs,
    )


def decode_predictions(scored_df: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Decode all five logit columns into class indexes and labels, a detection flag with confidence, and a heatmap."""
    class_cols = {
        f"{task}_idx": predicted_class(f"{task}_logits") for task in CLASS_TASKS
    }
    hidden_prob = probability("hidden_logit")
    detection_cols = {
        "hidden_detected": F.expr("hidden_logit > 0"),
        "hidden_probability": hidden_prob,
        "hidden_confidence": F.round(hidden_prob, 4),
        "heatmap": probabilities("heatmap_logits"),
    }
    return (
        decode_labels(scored_df.withColumns(class_cols), vocab_df)
        .withColumns(detection_cols)
        .selectExpr(
            f"* except ({', '.join(LOGITS.names)})",
            "if(hidden_detected, hidden_confidence, 1 - hidden_confidence) as verdict_confidence",
        )
    )


def build_upload_responses(
    uploads_df: DataFrame, model: PictureModel, vocab_df: DataFrame
) -> DataFrame:
    """Return a response and the unrounded ``hidden_probability`` for each distinct (request_id, content) request.

    A missing or unreadable file sets ``error`` on its own request without affecting the others.
    """

    def score_batch(images: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
        return _compute_logit_columns(
            model, pixels.normalize(_resize_to_squares(images, model.side)), TASKS
        )

    return _score_and_decode_uploads(
        uploads_df, model, score_batch, LOGITS, vocab_df
    ).select(*RESPONSES.names, "hidden_probability")


def build_upload_reports(
    uploads_df: DataFrame, model: PictureModel, vocab_df: DataFrame
) -> DataFrame:
    """Like :func:`build_upload_responses`, but for display: detections include a heatmap ``overlay`` on the image."""

    def score_batch(images: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
        logits = _compute_logit_columns(
            model,
            pixels.normalize(resized := _resize_to_squares(images, model.side)),
            TASKS,
        )
        side = math.isqrt(logits["heatmap_logits"].shape[1])
        heatmaps = sigmoid(logits["heatmap_logits"].astype(np.float64)).reshape(
            -1, side, side
        )
        backgrounds = (
            resized if side == model.side else _resize_to_squares(images, side)
        )
        height, width, _ = np.array([image.shape for image in images]).T
        return logits | {
            "height": height,
            "width": width,
            "heat_min": heatmaps.min(axis=(1, 2)),
            "heat_max": heatmaps.max(axis=(1, 2)),
            "overlay": pixels.interleave(
                pixels.overlay_heatmap(backgrounds, pixels.min_max_scale(heatmaps))
            ),
        }

    display_schema = StructType.fromDDL(
        "height int, width int, heat_min double, heat_max double, overlay binary"
    )
    predictions_df = _score_and_decode_uploads(
        uploads_df, model, score_batch, StructType([*LOGITS, *display_schema]), vocab_df
    )
    heatmap_exprs = (
        f"if(hidden_detected, {name}, null) as {name}"
        for name in ("heat_min", "heat_max", "overlay")
    )
    detection_cols = ("hidden_detected", "verdict_confidence")
    return predictions_df.selectExpr(
        "request_id",
        "error",
        "height",
        "width",
        *CLASS_TASKS,
        *detection_cols,
        *heatmap_exprs,
    )


def _resize_to_squares(images: Sequence[np.ndarray], side: int) -> np.ndarray:
    return np.concatenate(
        [
            resampling.resize_to_square(image.transpose(2, 0, 1)[None], side)
            for image in images
        ]
    )


def _score_and_decode_uploads(
    uploads_df: DataFrame,
    model: PictureModel,
    score_fn: ImageBatchFn,
    added_schema: StructType,
    vocab_df: DataFrame,
) -> DataFrame:
    scored_df = map_image_files(
        uploads_df, "request_id", score_fn, added_schema, 3 * model.side**2
    )
    error_expr = "case when missing then 'no image provided' when hidden_logit is null then 'unreadable image' end"
    return decode_predictions(
        scored_df.withColumn("error", F.expr(error_expr)), vocab_df
    )


def screen_collection(
    works_df: DataFrame,
    image_store_df: DataFrame,
    model: PictureModel,
    vocab_df: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` hidden-layer detections per style, with each style's screened and detected counts."""
    catalog_df = works_df.select("style", "filename").distinct()
    filenames_df = works_df.select("filename").distinct()
    images_df = image_store_df.selectExpr("path as filename", "image").join(
        filenames_df, "filename", "left_semi"
    )
    scores_df = classify_pictures(spread(images_df, "filename"), "image", model).drop(
        "artist_idx", "genre_idx"
    )
    # The ranking and the counts both use the scores, so materialize them to run inference once per image.
    screened_df = lookup_join(catalog_df, materialize(scores_df), ["filename"], "inner")
    counts_df = screened_df.groupBy("style").agg(
        F.expr("count(*) as style_screened"),
        F.expr("count_if(hidden_logit > 0) as style_detected"),
    )
    order_by = [F.desc("hidden_logit"), "filename"]
    top_df = top_n_per_group(
        screened_df.filter("hidden_logit > 0"), ["style"], order_by, top_n, "place"
    )
    report_df = top_df.join(counts_df, "style").withColumnRenamed(
        "style", "listed_style"
    )
    return decode_labels(report_df, vocab_df, ["style"], display=False).select(
        F.expr("listed_style as style"),
        "place",
        "filename",
        probability("hidden_logit").alias("hidden_prob"),
        F.expr("style as predicted_style"),
        "style_screened",
        "style_detected",
    )


def compute_saliency_maps(pairs_df: DataFrame, model: Network) -> DataFrame:
    """Return the predicted style, a saliency map scaled to [0, 1] and an overlay for each valid composite.

    Attribution is gradient times input for the predicted style's logit, summed over the channels. Negative
    attributions are clipped to zero after smoothing.
    """
    side = model.side

    def explain_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        inputs = pixels.to_model_inputs(batch["composite"], side)
        styles = model.logits(inputs)["style"].astype(np.float32).argmax(axis=1)
        attributions = (inputs * model.input_gradient(inputs, "style", styles)).sum(
            axis=1
        )
        saliency = pixels.min_max_scale(
            np.maximum(resampling.gaussian_blur(attributions, side * _SALIENCY_BLUR), 0)
        )
        overlays = pixels.overlay_heatmap(pixels.denormalize(inputs), saliency)
        return {
            "style_idx": styles,
            "saliency": saliency.astype(np.float32),
            "pixels": pixels.interleave(overlays),
        }

    composites_df = spread(
        pairs_df.filter(is_valid_image("composite")).select(
            "id", "filename", "composite"
        ),
        "id",
    )
    added_schema = "style_idx int, saliency array<float>, pixels binary"
    return map_batches(
        composites_df,
        explain_batch,
        added_schema,
        drops=["composite"],
        values_per_row=3 * side**2,
    )
