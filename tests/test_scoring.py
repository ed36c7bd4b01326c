"""Tests comparing the saved model's predictions with a per-image reference forward pass."""

import json
from collections import defaultdict

import numpy as np
import pytest

from overpaint.operators import scoring
from overpaint.plans.evaluation import evaluate
from overpaint.plans.predictions import predict_uploads
from overpaint.queries import models, pictures
from overpaint.sources.tables import read_table, get_table_location, get_table_locations
from tests import brute_force, odd_tables
from tests.brute_force import ReferenceModel, to_rgb_array, sigmoid, unpack_pixels
from tests.support import (
    collect_by_key,
    load_valid_images,
    collect_rows,
    read_rows,
    load_valid_pairs,
)


@pytest.fixture(scope="module")
def model(data_dir):
    return ReferenceModel(read_rows(data_dir, "model_weights"))


def load_label_map(data_dir):
    return defaultdict(
        lambda: "unknown",
        {
            (row["task"], row["idx"]): row["label"]
            for row in read_rows(data_dir, "label_maps")
        },
    )


def test_batch_logits_match_reference(spark, any_dir, model, caplog):
    rows = collect_by_key(models.batch_score(spark, any_dir), "path")
    images = load_valid_images(any_dir)
    assert rows.keys() == images.keys()
    assert (
        f"Skipped {len(read_rows(any_dir, 'artwork_images')) - len(images)} of"
        in caplog.text
    )
    for path, image in images.items():
        for task, logits in model.logits(image).items():
            np.testing.assert_allclose(
                rows[path]["hidden_logit" if task == "hidden" else f"{task}_logits"],
                logits,
                atol=1e-5,
            )


def test_scoring_accepts_custom_model(spark, odd_dir):
    class MeanPixelModel:
        side = 4

        def logits(self, inputs):
            return {"hidden": inputs.mean(axis=(1, 2, 3))}

    rows = collect_by_key(
        scoring.score_pictures(
            read_table(spark, odd_dir, "artwork_images"),
            "image",
            MeanPixelModel(),
            ["hidden"],
        ),
        "path",
    )
    for path, image in load_valid_images(odd_dir).items():
        assert rows[path]["hidden_logit"] == pytest.approx(
            brute_force.tensor(brute_force.stretch(image, 4)).mean()
        )


def test_screening_ranks_top_detections_per_style(spark, any_dir, model):
    images = load_valid_images(any_dir)
    labels = load_label_map(any_dir)
    scores_by_style = defaultdict(dict)
    for work in read_rows(any_dir, "released_works"):
        if work["filename"] in images:
            scores_by_style[work["style"]][work["filename"]] = model.logits(
                images[work["filename"]]
            )
    expected = []
    for style, scores in sorted(scores_by_style.items()):
        detections = sorted(
            (-np.float32(logits["hidden"][0]), filename)
            for filename, logits in scores.items()
            if logits["hidden"] > 0
        )
        for rank, (neg_logit, filename) in enumerate(detections[:10], 1):
            predicted_style = labels["style", scores[filename]["style"].argmax()]
            expected.append(
                (
                    style,
                    rank,
                    filename,
                    pytest.approx(sigmoid(-neg_logit)),
                    predicted_style,
                    len(scores),
                    len(detections),
                )
            )
    assert expected
    assert (
        sorted(
            tuple(row.values())
            for row in collect_rows(models.screen_collection(spark, any_dir))
        )
        == expected
    )


def test_writes_json_prediction_or_error_for_each_upload(
    spark, odd_dir, model, tmp_path
):
    inputs = get_table_locations(odd_dir, "uploads", "model_weights", "label_maps")
    rows = collect_by_key(predict_uploads(spark, *inputs, str(tmp_path)), "request_id")
    labels = load_label_map(odd_dir)
    written_rows = [
        json.loads(line)
        for part_file in tmp_path.glob("*.json")
        for line in part_file.open()
    ]
    assert {row["request_id"]: row for row in written_rows} == rows
    for request_id, (content, pixels) in enumerate(odd_tables.make_upload_files()):
        _, error, *prediction = rows.pop(request_id).values()
        if pixels is None:
            assert (error, prediction) == (
                "no image provided" if content is None else "unreadable image",
                [None] * 6,
            )
            continue
        logits = model.logits(pixels.astype(float))
        style, artist, genre = (
            labels[task, logits[task].argmax()] for task in ("style", "artist", "genre")
        )
        hidden_logit = logits["hidden"][0]
        assert error is None
        assert prediction[:5] == [
            style.replace("_", " "),
            artist,
            genre.replace("_", " "),
            hidden_logit > 0,
            round(float(sigmoid(hidden_logit)), 4),
        ]
        np.testing.assert_allclose(prediction[5], sigmoid(logits["heatmap"]), atol=1e-6)
    assert not rows


def test_evaluation_metrics_match_reference(spark, any_dir, model):
    pairs = list(load_valid_pairs(any_dir, ["test"]).values())
    logits = [model.logits(to_rgb_array(pair["composite"])) for pair in pairs]
    expected = {}
    for task in ("style", "artist", "genre"):
        targets, predictions = np.array(
            [
                (pair[f"top_{task}_idx"], pair_logits[task].argmax())
                for pair, pair_logits in zip(pairs, logits)
            ]
        ).T
        targets, predictions = targets[targets >= 0], predictions[targets >= 0]
        f1 = [
            2
            * ((targets == k) & (predictions == k)).sum()
            / ((targets == k).sum() + (predictions == k).sum())
            for k in targets
        ]
        expected |= {
            f"{task}_accuracy": (np.mean(targets == predictions), len(targets)),
            f"{task}_f1": (np.mean(f1), len(targets)),
        }
    scores = np.array([pair_logits["hidden"][0] for pair_logits in logits])
    has_hidden_layer = [pair["hidden_source"] is not None for pair in pairs]
    expected["hidden_accuracy"] = np.mean((scores > 0) == has_hidden_layer), len(pairs)
    expected["hidden_auc"] = brute_force.auc(scores, has_hidden_layer), len(pairs)

    report = {
        row.metric: (row.metric_value, row.examples)
        for row in models.evaluate_model(spark, any_dir).collect()
    }
    assert report == {
        metric: pytest.approx(values) for metric, values in expected.items()
    }


def test_evaluation_requires_model_but_allows_empty_pairs(
    spark, data_dir, empty_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        evaluate(
            spark,
            str(tmp_path / "absent"),
            get_table_location(data_dir, "training_pairs"),
            str(tmp_path / "report"),
        )
    assert not (tmp_path / "report").exists()
    assert models.evaluate_model(spark, empty_dir).count() == 0


def test_saliency_highlights_most_influential_pixels(spark, data_dir, model):
    rows = collect_by_key(models.saliency_maps(spark, data_dir), "id")
    pairs = load_valid_pairs(data_dir, ["test"])
    assert rows.keys() == pairs.keys()
    for pair_id, row in rows.items():
        image = brute_force.stretch(to_rgb_array(pairs[pair_id]["composite"]))
        saliency = np.reshape(row["saliency"], (16, 16))
        assert row["style_idx"] == model.logits(image)["style"].argmax()
        assert (
            abs(
                unpack_pixels(row["pixels"], 16, 16)
                - 0.6 * image
                - 102 * brute_force.heatmap_to_rgb(saliency)
            ).max()
            <= 1
        )

        ranks = saliency.ravel().argsort().argsort().reshape(16, 16, 1)
        logits_without_most_salient = model.logits(
            np.where(ranks >= 192, 255 * brute_force.MEAN, image)
        )["style"]
        logits_without_least_salient = model.logits(
            np.where(ranks < 64, 255 * brute_force.MEAN, image)
        )["style"]
        assert (
            logits_without_most_salient[row["style_idx"]]
            < logits_without_least_salient[row["style_idx"]]
        )


def test_upload_report_adds_image_size_and_overlay_to_prediction(spark, any_dir):
    predictions = collect_by_key(models.predict_uploads(spark, any_dir), "request_id")
    uploads = collect_by_key(pictures.decode_uploads(spark, any_dir), "request_id")
    reports = collect_by_key(models.upload_reports(spark, any_dir), "request_id")
    assert reports.keys() == predictions.keys() and any(
        report["overlay"] for report in reports.values()
    )
    for request_id, report in reports.items():
        prediction, upload = predictions[request_id], uploads[request_id]
        assert all(
            report[name] == prediction[name]
            for name in ("error", "style", "artist", "genre", "hidden_detected")
        )
        assert (report["height"], report["width"]) == (
            upload["height"],
            upload["width"],
        )
        if not prediction["hidden_detected"]:
            assert (report["heat_min"], report["heat_max"], report["overlay"]) == (
                None,
                None,
                None,
            )
            assert report["verdict_confidence"] == (
                None if prediction["error"] else 1 - prediction["hidden_confidence"]
            )
            continue
        heatmap = np.reshape(prediction["heatmap"], (16, 16))
        assert report["verdict_confidence"] == prediction["hidden_confidence"]
        assert (report["heat_min"], report["heat_max"]) == pytest.approx(
            (heatmap.min(), heatmap.max())
        )
        base_image = brute_force.stretch(
            unpack_pixels(upload["pixels"], upload["height"], upload["width"])
        )
        expected = 0.6 * base_image + 0.4 * 255 * brute_force.heatmap_to_rgb(
            (heatmap - heatmap.min()) / np.ptp(heatmap)
        )
        assert abs(unpack_pixels(report["overlay"], 16, 16) - expected).max() < 0.51
