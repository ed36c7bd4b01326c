"""Tests comparing image processing jobs with per-image reference implementations."""

import struct
import sys
import zlib
from types import SimpleNamespace

import numpy as np
import pytest

from overpaint.functions import resampling
from overpaint.queries import pictures
from overpaint.sources.picture_files import decode_file
from overpaint.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.brute_force import to_rgb_array, unpack_pixels
from tests.support import collect_by_key, load_valid_images, session_settings, read_rows


def collect_with_source_images(result_df, data_dir):
    rows = collect_by_key(result_df, "path")
    source_images = load_valid_images(data_dir)
    assert rows.keys() == source_images.keys()
    return [(rows[path], source_images[path]) for path in rows]


def test_center_crop(spark, any_dir):
    for row, image in collect_with_source_images(
        pictures.resize_center_crop(spark, any_dir), any_dir
    ):
        height, width = (dim * 16 // min(image.shape[:2]) for dim in image.shape[:2])
        assert (row["scaled_height"], row["scaled_width"]) == (height, width)
        assert (row["crop_top"], row["crop_left"]) == (
            (height - 16) // 2,
            (width - 16) // 2,
        )
        tolerance = 0 if image.shape[:2] == (16, 16) else 2
        assert (
            abs(
                unpack_pixels(row["pixels"], 16, 16) - brute_force.center_crop(image)
            ).max()
            <= tolerance
        )


def test_resize_stretch(spark, any_dir):
    for row, image in collect_with_source_images(
        pictures.resize_stretch(spark, any_dir), any_dir
    ):
        assert (row["height"], row["width"]) == image.shape[:2]
        assert (
            abs(unpack_pixels(row["pixels"], 16, 16) - brute_force.stretch(image)).max()
            <= 0.5001
        )


def test_chunked_resize_of_large_image_matches_reference():
    image = np.random.default_rng(0).integers(0, 256, (1500, 1100, 3), np.uint8)
    resized = resampling.resize_to_square(image.transpose(2, 0, 1)[None], 16)[0]
    np.testing.assert_allclose(
        resized.transpose(1, 2, 0), brute_force.stretch(image.astype(float))
    )


def test_large_arrow_types_produce_identical_pixels(spark, odd_dir):
    expected = collect_by_key(pictures.resize_stretch(spark, odd_dir), "path")
    with session_settings(
        spark, {"spark.sql.execution.arrow.useLargeVarTypes": "true"}
    ):
        assert (
            collect_by_key(pictures.resize_stretch(spark, odd_dir), "path") == expected
        )


def test_normalization_round_trip_is_lossless(spark, any_dir):
    for row, image in collect_with_source_images(
        pictures.normalize_images(spark, any_dir), any_dir
    ):
        np.testing.assert_allclose(
            row["tensor"], brute_force.tensor(image).ravel(), atol=1e-6
        )
        assert row["restored_pixels"] == image.astype(np.uint8).tobytes()


def test_aging_noise_has_expected_distribution(spark, data_dir):
    noise_samples = []
    for row, image in collect_with_source_images(
        pictures.aging_noise(spark, data_dir), data_dir
    ):
        noise = unpack_pixels(row["pixels"], row["height"], row["width"]) - image
        assert abs(noise).max() <= 32
        noise_samples.append(noise[(image >= 32) & (image <= 223)])
    noise_samples = np.concatenate(noise_samples)
    assert noise_samples.mean() == pytest.approx(-0.5, abs=0.02)
    assert noise_samples.std() == pytest.approx(3.836, abs=0.02)
    assert abs(np.corrcoef(noise_samples[1:], noise_samples[:-1])[0, 1]) < 0.01


def test_uploads_decode_to_original_pixels(spark, odd_dir):
    rows = collect_by_key(pictures.decode_uploads(spark, odd_dir), "request_id")
    files = odd_tables.make_upload_files()
    assert len(rows) == len(files)
    for request_id, (content, pixels) in enumerate(files):
        if pixels is None:
            expected = (
                "missing" if content is None else "unreadable",
                None,
                None,
                None,
            )
        else:
            expected = ("ok", *pixels.shape[:2], pixels.tobytes())
        assert tuple(rows[request_id].values())[1:] == expected


def test_generated_uploads_decode_only_when_complete(spark, data_dir):
    rows = collect_by_key(pictures.decode_uploads(spark, data_dir), "request_id")
    for upload in read_rows(data_dir, "uploads"):
        is_complete = (upload["content"] or b"")[-8:-4] == b"IEND"
        assert (rows[upload["request_id"]]["status"] == "ok") == is_complete


def test_other_formats_fall_back_to_pillow_when_installed(monkeypatch):
    # Stub out Pillow and use fake file contents.
    def fake_open(file):
        pixels = {b"tiff": np.ones((1, 2, 3), np.uint8)}[file.read()]
        return SimpleNamespace(convert=lambda mode: pixels)

    monkeypatch.setitem(
        sys.modules, "PIL", SimpleNamespace(Image=SimpleNamespace(open=fake_open))
    )
    assert (
        decode_file(b"tiff").tolist() == [[[1, 1, 1], [1, 1, 1]]]
        and decode_file(b"junk") is None
    )


def test_heatmap_overlays_match_reference(spark, any_dir):
    composites = {
        pair["id"]: to_rgb_array(pair["composite"])
        for pair in read_rows(any_dir, "training_pairs")
    }
    expected_examples = {
        example["score_id"]: example
        for example in read_rows(any_dir, "scored_examples")
        if example["hidden_logit"] > 0
        and composites.get(example["pair_id"]) is not None
    }
    rows = collect_by_key(pictures.overlay_heatmaps(spark, any_dir), "score_id")
    assert rows.keys() == expected_examples.keys()
    for score_id, example in expected_examples.items():
        heatmap = brute_force.sigmoid(example["heatmap_logits"]).reshape(16, 16)
        row = rows[score_id]
        assert (row["heat_min"], row["heat_max"]) == pytest.approx(
            (heatmap.min(), heatmap.max())
        )
        colors = brute_force.heatmap_to_rgb(
            (heatmap - heatmap.min()) / (np.ptp(heatmap) or 1)
        )
        expected = (
            0.6 * brute_force.stretch(composites[example["pair_id"]])
            + 0.4 * 255 * colors
        )
        assert abs(unpack_pixels(row["pixels"], 16, 16) - expected).max() <= 0.5001
