"""Tests for sampling and rendering training pairs."""

import dataclasses
import math
from collections import Counter

import numpy as np
import pytest

from overpaint.functions.resampling import gaussian_blur
from overpaint.operators.pairs import get_split_id_ranges
from overpaint.queries import datasets
from overpaint.schemas import MANIFEST, PICTURE_COLUMNS
from overpaint.settings import SplitShares, SynthesisSettings
from overpaint.sources.exports import read_manifest
from overpaint.sources.tables import read_table
from tests import brute_force
from tests.brute_force import unpack_pixels
from tests.support import collect_by_key, load_valid_images, read_rows

LABEL_INDEX_COLUMNS = ("style_idx", "artist_idx", "genre_idx")
SMALL_SYNTHESIS_SETTINGS = SynthesisSettings(pairs=50, picture_side=8)


def read_works_and_images(spark, data_dir):
    return read_table(spark, data_dir, "released_works"), read_table(
        spark, data_dir, "artwork_images"
    )


def test_split_id_ranges_have_exact_sizes():
    assert get_split_id_ranges(19, SplitShares()) == {
        "train": range(15),
        "val": range(15, 16),
        "test": range(16, 19),
    }
    assert len(get_split_id_ranges(100, SplitShares(0.57, 0.29))["train"]) == 57


def test_pairs_sample_two_distinct_works_uniformly_within_split(spark, any_dir):
    works = read_rows(any_dir, "released_works")
    images = load_valid_images(any_dir)
    pool = Counter(
        (work["split"], work["filename"], *map(work.get, LABEL_INDEX_COLUMNS))
        for work in works
        if work["filename"] in images
    )
    pairs = collect_by_key(datasets.sample_pairs(spark, any_dir), "id")
    count = 4 * len(works)
    split_sizes = {
        "train": count * 8 // 10,
        "val": count // 10,
        "test": count - count * 8 // 10 - count // 10,
    }
    assert [pairs[pair_id]["split"] for pair_id in range(count)] == list(
        Counter(split_sizes).elements()
    )
    assert len(pairs) == count

    sample_counts = Counter()
    for pair_id, pair in pairs.items():
        top, hidden = (
            (
                pair["split"],
                *(pair[f"{layer}_{name}"] for name in ("source", *LABEL_INDEX_COLUMNS)),
            )
            for layer in ("top", "hidden")
        )
        assert Counter([top, hidden]) <= pool
        assert (pair["filename"], pair["mask"]) == (
            f"{pair_id:06d}.jpg",
            f"{pair_id:06d}.png",
        )
        assert 0.6 <= pair["alpha"] == round(pair["alpha"], 4) <= 0.9
        sample_counts.update([("top", top), ("hidden", hidden)])
    assert np.mean([pair["alpha"] for pair in pairs.values()]) == pytest.approx(
        0.75, abs=0.5 / math.sqrt(count)
    )
    pool_sizes = Counter(work[0] for work in pool.elements())
    for work, occurrences in pool.items():
        expected = split_sizes.get(work[0], 0) * occurrences / pool_sizes[work[0]]
        assert all(
            abs(sample_counts[layer, work] - expected) <= 5 * math.sqrt(expected) + 3
            for layer in ("top", "hidden")
        )


def test_synthetic_images_are_alpha_blends_of_sources(spark, any_dir):
    crops = {
        path: brute_force.center_crop(image)
        for path, image in load_valid_images(any_dir).items()
    }
    rows = collect_by_key(datasets.synthetic_dataset(spark, any_dir), "id")
    manifest = {
        pair_id: {name: row[name] for name in MANIFEST.names}
        for pair_id, row in rows.items()
    }
    assert manifest == collect_by_key(datasets.sample_pairs(spark, any_dir), "id")
    for row in rows.values():
        top, hidden, composite, mask = (
            unpack_pixels(row[f"{kind}_pixels"], 16, 16) for kind in PICTURE_COLUMNS
        )
        assert abs(top - crops[row["top_source"]]).max() <= 2
        assert abs(hidden - crops[row["hidden_source"]]).max() <= 2
        assert (
            2
            < np.sqrt(
                np.mean(
                    (composite - row["alpha"] * top - (1 - row["alpha"]) * hidden) ** 2
                )
            )
            < 5
        )
        allowed_values = (
            {255} if row["alpha"] < 0.83 else {0} if row["alpha"] > 0.87 else {0, 255}
        )
        assert mask.size == 256 and set(mask.ravel()) <= allowed_values


def test_rerender_matches_reference_and_skips_missing_sources(spark, any_dir, caplog):
    images = load_valid_images(any_dir)
    layered_pairs = [
        pair
        for pair in read_rows(any_dir, "training_pairs")
        if pair["hidden_source"] is not None
    ]
    valid_pairs = {
        pair["id"]: pair
        for pair in layered_pairs
        if {pair["top_source"], pair["hidden_source"]} <= images.keys()
    }
    rows = collect_by_key(datasets.rerender_pairs(spark, any_dir), "id")
    assert rows.keys() == valid_pairs.keys()
    assert (
        f"Skipped {len(layered_pairs) - len(valid_pairs)} of {len(layered_pairs)}"
        in caplog.text
    )
    for pair_id, pair in valid_pairs.items():
        top, hidden = (
            brute_force.center_crop(images[pair[f"{layer}_source"]], 24)
            for layer in ("top", "hidden")
        )
        opacity = min(max(pair["alpha"], 0.05), 0.95)
        expected = np.floor(opacity * top + (1 - opacity) * hidden)
        assert (
            abs(
                unpack_pixels(rows[pair_id]["composite_pixels"], 24, 24) - expected
            ).max()
            <= 2
        )
        assert (
            rows[pair_id]["mask_pixels"] == bytes([255 if opacity < 0.85 else 0]) * 576
        )


def test_blur_uses_symmetric_padding_when_kernel_exceeds_image():
    image = np.random.default_rng(0).random((16, 16))
    kernel = np.exp(-0.5 * (np.arange(-32, 33) / 8) ** 2)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(image, 32, mode="symmetric"), (65, 65)
    )
    np.testing.assert_allclose(
        gaussian_blur(image, 8),
        (windows * np.outer(kernel, kernel)).sum(axis=(2, 3)) / kernel.sum() ** 2,
    )
