"""Tests that reproduce each augmentation from the random parameters it reports."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from overpaint.operators import examples
from overpaint.queries import datasets
from overpaint.sources.tables import read_table
from tests import brute_force
from tests.brute_force import to_rgb_array, unpack_pixels
from tests.support import collect_by_key, load_valid_pairs


def collect_with_composites(result_df, data_dir):
    rows = collect_by_key(result_df, "id")
    pairs = load_valid_pairs(data_dir)
    assert rows.keys() == pairs.keys()
    composites = [to_rgb_array(pairs[pair_id]["composite"]) for pair_id in rows]
    assert [(row["height"], row["width"]) for row in rows.values()] == [
        image.shape[:2] for image in composites
    ]
    return list(zip(rows.values(), composites))


def get_targets(pair):
    return [
        pair["top_style_idx"],
        pair["top_artist_idx"],
        pair["top_genre_idx"],
        int(pair["hidden_source"] is not None),
    ]


def assert_targets(row, pair):
    assert [
        row[f"{task}_target"] for task in ("style", "artist", "genre", "hidden")
    ] == get_targets(pair)
    assert row["heatmap_target"] == brute_force.mask_target(
        to_rgb_array(pair["mask_image"])
    )


def test_crop(spark, any_dir):
    for row, image in collect_with_composites(
        datasets.augment_crop(spark, any_dir), any_dir
    ):
        assert (
            0 <= row["crop_top"] <= row["height"] - row["crop_height"] < row["height"]
        )
        assert 0 <= row["crop_left"] <= row["width"] - row["crop_width"] < row["width"]
        assert (
            abs(
                unpack_pixels(row["pixels"], 16, 16) - brute_force.cropped(image, row)
            ).max()
            <= 0.5001
        )
        if image.shape[:2] == (33, 17):
            assert [
                row[f"crop_{field}"] for field in ("top", "left", "height", "width")
            ] == [5, 0, 22, 17]


def test_flip(spark, any_dir):
    for row, image in collect_with_composites(
        datasets.augment_flip(spark, any_dir), any_dir
    ):
        assert (
            unpack_pixels(row["pixels"], row["height"], row["width"])
            == brute_force.flipped(image, row)
        ).all()


def test_color(spark, any_dir):
    for row, image in collect_with_composites(
        datasets.augment_color(spark, any_dir), any_dir
    ):
        expected = brute_force.recolored(image, row)
        assert (
            abs(
                unpack_pixels(row["pixels"], row["height"], row["width"]) - expected
            ).max()
            <= 0.51
        )


def test_affine(spark, any_dir):
    for row, image in collect_with_composites(
        datasets.augment_affine(spark, any_dir), any_dir
    ):
        assert abs(row["shift_x"]) <= round(0.05 * row["width"]) and abs(
            row["shift_y"]
        ) <= round(0.05 * row["height"])
        assert (
            unpack_pixels(row["pixels"], row["height"], row["width"])
            == brute_force.turned(image, row)
        ).all()


def test_erase(spark, any_dir):
    for row, image in collect_with_composites(
        datasets.augment_erase(spark, any_dir), any_dir
    ):
        np.testing.assert_allclose(
            row["tensor"],
            brute_force.apply_random_erasing(image, row).ravel(),
            atol=1e-6,
        )
        if row["erase_top"] is not None:
            assert (
                row["erase_top"] + row["erase_height"]
                <= row["height"]
                > row["erase_height"]
            )
            assert (
                row["erase_left"] + row["erase_width"]
                <= row["width"]
                > row["erase_width"]
            )


def test_training_examples_are_reproducible_from_augmentation_params(spark, any_dir):
    rows = collect_by_key(datasets.training_examples(spark, any_dir), "id")
    pairs = load_valid_pairs(any_dir, pictures=("composite", "mask_image"))
    assert rows.keys() == pairs.keys()
    for pair_id, row in rows.items():
        image = to_rgb_array(pairs[pair_id]["composite"])
        params = json.loads(row["draws"])
        for transform in (
            brute_force.cropped,
            brute_force.flipped,
            brute_force.recolored,
            brute_force.turned,
        ):
            image = transform(image, params)
        assert (
            abs(
                brute_force.apply_random_erasing(image, params).ravel() - row["tensor"]
            ).max()
            < 0.04
        )
        assert_targets(row, pairs[pair_id])


def test_move_masks_applies_geometric_transforms_to_masks(spark, data_dir):
    train_df = read_table(spark, data_dir, "training_pairs").filter(
        "split = 'train' and composite.height = 16"
    )
    pairs = load_valid_pairs(data_dir)
    for pair_id, row in collect_by_key(
        examples.build_training_examples(train_df, 16, move_masks=True), "id"
    ).items():
        mask = 255.0 * (to_rgb_array(pairs[pair_id]["mask_image"]) >= 128)
        for transform in (brute_force.cropped, brute_force.flipped, brute_force.turned):
            mask = transform(mask, json.loads(row["draws"]))
        assert (
            abs(mask[..., 0].ravel() - 255 * np.array(row["heatmap_target"])) < 127.51
        ).all()


def test_augmentation_params_cover_their_ranges_and_are_uncorrelated(spark, large_dir):
    samples = [
        json.loads(row.draws)
        for row in datasets.training_examples(spark, large_dir)
        .select("draws")
        .collect()
    ]
    params = {
        name: np.array([sample[name] for sample in samples]) for name in samples[0]
    }
    ranges = {
        "brightness": (0.8, 1.2),
        "contrast": (0.8, 1.2),
        "saturation": (0.8, 1.2),
        "hue": (-0.05, 0.05),
        "angle": (-10, 10),
    }
    for name, (low, high) in ranges.items():
        counts = np.histogram(params[name], 10, (low, high))[0]
        assert counts.sum() == len(samples) and counts.min() > 0.08 * len(samples)
    is_erased = np.array([sample["erase_top"] is not None for sample in samples])
    assert params["flipped"].mean() == pytest.approx(0.5, abs=0.02)
    assert is_erased.mean() == pytest.approx(0.25, abs=0.02)
    erased_areas = params["erase_height"][is_erased] * params["erase_width"][is_erased]
    assert erased_areas.mean() / 256 == pytest.approx(0.06, abs=0.005)
    assert len(set(params["color_order"])) == 24
    correlations = np.corrcoef(
        [
            *(params[name] for name in ranges),
            params["flipped"],
            is_erased,
            params["crop_top"],
        ]
    )
    assert abs(correlations - np.eye(len(correlations))).max() < 0.05


def test_evaluation_examples(spark, any_dir):
    rows = collect_by_key(datasets.evaluation_examples(spark, any_dir), "id")
    pairs = load_valid_pairs(any_dir, ("val", "test"), ("composite", "mask_image"))
    assert rows.keys() == pairs.keys()
    for pair_id, row in rows.items():
        expected = brute_force.tensor(
            brute_force.stretch(to_rgb_array(pairs[pair_id]["composite"]))
        )
        np.testing.assert_allclose(row["tensor"], expected.ravel(), atol=1e-6)
        assert_targets(row, pairs[pair_id])


def test_skipped_pair_count_is_logged(spark, odd_dir, caplog):
    eval_pairs = load_valid_pairs(odd_dir, ("val", "test"), ())
    valid_count = datasets.evaluation_examples(spark, odd_dir).count()
    assert (
        f"Skipped {len(eval_pairs) - valid_count} of {len(eval_pairs)} pairs"
        in caplog.text
    )


def test_mixup_blends_each_row_with_one_partner_from_same_batch(spark, any_dir):
    rows = collect_by_key(datasets.mixup_batches(spark, any_dir), "id")
    pairs = load_valid_pairs(any_dir)
    assert rows.keys() == pairs.keys()
    tensors = {
        pair_id: brute_force.tensor(
            brute_force.stretch(to_rgb_array(pair["composite"]))
        ).ravel()
        for pair_id, pair in pairs.items()
    }
    batches = defaultdict(list)
    for pair_id, row in rows.items():
        batches[row["batch_no"]].append(row)
        mix_lambda = row["mix_lambda"]
        partner_id = row["partner_id"]
        np.testing.assert_allclose(
            row["tensor"],
            mix_lambda * tensors[pair_id] + (1 - mix_lambda) * tensors[partner_id],
            atol=1e-6,
        )
        assert list(row.values())[5:] == get_targets(pairs[pair_id]) + get_targets(
            pairs[partner_id]
        )
    expected_sizes = Counter(i // 32 for i in range(len(rows)))
    assert {
        batch_no: len(batch) for batch_no, batch in batches.items()
    } == expected_sizes
    for batch in batches.values():
        assert sorted(row["partner_id"] for row in batch) == sorted(
            row["id"] for row in batch
        )
        assert len({row["mix_lambda"] for row in batch}) == 1


def test_mixup_lambdas_are_mostly_near_zero_or_one_and_partners_are_random(
    spark, large_dir
):
    mixup_df = datasets.mixup_batches(spark, large_dir)
    extreme_rate, self_pair_rate = mixup_df.selectExpr(
        "avg(int(abs(mix_lambda - 0.5) > 0.4))", "avg(int(id = partner_id))"
    ).first()
    assert extreme_rate == pytest.approx(0.67, abs=0.12)
    assert self_pair_rate == pytest.approx(1 / 32, abs=0.01)


def test_mixup_is_disabled_when_alpha_is_zero(spark, odd_dir):
    mixup_df = examples.build_mixup_batches(
        read_table(spark, odd_dir, "training_pairs"), 16, alpha=0
    )
    assert [
        row.mix_lambda for row in mixup_df.select("mix_lambda").distinct().collect()
    ] == [1.0]
