"""Test training using gradient checks, held-out accuracy and losses recomputed from checkpoints."""

import dataclasses
import json
import subprocess
import sys
import uuid
from collections import Counter

import numpy as np
import pytest

from overpaint.functions import losses
from overpaint.functions.network import Network
from overpaint.operators.runs import best_trials
from overpaint.queries import models
from overpaint.schemas import TASKS
from overpaint.settings import TrainingSettings
from overpaint.sources import storage
from overpaint.sources.models import load_model, save_model
from overpaint.sources.tables import read_table, get_table_location
from tests import brute_force
from tests.support import (
    make_df,
    collect_by_key,
    collect_rows,
    read_rows,
    load_valid_pairs,
)

SHORT_TRAINING_SETTINGS = TrainingSettings(epochs=2)


def load_pairs_with_features(data_dir, *splits):
    return [
        pair
        for pair in read_rows(data_dir, "training_pairs")
        if pair["split"] in splits and pair["features"]
    ]


def get_targets(pairs, task):
    return np.array(
        [
            (
                int(pair["hidden_source"] is not None)
                if task == "hidden"
                else pair[f"top_{task}_idx"]
            )
            for pair in pairs
        ]
    )


def mean_loss(task, logits, targets):
    if task == "hidden":
        return np.mean(np.logaddexp(0, logits[:, 0]) - logits[:, 0] * targets)
    logits = logits[targets >= 0]
    targets = targets[targets >= 0]
    return np.mean(
        np.logaddexp.reduce(logits, axis=1)
        - 0.9 * logits[range(len(targets)), targets]
        - 0.1 * logits.mean(axis=1)
    )


def total_loss(network, pairs):
    logits = network.logits(np.array([pair["features"] for pair in pairs]))
    return sum(
        (2 if task == "hidden" else 1)
        * mean_loss(task, logits[task], get_targets(pairs, task))
        for task in logits
    )


@pytest.mark.parametrize("encoder_units", [0, 4])
def test_gradients_match_finite_differences(encoder_units):
    rng = np.random.default_rng(0)
    base_network = Network.untrained(
        5, {"artist": 3, "hidden": 1, "heatmap": 4}, encoder_units
    )
    inputs = rng.normal(size=(3, 5))
    weights = rng.normal(size=len(base_network.parameters))
    targets = {
        "artist": np.array([2, -1, 0]),
        "hidden": np.array([1, 0, 1]),
        "heatmap": np.tri(3, 4, -1, np.uint8),
    }

    def compute_loss(parameters):
        logits = dataclasses.replace(base_network, parameters=parameters).logits(inputs)
        return sum(
            np.nanmean(losses.example_losses(task, logits[task], targets[task], 0.1))
            for task in logits
        )

    network = dataclasses.replace(base_network, parameters=weights)
    gradient = network.gradient(
        inputs,
        lambda task, logits: losses.mean_loss_gradient(
            task, logits, targets[task], 0.1
        ),
    )
    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_model_save_load_round_trip(spark, data_dir, tmp_path):
    original = load_model(spark, get_table_location(data_dir, "model_weights"))
    save_model(spark, original, str(tmp_path / "model.parquet"))
    assert (
        load_model(spark, str(tmp_path / "model.parquet")).parameters
        == original.parameters
    ).all()


@pytest.mark.parametrize(
    ("query", "task", "units"),
    [(models.fit_hidden_head, "hidden", 1), (models.fit_style_head, "style", 27)],
)
def test_linear_head_converges_to_optimum(spark, any_dir, query, task, units):
    pairs = load_pairs_with_features(any_dir, "train")
    rows = collect_rows(query(spark, any_dir))
    inputs = np.array([[*pair["features"], 1] for pair in pairs])
    targets = get_targets(pairs, task)
    target_probs = (
        targets[:, None] if units == 1 else 0.9 * np.eye(units)[targets] + 0.1 / units
    )
    expected_weights = np.zeros((units, 33))
    for _ in range(5000):
        exp_logits = np.exp(inputs @ expected_weights.T)
        probs = exp_logits / (
            1 + exp_logits if units == 1 else exp_logits.sum(axis=1, keepdims=True)
        )
        expected_weights -= 0.3 * (
            (probs - target_probs).T @ inputs / len(inputs) + 0.01 * expected_weights
        )

    assert len(rows) == expected_weights.size
    for row in rows:
        assert row["weight"] == pytest.approx(
            expected_weights[row.get("class_idx", 0), row["feature_idx"]], abs=0.002
        )
    ((objective, num_examples),) = {(row["objective"], row["examples"]) for row in rows}
    assert objective == pytest.approx(
        mean_loss(task, inputs @ expected_weights.T, targets)
        + 0.005 * (expected_weights**2).sum(),
        abs=1e-7,
    )
    assert num_examples == len(pairs)


def test_linear_head_returns_no_weights_for_empty_input(spark, empty_dir):
    assert models.fit_style_head(spark, empty_dir).count() == 0


@pytest.mark.parametrize("tables", ["data_dir", "large_dir"])
def test_classifiers_beat_baseline_on_held_out_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_by_key(models.train_model(spark, data_dir), "id")
    train = load_pairs_with_features(data_dir, "train")
    held_out = load_pairs_with_features(data_dir, "val", "test")
    assert rows.keys() == {pair["id"] for pair in held_out}
    for task in ("style", "artist", "genre"):
        ((majority_class, _),) = Counter(
            target for target in get_targets(train, task) if target >= 0
        ).most_common(1)
        targets = get_targets(held_out, task)
        predictions = np.array([rows[pair["id"]][f"{task}_pred"] for pair in held_out])
        assert (
            np.mean((predictions == targets)[targets >= 0])
            >= np.mean(targets[targets >= 0] == majority_class) + 0.15
        )
    hidden_probs = [rows[pair["id"]]["hidden_prob"] for pair in held_out]
    assert brute_force.auc(hidden_probs, get_targets(held_out, "hidden")) >= 0.85


def test_training_reduces_validation_loss_well_below_baseline(spark, large_dir):
    (best_epoch,) = (
        models.train_with_early_stopping(spark, large_dir).filter("is_best").collect()
    )
    assert best_epoch.val_loss < 8


def test_hyperparameter_search_finds_low_loss_trial(spark, large_dir):
    trials = collect_by_key(models.tune_model(spark, large_dir), "trial")
    assert sorted(trials) == list(range(20))
    assert len({row["weight_decay"] for row in trials.values()}) == 20
    for row in trials.values():
        assert 1e-6 <= row["weight_decay"] <= 1e-3 and isinstance(
            json.loads(row["other_params"]), dict
        )
        assert row["val_loss"] == pytest.approx(
            row["style_loss"]
            + row["artist_loss"]
            + row["genre_loss"]
            + 2 * row["hidden_loss"]
        )
    (best_trial,) = (row for row in trials.values() if row["is_best"])
    assert best_trial["val_loss"] == min(row["val_loss"] for row in trials.values()) < 8


@pytest.mark.parametrize("tables", ["data_dir", "large_dir"])
def test_heatmaps_predict_masks_on_held_out_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_by_key(models.fit_heatmap_head(spark, data_dir), "id")
    held_out = load_pairs_with_features(data_dir, "val", "test")
    assert rows.keys() == {pair["id"] for pair in held_out}
    masks = {
        pair["id"]: mask
        for pair in held_out
        if (mask := brute_force.to_rgb_array(pair["mask_image"])) is not None
    }
    heatmaps = np.array([rows[pair_id]["heatmap"] for pair_id in masks])
    assert heatmaps.shape[1] == 256 and 0 <= heatmaps.min() and heatmaps.max() <= 1
    assert np.ptp(heatmaps, axis=1).max() > 0.2
    targets = np.ravel([brute_force.mask_target(mask) for mask in masks.values()])
    assert brute_force.auc(heatmaps.ravel(), targets) >= 0.85


def compute_batch_mean_losses(network, data_dir):
    """Return the number of valid validation pairs and each task's loss, averaged over batches of 32 ordered by id."""
    pairs = [
        pair
        for _, pair in sorted(
            load_valid_pairs(data_dir, ["val"], ["composite", "mask_image"]).items()
        )
    ]
    batch_losses = []
    for batch in (pairs[start : start + 32] for start in range(0, len(pairs), 32)):
        tensors = [
            brute_force.tensor(
                brute_force.stretch(brute_force.to_rgb_array(pair["composite"]))
            )
            for pair in batch
        ]
        masks = np.array(
            [
                brute_force.mask_target(brute_force.to_rgb_array(pair["mask_image"]))
                for pair in batch
            ]
        )
        logits = network.logits(np.array(tensors))
        heatmap_logits = logits["heatmap"]
        probs = 1 / (1 + np.exp(-logits["heatmap"]))
        dice = (
            2
            * (probs * masks).sum(axis=1)
            / (probs.sum(axis=1) + masks.sum(axis=1) + 1e-6)
        )
        heatmap_loss = (
            np.mean(np.logaddexp(0, heatmap_logits) - heatmap_logits * masks)
            + 1
            - dice.mean()
        )
        batch_losses.append(
            [
                *(
                    mean_loss(task, logits[task], get_targets(batch, task))
                    for task in TASKS[:4]
                ),
                heatmap_loss,
            ]
        )
    return len(pairs), np.mean(batch_losses, axis=0).tolist()


def test_finetuning_improves_on_pretrained_model_and_checkpoint_reproduces_losses(
    spark, large_dir
):
    epochs = models.finetune_image_network(spark, large_dir).orderBy("epoch").collect()
    (best_epoch,) = (row for row in epochs if row.checkpoint is not None)
    assert (
        best_epoch.is_best
        and best_epoch.val_loss
        == min(row.val_loss for row in epochs)
        < epochs[0].val_loss
    )
    assert [row.epoch for row in epochs] == list(
        range(min(best_epoch.epoch + 7, 30) + 1)
    )
    assert [row.train_loss is None for row in epochs] == [
        row.epoch == 0 for row in epochs
    ]

    pretrained = load_model(spark, get_table_location(large_dir, "model_weights"))
    flat_weights = best_epoch.checkpoint
    layers = {}
    for name, initial_weights in sorted(pretrained.layers().items()):
        unit_weights = np.reshape(
            flat_weights[: initial_weights.size], initial_weights.T.shape
        )
        flat_weights = flat_weights[initial_weights.size :]
        layers[name] = np.roll(unit_weights, -1, axis=1).T
        assert (layers[name] != initial_weights).any()
    assert (layers["encoder"] == pretrained.layers()["encoder"])[:, :80].all()
    for row, network in (
        (epochs[0], pretrained),
        (best_epoch, Network.from_layers(layers)),
    ):
        num_examples, expected_losses = compute_batch_mean_losses(network, large_dir)
        assert [row[f"{task}_loss"] for task in TASKS] == pytest.approx(
            expected_losses, rel=1e-5
        )
        assert row.val_examples == num_examples and row.val_loss == pytest.approx(
            np.dot(expected_losses, [1, 1, 1, 2, 3])
        )


def make_half_white_pairs(spark, count, image_size=16):
    """Build training pairs whose composite and mask are white on the left and black on the right."""
    image = {
        "height": image_size,
        "width": image_size,
        "channels": 1,
        "data": (b"\xff" * (image_size // 2) + bytes(image_size // 2)) * image_size,
    }
    pair = {
        "split": "train",
        "composite": image,
        "mask_image": image,
        "hidden_source": "under.jpg",
    }
    return make_df(
        spark, "training_pairs", [pair | {"id": pair_id} for pair_id in range(count)]
    )


TWO_CORE_TRAINING_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from overpaint.plans.training import train_heads
from overpaint.settings import TrainingSettings

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.conf.set("spark.sql.shuffle.partitions", "3")
train_heads(spark.read.parquet(sys.argv[1]), sys.argv[2], TrainingSettings(epochs=2, steps_per_average=2))
"""


def test_interrupted_save_preserves_previous_checkpoint(spark, tmp_path, monkeypatch):
    model_path = str(tmp_path / "model.parquet")
    original_write_bytes = storage.write_bytes

    def fail_mid_write(spark, path, content):
        original_write_bytes(spark, path, content[: len(content) // 2])
        raise InterruptedError

    for num_inputs in (2, 3):
        save_model(spark, Network.untrained(num_inputs, {"hidden": 1}), model_path)
    monkeypatch.setattr(storage, "write_bytes", fail_mid_write)
    with pytest.raises(InterruptedError):
        save_model(spark, Network.untrained(4, {"hidden": 1}), model_path)
    assert load_model(spark, model_path).inputs == 3


def test_extracted_features_match_encoder_outputs(spark, any_dir):
    encoder = load_model(spark, get_table_location(any_dir, "model_weights")).layers()[
        "encoder"
    ]
    rows = collect_by_key(models.extract_features(spark, any_dir), "id")
    pairs = read_rows(any_dir, "training_pairs")
    assert len(rows) == len(pairs)
    for pair in pairs:
        row = rows[pair["id"]]
        image = brute_force.to_rgb_array(pair["composite"])
        assert (row["split"], row["artist_target"]) == (
            pair["split"],
            pair["top_artist_idx"],
        )
        if image is None:
            assert row["features"] is None
        else:
            outputs = (
                brute_force.tensor(brute_force.stretch(image)).ravel() @ encoder[:-1]
                + encoder[-1]
            )
            np.testing.assert_allclose(
                row["features"], np.maximum(outputs, 0), atol=1e-4
            )


def test_new_runs_append_to_metrics_log_and_preserve_existing_rows(spark, odd_dir):
    rows = collect_rows(models.log_training_runs(spark, odd_dir))
    existing_rows = read_rows(odd_dir, "run_metrics")
    preserved_counts = {
        (row["run_id"], row["epoch"], row["metric"]): row["entries"]
        for row in rows
        if row["job"] is None
    }
    assert preserved_counts == Counter(
        (row["run_id"], row["epoch"], row["metric"]) for row in existing_rows
    )
    for job, tasks in (
        ("train_with_early_stopping", TASKS[:4]),
        ("finetune_image_network", TASKS),
    ):
        job_rows = [row for row in rows if row["job"] == job]
        assert len({row["run_id"] for row in job_rows}) == 1
        assert all(
            row["entries"] == 1 and np.isfinite(row["metric_value"]) for row in job_rows
        )
        assert all(
            row["metric"].startswith("param_") == (row["epoch"] == 0)
            for row in job_rows
        )
        expected_metrics = {
            "lr",
            *(
                f"{split}_{loss_name}"
                for split in ("train", "val")
                for loss_name in ("total", *tasks)
            ),
        }
        trained_epochs = range(1, max(row["epoch"] for row in job_rows) + 1)
        assert len(trained_epochs) >= 7
        assert all(
            {row["metric"] for row in job_rows if row["epoch"] == epoch}
            == expected_metrics
            for epoch in trained_epochs
        )
