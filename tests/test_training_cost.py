"""Test that training uses the available cores and avoids redundant computation without changing its results."""

import dataclasses
import threading

import numpy as np

from overpaint.functions import losses
from overpaint.functions.network import Network
from tests.support import make_df


def make_random_pairs(spark, count):
    rng = np.random.default_rng(0)
    pairs = [
        {
            "id": pair_id,
            "split": "train" if pair_id % 5 else "val",
            "features": rng.normal(size=4).tolist(),
            "hidden_source": "under.jpg" if pair_id % 2 else None,
            "mask_image": {
                "height": 4,
                "width": 4,
                "channels": 1,
                "data": rng.bytes(16),
            },
            **{f"top_{task}_idx": pair_id % 3 for task in ("style", "artist", "genre")},
        }
        for pair_id in range(count)
    ]
    return make_df(spark, "training_pairs", pairs)


def test_gradient_skips_frozen_units():
    rng = np.random.default_rng(0)
    base_network = Network.untrained(5, {"style": 3}, encoder_units=6)
    network = dataclasses.replace(
        base_network, parameters=rng.normal(size=base_network.parameters.size)
    )
    inputs = rng.normal(size=(40, 5))
    full_gradient, partial_gradient = (
        base_network.with_parameters(
            network.gradient(inputs, lambda _, logits: logits, frozen_units=num_frozen)
        )
        for num_frozen in (0, 4)
    )
    assert (
        full_gradient.layers()["encoder"].all()
        and not partial_gradient.layers()["encoder"][:, :4].any()
    )
    for expected, actual in zip(
        full_gradient.trainable(4), partial_gradient.trainable(4)
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-6)
