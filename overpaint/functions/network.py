"""NumPy implementation of the saved model: an optional ReLU ``encoder`` layer followed by one linear head per task."""

import dataclasses
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

ENCODER = "encoder"


@dataclass(frozen=True, eq=False)
class Network:
    """A multi-head network with all weights in one flat ``parameters`` vector that replicas update and Spark averages."""

    inputs: int
    encoder_units: int
    heads: Mapping[str, int]
    parameters: np.ndarray

    @classmethod
    def from_layers(cls, layers: Mapping[str, np.ndarray]) -> "Network":
        """Build a network from one weight matrix per layer, with one column per unit and biases in the last row."""
        heads = {name: layers[name] for name in sorted(layers) if name != ENCODER}
        weights = np.hstack(list(heads.values()))
        encoder = layers.get(ENCODER, np.empty((len(weights), 0)))
        if encoder.shape[1] not in (0, len(weights) - 1):
            raise ValueError(
                f"The heads take {len(weights) - 1} inputs, but the encoder has {encoder.shape[1]} units"
            )
        parameters = np.concatenate([encoder.ravel(), weights.ravel()]).astype(
            np.float32
        )
        head_sizes = {name: head.shape[1] for name, head in heads.items()}
        return cls(len(encoder) - 1, encoder.shape[1], head_sizes, parameters)

    @classmethod
    def untrained(
        cls,
        input_dim: int,
        heads: Mapping[str, int],
        encoder_units: int = 0,
        seed: int = 0,
    ) -> "Network":
        """Initialize a model with an optional random encoder and all-zero heads, so its predictions are uniform."""
        layers = {
            name: np.zeros(((encoder_units or input_dim) + 1, units))
            for name, units in heads.items()
        }
        encoder = np.random.default_rng(seed).normal(
            0, (2 / input_dim) ** 0.5, (input_dim + 1, encoder_units)
        )
        return cls.from_layers({ENCODER: encoder, **layers})

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        """Return a network with the same architecture and a copy of the given parameters."""
        return dataclasses.replace(self, parameters=parameters.astype(np.float32))

    def layers(self) -> dict[str, np.ndarray]:
        """Return the per-layer weight matrices in the format accepted by :meth:`from_layers`."""
        encoder, head_weights = self._matrices()
        return ({ENCODER: encoder} if self.encoder_units else {}) | self._by_head(
            head_weights
        )

    @property
    def side(self) -> int:
        """The side length of an image model's square RGB input."""
        return round((self.inputs / 3) ** 0.5)

    @property
    def encoder_size(self) -> int:
        """The number of encoder parameters, which come first in ``parameters``."""
        return (self.inputs + 1) * self.encoder_units

    def trainable(self, frozen_units: int) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the trainable weights: the encoder without its first ``frozen_units``, and the heads."""
        encoder, head_weights = self._matrices()
        return encoder[:, frozen_units:], head_weights

    def features(self, inputs: np.ndarray) -> np.ndarray:
        """Return one feature row per input: the encoder's activations, or the flattened input without an encoder."""
        inputs = inputs.reshape(len(inputs), -1)
        return (
            np.maximum(_affine(inputs, self._matrices()[0]), 0)
            if self.encoder_units
            else inputs
        )

    def logits(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Return each head's logits, one row per input."""
        return self._by_head(_affine(self.features(inputs), self._matrices()[1]))

    def gradient(
        self,
        inputs: np.ndarray,
        loss_grad_fn: Callable[[str, np.ndarray], np.ndarray],
        dropout_scale: np.ndarray | float = 1.0,
        frozen_units: int = 0,
        out: "Network | None" = None,
    ) -> np.ndarray:
        """Backpropagate each head's logit gradient and return the loss gradient with respect to ``parameters``.

        Only the :meth:`trainable` entries are computed. They are written in place to ``out.parameters`` if ``out`` is
        given, and otherwise to a new zero-filled vector.
        """
        out = out or dataclasses.replace(
            self, parameters=np.zeros_like(self.parameters)
        )
        head_weights, (encoder_grad, head_grad) = self._matrices()[1], out.trainable(
            frozen_units
        )
        features = self.features(inputs) * dropout_scale
        logit_grad = np.hstack(
            [
                loss_grad_fn(*head)
                for head in self._by_head(_affine(features, head_weights)).items()
            ]
        )
        np.matmul(features.T, logit_grad, out=head_grad[:-1])
        head_grad[-1] = logit_grad.sum(axis=0)
        if encoder_grad.size:
            preactivation_grad = (
                logit_grad @ head_weights[:-1].T * dropout_scale * (features > 0)
            )[:, frozen_units:]
            np.matmul(inputs.T, preactivation_grad, out=encoder_grad[:-1])
            encoder_grad[-1] = preactivation_grad.sum(axis=0)
        return out.parameters

    def input_gradient(
        self, inputs: np.ndarray, head: str, logit_indices: np.ndarray
    ) -> np.ndarray:
        """For each input, return the gradient of the head's selected logit with respect to that input."""
        encoder, head_weights = self._matrices()
        gradient = self._by_head(head_weights)[head][:-1, logit_indices].T
        if self.encoder_units:
            gradient = (gradient * (self.features(inputs) > 0)) @ encoder[:-1].T
        return gradient.reshape(inputs.shape)

    def _matrices(self) -> tuple[np.ndarray, np.ndarray]:
        encoder = self.parameters[: self.encoder_size].reshape(
            self.inputs + 1, self.encoder_units
        )
        return encoder, self.parameters[self.encoder_size :].reshape(
            (self.encoder_units or self.inputs) + 1, -1
        )

    def _by_head(self, matrix: np.ndarray) -> dict[str, np.ndarray]:
        head_slices, start = {}, 0
        for name, units in self.heads.items():
            head_slices[name] = matrix[:, start : start + units]
            start += units
        return head_slices


def _affine(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    # Column-major output keeps each head contiguous and speeds up reductions over its small class axis.
    return (layer[:-1].T @ inputs.T + layer[-1][:, None]).T
