"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences.

The input is a matrix of concatenated sequences with one row of feature ids per token. Tokens are reordered by timestep,
longest sequence first, so each step of a recurrence is a single array operation over all active sequences.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Token and sequence batch sizes, chosen so that intermediate arrays fit in the CPU cache.
_TOKENS_AT_ONCE, _CHAINS_AT_ONCE = 4096, 384


@dataclass(frozen=True)
class Crf:
    """A CRF model with per-feature label weights, transition scores and initial label scores."""

    weights: np.ndarray
    transitions: np.ndarray
    initial: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute each token's emission score for each label, excluding transition scores."""
        scores = np.zeros((len(features), len(self.initial)), self.weights.dtype)
        for batch in _batch_slices(len(features), _TOKENS_AT_ONCE):
            for column in features[batch].T:
                scores[batch] += self.weights.take(column, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        token_indices, steps = _order_by_timestep(lengths)
        emissions = self.emissions(features)
        path_scores = np.empty(emissions.shape[::-1], emissions.dtype)
        for batch in _batch_slices(len(token_indices), _TOKENS_AT_ONCE):
            path_scores[:, batch] = emissions.take(token_indices[batch], axis=0).T
        for step in steps[:1]:
            path_scores[:, step] += self.initial[:, None]
        for prev_step, step in pairwise(steps):
            prev_scores = path_scores[:, None, _continuing_tokens(prev_step, step)]
            step_scores = path_scores[:, step]
            for batch in _batch_slices(step_scores.shape[1], _CHAINS_AT_ONCE):
                step_scores[:, batch] += (
                    prev_scores[..., batch] + self.transitions[:, :, None]
                ).max(axis=0)
        labels = np.empty(len(token_indices), np.int16)
        next_labels = np.zeros(0, int)
        for step in reversed(steps):
            path_scores[
                :, step.start : step.start + len(next_labels)
            ] += self.transitions[:, next_labels]
            labels[token_indices[step]] = next_labels = path_scores[:, step].argmax(
                axis=0
            )
        return labels

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> "Crf":
        """Compute the negative log-likelihood gradient (expected minus observed counts) using forward-backward."""
        token_indices, steps = _order_by_timestep(lengths)
        features = features[token_indices]
        labels = labels[token_indices]
        scores = self.emissions(features)
        scores[steps[0]] += self.initial
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)

        forward = exp_emissions.copy()
        scale = np.ones((len(token_indices), 1))
        for prev_step, step in zip([None, *steps], steps):
            if prev_step:
                forward[step] *= (
                    forward[_continuing_tokens(prev_step, step)] @ exp_transitions
                )
            scale[step] = forward[step].sum(axis=1, keepdims=True)
            forward[step] /= scale[step]
        backward = np.ones_like(exp_emissions)
        transition_grads = np.zeros_like(exp_transitions)
        for step, prev_step in pairwise(reversed(steps)):
            message = exp_emissions[step] * backward[step] / scale[step]
            prev_tokens = _continuing_tokens(prev_step, step)
            backward[prev_tokens] = message @ exp_transitions.T
            transition_grads += exp_transitions * (forward[prev_tokens].T @ message)
            np.subtract.at(transition_grads, (labels[prev_tokens], labels[step]), 1)

        emission_grads = forward * backward
        emission_grads[np.arange(len(labels)), labels] -= 1
        feature_ids = features.ravel()
        features_per_token = features.shape[1]
        weight_grads = [
            np.bincount(
                feature_ids, column.repeat(features_per_token), len(self.weights)
            )
            for column in emission_grads.T
        ]
        return Crf(
            np.column_stack(weight_grads),
            transition_grads,
            emission_grads[steps[0]].sum(axis=0),
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    *,
    epochs: int = 8,
    batch_size: int = 64,
    learning_rate: float = 0.4,
    l2_penalty: float = 0.3,
    seed: int = 42,
) -> Crf:
    """Fit a CRF by L2-regularized maximum likelihood using AdaGrad. ``shape`` is ``(num_features, num_labels)``."""
    parameters = [np.zeros(shape), np.zeros((shape[1], shape[1])), np.zeros(shape[1])]
    accumulators = [np.full_like(param, 0.1) for param in parameters]
    tokens_by_sequence = np.split(np.arange(len(labels)), np.cumsum(lengths)[:-1])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(lengths))
        for start in range(0, len(order), batch_size):
            batch = order[start : start + batch_size]
            token_indices = np.concatenate(
                [tokens_by_sequence[sequence_id] for sequence_id in batch]
            )
            grads = Crf(*parameters).gradient(
                features[token_indices], labels[token_indices], lengths[batch]
            )
            for param, accumulator, grad in zip(
                parameters,
                accumulators,
                (grads.weights, grads.transitions, grads.initial),
            ):
                grad += l2_penalty * len(batch) / len(lengths) * param
                accumulator += grad**2
                param -= learning_rate * grad / np.sqrt(accumulator)
    return Crf(*(param.astype(np.float32) for param in parameters))


def _order_by_timestep(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the token indices in time-major order, and the slice of that order for each timestep."""
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    bounds = np.concatenate([[0], np.cumsum(active_counts)])
    timesteps = np.repeat(np.arange(len(active_counts)), active_counts)
    token_indices = starts[np.arange(bounds[-1]) - bounds[timesteps]] + timesteps
    return token_indices, [slice(*step) for step in pairwise(bounds.tolist())]


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


def _continuing_tokens(prev_step: slice, step: slice) -> slice:
    """Return the slice of tokens in ``prev_step`` whose sequences continue into ``step``."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)
