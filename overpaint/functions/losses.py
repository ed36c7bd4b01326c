"""Per-task loss functions and their gradients, computed on matrices with one row of logits per example.

Each example's target is a class index for classification tasks, a binary label for the hidden-layer task, and a
flattened binary mask for the heatmap task.
"""

from functools import cached_property

import numpy as np

from overpaint.schemas import CLASS_TASKS, UNMAPPED_INDEX

# Avoids division by zero when both the mask and the prediction are empty.
_DICE_EPSILON = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function. Extreme logits saturate to 0 or 1."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each row."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def dice(logits: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return the soft Dice coefficient between each heatmap and its mask, from 0 to 1."""
    return _BinaryOutputs(logits, with_overlap=True).dice(masks)


def example_losses(
    task: str, logits: np.ndarray, targets: np.ndarray, label_smoothing: float
) -> np.ndarray:
    """Return the per-example loss, or NaN for an unmapped class.

    Classification tasks use label-smoothed cross-entropy, and the hidden-layer task uses binary cross-entropy. The
    heatmap task uses mean per-pixel binary cross-entropy plus Dice loss (one minus :func:`dice`).
    """
    return head_outputs(task, logits, label_smoothing).losses(targets)


def has_target(task: str, targets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the examples that contribute to the loss."""
    return (
        targets != UNMAPPED_INDEX
        if task in CLASS_TASKS
        else np.ones(len(targets), bool)
    )


def mean_loss(
    task: str, logits: np.ndarray, targets: np.ndarray, label_smoothing: float
) -> float:
    """Average :func:`example_losses` over the examples with a valid target. At least one is required."""
    return head_outputs(task, logits, label_smoothing).mean_loss(targets)


def mean_loss_gradient(
    task: str, logits: np.ndarray, targets: np.ndarray, label_smoothing: float
) -> np.ndarray:
    """Return the gradient of :func:`mean_loss` with respect to the logits."""
    return head_outputs(task, logits, label_smoothing).gradient(targets)


def head_outputs(
    task: str, logits: np.ndarray, label_smoothing: float
) -> "_ClassOutputs | _BinaryOutputs":
    """Wrap a head's logits for evaluation against multiple sets of targets, computing shared terms only once."""
    return (
        _ClassOutputs(logits, label_smoothing)
        if task in CLASS_TASKS
        else _BinaryOutputs(logits, task == "heatmap")
    )


class _ClassOutputs:
    def __init__(self, logits: np.ndarray, label_smoothing: float) -> None:
        self._smoothing = label_smoothing
        self._rows = np.arange(len(logits))
        self._shifted = logits - logits.max(axis=1, keepdims=True)
        self._odds = np.exp(self._shifted)
        self._all_odds = self._odds.sum(axis=1)

    @cached_property
    def _smoothed_logit(self) -> np.ndarray:
        return self._smoothing * _mean(self._shifted)

    @cached_property
    def _smoothed_chances(self) -> np.ndarray:
        return (
            self._odds / self._all_odds[:, None] - self._smoothing / self._odds.shape[1]
        )

    def losses(self, targets: np.ndarray) -> np.ndarray:
        expected_logit = (1 - self._smoothing) * self._shifted[
            self._rows, targets
        ] + self._smoothed_logit
        return np.where(
            targets == UNMAPPED_INDEX, np.nan, np.log(self._all_odds) - expected_logit
        )

    def mean_loss(self, targets: np.ndarray) -> float:
        return float(_mean(self.losses(targets)[targets != UNMAPPED_INDEX]))

    def gradient(self, targets: np.ndarray) -> np.ndarray:
        gradient = self._smoothed_chances.copy(order="K")
        is_unmapped = targets == UNMAPPED_INDEX
        gradient[self._rows, targets] -= 1 - self._smoothing
        if num_unmapped := int(np.count_nonzero(is_unmapped)):
            gradient[is_unmapped] = 0
        return gradient / max(len(targets) - num_unmapped, 1)


class _BinaryOutputs:
    def __init__(self, logits: np.ndarray, with_overlap: bool) -> None:
        self._logits = logits
        self._chances = sigmoid(logits)
        self._with_overlap = with_overlap
        self._all_chances = self._chances.sum(axis=1)

    def dice(self, masks: np.ndarray) -> np.ndarray:
        return (
            2
            * (self._chances * masks).sum(axis=1)
            / (self._all_chances + masks.sum(axis=1) + _DICE_EPSILON)
        )

    @cached_property
    def _softplus_rest(self) -> np.ndarray:
        return np.log1p(np.exp(-np.abs(self._logits)))

    def losses(self, targets: np.ndarray) -> np.ndarray:
        logits = self._logits
        targets = targets.reshape(self._logits.shape)
        bce_loss = _mean(np.maximum(logits, 0) - logits * targets + self._softplus_rest)
        return bce_loss + 1 - self.dice(targets) if self._with_overlap else bce_loss

    def mean_loss(self, targets: np.ndarray) -> float:
        return float(_mean(self.losses(targets)))

    def gradient(self, targets: np.ndarray) -> np.ndarray:
        probs = self._chances
        targets = targets.reshape(self._logits.shape).astype(self._logits.dtype)
        gradient = (probs - targets) / probs.shape[1]
        if self._with_overlap:
            denominator = (probs + targets).sum(axis=1, keepdims=True) + _DICE_EPSILON
            dice_score = 2 * (probs * targets).sum(axis=1, keepdims=True) / denominator
            gradient -= (2 * targets - dice_score) / denominator * probs * (1 - probs)
        return gradient / len(probs)


def _mean(values: np.ndarray) -> np.ndarray:
    # Avoid ndarray.mean, whose argument-handling overhead dominates on arrays as small as one batch.
    return np.add.reduce(values, axis=-1) / values.shape[-1]
