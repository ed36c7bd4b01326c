"""Fit a single linear head to convergence with preconditioned L-BFGS.

MLlib's logistic regression has no label smoothing and does not regularise the intercept, so it optimises a different
objective. Here each pass over the cached features sums the loss, its gradient and one Hessian block per output unit.
The blocks precondition L-BFGS, which then converges in about a dozen passes.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from overpaint.functions import losses
from overpaint.functions.arrow import to_numpy
from overpaint.operators.batches import slice_batches, sum_partitions
from overpaint.operators.pairs import class_targets
from overpaint.runtime import cached
from overpaint.schemas import UNMAPPED_INDEX
from overpaint.settings import LossSettings

_MIN_ROWS_PER_TASK = 2000
_MAX_ROWS_PER_TASK = 2_000_000
_MAX_EVALUATIONS = 500
_LBFGS_HISTORY_SIZE = 10
# Armijo condition: a step must achieve at least this fraction of the decrease predicted by the gradient.
_SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class _OptimizerState:
    weights: np.ndarray
    objective: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_linear_head(
    pairs: DataFrame,
    task: str,
    units: int,
    weight_decay: float = 0.01,
    smoothing: float = LossSettings.label_smoothing,
    tolerance: float = 0.002,
) -> DataFrame:
    """Fit weights that minimise a task's mean training loss plus ``weight_decay / 2`` times their squared L2 norm.

    Returns (class_idx, feature_idx, weight) rows with the ``objective`` and the number of ``examples``, or an empty
    DataFrame if there are no examples. The last feature is a constant 1 for the intercept. Every weight is within
    ``tolerance`` of its optimum.
    """
    spark = pairs.sparkSession
    train = pairs.filter("split = 'train' and features is not null").select(
        "id", "features", *class_targets()
    )
    train = train.selectExpr("id", "features", f"{task}_target as target").filter(
        f"target != {UNMAPPED_INDEX}"
    )
    num_examples, num_features = train.selectExpr(
        "count(*)", "max(size(features)) + 1"
    ).first()
    schema = "class_idx int, feature_idx int, weight double, objective double, examples bigint"
    if not num_examples:
        return spark.createDataFrame([], schema)

    parallelism = min(
        num_examples // _MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    num_partitions = max(1, parallelism, num_examples // _MAX_ROWS_PER_TASK)
    with cached(train.repartition(num_partitions, "id").drop("id")) as cached_train:

        def evaluate(weights: np.ndarray) -> _OptimizerState:
            vector_size = 1 + weights.size * (1 + num_features)
            sums = sum_partitions(
                cached_train,
                num_partitions,
                vector_size,
                lambda batches: _sum_loss_and_derivatives(
                    batches, task, weights, smoothing
                ),
            )
            loss, gradient, curvature = np.split(
                sums / num_examples, [1, 1 + weights.size]
            )
            return _OptimizerState(
                weights,
                loss.item() + weight_decay / 2 * np.vdot(weights, weights),
                gradient.reshape(units, num_features) + weight_decay * weights,
                curvature.reshape(units, num_features, num_features)
                + weight_decay * np.eye(num_features),
            )

        # The L2 penalty makes the objective strongly convex, so the gradient norm bounds the distance to the optimum.
        solution = _minimize(
            evaluate, np.zeros((units, num_features)), tolerance * weight_decay
        )
    class_idx, feature_idx = np.indices(solution.weights.shape, np.int32).reshape(2, -1)
    columns = {
        "class_idx": class_idx,
        "feature_idx": feature_idx,
        "weight": solution.weights.ravel(),
    }
    columns |= {
        "objective": np.full(len(class_idx), solution.objective),
        "examples": np.full(len(class_idx), num_examples),
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _sum_loss_and_derivatives(
    batches: Iterator[pa.RecordBatch], task: str, weights: np.ndarray, smoothing: float
) -> np.ndarray:
    units, num_features = weights.shape
    loss = 0.0
    gradient = np.zeros_like(weights)
    curvature = np.zeros((units, num_features, num_features))
    for batch in slice_batches(batches):
        inputs = np.column_stack([to_numpy(batch["features"]), np.ones(len(batch))])
        targets = to_numpy(batch["target"])
        logits = inputs @ weights.T
        loss += losses.example_losses(task, logits, targets, smoothing).sum()
        gradient += (
            len(batch)
            * losses.mean_loss_gradient(task, logits, targets, smoothing).T
            @ inputs
        )
        probabilities = losses.softmax(logits) if units > 1 else losses.sigmoid(logits)
        for block, std_dev in zip(
            curvature, np.sqrt(probabilities * (1 - probabilities)).T
        ):
            scaled = inputs * std_dev[:, None]
            block += scaled.T @ scaled
    return np.concatenate([loss, gradient, curvature], axis=None)


def _minimize(
    evaluate: Callable[[np.ndarray], _OptimizerState],
    initial_weights: np.ndarray,
    gradient_tolerance: float,
) -> _OptimizerState:
    state, step_size = evaluate(initial_weights), 1.0
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_EVALUATIONS):
        if np.linalg.norm(state.gradient) <= gradient_tolerance:
            return state
        step = step_size * _lbfgs_direction(state, history)
        candidate = evaluate(state.weights + step)
        if candidate.objective <= state.objective + _SUFFICIENT_DECREASE * np.vdot(
            state.gradient, step
        ):
            history.append((step, candidate.gradient - state.gradient))
            state, step_size = candidate, 1.0
        else:
            step_size /= 4
    raise ArithmeticError(f"The head did not converge in {_MAX_EVALUATIONS} passes")


def _lbfgs_direction(
    state: _OptimizerState, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion (Nocedal, 1980), initialised with the inverse of the block-diagonal Hessian."""
    direction, alphas = -state.gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    direction = np.linalg.solve(state.curvature, direction[..., None])[..., 0]
    if len(direction) > 1:
        # Softmax is shift-invariant, which the Hessian blocks do not capture. A shift of all classes only adds penalty.
        direction -= direction.mean(axis=0)
    for step, gradient_delta in history:
        direction += step * (
            alphas.pop()
            - np.vdot(gradient_delta, direction) / np.vdot(step, gradient_delta)
        )
    return direction
