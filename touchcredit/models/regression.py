"""Ridge logistic regression on any number of binary features, solved to a given coefficient tolerance.

Spark's implementation stops when the loss plateaus, which leaves the coefficients of rare features
imprecise, and it does not support per-feature penalties.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of leading features for which the full Hessian block is computed. Only affects convergence speed.
COUPLED_FEATURES = 160
MAX_PASSES = 300


def fit_logistic(
    examples: DataFrame,
    penalties: np.ndarray,
    base_rate: float,
    tolerance: float = 1e-9,
    max_passes: int = MAX_PASSES,
) -> np.ndarray:
    """Minimise the weighted log loss plus half of each feature's penalty times its squared coefficient.

    `examples` must have `label`, `weight` and `features` columns. `features` holds the active feature
    indices: 0 is the intercept, and the rest are numbered from 1 in descending order of frequency.
    """
    ridge = np.append(0, penalties)
    initial_coefficients = np.zeros(len(penalties) + 1)
    initial_coefficients[0] = np.log(base_rate / (1 - base_rate))
    state = _evaluate_objective(examples, initial_coefficients, ridge)
    history = deque(maxlen=4)
    step = state.direction(history)
    for _ in range(max_passes):
        candidate = _evaluate_objective(examples, state.coefficients + step, ridge)
        if not candidate.loss <= state.loss * (1 + 1e-11):
            step = step / 2
            continue
        # Exclude large steps from the history: the curvature varies too much over them to inform the next step.
        if (
            np.abs(step).max() < 0.1
            and step @ (grad_delta := candidate.gradient - state.gradient) > 0
        ):
            history.append((step, grad_delta))
        state = candidate
        step = candidate.direction(history)
        if np.abs(step).max() < tolerance:
            return state.coefficients + step
    raise ArithmeticError(f"the regression did not converge in {max_passes} passes")


class _ObjectiveState(NamedTuple):
    """The loss, gradient, Hessian diagonal and leading Hessian block at the given coefficients."""

    coefficients: np.ndarray
    loss: float
    gradient: np.ndarray
    own_curvature: np.ndarray
    joint_curvature: np.ndarray

    def direction(self, history: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Compute the L-BFGS step from past (step, gradient delta) pairs, preconditioned by the partial Hessian."""
        residual = -self.gradient
        alphas = []
        block_size = len(self.joint_curvature)
        for past_step, grad_delta in reversed(history):
            alphas.append(past_step @ residual / (past_step @ grad_delta))
            residual = residual - alphas[-1] * grad_delta
        step = residual / self.own_curvature
        step[:block_size] = np.linalg.solve(self.joint_curvature, residual[:block_size])
        for (past_step, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (alpha - grad_delta @ step / (past_step @ grad_delta)) * past_step
        return step


def _evaluate_objective(
    examples: DataFrame, coefficients: np.ndarray, ridge: np.ndarray
) -> _ObjectiveState:
    """Compute the regularised loss, gradient and Hessian terms in one pass over the examples."""
    size = len(coefficients)
    block_size = min(len(coefficients), COUPLED_FEATURES)
    partial_sums = examples.mapInArrow(
        partial(_compute_partial_sums, coefficients, block_size),
        "slot long, value double",
    )
    slot_totals = (
        partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.bincount(
        slot_totals["slot"].to_numpy(),
        slot_totals["value"].to_numpy(),
        1 + 2 * size + block_size**2,
    )
    (loss,), gradient, hess_diag, hess_block = np.split(
        sums, [1, 1 + size, 1 + 2 * size]
    )
    hess_block = hess_block.reshape(block_size, block_size) + np.diag(
        ridge[:block_size]
    )
    return _ObjectiveState(
        coefficients,
        loss + ridge @ coefficients**2 / 2,
        gradient + ridge * coefficients,
        hess_diag + ridge,
        hess_block,
    )


def _compute_partial_sums(
    coefficients: np.ndarray, block_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's loss, gradient, Hessian diagonal and Hessian block as one sparse vector."""
    size = len(coefficients)
    sums = np.zeros(1 + 2 * size + block_size**2)
    for batch in batches:
        row_indices, features = (
            batch["features"].value_parent_indices().to_numpy(),
            batch["features"].flatten().to_numpy(),
        )
        labels = batch["label"].to_numpy()
        weights = batch["weight"].to_numpy()
        margins = np.bincount(row_indices, coefficients[features], len(batch))
        probs = np.exp(-np.logaddexp(0, -margins))
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        design_matrix = np.zeros((len(batch), block_size))
        design_matrix[
            row_indices[features < block_size], features[features < block_size]
        ] = 1
        loss = weights @ (np.logaddexp(0, margins) - labels * margins)
        feature_sums = (
            np.bincount(features, values[row_indices], size)
            for values in (gradients, hessians)
        )
        sums += np.concatenate(
            [
                [loss],
                *feature_sums,
                (design_matrix.T * hessians @ design_matrix).ravel(),
            ]
        )
    yield pa.record_batch({"slot": np.flatnonzero(sums), "value": sums[sums != 0]})
