"""Logistic regression for abnormal vs. normal beats, with one interpretable weight per feature.

The features are highly collinear, so MLlib's L-BFGS needs about a hundred passes over the data.
With only 54 features it is cheap to also aggregate the Hessian on each pass, which lets Newton's
method converge in a few passes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import to_matrix
from pulseloom.models.linear import project
from pulseloom.operators.moments import Moments, compute_group_moments, sum_batches
from pulseloom.sources.scratch import cached

NORMAL_CLASS = "normal"
# The objective is the mean loss plus `L2_PENALTY / 2` times the sum of squared weights.
L2_PENALTY = 0.01

# Convergence is quadratic: after a step this small, the remaining error is roughly its square.
_STEP_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200


def is_abnormal() -> Column:
    """Return whether `beat_class` is other than normal, or null if `beat_class` is null."""
    return F.col("beat_class") != NORMAL_CLASS


@dataclass(frozen=True)
class AbnormalBeatModel:
    """Logistic model with `weights` on standardized features; `intercept` is None if untrained."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float | None

    @classmethod
    def fit(cls, labeled_beats: DataFrame) -> "AbnormalBeatModel":
        """Train on rows with a `beat_class`. The model is untrained unless both outcomes occur."""
        examples = labeled_beats.select(
            "vector", is_abnormal().alias("abnormal")
        ).dropna()
        with cached(examples):
            class_moments = compute_group_moments(examples, F.col("abnormal"))
            total = sum(class_moments.values(), Moments())
            if len(class_moments) < 2:
                return cls(total.mean, total.scale, np.zeros_like(total.mean), None)
            coefs = _fit_coefficients(examples, total)
        return cls(total.mean, total.scale, coefs[:-1], float(coefs[-1]))

    def probability(self) -> Column:
        """Return the probability that the beat in the `vector` column is abnormal."""
        intercept = self.intercept
        if intercept is None:
            return F.lit(None).cast("double")

        def to_probability(dot_products: np.ndarray) -> pa.Array:
            return pa.array(_sigmoid(dot_products.ravel() + intercept))

        return project(
            self.mean, self.scale, self.weights[:, None], to_probability, "double"
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _loss_and_derivatives(
    design: np.ndarray, labels: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Return the summed log loss, gradient and Hessian at `coefs`, flattened into one vector."""
    margins = design @ coefs
    probs = _sigmoid(margins)
    loss = np.sum(np.logaddexp(0, margins) - labels * margins)
    hessian = (design.T * (probs * (1 - probs))) @ design
    return np.concatenate([[loss], (probs - labels) @ design, hessian.ravel()])


def _minimize(
    objective: Callable[[np.ndarray], np.ndarray], initial: np.ndarray
) -> np.ndarray:
    """Minimize the L2-penalized loss with Newton's method, halving any step that increases it."""
    penalty = np.append(np.full(len(initial) - 1, L2_PENALTY), 0)
    best_coefs = initial
    best_loss = np.inf
    step = np.zeros_like(initial)
    for _ in range(_MAX_ITERATIONS):
        candidate = best_coefs - step
        (loss,), gradient, hessian = np.split(
            objective(candidate), [1, 1 + len(initial)]
        )
        loss += penalty @ candidate**2 / 2
        if loss <= best_loss:
            hessian = hessian.reshape(len(initial), -1) + np.diag(penalty)
            best_coefs, best_loss = candidate, loss
            step = np.linalg.lstsq(hessian, gradient + penalty * candidate)[0]
        else:
            step = step / 2
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_coefs - step
    raise ArithmeticError(f"the regression did not settle in {_MAX_ITERATIONS} passes")


def _fit_coefficients(examples: DataFrame, moments: Moments) -> np.ndarray:
    """Return the weights, then the intercept, warm-starting from a weighted mean of batch fits."""
    mean, scale = moments.mean, moments.scale
    zero_coefs = np.zeros(len(mean) + 1)

    def prepare_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        design = np.column_stack(
            [(to_matrix(batch["vector"]) - mean) * scale, np.ones(len(batch))]
        )
        return design, batch["abnormal"].to_numpy(zero_copy_only=False).astype(float)

    def fit_batch(batch: pa.RecordBatch) -> np.ndarray:
        design, labels = prepare_batch(batch)
        minority_count = min(labels.sum(), len(batch) - labels.sum())
        if not minority_count:
            return np.append(zero_coefs, 0)
        batch_coefs = _minimize(
            lambda coefs: _loss_and_derivatives(design, labels, coefs) / len(batch),
            zero_coefs,
        )
        return np.append(batch_coefs, 1) * minority_count

    def global_objective(coefs: np.ndarray) -> np.ndarray:
        return (
            sum_batches(
                examples,
                lambda batch: _loss_and_derivatives(*prepare_batch(batch), coefs),
            )
            / moments.count
        )

    *weighted_coefs, total_weight = sum_batches(examples, fit_batch)
    return _minimize(global_objective, np.array(weighted_coefs) / max(total_weight, 1))
