"""Beat classification using linear discriminant analysis (LDA).

The model depends only on per-class moments, which are additive. Training therefore takes a single
pass over the data, that same pass covers all cross-validation folds, and a stream can update the
model incrementally without storing its beats.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import to_matrix
from pulseloom.operators.moments import Moments, compute_group_moments

# Added to the diagonal of the standardized within-class covariance matrix.
RIDGE_PENALTY = 1e-3
NUM_FOLDS = 5


@dataclass(frozen=True)
class BeatClassifier:
    """Predicts the class with the highest score `(vector - mean) @ weights + bias`."""

    classes: list[str]
    mean: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_moments(cls, moments_by_class: Mapping[str, Moments]) -> "BeatClassifier":
        """Build a classifier from per-class moments. Empty input gives a model with no classes."""
        classes = sorted(moments_by_class)
        class_moments = [moments_by_class[name] for name in classes]
        total = sum(class_moments, Moments())
        if not classes:
            return cls([], total.mean, np.empty(0), np.empty(0))
        within_cov = sum(m.scatter for m in class_moments) / total.count
        within_cov = within_cov * np.outer(
            total.scale, total.scale
        ) + RIDGE_PENALTY * np.eye(len(within_cov))
        centroids = np.array(
            [(m.mean - total.mean) * total.scale for m in class_moments]
        ).T
        weights = np.linalg.solve(within_cov, centroids)
        log_priors = np.log([m.count / total.count for m in class_moments])
        bias = log_priors - (centroids * weights).sum(axis=0) / 2
        return cls(classes, total.mean, total.scale[:, None] * weights, bias)

    @classmethod
    def fit(cls, labeled_beats: DataFrame) -> "BeatClassifier":
        """Train on the rows that have a `beat_class`."""
        return cls.from_moments(
            compute_group_moments(labeled_beats, F.col("beat_class"))
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the class of each row, imputing missing features with the mean."""
        if not self.classes:
            return np.full(len(features), None)
        scores = np.nan_to_num(features - self.mean) @ self.weights + self.bias
        return np.array(self.classes, object)[scores.argmax(axis=1)]

    def predicted_class(self) -> Column:
        """Return the predicted class of the `vector` column, or null if the model has no classes."""

        def predict_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(self.predict(to_matrix(vectors)), pa.string())

        return F.arrow_udf(predict_batch, "string")("vector")


def cross_validate(labeled_beats: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add each beat's `fold` and the `predicted_class` from a model trained on the other folds."""
    with_folds = labeled_beats.withColumn(
        "fold", F.pmod("beat_id", num_folds).cast("int")
    )
    train_moments = [defaultdict(Moments) for _ in range(num_folds)]
    for group_key, moments in compute_group_moments(
        with_folds, F.expr("concat(fold, ':', beat_class)")
    ).items():
        fold, _, beat_class = group_key.partition(":")
        for held_out in set(range(num_folds)) - {int(fold)}:
            train_moments[held_out][beat_class] += moments
    models = [
        BeatClassifier.from_moments(moments_by_class)
        for moments_by_class in train_moments
    ]

    def predict_batch(vectors: pa.Array, fold_ids: pa.Array) -> pa.Array:
        features = to_matrix(vectors)
        predictions = np.full(len(vectors), None)
        for fold, model in enumerate(models):
            held_out = fold_ids.to_numpy() == fold
            predictions[held_out] = model.predict(features[held_out])
        return pa.array(predictions, pa.string())

    return with_folds.withColumn(
        "predicted_class", F.arrow_udf(predict_batch, "string")("vector", "fold")
    )
