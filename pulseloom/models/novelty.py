"""How far a beat departs from ordinary beats: its Mahalanobis distance from them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.models.linear import project
from pulseloom.operators.moments import compute_moments

NORMAL_LABEL = "N"
# Added to the covariance diagonal because many features are nearly collinear.
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class NoveltyModel:
    """`whitening` maps standardized features to a space where Mahalanobis distance is Euclidean."""

    fitted_beats: int
    mean: np.ndarray
    scale: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(cls, complete_beats: DataFrame) -> "NoveltyModel":
        """Fit on the beats labelled as normal."""
        moments = compute_moments(complete_beats.filter(F.col("label") == NORMAL_LABEL))
        covariance = moments.correlation + RIDGE_PENALTY * np.eye(len(moments.mean))
        whitening = np.linalg.inv(np.linalg.cholesky(covariance)).T
        return cls(moments.count, moments.mean, moments.scale, whitening)

    def novelty(self) -> Column:
        """Return the novelty score of the `vector` column, or null if there was no training data."""
        if not self.fitted_beats:
            return F.lit(None).cast("double")

        def l2_norm(whitened: np.ndarray) -> pa.Array:
            return pa.array(np.linalg.norm(whitened, axis=1))

        return project(self.mean, self.scale, self.whitening, l2_norm, "double")
