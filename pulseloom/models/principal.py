"""Principal component analysis (PCA) of the standardized features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from pulseloom.functions.batches import from_matrix
from pulseloom.models.linear import project
from pulseloom.operators.moments import compute_moments

# Loadings within this tolerance of a component's largest magnitude are treated as ties.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA model whose `components` columns are unit vectors in descending order of variance."""

    mean: np.ndarray
    scale: np.ndarray
    components: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(cls, complete_beats: DataFrame, k: int = 10) -> "PrincipalComponents":
        """Fit the top `k` components, making each one's first largest-magnitude loading positive."""
        moments = compute_moments(complete_beats)
        variances, eigenvectors = np.linalg.eigh(moments.correlation)
        components = eigenvectors[:, ::-1][:, :k]
        magnitudes = np.abs(components)
        largest_idx = (magnitudes >= magnitudes.max(axis=0) - _TIE_TOLERANCE).argmax(
            axis=0
        )
        signs = np.sign(components[largest_idx, np.arange(k)])
        variance_ratios = variances[::-1][:k].clip(0) / max(variances.sum(), 1)
        return cls(moments.mean, moments.scale, components * signs, variance_ratios)

    def scores(self) -> Column:
        """Project the `vector` column onto the principal components."""
        return project(
            self.mean, self.scale, self.components, from_matrix, "array<double>"
        )
