"""K-means clustering of all beats on their standardized features.

Centres are initialized with k-means|| (Bahmani et al., 2012): candidates are sampled in proportion
to their squared distance from the existing candidates, weighted by the number of beats assigned to
them, and then clustered. Each Lloyd iteration is a single pass that computes the cluster sums and
sizes and the number of reassigned beats.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import matrix_udf, to_matrix
from pulseloom.models.linear import project, standardize
from pulseloom.operators.moments import compute_moments, sum_batches
from pulseloom.sources.scratch import cached

logger = logging.getLogger(__name__)

# K-means has converged when at most this fraction of beats is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.02
MAX_ITERATIONS = 100

_INIT_ROUNDS = 2
_CANDIDATES_PER_CLUSTER = 8
_LOCAL_RESTARTS = 10
_LOCAL_ITERATIONS = 15


@dataclass(frozen=True)
class BeatClusters:
    """Assigns beats to the nearest of `centres`; `means` holds the resulting cluster means."""

    mean: np.ndarray
    scale: np.ndarray
    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def fit(
        cls, complete_beats: DataFrame, k: int = 8, seed: int = 0
    ) -> "BeatClusters":
        """Run k-means until it converges with as many of the `k` clusters populated as possible."""
        moments = compute_moments(complete_beats)
        if not moments.count:
            return cls(
                moments.mean, moments.scale, moments.mean[None], moments.mean[None]
            )
        vectors = complete_beats.select("vector")
        with cached(standardize(vectors, moments.mean, moments.scale)) as points:
            initial_centres = _init_centres(
                points, np.zeros_like(moments.mean), k, seed
            )
            return cls(
                moments.mean,
                moments.scale,
                *_iterate_until_converged(points, initial_centres, k, seed),
            )

    def assign(self, complete_beats: DataFrame) -> DataFrame:
        """Replace `vector` with its `cluster_id` and its `distance` from that cluster's mean."""
        assigned = complete_beats.withColumn("place", self._placement())
        return assigned.select("*", "place.*").drop("vector", "place")

    def _placement(self) -> Column:
        centres, means = self.centres, self.means

        def assign_batch(points: np.ndarray) -> pa.Array:
            cluster_ids = _assign_clusters(points, centres).astype(np.int32)
            distances = np.linalg.norm(points - means[cluster_ids], axis=1)
            return pa.StructArray.from_arrays(
                [cluster_ids, distances], ["cluster_id", "distance"]
            )

        identity = np.eye(len(self.mean))
        return project(
            self.mean,
            self.scale,
            identity,
            assign_batch,
            "cluster_id int, distance double",
        )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one column per centre. Subtracting first gives equal points equal distances."""
    return np.column_stack(
        [np.vecdot(diff := points - centre, diff) for centre in centres]
    )


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squared_distances(points, centres).argmin(axis=1)


def _sample_candidates(
    points: DataFrame, centres: np.ndarray, limit: int, seed: int
) -> np.ndarray:
    """Sample up to `limit` distinct points, weighted by squared distance to the nearest centre."""
    weight_udf = matrix_udf(
        lambda rows: pa.array(_squared_distances(rows, centres).min(axis=1)), "double"
    )
    sampled = (
        points.withColumn("weight", weight_udf("vector"))
        .filter("weight > 0")
        .orderBy(-F.log1p(-F.rand(seed)) / F.col("weight"))
        .take(limit)
    )
    return np.unique(
        np.reshape([row.vector for row in sampled], (-1, centres.shape[1])), axis=0
    )


def _lloyd_step(
    points: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the cluster sizes, cluster means and fraction of points reassigned vs. `prev_centres`.

    Points are summed as offsets from their centre, so identical points get an exact mean.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = to_matrix(batch["vector"])
        cluster_ids = _assign_clusters(rows, centres)
        membership = cluster_ids == np.arange(len(centres))[:, None]
        num_reassigned = np.sum(cluster_ids != _assign_clusters(rows, prev_centres))
        offset_sums = membership @ (rows - centres[cluster_ids])
        return np.concatenate(
            [membership.sum(axis=1), offset_sums.ravel(), [num_reassigned]]
        )

    sizes, offset_sums, num_reassigned = np.split(
        sum_batches(points, aggregate_batch), [len(centres), -1]
    )
    means = centres + offset_sums.reshape(centres.shape) / np.maximum(sizes, 1)[:, None]
    return sizes, means, num_reassigned.item() / sizes.sum()


def _cluster_locally(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ and Lloyd iterations on the small candidate set."""
    centres, sampling_weights = points[:0], weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
    for _ in range(_LOCAL_ITERATIONS):
        cluster_ids = _assign_clusters(points, centres)
        member_weights = (cluster_ids == np.unique(cluster_ids)[:, None]) * weights
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return centres


def _init_centres(
    points: DataFrame, origin: np.ndarray, k: int, seed: int
) -> np.ndarray:
    candidates = origin[None]
    for round_idx in range(_INIT_ROUNDS):
        sampled = _sample_candidates(
            points, candidates, _CANDIDATES_PER_CLUSTER * k, seed + round_idx
        )
        candidates = np.vstack([candidates, sampled])
    sizes, means, _ = _lloyd_step(points, candidates, origin[None])
    weights, means = sizes[sizes > 0], means[sizes > 0]
    rng = np.random.default_rng(seed)
    restarts = (
        _cluster_locally(means, weights, k, rng) for _ in range(_LOCAL_RESTARTS)
    )
    return min(
        restarts,
        key=lambda centres: weights @ _squared_distances(means, centres).min(axis=1),
    )


def _iterate_until_converged(
    points: DataFrame, centres: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd iterations to convergence and return the centres and their cluster means."""
    prev_centres = centres
    for iteration in range(MAX_ITERATIONS):
        num_missing = k - len(centres)
        candidates = (
            np.vstack([centres, _sample_candidates(points, centres, num_missing, seed)])
            if num_missing
            else centres
        )
        sizes, means, reassigned_fraction = _lloyd_step(
            points, candidates, prev_centres
        )
        if (
            iteration
            and len(candidates) == len(centres)
            and reassigned_fraction <= CONVERGENCE_TOLERANCE
        ):
            break
        prev_centres = candidates[sizes > 0]
        centres = means[sizes > 0]
    else:
        logger.warning("the clusters have not settled after %d steps", MAX_ITERATIONS)
    return prev_centres, centres
