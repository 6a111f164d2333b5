"""Compute the count, means and covariances of the features in a single pass.

These are sufficient statistics for scaling, correlation, PCA, the novelty model and the
classifier. They are also mergeable: adding the moments of two datasets gives those of their union.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import from_matrix, to_matrix
from pulseloom.schemas import FEATURES

_NUM_FEATURES = len(FEATURES)
_PARTIAL_SCHEMA = (
    "group string, count bigint, mean array<double>, scatter array<double>"
)
# Partial aggregates are merged to at most this many per group before being collected to the driver.
_NUM_SHARDS = 32


@dataclass(frozen=True)
class Moments:
    """Row count, mean and scatter matrix (the sum of outer products of the mean-centred rows)."""

    count: int = 0
    mean: np.ndarray = field(default_factory=lambda: np.zeros(_NUM_FEATURES))
    scatter: np.ndarray = field(
        default_factory=lambda: np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    )

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        """Compute moments, shifting by the first row so constant features have exactly 0 scatter."""
        centred = vectors - vectors[0]
        shift = centred.mean(axis=0)
        centred -= shift
        return cls(len(vectors), vectors[0] + shift, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)

    @property
    def std(self) -> np.ndarray:
        """The population standard deviation of each feature."""
        return np.sqrt(np.diag(self.scatter) / max(self.count, 1))

    @property
    def scale(self) -> np.ndarray:
        """The standardization factor (1 / std) of each feature, or 0 for a constant feature."""
        return np.divide(1, self.std, out=np.zeros(_NUM_FEATURES), where=self.std > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The population covariance of the standardized features."""
        return self.scatter / max(self.count, 1) * np.outer(self.scale, self.scale)


def _deserialize_moments(
    partials: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[str, Moments]]:
    for group, count, mean, scatter in zip(*partials.columns):
        scatter_matrix = scatter.values.to_numpy().reshape(_NUM_FEATURES, _NUM_FEATURES)
        yield group.as_py(), Moments(
            count.as_py(), mean.values.to_numpy(), scatter_matrix
        )


def _summed(partials: Iterable[tuple[str, Moments]]) -> dict[str, Moments]:
    totals = defaultdict(Moments)
    for group, moments in partials:
        totals[group] += moments
    return dict(totals)


def _serialize_moments(totals: dict[str, Moments]) -> Iterator[pa.RecordBatch]:
    for group, total in totals.items():
        arrays = [
            from_matrix(values.reshape(1, -1)) for values in (total.mean, total.scatter)
        ]
        names = ["group", "count", "mean", "scatter"]
        yield pa.record_batch(
            [pa.array([group]), pa.array([total.count]), *arrays], names
        )


def _merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _serialize_moments(
        _summed(partial for batch in batches for partial in _deserialize_moments(batch))
    )


def compute_moments_by(
    beats: DataFrame, group_fn: Callable[[pa.RecordBatch], pa.Array]
) -> dict[str, Moments]:
    """Compute the moments of `vector` for each group returned by `group_fn`.

    Vectors must be finite, and the number of groups should be small.
    """

    def compute_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Moments]]:
        for batch in filter(len, batches):
            groups = group_fn(batch).dictionary_encode()
            vectors = to_matrix(batch["vector"])
            for code, group in enumerate(groups.dictionary.to_pylist()):
                yield str(group), Moments.of(vectors[groups.indices.to_numpy() == code])

    partials = (
        beats.mapInArrow(
            lambda batches: _serialize_moments(_summed(compute_partials(batches))),
            _PARTIAL_SCHEMA,
        )
        .withColumn("shard", F.expr(f"spark_partition_id() % {_NUM_SHARDS}"))
        .repartition("group", "shard")
        .drop("shard")
        .mapInArrow(_merge_partials, _PARTIAL_SCHEMA)
    )
    return _summed(_deserialize_moments(partials.toArrow()))


def compute_group_moments(beats: DataFrame, group_col: Column) -> dict[str, Moments]:
    """Compute moments per non-null value of a low-cardinality column, such as the beat class."""
    keyed_vectors = beats.select(
        group_col.cast("string").alias("group"), "vector"
    ).filter("group IS NOT NULL")
    return compute_moments_by(keyed_vectors, lambda batch: batch["group"])


def compute_moments(beats: DataFrame) -> Moments:
    """Compute the moments of `vector` over all rows. Vectors must be finite."""
    return compute_group_moments(beats, F.lit("all")).get("all", Moments())


def sum_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply `kernel` to each Arrow batch and sum the resulting equal-length vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.atleast_1d(sum(map(kernel, filter(len, batches)), 0.0))
        yield pa.record_batch({"place": np.arange(len(total)), "amount": total})

    partials = df.mapInArrow(sum_partition, "place bigint, amount double")
    totals = partials.groupBy("place").agg(F.expr("sum(amount) AS amount"))
    return totals.toArrow().sort_by("place")["amount"].to_numpy()
