"""Template matching: search whole recordings for occurrences of an example waveform."""

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import list_udf
from pulseloom.functions.signal import all_finite
from pulseloom.operators.runs import TILE_SAMPLES, split_into_chunks
from pulseloom.schemas import SEGMENT_SAMPLES

MIN_SCORE = 0.9
SCORE_DECIMALS = 9
MATCHES_SCHEMA = "record_id bigint, sample_no bigint, score double"

# Relative differences below this are treated as floating-point summation error.
_ROUNDING_TOLERANCE = 1e-12


def compute_mean_waveform(segments: DataFrame, label: str) -> np.ndarray:
    """Average a label's signals that have 200 samples, all finite; empty if there are none."""
    signal = F.col("ecg_signal")
    examples = segments.filter(
        (F.col("label") == label)
        & (F.size(signal) == SEGMENT_SAMPLES)
        & all_finite(signal)
    )
    means = examples.select(F.posexplode(signal)).groupBy("pos").avg("col")
    return np.array([mean for _, mean in sorted(means.collect())])


def _score_windows(
    values: np.ndarray, shape: np.ndarray, min_score: float
) -> np.ndarray:
    """Return each window's correlation with a zero-mean, unit-norm `shape`, or -1 if pruned.

    Cumulative sums prune most windows as constant or unable to reach `min_score`. The few
    remaining candidates are scored individually at full precision.
    """
    width = len(shape)
    centred = values - values.mean()

    def rolling_sum(terms: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(terms))
        return prefix_sums[length:] - prefix_sums[:-length]

    squared_norms = (
        rolling_sum(centred**2, width) - rolling_sum(centred, width) ** 2 / width
    )
    norm_lower_bounds = np.sqrt(
        np.maximum(squared_norms - 1e-9 * (centred @ centred), 0)
    )
    may_match = np.correlate(centred, shape) >= (min_score - 1e-6) * norm_lower_bounds
    is_non_constant = rolling_sum(np.diff(values) != 0, width - 1) > 0
    candidate_indices = np.flatnonzero(
        is_non_constant & (may_match | (norm_lower_bounds == 0))
    )

    windows = sliding_window_view(values, width)[candidate_indices]
    windows -= windows.mean(axis=1, keepdims=True)
    scores = np.full(len(squared_norms), -1.0)
    scores[candidate_indices] = (windows * shape).sum(axis=1) / np.linalg.norm(
        windows, axis=1
    )
    return scores.round(SCORE_DECIMALS)


def _find_best_matches(
    shape: np.ndarray, min_score: float, values: np.ndarray
) -> tuple:
    radius = len(shape) // 2
    scores = _score_windows(values, shape, min_score)
    candidate_indices = np.flatnonzero(scores >= min_score)
    neighbourhoods = sliding_window_view(
        np.pad(scores, radius, constant_values=-1), 2 * radius + 1
    )[candidate_indices]
    best_indices = candidate_indices[neighbourhoods.argmax(axis=1) == radius]
    return best_indices + radius, scores[best_indices]


def find_pattern(
    samples: DataFrame,
    pattern: np.ndarray,
    min_score: float = MIN_SCORE,
    tile: int = TILE_SAMPLES,
) -> DataFrame:
    """Return the centre `sample_no` and the `score` of each locally best match of the pattern.

    The score is the Pearson correlation between the pattern and a finite, non-constant window of
    the same length. A match scores at least `min_score`, which must be positive, and is the
    maximum within half a pattern length on either side; ties go to the earliest position. An
    empty or constant pattern has no matches.
    """
    if (
        not len(pattern)
        or np.ptp(pattern) <= _ROUNDING_TOLERANCE * np.abs(pattern).max()
    ):
        return samples.sparkSession.createDataFrame([], MATCHES_SCHEMA)
    centred = pattern - pattern.mean()
    find_matches = partial(
        _find_best_matches, centred / np.linalg.norm(centred), min_score
    )
    return (
        split_into_chunks(samples, len(pattern), tile)
        .filter(F.size("values") >= len(pattern))
        .withColumn(
            "found",
            list_udf(find_matches, "at array<bigint>, score array<double>")("values"),
        )
        .selectExpr("*", "inline(arrays_zip(found.at, found.score)) AS (at, score)")
        .filter("start + at >= own_start AND start + at < own_end")
        .selectExpr("record_id", "start + at AS sample_no", "score")
    )
