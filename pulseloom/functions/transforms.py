"""Band-pass, wavelet, statistics and feature extraction UDFs for `array<double>` columns.

Each function returns null for an invalid signal so that one bad row never fails a job.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pulseloom.functions.batches import from_matrix, matrix_udf
from pulseloom.functions.dsp import (
    DETAIL_LEVELS,
    MIN_SAMPLES,
    band_statistics,
    detail_bands,
    feature_matrix,
    zero_phase_bandpass,
)
from pulseloom.schemas import FEATURE_FIELDS_DDL, FEATURES, STATISTICS


def _matrix_to_struct(matrix: np.ndarray, field_names: Sequence[str]) -> pa.Array:
    """Convert a matrix to a struct array with one field per column, mapping NaN to null."""
    columns = np.ascontiguousarray(matrix.T)
    return pa.StructArray.from_arrays(
        [pa.array(c, from_pandas=True) for c in columns], field_names
    )


def bandpass(signal: Column) -> Column:
    """Apply a zero-phase Butterworth band-pass filter from 0.5 to 45 Hz."""

    def kernel(signals: np.ndarray) -> pa.Array:
        return from_matrix(zero_phase_bandpass(signals))

    return matrix_udf(kernel, "array<double>", MIN_SAMPLES)(signal)


def wavelet_bands(signal: Column) -> Column:
    """Return a struct of the db4 detail coefficients `detail_2` to `detail_6`."""
    field_names = [f"detail_{level}" for level in DETAIL_LEVELS]

    def kernel(signals: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(map(from_matrix, detail_bands(signals))), field_names
        )

    result_ddl = ", ".join(f"{name} array<double>" for name in field_names)
    return matrix_udf(kernel, result_ddl, MIN_SAMPLES)(signal)


def statistics(signal: Column) -> Column:
    """Return a struct of the nine summary statistics.

    `entropy` is null if all samples are 0; `skewness` and `kurtosis` are null if all are equal.
    """

    def kernel(signals: np.ndarray) -> pa.Array:
        return _matrix_to_struct(band_statistics(signals), STATISTICS)

    return matrix_udf(kernel, ", ".join(f"{name} double" for name in STATISTICS))(
        signal
    )


def features(signal: Column) -> Column:
    """Return a struct of `feature_0` to `feature_53`."""

    def kernel(signals: np.ndarray) -> pa.Array:
        return _matrix_to_struct(feature_matrix(signals), FEATURES)

    return matrix_udf(kernel, FEATURE_FIELDS_DDL, MIN_SAMPLES)(signal)


def feature_array(signal: Column) -> Column:
    """Return the 54 features as a single array for model input; undefined features are NaN."""

    def kernel(signals: np.ndarray) -> pa.Array:
        return from_matrix(feature_matrix(signals))

    return matrix_udf(kernel, "array<double>", MIN_SAMPLES)(signal)
