"""Standardization and linear projection of the `vector` column."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import matrix_udf
from pulseloom.functions.columns import array_literal


def standardize(beats: DataFrame, mean: np.ndarray, scale: np.ndarray) -> DataFrame:
    """Replace `vector` with `(vector - mean) * scale`."""
    mean_col = array_literal(mean)
    scale_col = array_literal(scale)
    scaled = F.transform(
        "vector", lambda value, i: (value - mean_col[i]) * scale_col[i]
    )
    return beats.withColumn("vector", scaled)


def project(
    mean: np.ndarray,
    scale: np.ndarray,
    matrix: np.ndarray,
    postprocess: Callable[[np.ndarray], pa.Array],
    result_type: str,
) -> Column:
    """Multiply the standardized `vector` by `matrix` and apply `postprocess`, per Arrow batch."""
    weights = scale[:, None] * matrix
    project_udf = matrix_udf(
        lambda rows: postprocess((rows - mean) @ weights), result_type, len(mean)
    )
    return project_udf("vector")
