"""Convert between Arrow list columns and NumPy matrices in a task, without per-row objects."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Matrices are split into chunks of about this many values so that each fits in the CPU cache.
_CHUNK_VALUES = 50_000


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return np.append(0, np.cumsum(lengths)).astype(np.int32)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's record batches into non-empty batches of about `target_rows` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def list_udf(kernel: Callable[..., tuple], result_ddl: str) -> Callable[..., Column]:
    """Wrap a per-row kernel as an Arrow UDF that takes array columns and returns a struct.

    The kernel is called once per row, so this suits long arrays. Null elements are passed as NaN.
    """
    result_type = StructType.fromDDL(result_ddl)
    field_names = result_type.names

    def on_batch(*columns: pa.Array) -> pa.Array:
        arrays = [
            np.split(
                column.flatten().to_numpy(zero_copy_only=False),
                list_offsets(column)[1:-1],
            )
            for column in columns
        ]
        results = zip(*map(kernel, *arrays))
        return pa.StructArray.from_arrays(
            [pa.array(field) for field in results], field_names
        )

    return F.arrow_udf(on_batch, result_type)


def matrix_udf(
    kernel: Callable[[np.ndarray], pa.Array], result_type: str, min_length: int = 1
) -> Callable[[Column], Column]:
    """Wrap a matrix kernel as an Arrow UDF on `array<double>` columns.

    Rows in each batch are grouped by length so that the kernel is vectorized across rows. The UDF
    returns null for rows that are null, shorter than `min_length` or contain non-finite values.
    """

    def on_batch(list_array: pa.Array) -> pa.Array:
        values = list_array.flatten().to_numpy(zero_copy_only=False)
        offsets = list_offsets(list_array)
        lengths = np.diff(offsets)
        lengths[
            np.searchsorted(offsets, np.flatnonzero(~np.isfinite(values)), "right") - 1
        ] = 0

        results = []
        result_indices = np.full(len(list_array), -1)
        num_processed = 0
        with np.errstate(all="ignore"):
            for length in np.unique(lengths[lengths >= min_length]):
                group_rows = np.flatnonzero(lengths == length)
                windows = np.lib.stride_tricks.sliding_window_view(values, length)
                chunk_size = max(_CHUNK_VALUES // length, 1)
                for rows in np.split(
                    group_rows, range(chunk_size, len(group_rows), chunk_size)
                ):
                    results.append(kernel(windows[offsets[rows]]))
                    result_indices[rows] = num_processed + np.arange(len(rows))
                    num_processed += len(rows)
            results = results or [kernel(np.zeros((1, min_length)))]
        return pa.concat_arrays(results).take(
            pa.array(result_indices, mask=result_indices < 0)
        )

    return F.arrow_udf(on_batch, result_type)
