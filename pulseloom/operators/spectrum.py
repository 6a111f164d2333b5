"""Power spectral density of whole recordings, using Welch's method with 50% window overlap."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import list_udf
from pulseloom.operators.recordings import with_sample_rate
from pulseloom.operators.runs import TILE_SAMPLES, split_into_chunks

WINDOW_SAMPLES = 512
WINDOW_STEP = WINDOW_SAMPLES // 2


def _sum_window_power(values: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the number of windows in `values` and their summed one-sided power per bin."""
    hann = np.hanning(WINDOW_SAMPLES + 1)[:-1]
    windows = sliding_window_view(values, WINDOW_SAMPLES)[::WINDOW_STEP]
    # Subtract the first value so that a constant window becomes exactly zero.
    shifted = windows - windows[:, :1]
    spectra = np.fft.rfft((shifted - shifted.mean(axis=1, keepdims=True)) * hann)
    power = np.square(np.abs(spectra)).sum(axis=0) / (hann @ hann)
    power[1:-1] *= 2
    return len(windows), power


def compute_power_spectra(
    samples: DataFrame, headers: DataFrame, tile: int = TILE_SAMPLES
) -> DataFrame:
    """Compute `frequency_hz` and the mean `density` over `windows` per recording and `bin_no`.

    Windows start at multiples of 256 and are used only if all 512 samples are present and finite.
    Each chunk pre-aggregates its own windows, so only 257 values per chunk are shuffled again.
    """
    power_udf = list_udf(_sum_window_power, "windows bigint, power array<double>")
    slice_expr = (
        f"slice(values, int(first - start) + 1, int(last - first) + {WINDOW_SAMPLES})"
    )
    totals = (
        split_into_chunks(samples, WINDOW_SAMPLES, tile)
        .withColumn("first", F.expr(f"own_start + pmod(-own_start, {WINDOW_STEP})"))
        .withColumn("last", F.expr(f"least(own_end - 1, end - {WINDOW_SAMPLES})"))
        .filter("first <= last")
        .select("record_id", power_udf(F.expr(slice_expr)).alias("summed"))
        .selectExpr(
            "record_id", "summed.windows", "posexplode(summed.power) AS (bin_no, power)"
        )
        .groupBy("record_id", "bin_no")
        .agg(F.sum("windows").alias("windows"), F.sum("power").alias("power"))
    )
    return with_sample_rate(totals, headers, spread_by="bin_no").selectExpr(
        "record_id",
        "bin_no",
        f"double(bin_no) * rate_hz / {WINDOW_SAMPLES} AS frequency_hz",
        "windows",
        "power / windows / rate_hz AS density",
    )
