"""Beat detection using Teager energy, and its evaluation against reference annotations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import list_udf
from pulseloom.functions.dsp import teager_energy
from pulseloom.operators.joins import join_lookup
from pulseloom.operators.runs import TILE_SAMPLES, split_into_chunks
from pulseloom.sources.scratch import materialize

# At 360 Hz: beats are over 200 ms apart, and an annotation matches a beat within 150 ms.
REFRACTORY_SAMPLES = 72
MATCH_SAMPLES = 54
# Peak threshold, as a multiple of the recording's mean absolute Teager energy.
PEAK_FACTOR = 4

# Round energies so that equal samples tie despite floating-point error.
_DECIMALS = 9
_MATCH_CELL_BITS = 8
_LOCAL_MAXIMA_SCHEMA = (
    "mass double, known bigint, at array<bigint>, teager array<double>"
)


def _rolling_max(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the maximum of every `width` consecutive values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.fmax(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_local_maxima(values: np.ndarray, own: np.ndarray) -> tuple:
    """Return the sum and count of absolute energies, and the local maxima, in index range `own`."""
    radius = REFRACTORY_SAMPLES
    owned_slice = slice(*own)
    padded = teager_energy(np.pad(values, radius + 1, constant_values=np.nan)).round(
        _DECIMALS
    )
    energy = padded[radius:-radius][owned_slice]
    window_max = _rolling_max(padded, radius)
    is_suppressed = (window_max[owned_slice] >= energy) | (
        window_max[radius + 1 :][owned_slice] > energy
    )
    is_valid = ~np.isnan(energy)
    maxima_indices = np.flatnonzero(is_valid & ~is_suppressed)
    return (
        np.abs(energy[is_valid]).sum(),
        is_valid.sum(),
        maxima_indices,
        energy[maxima_indices],
    )


def detect_peaks(samples: DataFrame, tile: int = TILE_SAMPLES) -> DataFrame:
    """Return the `sample_no` and `teager` energy of each detected beat.

    A peak exceeds its recording's threshold and the 72 positions before it, and is not exceeded
    by the 72 after it. A single pass finds the local maxima and each recording's mean energy.
    """
    local_maxima_udf = list_udf(_find_local_maxima, _LOCAL_MAXIMA_SCHEMA)
    local_maxima = materialize(
        split_into_chunks(
            samples, halo=REFRACTORY_SAMPLES + 1, tile=tile, bridge=REFRACTORY_SAMPLES
        )
        .withColumn(
            "tops",
            local_maxima_udf(
                "values", F.expr("array(own_start - start, own_end - start)")
            ),
        )
        .select("record_id", "own_start", "tops.*")
    )
    mean_energies = local_maxima.groupBy("record_id").agg(
        F.expr("try_divide(sum(mass), sum(known)) AS level")
    )
    return (
        join_lookup(
            local_maxima,
            materialize(mean_energies),
            ["record_id"],
            spread_by="own_start",
        )
        .selectExpr("record_id", "own_start", "level", "inline(arrays_zip(at, teager))")
        .filter(f"teager > {PEAK_FACTOR} * level")
        .selectExpr("record_id", "own_start + at AS sample_no", "teager")
    )


def with_nearest_annotation(peaks: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add the nearest `annotation_id` within 54 positions and its gap; ties go to the lowest ID."""
    cell_bits = _MATCH_CELL_BITS
    tolerance = MATCH_SAMPLES
    cells_sql = f"explode(sequence((peak_no - {tolerance}) >> {cell_bits}, (peak_no + {tolerance}) >> {cell_bits}))"
    annotations_by_cell = (
        annotations.groupBy("record_id", "peak_no")
        .agg(F.min("annotation_id").alias("id"))
        .withColumn("cell", F.expr(cells_sql))
        .groupBy("record_id", "cell")
        .agg(F.collect_list(F.struct("peak_no", "id")).alias("marks"))
    )
    nearest_sql = f"""array_min(transform(
        filter(marks, mark -> abs(mark.peak_no - sample_no) <= {tolerance}),
        mark -> struct(abs(mark.peak_no - sample_no), mark.id AS annotation_id,
                       int(mark.peak_no - sample_no) AS annotation_gap)))"""
    return (
        peaks.withColumn("cell", F.shiftright("sample_no", cell_bits))
        .join(annotations_by_cell, ["record_id", "cell"], "left")
        .withColumn("nearest", F.expr(nearest_sql))
        .select(*peaks.columns, "nearest.annotation_id", "nearest.annotation_gap")
    )


def evaluate_detection(peaks: DataFrame, annotated_beats: DataFrame) -> DataFrame:
    """Compute beat and peak counts, sensitivity and precision for each recording.

    An annotated position counts towards `found_beats` if it is the nearest match of some peak.
    Additional peaks matched to the same position are false positives.
    """
    match_counts = (
        with_nearest_annotation(peaks, annotated_beats)
        .groupBy("record_id")
        .agg(
            F.expr("count(*) AS peaks"),
            F.expr("count(DISTINCT annotation_id) AS found_beats"),
        )
    )
    return (
        annotated_beats.groupBy("record_id")
        .agg(F.expr("count(DISTINCT peak_no) AS marked_beats"))
        .join(match_counts, "record_id", "full")
        .fillna(0, ["marked_beats", "peaks", "found_beats"])
        .selectExpr(
            "*",
            "try_divide(found_beats, marked_beats) AS sensitivity",
            "try_divide(found_beats, peaks) AS precision",
        )
    )
