"""Alignment of annotated beats by iterative template matching against their group's mean beat."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import from_matrix, list_offsets, to_matrix
from pulseloom.operators.cutting import extract_windows
from pulseloom.operators.joins import join_lookup
from pulseloom.operators.runs import filter_finite_samples
from pulseloom.schemas import SEGMENT_SAMPLES
from pulseloom.sources.scratch import materialize

MAX_SHIFT = 25
NUM_PASSES = 3
TIE_TOLERANCE = 1e-9
BEATS_PER_BUNDLE = 4_096

# Groups that must be split anyway use smaller bundles, which balance better across partitions.
_SPLIT_FACTOR = 8
# Each pass makes several copies of its beats, so process them in chunks to bound memory use.
_BEATS_PER_CHUNK = 128
_GROUP_COLUMNS = ["record_id", "label"]
_FIT_SCHEMA = "best_shift array<int>, residual array<double>, window_sum array<double>"


def _windows_at(segments: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    windows = sliding_window_view(segments, SEGMENT_SAMPLES, axis=1)
    selected = windows[np.arange(len(segments)), shifts + MAX_SHIFT]
    return selected - selected.mean(axis=1, keepdims=True)


def _window_sums(segments: np.ndarray) -> np.ndarray:
    prefix_sums = np.pad(segments.cumsum(axis=1), ((0, 0), (1, 0)))
    return prefix_sums[:, SEGMENT_SAMPLES:] - prefix_sums[:, :-SEGMENT_SAMPLES]


def _best_shifts(segments: np.ndarray, templates: np.ndarray) -> np.ndarray:
    """Return each segment's least-squares shift; ties prefer smaller magnitude, then negative."""
    centred = segments - segments.mean(axis=1, keepdims=True)
    # Templates have zero mean, and their energy is omitted because it is constant across shifts.
    errors = _window_sums(centred**2) - _window_sums(centred) ** 2 / SEGMENT_SAMPLES
    errors -= 2 * np.vecdot(
        sliding_window_view(centred, SEGMENT_SAMPLES, 1), templates[:, None]
    )
    ranked_shifts = np.array(
        sorted(range(-MAX_SHIFT, MAX_SHIFT + 1), key=abs), np.int32
    )
    is_best = (
        errors[:, ranked_shifts + MAX_SHIFT]
        <= errors.min(axis=1, keepdims=True) + TIE_TOLERANCE
    )
    return ranked_shifts[is_best.argmax(axis=1)]


def _run_alignment_pass(
    segments: np.ndarray, sizes: np.ndarray, means: np.ndarray | None
) -> tuple:
    """Return shifts, residuals and per-bundle window sums. Shifts are zero if `means` is None."""
    bundle_ids = np.repeat(np.arange(len(sizes)), sizes)
    shifts = np.zeros(len(segments), np.int32)
    residuals = np.zeros(len(segments))
    sums = np.zeros((len(sizes), SEGMENT_SAMPLES))
    for chunk_start in range(0, len(segments), _BEATS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _BEATS_PER_CHUNK)
        if means is None:
            windows = _windows_at(segments[chunk], shifts[chunk])
        else:
            templates = means[bundle_ids[chunk]]
            shifts[chunk] = _best_shifts(segments[chunk], templates)
            windows = _windows_at(segments[chunk], shifts[chunk])
            residuals[chunk] = np.square(windows - templates).sum(axis=1)
        unique_ids, starts = np.unique(bundle_ids[chunk], return_index=True)
        sums[unique_ids] += np.add.reduceat(windows, starts)
    return shifts, residuals, sums


def _align_bundles(num_passes: int, *template_col: str) -> Column:
    """Align each bundle of `beats` to `template_col` if given, otherwise to the bundle's mean."""

    def align_batch(bundles: pa.Array, *templates: pa.Array) -> pa.Array:
        offsets = list_offsets(bundles)
        segments = to_matrix(bundles.flatten())
        sizes = np.diff(offsets)
        shifts, residuals, sums = _run_alignment_pass(segments, sizes, None)
        for _ in range(num_passes):
            means = to_matrix(templates[0]) if templates else sums / sizes[:, None]
            shifts, residuals, sums = _run_alignment_pass(segments, sizes, means)
        per_beat = [
            pa.ListArray.from_arrays(offsets, values) for values in (shifts, residuals)
        ]
        return pa.StructArray.from_arrays(
            [*per_beat, from_matrix(sums)], ["best_shift", "residual", "window_sum"]
        )

    return F.arrow_udf(align_batch, _FIT_SCHEMA)("beats.cut", *template_col)


def _compute_templates(aligned: DataFrame) -> DataFrame:
    """Compute each group's mean window from the partial sums of its bundles."""
    return materialize(
        aligned.selectExpr(
            *_GROUP_COLUMNS, "beat_count", "posexplode(fit.window_sum) AS (i, total)"
        )
        .groupBy(*_GROUP_COLUMNS, "i")
        .agg(F.expr("sum(total) / sum(beat_count) AS mean"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.expr("sort_array(collect_list(struct(i, mean))).mean AS template"))
    )


def _explode_to_annotations(aligned: DataFrame) -> DataFrame:
    inline_expr = (
        "inline(arrays_zip(beats.annotation_id, fit.best_shift, fit.residual))"
    )
    exploded = aligned.selectExpr(
        "record_id", f"{inline_expr} AS (annotation_id, best_shift, residual)"
    )
    return exploded.select("annotation_id", "record_id", "best_shift", "residual")


def align_beats(
    samples: DataFrame, annotations: DataFrame, bundle: int = BEATS_PER_BUNDLE
) -> DataFrame:
    """Compute `best_shift` and `residual` for each labelled annotation with 250 finite samples.

    Beats are grouped by recording and label. A group of at most `bundle` beats is aligned in a
    single UDF call. Larger groups are hash-partitioned into multiple bundles, and their shared
    template is recomputed after every pass.
    """
    half_width = SEGMENT_SAMPLES // 2 + MAX_SHIFT
    peaks = (
        annotations.select("annotation_id", *_GROUP_COLUMNS, "peak_no")
        .dropna()
        .distinct()
    )
    large_groups = materialize(
        peaks.groupBy(*_GROUP_COLUMNS)
        .agg(F.expr(f"ceil(count(*) * {_SPLIT_FACTOR} / {bundle}) AS bundles"))
        .filter(f"bundles > {_SPLIT_FACTOR}")
    )
    segments = extract_windows(
        filter_finite_samples(samples), peaks, "annotation_id", half_width
    )
    bundles = (
        join_lookup(
            segments.filter(f"size(cut) = {2 * half_width}"),
            large_groups,
            _GROUP_COLUMNS,
            "annotation_id",
            "left",
        )
        .groupBy(
            *_GROUP_COLUMNS,
            F.pmod(F.xxhash64("annotation_id"), "bundles").alias("bundle_no"),
        )
        .agg(
            F.collect_list(F.struct("annotation_id", "cut")).alias("beats"),
            F.count("*").alias("beat_count"),
        )
    )
    if large_groups.isEmpty():
        return _explode_to_annotations(
            bundles.withColumn("fit", _align_bundles(NUM_PASSES))
        )

    bundles = materialize(bundles)
    unsplit_groups = bundles.filter("bundle_no IS NULL")
    split_groups = bundles.filter("bundle_no IS NOT NULL")
    aligned = split_groups.withColumn("fit", _align_bundles(0))
    for _ in range(NUM_PASSES):
        with_templates = join_lookup(
            split_groups,
            _compute_templates(aligned),
            _GROUP_COLUMNS,
            spread_by="bundle_no",
        )
        aligned = with_templates.withColumn("fit", _align_bundles(1, "template"))
    return _explode_to_annotations(
        unsplit_groups.withColumn("fit", _align_bundles(NUM_PASSES))
    ).union(_explode_to_annotations(aligned))
