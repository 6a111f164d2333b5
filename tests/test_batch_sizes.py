"""Python workers get recordings in small batches, however much of them one task holds."""

import tracemalloc

import pytest
from pyspark.sql import functions as F

from pulseloom.functions import batches, transforms
from pulseloom.operators import alignment, cutting, peaks, recordings, runs
from pulseloom.session import SMALL_BATCH_OPTIONS

(BATCH_LIMIT,) = SMALL_BATCH_OPTIONS
N_SAMPLES = 1_000_000
RECORD_SAMPLES = 10_000
BEAT_SAMPLES = 250
N_BEATS = N_SAMPLES // BEAT_SAMPLES
SMALL_BATCH_BYTES = 3 * 2**20


@pytest.fixture
def samples(spark):
    """8 MB of evenly spaced spikes, in a new session whose shuffles end in a single task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session.range(N_SAMPLES).selectExpr(
        f"id div {RECORD_SAMPLES} AS record_id",
        f"id % {RECORD_SAMPLES} AS sample_no",
        f"double(id % {BEAT_SAMPLES} = {BEAT_SAMPLES // 2}) AS lead1_mv",
    )


@pytest.fixture
def marks(samples):
    return samples.filter("lead1_mv > 0").selectExpr(
        f"record_id * {RECORD_SAMPLES} + sample_no AS annotation_id",
        "record_id",
        "sample_no AS peak_no",
        "'N' AS label",
    )


@pytest.fixture
def largest_batch(monkeypatch, tmp_path):
    """Tells the most bytes that a function on array columns has been called with."""
    arrow_udf = F.arrow_udf

    def watched_udf(function, result_type):
        if function.__module__ not in (batches.__name__, alignment.__name__):
            return arrow_udf(function, result_type)

        def watched(*columns):
            (tmp_path / str(sum(column.nbytes for column in columns))).touch()
            return function(*columns)

        return arrow_udf(watched, result_type)

    monkeypatch.setattr(F, "arrow_udf", watched_udf)
    return lambda: max(int(path.name) for path in tmp_path.iterdir())


@pytest.fixture
def working_memory(monkeypatch, tmp_path):
    """Tells the most bytes that alignment has allocated while it worked on one batch."""
    arrow_udf = F.arrow_udf

    def watched_udf(function, result_type):
        if function.__module__ != alignment.__name__:
            return arrow_udf(function, result_type)

        def watched(*columns):
            tracemalloc.start()
            result = function(*columns)
            (tmp_path / str(tracemalloc.get_traced_memory()[1])).touch()
            tracemalloc.stop()
            return result

        return arrow_udf(watched, result_type)

    monkeypatch.setattr(F, "arrow_udf", watched_udf)
    return lambda: max(int(path.name) for path in tmp_path.iterdir())


def test_a_limit_of_the_sessions_own_is_kept(samples):
    samples.sparkSession.conf.set(BATCH_LIMIT, "12345")
    recordings.consecutive_windows(samples)
    assert samples.sparkSession.conf.get(BATCH_LIMIT) == "12345"


def test_beats_are_aligned_in_small_batches(samples, marks, largest_batch):
    assert (
        alignment.align_beats(samples, marks).filter("best_shift = 0").count()
        == N_BEATS
    )
    assert largest_batch() < SMALL_BATCH_BYTES


def test_a_bundle_larger_than_a_batch_is_aligned_without_copies(
    samples, marks, working_memory
):
    def as_one_recording(rows, position):
        moved = F.col("record_id") * RECORD_SAMPLES + F.col(position)
        return rows.withColumn(position, moved).withColumn(
            "record_id", F.lit(0).cast("long")
        )

    tables = as_one_recording(samples, "sample_no"), as_one_recording(marks, "peak_no")
    aligned = alignment.align_beats(*tables)
    assert aligned.filter("best_shift = 0 AND residual < 1e-9").count() == N_BEATS
    assert working_memory() < SMALL_BATCH_BYTES


def test_peaks_are_found_in_small_batches(samples, largest_batch):
    assert peaks.detect_peaks(samples).count() == N_BEATS
    assert largest_batch() < SMALL_BATCH_BYTES


def test_recordings_are_filtered_in_small_batches(samples, largest_batch):
    assert (
        recordings.bandpass_recordings(samples).filter("abs(filtered_mv) < 1").count()
        == N_SAMPLES
    )
    assert largest_batch() < SMALL_BATCH_BYTES


def test_features_of_cut_beats_are_computed_in_small_batches(
    samples, marks, largest_batch
):
    segments = cutting.padded_segments(samples, marks, "annotation_id")
    vector = transforms.feature_array(F.col("ecg_signal"))
    assert segments.filter(F.size(vector) == 54).count() == N_BEATS
    assert largest_batch() < SMALL_BATCH_BYTES


def test_resampled_recordings_are_packed_by_one_python_worker_a_task(samples):
    headers = samples.sparkSession.range(2).selectExpr(
        "id AS record_id", "720 AS rate_hz"
    )
    packed = runs.pack_runs(
        recordings.standardize_sample_rate(samples, headers), runs.TILE_SAMPLES
    )
    assert packed._jdf.queryExecution().sparkPlan().toString().count("EvalPython") == 1
    assert (
        packed.agg(F.sum(F.size("lead1_mv"))).first()[0] == N_SAMPLES - RECORD_SAMPLES
    )
