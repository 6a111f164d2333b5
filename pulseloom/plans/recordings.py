"""Queries over the continuous recordings in `ecg_samples` and `ecg_annotations`.

Duplicate rows count once, the first lead is used unless stated otherwise, and filtering assumes
a sample rate of 360 Hz for every recording.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs.recordings import build_features, publish
from pulseloom.operators import patterns, peaks, recording_summary, recordings, rhythm
from pulseloom.operators.alignment import align_beats
from pulseloom.operators.cutting import annotated_segments
from pulseloom.operators.families import cluster_beats_by_shape
from pulseloom.operators.messages import decode_messages
from pulseloom.operators.segments import extract_features
from pulseloom.operators.spectrum import compute_power_spectra
from pulseloom.plans.workspace import create_tables
from pulseloom.sources.log import TableLog
from pulseloom.sources.scratch import new_workspace_path
from pulseloom.sources.tables import read_table


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ecg_samples")


def _read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ecg_annotations")


def _read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ecg_recordings")


def _read_annotated_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    label_codes_df = read_table(spark, data_dir, "label_codes")
    return rhythm.get_annotated_beats(
        _read_annotations(spark, data_dir), label_codes_df
    )


def segments_around_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a labelled 200-sample segment around each annotation that has samples in range."""
    segments_df = annotated_segments(
        _read_samples(spark, data_dir), _read_annotations(spark, data_dir)
    )
    return segments_df.filter("cut_samples > 0")


def publish_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish annotated segments to a new log for the ingest jobs and return the decoded log."""
    log = TableLog(spark, new_workspace_path(spark, "published-log"))
    publish(
        _read_samples(spark, data_dir),
        _read_annotations(spark, data_dir),
        log,
        "recordings",
    )
    return decode_messages(log.scan()).select(
        "partition_id", "msg_offset", "label", "ecg_signal"
    )


def recordings_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled feature table directly from the recordings, bypassing the log."""
    features_table, quarantine_table = create_tables(
        spark, "recordings", "features", "quarantine"
    )
    build_features(
        _read_samples(spark, data_dir),
        _read_annotations(spark, data_dir),
        features_table,
        quarantine_table,
    )
    return features_table.read()


def recording_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit recordings for missing headers, wrong rates, gaps, duplicates and orphan annotations."""
    return recording_summary.audit_recordings(
        _read_headers(spark, data_dir),
        _read_samples(spark, data_dir),
        _read_annotations(spark, data_dir),
    )


def recording_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps within each recording caused by missing rows or invalid values."""
    return recording_summary.find_dropouts(_read_samples(spark, data_dir))


def recording_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each recording's finite samples to the 360 Hz that the filter and features assume."""
    return recordings.resample_recordings(
        _read_samples(spark, data_dir), _read_headers(spark, data_dir)
    )


def recording_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each recording into tumbling windows of up to 200 samples for feature extraction."""
    return recordings.consecutive_windows(_read_samples(spark, data_dir))


def recording_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 54 features from each full 200-sample sliding window, with a stride of 100.

    Intended for unannotated signals.
    """
    windows_df = recordings.sliding_windows(_read_samples(spark, data_dir))
    return extract_features(windows_df, "record_id", "window_start")


def recording_teager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Teager energy at each finite sample that has two finite adjacent samples."""
    return recordings.compute_teager_energy(_read_samples(spark, data_dir))


def recording_bandpass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band-pass filter each contiguous run of samples whole, avoiding per-segment edge effects."""
    return recordings.bandpass_recordings(_read_samples(spark, data_dir))


def recording_wavelet_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contiguous run's energy distribution over wavelet detail levels 2 to 6."""
    return recordings.compute_wavelet_energy(_read_samples(spark, data_dir))


def recording_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's power spectrum at its native rate to show mains and other noise."""
    return compute_power_spectra(
        _read_samples(spark, data_dir), _read_headers(spark, data_dir)
    )


def recording_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all recordings for matches to the mean waveform of the segments labelled `V`."""
    pattern = patterns.compute_mean_waveform(
        read_table(spark, data_dir, "ecg_segments"), "V"
    )
    return patterns.find_pattern(_read_samples(spark, data_dir), pattern)


def recording_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine summary statistics, with an exact median, for both leads of each recording."""
    return recording_summary.compute_lead_statistics(_read_samples(spark, data_dir))


def approx_recording_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recording's baseline and range as percentiles 1, 50 and 99 of its first lead."""
    return recording_summary.compute_amplitude_quantiles(_read_samples(spark, data_dir))


def recording_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect beats from Teager energy alone and join each to its nearest annotation, if any."""
    peaks_df = peaks.detect_peaks(_read_samples(spark, data_dir))
    return peaks.with_nearest_annotation(peaks_df, _read_annotations(spark, data_dir))


def peak_detection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Teager energy peak detection against the annotated beats of each recording."""
    peaks_df = peaks.detect_peaks(_read_samples(spark, data_dir))
    return peaks.evaluate_detection(peaks_df, _read_annotated_beats(spark, data_dir))


def beat_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each recording's heart-rate variability from its annotated RR intervals, in ms."""
    return rhythm.summarize_rr_intervals(
        _read_annotated_beats(spark, data_dir), _read_headers(spark, data_dir)
    )


def heart_rate_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heart rate and longest RR interval for each minute of each recording."""
    return rhythm.heart_rate_by_minute(
        _read_annotated_beats(spark, data_dir), _read_headers(spark, data_dir)
    )


def ventricular_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find couplets and longer runs of ventricular beats, which per-beat labels do not capture."""
    return rhythm.find_ventricular_runs(
        _read_annotated_beats(spark, data_dir), _read_headers(spark, data_dir)
    )


def beat_shape_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster nearby beats of similar shape, so a reviewer can check one per cluster."""
    return cluster_beats_by_shape(
        _read_samples(spark, data_dir), _read_annotations(spark, data_dir)
    )


def beat_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shift, up to 25 samples, that aligns each annotation with its label's mean beat."""
    return align_beats(
        _read_samples(spark, data_dir), _read_annotations(spark, data_dir)
    )
