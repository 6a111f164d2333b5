"""Signal processing on the typed segments in `ecg_segments`.

A signal is *usable* if it has at least 28 samples and all are finite. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators import records, segments
from pulseloom.sources.tables import read_table


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band-pass filter each usable segment and extract 54 features: nine statistics of six bands."""
    segments_df = read_table(spark, data_dir, "ecg_segments")
    return segments.extract_features(segments_df, "segment_id", "label")


def signal_bandpass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove baseline drift and noise from each usable segment with a zero-phase band-pass."""
    return segments.bandpass_segments(
        read_table(spark, data_dir, "ecg_segments"), "segment_id"
    )


def wavelet_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the db4 detail coefficients at levels 2 to 6 for each usable, unfiltered segment."""
    return segments.wavelet_details(
        read_table(spark, data_dir, "ecg_segments"), "segment_id"
    )


def teager_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Teager energy of each usable, unfiltered segment to highlight sharp deflections."""
    return segments.compute_teager_energy(
        read_table(spark, data_dir, "ecg_segments"), "segment_id"
    )


def signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine summary statistics of each finite segment's raw samples, at any length."""
    return segments.statistics(
        read_table(spark, data_dir, "ecg_segments"), "segment_id"
    )


def signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure segment amplitude, longest constant run and clipping, which validation ignores."""
    return segments.quality(read_table(spark, data_dir, "ecg_segments"), "segment_id")


def label_mean_waveform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean waveform and spread of the filtered 200-sample segments for each label."""
    return segments.compute_mean_waveforms(read_table(spark, data_dir, "ecg_segments"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate signals with conflicting labels, which should be resolved before training."""
    return records.label_conflicts(read_table(spark, data_dir, "ecg_segments"))
