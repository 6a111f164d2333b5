"""Transformations on rows with a whole signal in `ecg_signal`. Per-row steps need no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions import signal as signals
from pulseloom.functions import transforms
from pulseloom.functions.dsp import DETAIL_LEVELS
from pulseloom.schemas import SEGMENT_SAMPLES


def usable(segments: DataFrame) -> DataFrame:
    """Return the rows whose signal has at least 28 samples, all finite."""
    return segments.filter(signals.is_usable(F.col("ecg_signal")))


def extract_features(segments: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and the 54 features for each usable row."""
    features_struct = transforms.features(F.col("ecg_signal")).alias("features")
    return (
        usable(segments)
        .select(*keep_cols, features_struct)
        .select(*keep_cols, "features.*")
    )


def extract_scorable_vectors(segments: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and the feature `vector` for each usable, non-constant signal.

    Constant signals are excluded because some of their features are undefined.
    """
    signal = F.col("ecg_signal")
    non_constant = usable(segments).filter(~signals.is_constant(signal))
    return non_constant.select(
        *keep_cols, transforms.feature_array(signal).alias("vector")
    )


def bandpass_segments(segments: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and the band-pass `filtered` signal for each usable row."""
    filtered = transforms.bandpass(F.col("ecg_signal"))
    return usable(segments).select(*keep_cols, filtered.alias("filtered"))


def wavelet_details(segments: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row of wavelet `coefficients` per usable row and `detail_level`."""
    bands = transforms.wavelet_bands(F.col("ecg_signal")).alias("bands")
    level_structs = [
        F.struct(
            F.lit(level).alias("detail_level"),
            F.col(f"bands.detail_{level}").alias("coefficients"),
        )
        for level in DETAIL_LEVELS
    ]
    return (
        usable(segments)
        .select(*keep_cols, bands)
        .select(*keep_cols, F.inline(F.array(*level_structs)))
    )


def compute_teager_energy(segments: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute the `teager` energy signal of each usable row, zero-padding short signals first."""
    padded = signals.pad_for_teager(F.col("ecg_signal")).alias("padded")
    energy = signals.teager(F.col("padded")).alias("teager")
    return usable(segments).select(*keep_cols, padded).select(*keep_cols, energy)


def statistics(segments: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute the nine statistics for each non-empty signal whose samples are all finite."""
    signal = F.col("ecg_signal")
    return (
        segments.filter(signals.all_finite(signal))
        .select(*keep_cols, transforms.statistics(signal).alias("statistics"))
        .select(*keep_cols, "statistics.*")
    )


def quality(segments: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute quality metrics that indicate a flat, stuck or clipped lead for each usable row."""
    signal = F.col("ecg_signal")
    return usable(segments).select(
        *keep_cols,
        F.array_size(signal).alias("sample_count"),
        (F.array_max(signal) - F.array_min(signal)).alias("amplitude"),
        signals.longest_run(signal).alias("longest_run"),
        signals.count_at_extremes(signal).alias("at_extremes"),
        signals.is_constant(signal).alias("is_flat"),
    )


def compute_mean_waveforms(segments: DataFrame) -> DataFrame:
    """Compute the mean and stddev of band-passed full-length segments by label and sample index."""
    full_length_segments = segments.filter(
        F.col("label").isNotNull() & (F.array_size("ecg_signal") == SEGMENT_SAMPLES)
    )
    return (
        bandpass_segments(full_length_segments, "label")
        .select("label", F.posexplode_outer("filtered").alias("sample_index", "mv"))
        .groupBy("label", "sample_index")
        .agg(
            F.count("*").alias("segments"),
            F.avg("mv").alias("mean_mv"),
            F.stddev_pop("mv").alias("std_mv"),
        )
    )
