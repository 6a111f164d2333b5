"""Queries that profile the `feature_history` table and compare new beats against it.

A beat is *complete* if all 54 of its features are finite. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.clock import utc_date
from pulseloom.models.linear import standardize
from pulseloom.operators import feature_stats
from pulseloom.operators.beats import complete, with_beat_class
from pulseloom.operators.messages import (
    extract_feature_vectors,
    repartition_if_underutilized,
)
from pulseloom.operators.moments import compute_moments
from pulseloom.operators.neighbours import find_nearest_neighbours
from pulseloom.sources.tables import read_table, read_topic


def _read_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_history")


def _read_beats_with_class(spark: SparkSession, data_dir: str) -> DataFrame:
    label_codes = read_table(spark, data_dir, "label_codes")
    return with_beat_class(
        complete(_read_feature_history(spark, data_dir)),
        label_codes,
        "beat_id",
        "inner",
    )


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, mean, stddev, range and exact median per label and feature."""
    return feature_stats.profile_by_label(_read_feature_history(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1, 25, 50, 75 and 99 per label and feature, within 0.1% rank error."""
    return feature_stats.quantiles_by_label(_read_feature_history(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations over complete beats to find redundant features."""
    return feature_stats.compute_correlations(
        complete(_read_feature_history(spark, data_dir))
    )


def feature_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how well each one individually separates the beat classes."""
    return feature_stats.compute_class_separation(
        _read_beats_with_class(spark, data_dir)
    )


def feature_subset_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the ten features that jointly best separate the beat classes."""
    return feature_stats.select_features(_read_beats_with_class(spark, data_dir))


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complete beats that are outliers for their label: likely artefacts or wrong labels."""
    return feature_stats.find_outliers(complete(_read_feature_history(spark, data_dir)))


def feature_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the log's daily feature drift from `feature_history` to detect producer changes."""
    log = repartition_if_underutilized(read_topic(spark, data_dir))
    beats = extract_feature_vectors(
        log.withColumn("log_day", utc_date(F.col("logged_at"))), "log_day"
    )
    return feature_stats.compute_drift(
        beats,
        compute_moments(complete(_read_feature_history(spark, data_dir))),
        "log_day",
    )


def approx_similar_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each complete beat on standardized features."""
    beats = complete(_read_feature_history(spark, data_dir))
    moments = compute_moments(beats)
    return find_nearest_neighbours(standardize(beats, moments.mean, moments.scale))
