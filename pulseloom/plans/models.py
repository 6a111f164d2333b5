"""Train, save and apply models using the complete feature vectors in `feature_history`."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.models.abnormal import AbnormalBeatModel, is_abnormal
from pulseloom.models.classifier import BeatClassifier, cross_validate
from pulseloom.models.clusters import BeatClusters
from pulseloom.models.novelty import NoveltyModel
from pulseloom.models.principal import PrincipalComponents
from pulseloom.models.store import Model, load_model, save_model
from pulseloom.operators.beats import complete, with_beat_class
from pulseloom.operators.cutting import padded_segments
from pulseloom.operators.messages import (
    extract_feature_vectors,
    repartition_if_underutilized,
)
from pulseloom.operators.peaks import detect_peaks
from pulseloom.operators.recordings import standardize_sample_rate, to_native_positions
from pulseloom.operators.segments import extract_scorable_vectors
from pulseloom.plans.workspace import create_tables
from pulseloom.sources.scratch import new_workspace_path
from pulseloom.sources.tables import read_table, read_topic


def _read_complete_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete(read_table(spark, data_dir, "feature_history"))


def _read_beats_with_class(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    label_codes_df = read_table(spark, data_dir, "label_codes")
    return with_beat_class(
        _read_complete_beats(spark, data_dir), label_codes_df, "beat_id", how
    )


def _save_and_reload(spark: SparkSession, model: Model) -> Model:
    """Save and reload a model so that results come from the persisted version."""
    model_dir = new_workspace_path(spark, "model")
    save_model(spark, model_dir, model)
    return load_model(spark, model_dir, type(model))


def beat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each beat to one of eight unsupervised clusters, with its distance to the centroid."""
    beats_df = _read_complete_beats(spark, data_dir)
    return _save_and_reload(spark, BeatClusters.fit(beats_df)).assign(
        beats_df.select("beat_id", "vector")
    )


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each beat's 54 features onto the top ten principal components as `scores`."""
    beats_df = _read_complete_beats(spark, data_dir)
    model = _save_and_reload(spark, PrincipalComponents.fit(beats_df))
    return beats_df.select("beat_id", "label", model.scores().alias("scores"))


def beat_novelty_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each beat by its covariance-adjusted distance from the beats labelled `N`."""
    beats_df = _read_complete_beats(spark, data_dir)
    model = _save_and_reload(spark, NoveltyModel.fit(beats_df))
    return beats_df.select("beat_id", "label", model.novelty().alias("novelty"))


def abnormal_beat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beat's probability of being abnormal, with the ground truth where known."""
    beats_df = _read_beats_with_class(spark, data_dir, "left")
    model = _save_and_reload(spark, AbnormalBeatModel.fit(beats_df))
    return beats_df.select(
        "beat_id",
        is_abnormal().alias("abnormal"),
        model.probability().alias("probability"),
    )


def beat_classifier_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on beats with a known class.

    Returns the out-of-fold predictions and also writes the confusion matrix.
    """
    predictions_table, confusion_table = create_tables(
        spark, "cross-validation", "predictions", "confusion"
    )
    predictions_df = cross_validate(_read_beats_with_class(spark, data_dir, "inner"))
    predictions_table.replace(
        predictions_df.select("beat_id", "fold", "beat_class", "predicted_class")
    )
    confusion_table.replace(
        predictions_table.read().groupBy("beat_class", "predicted_class").count()
    )
    return predictions_table.read()


def classify_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored beats, then classify each usable, non-constant signal in the log."""
    model = _save_and_reload(
        spark, BeatClassifier.fit(_read_beats_with_class(spark, data_dir, "inner"))
    )
    log_df = repartition_if_underutilized(read_topic(spark, data_dir))
    beats_df = extract_feature_vectors(log_df, "partition_id", "msg_offset", "label")
    predictions_df = beats_df.withColumn("predicted_class", model.predicted_class())
    labelled_df = with_beat_class(
        predictions_df, read_table(spark, data_dir, "label_codes"), "msg_offset"
    )
    (table,) = create_tables(spark, "classified", "predictions")
    table.replace(
        labelled_df.select(
            "partition_id", "msg_offset", "beat_class", "predicted_class"
        )
    )
    return table.read()


def classify_detected_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate recordings automatically by detecting, segmenting and classifying their beats.

    Processing runs at 360 Hz; `peak_no` is then mapped back to each recording's native sample rate.
    """
    model = _save_and_reload(
        spark, BeatClassifier.fit(_read_beats_with_class(spark, data_dir, "inner"))
    )
    headers_df = read_table(spark, data_dir, "ecg_recordings")
    samples_df = standardize_sample_rate(
        read_table(spark, data_dir, "ecg_samples"), headers_df
    )
    peaks_df = detect_peaks(samples_df).selectExpr("record_id", "sample_no AS peak_no")
    beats_df = extract_scorable_vectors(
        padded_segments(samples_df, peaks_df, "peak_no"), *peaks_df.columns
    )
    predictions_df = beats_df.select(
        *peaks_df.columns, model.predicted_class().alias("predicted_class")
    )
    return to_native_positions(predictions_df, headers_df, "peak_no")
