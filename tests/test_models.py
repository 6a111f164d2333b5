"""Test feature table models and approximations against NumPy reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseloom.models.abnormal import AbnormalBeatModel
from pulseloom.models.classifier import BeatClassifier, cross_validate
from pulseloom.models.clusters import BeatClusters
from pulseloom.models.store import load_model, save_model
from pulseloom.operators import neighbours
from pulseloom.operators.moments import compute_group_moments
from pulseloom.plans import features, models, streams
from pulseloom.plans.features_sql import VALUES
from pulseloom.plans.log_sql import TOPIC_MESSAGES
from pulseloom.plans.recordings_sql import RECORDING_PEAKS
from tests import naive
from tests.odd_tables import LABEL_CODES, make_beat
from tests.support import (
    DataFolder,
    make_arrow_table,
    assert_quantiles,
    assert_tables_equal,
    make_df,
    get_test_data_dir,
    to_tuples,
    write_tables,
)

BEATS_SCHEMA = "beat_id bigint, beat_class string, vector array<double>"


class FeatureHistory:
    """Feature table rows whose features are all finite, ordered by beat ID."""

    def __init__(self, data):
        rows = data.rows(
            """SELECT beat_id, label, beat_class, COLUMNS('feature_.*')
               FROM feature_history LEFT JOIN label_codes USING (label) ORDER BY beat_id"""
        )
        rows = [row for row in rows if all(map(naive.is_finite, row[3:]))]
        self.ids, self.labels, self.classes = (
            [row[i] for row in rows] for i in range(3)
        )
        self.matrix = np.array([row[3:] for row in rows])
        self.classed = np.array([beat_class is not None for beat_class in self.classes])
        self.z = standardize(self.matrix, self.matrix)

    def novelty(self, rows):
        baseline = self.matrix[[label == "N" for label in self.labels]]
        covariance = np.cov(
            standardize(baseline, baseline).T, bias=True
        ) + 0.01 * np.eye(54)
        z = standardize(rows, baseline)
        return np.sqrt((z @ np.linalg.inv(covariance) * z).sum(axis=1))


def standardize(rows, reference):
    return (rows - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), np.inf
    )


def scorable_messages(data):
    rows = data.rows(f"""SELECT partition_id, msg_offset, label, beat_class, ecg_signal
            FROM {TOPIC_MESSAGES} LEFT JOIN label_codes USING (label) ORDER BY 1, 2""")
    return [row for row in rows if naive.is_usable(row[4]) and len(set(row[4])) > 1]


def make_beats_df(spark, matrix, classes=None):
    classes = [None] * len(matrix) if classes is None else classes
    return make_df(
        spark, list(zip(range(len(matrix)), classes, matrix.tolist())), BEATS_SCHEMA
    )


def assert_accurate(data, pairs):
    """Assert at least 95% accuracy and 90% ventricular recall, given enough real labelled beats."""
    if data.supplied and FeatureHistory(data).classed.sum() >= 500:
        assert (
            np.mean([actual == predicted for actual, predicted in pairs if actual])
            >= 0.95
        )
        assert (
            np.mean(
                [
                    actual == predicted
                    for actual, predicted in pairs
                    if actual == "ventricular"
                ]
            )
            >= 0.9
        )


def assert_clusters_converged(z, rows):
    clusters, distances = (np.array([row[i] for row in sorted(rows)]) for i in (1, 2))
    assert set(clusters) == set(range(min(8, len(np.unique(z, axis=0)))))
    centroids = np.array(
        [z[clusters == cluster].mean(axis=0) for cluster in range(clusters.max() + 1)]
    )
    centroid_distances = np.linalg.norm(z[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(z)), clusters], atol=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.98
    assert len(np.unique(np.column_stack([z, clusters]), axis=0)) == len(
        np.unique(z, axis=0)
    )
    return np.sum(distances**2)


def neighbour_recall(ids, z, rows):
    """Validate a nearest-neighbour result and return its recall against an exact search."""
    k = min(5, len(ids) - 1)
    index_by_id = {beat_id: i for i, beat_id in enumerate(ids)}
    rows, hits = sorted(rows), []
    assert [row[:2] for row in rows] == [
        (beat_id, rank + 1) for beat_id in ids for rank in range(k)
    ]
    for i in range(len(ids)):
        beat_rows = rows[i * k : (i + 1) * k]
        indices = [index_by_id[row[2]] for row in beat_rows]
        distances = [row[3] for row in beat_rows]
        exact_distances = np.linalg.norm(z - z[i], axis=1)
        assert len({i, *indices}) == k + 1 and distances == sorted(distances)
        np.testing.assert_allclose(distances, exact_distances[indices], atol=1e-9)
        hits += list(
            exact_distances[indices] <= np.partition(exact_distances, k)[k] + 1e-9
        )
    return np.mean(hits) if hits else 1


def test_beat_novelty_scores(data):
    history = FeatureHistory(data)
    rows = list(zip(history.ids, history.labels, history.novelty(history.matrix)))
    expected = make_arrow_table(rows, "beat_id bigint, label string, novelty double")
    assert_tables_equal(data.run(models.beat_novelty_scores), expected)


def test_stream_novelty_scores(data):
    scorable = scorable_messages(data)
    scores = FeatureHistory(data).novelty(
        np.array([naive.features(row[4]) for row in scorable])
    )
    rows = [(*row[:3], score) for row, score in zip(scorable, scores)]
    expected = make_arrow_table(
        rows, "partition_id int, msg_offset long, label string, novelty double"
    )
    assert_tables_equal(data.run(streams.stream_novelty_scores), expected, 1e-7)


def test_feature_principal_components(data):
    history = FeatureHistory(data)
    axes = np.linalg.svd(history.z, full_matrices=False)[2][:10]
    oriented_axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    )
    rows = list(
        zip(history.ids, history.labels, (history.z @ oriented_axes.T).tolist())
    )
    expected = make_arrow_table(
        rows, "beat_id bigint, label string, scores array<double>"
    )
    assert_tables_equal(data.run(models.feature_principal_components), expected, 1e-8)


def reference_logistic_probabilities(matrix, abnormal):
    """Fit logistic regression on the labelled rows with Newton's method and score all rows."""
    is_labelled = np.array([outcome is not None for outcome in abnormal])
    design = np.column_stack(
        [standardize(matrix, matrix[is_labelled]), np.ones(len(matrix))]
    )
    x = design[is_labelled]
    y = np.array(abnormal)[is_labelled].astype(float)
    weights = np.zeros(55)
    penalty = np.diag([0.01] * 54 + [0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p * (1 - p)) @ x / len(x) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + penalty @ weights)
    return 1 / (1 + np.exp(-design @ weights))


def test_abnormal_beat_model(data):
    history = FeatureHistory(data)
    abnormal = [beat_class and beat_class != "normal" for beat_class in history.classes]
    rows = list(
        zip(
            history.ids,
            abnormal,
            reference_logistic_probabilities(history.matrix, abnormal),
        )
    )
    expected = make_arrow_table(
        rows, "beat_id bigint, abnormal boolean, probability double"
    )
    assert_tables_equal(data.run(models.abnormal_beat_model), expected, 1e-6)


@pytest.mark.parametrize("order", ["beat_class", "vector"])
def test_logistic_regression_matches_reference_on_non_iid_partitions(spark, order):
    rng = np.random.default_rng(12)
    matrix = rng.standard_t(2, size=(600, 54))
    abnormal = (matrix[:, 0] + rng.normal(size=600) > 1).tolist()
    beats_df = make_beats_df(
        spark,
        matrix,
        ["other" if is_abnormal else "normal" for is_abnormal in abnormal],
    )
    model = AbnormalBeatModel.fit(beats_df.repartitionByRange(4, order))
    actual = [
        row[1]
        for row in sorted(to_tuples(beats_df.select("beat_id", model.probability())))
    ]
    np.testing.assert_allclose(
        actual, reference_logistic_probabilities(matrix, abnormal), atol=1e-6
    )


def test_beat_clusters(data):
    history = FeatureHistory(data)
    rows = to_tuples(data.run(models.beat_clusters))
    assert sorted(row[0] for row in rows) == history.ids
    inertia = assert_clusters_converged(history.z, rows)
    assert inertia <= 0.5 * np.sum(history.z**2)


def test_beat_classifier_cross_validation(data):
    history = FeatureHistory(data)
    rows = sorted(to_tuples(data.run(models.beat_classifier_cross_validation)))
    expected = [
        (beat_id, beat_id % 5, name)
        for beat_id, name in zip(history.ids, history.classes)
        if name
    ]
    assert [row[:3] for row in rows] == expected
    assert {row[3] for row in rows} <= {row[2] for row in rows}
    assert_accurate(data, [row[2:] for row in rows])


def test_classify_log_messages(data):
    scorable = scorable_messages(data)
    rows = sorted(to_tuples(data.run(models.classify_log_messages)))
    assert [row[:3] for row in rows] == [(*row[:2], row[3]) for row in scorable]
    predictions = {(tuple(message[4]), row[3]) for message, row in zip(scorable, rows)}
    assert len(predictions) == len(dict(predictions)) and all(
        predicted for _, predicted in predictions
    )
    assert_accurate(data, [row[2:] for row in rows])


def test_classify_detected_beats(data):
    lead = {}
    labels = dict(data.rows("SELECT annotation_id, label FROM ecg_annotations"))
    for record_id, position, value, _ in data.rows("FROM ecg_samples"):
        lead[record_id, position] = value
    classes, expected = dict(data.rows("SELECT label, beat_class FROM label_codes")), {}
    for record_id, peak, _, annotation_id, _ in data.rows(RECORDING_PEAKS):
        segment = [
            lead[record_id, pos]
            for pos in range(peak - 100, peak + 100)
            if (record_id, pos) in lead
        ]
        if all(map(naive.is_finite, segment)):
            expected[record_id, peak] = classes.get(labels.get(annotation_id))
    rates = dict(
        data.rows("SELECT record_id, rate_hz FROM ecg_recordings WHERE rate_hz > 0")
    )
    expected = {
        key: name for key, name in expected.items() if rates.get(key[0], 360) == 360
    }
    rows = to_tuples(data.run(models.classify_detected_beats))
    rows = [row for row in rows if rates.get(row[0], 360) == 360]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    if data.supplied and FeatureHistory(data).classed.sum() >= 500:
        assert (
            np.mean([expected[row[:2]] == row[2] for row in rows if expected[row[:2]]])
            >= 0.9
        )


def test_classification_is_independent_of_sampling_rate(spark, tmp_path):
    rng = random.Random(1)
    rates = (250, 360, 500)
    history = []
    samples = []
    for i, label in enumerate("NV" * 40):
        history.append((i, None, label, *naive.features(make_beat(rng, label))))
    for i, label in enumerate("NV"):
        waveform = make_beat(rng, label, 720)
        for rate in rates:
            resampled = np.fft.irfft(np.fft.rfft(waveform), 2 * rate) * rate / 360
            samples += [
                (rate + i, pos, value, None) for pos, value in enumerate(resampled)
            ]
    headers = [(rate + i, rate, None, None, None) for rate in rates for i in range(2)]
    tables = {
        "feature_history": history,
        "ecg_samples": samples,
        "ecg_recordings": headers,
    }
    data_dir = write_tables(tmp_path, label_codes=LABEL_CODES, **tables)
    rows = to_tuples(models.classify_detected_beats(spark, data_dir))
    midpoint_classes = {
        record_id: name
        for record_id, peak, name in rows
        if abs(peak / record_id - 1) < 0.05
    }
    classes = list(enumerate(["normal", "ventricular"]))
    assert midpoint_classes == {rate + i: name for rate in rates for i, name in classes}


def test_stream_classifier_refresh(data):
    rows = sorted(to_tuples(data.run(streams.stream_classifier_refresh)))
    assert [(*row[:2], row[4]) for row in rows] == [
        (*m[:2], m[3]) for m in scorable_messages(data)
    ]
    for batch, training_count in {row[2:4] for row in rows}:
        assert training_count == sum(1 for row in rows if row[2] < batch and row[4])
    assert all((row[5] is None) == (row[3] == 0) for row in rows)
    assert_accurate(data, [row[4:] for row in rows if row[3]])


def test_approx_similar_beats(data):
    history = FeatureHistory(data)
    rows = to_tuples(data.run(features.approx_similar_beats))
    assert neighbour_recall(history.ids, history.z, rows) >= 0.95


def test_neighbour_recall_when_probing_a_small_fraction_of_cells(spark):
    history = FeatureHistory(DataFolder(spark, get_test_data_dir("sf0.1")))
    assert len(history.ids) / 60 > 25 * neighbours.VISITED_CELLS
    rows = to_tuples(
        neighbours.find_nearest_neighbours(
            make_beats_df(spark, history.z), cell_size=60
        )
    )
    assert neighbour_recall(range(len(history.ids)), history.z, rows) >= 0.9


def test_neighbour_recall_with_multilevel_splits_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_MAX_CHILDREN", 5)
    monkeypatch.setattr(neighbours, "_VISITS_PER_TASK", 300)
    rng = np.random.default_rng(5)
    z = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 54))
    z[::3] = z[0]
    rows = to_tuples(
        neighbours.find_nearest_neighbours(make_beats_df(spark, z), cell_size=25)
    )
    assert neighbour_recall(range(len(z)), z, rows) >= 0.9


@pytest.mark.parametrize("beats", [1, 3])
def test_small_input_returns_all_other_beats_as_neighbours(spark, beats):
    z = np.random.default_rng(6).normal(size=(beats, 54))
    rows = to_tuples(neighbours.find_nearest_neighbours(make_beats_df(spark, z)))
    assert neighbour_recall(range(beats), z, rows) == 1


@pytest.mark.parametrize("different", [1, 8])
def test_up_to_k_distinct_vectors_get_separate_clusters(spark, different):
    distinct_vectors = (
        np.random.default_rng(8).normal(size=(different, 54)) * 0.1 ** np.c_[:different]
    )
    matrix = np.vstack([distinct_vectors, np.repeat(distinct_vectors[:2], 100, axis=0)])
    beats_df = make_beats_df(spark, matrix).drop("beat_class")
    rows = to_tuples(BeatClusters.fit(beats_df).assign(beats_df))
    assert assert_clusters_converged(standardize(matrix, matrix), rows) == 0


def test_moments_are_numerically_stable_with_large_mean(spark):
    matrix = np.random.default_rng(9).normal(size=(300, 54)) + 1e7
    matrix[:, 3] = 0.1
    classes = ["a", "b", None] * 100
    moments = compute_group_moments(
        make_beats_df(spark, matrix, classes).repartition(7), F.col("beat_class")
    )
    assert {name: stats.count for name, stats in moments.items()} == {
        "a": 100,
        "b": 100,
    }
    assert moments["a"].std[3] == 0
    np.testing.assert_allclose(
        moments["b"].scatter, np.cov(matrix[1::3].T) * 99, atol=1e-5
    )


def test_cross_validation_does_not_leak_held_out_labels(spark):
    matrix = np.random.default_rng(10).normal(size=(200, 54))
    classes = np.where(matrix[:, 0] > 0, "up", "down")
    relabelled = np.where(np.arange(200) % 5 == 0, "odd:one", classes)

    def predict_first_fold(beat_classes):
        predictions_df = cross_validate(
            make_beats_df(spark, matrix, beat_classes.tolist())
        )
        return sorted(
            to_tuples(
                predictions_df.filter("fold = 0").select("beat_id", "predicted_class")
            )
        )

    assert predict_first_fold(classes) == predict_first_fold(relabelled)


def test_models_predict_null_with_insufficient_training_data(spark):
    single_beat_df = make_beats_df(spark, np.ones((1, 54)), ["normal"])
    assert to_tuples(cross_validate(single_beat_df).select("predicted_class")) == [
        (None,)
    ]
    assert to_tuples(
        single_beat_df.select(AbnormalBeatModel.fit(single_beat_df).probability())
    ) == [(None,)]


def test_load_model_restores_latest_version_exactly(spark, tmp_path):
    matrix = np.random.default_rng(11).normal(size=(80, 54))
    model = BeatClassifier.fit(make_beats_df(spark, matrix, ["é", "b"] * 40))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path), BeatClassifier)
    for version in (BeatClassifier.from_moments({}), model):
        save_model(spark, str(tmp_path), version)
    np.testing.assert_equal(
        vars(load_model(spark, str(tmp_path), BeatClassifier)), vars(model)
    )


def test_approx_feature_quantiles(data):
    groups = data.rows(f"""SELECT label, feature_no, list(v) FROM {VALUES}
            WHERE label IS NOT NULL AND isfinite(v) GROUP BY ALL""")
    assert_quantiles(
        data.run(features.approx_feature_quantiles), groups, [1, 25, 50, 75, 99]
    )
