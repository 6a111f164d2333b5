"""Feature statistics: profiles, quantiles, correlations, class separation, outliers and drift."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import rebatch, to_matrix
from pulseloom.functions.columns import array_literal, is_finite
from pulseloom.operators.beats import feature_vector
from pulseloom.operators.joins import join_lookup
from pulseloom.operators.moments import Moments, compute_moments, compute_group_moments
from pulseloom.operators.quantiles import exact_medians
from pulseloom.schemas import FEATURES
from pulseloom.sources.scratch import cached, materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Minimum beats per label for outlier detection, and the outlier threshold in MADs from the median.
OUTLIER_MIN_BEATS = 20
OUTLIER_DEVIATION = 30
# Collinearity guard: a feature is eligible only if more than this fraction of its within-class
# variance is unexplained by the features already selected.
MIN_TOLERANCE = 0.001
LAMBDA_TIE_TOLERANCE = 1e-9

_BEATS_PER_CHUNK = 30_000


def _transpose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BEATS_PER_CHUNK):
        labels = batch["label"].dictionary_encode(null_encoding="encode")
        codes = labels.indices.to_numpy()
        label_bounds = np.append(0, np.cumsum(np.bincount(codes)))
        sorted_vectors = to_matrix(batch["vector"])[np.argsort(codes, kind="stable")]
        for feature_no, column in enumerate(np.ascontiguousarray(sorted_vectors.T)):
            finite_indices = np.flatnonzero(np.isfinite(column))
            offsets = np.searchsorted(finite_indices, label_bounds).astype(np.int32)
            yield pa.record_batch(
                {
                    "label": labels.dictionary,
                    "feature_no": np.full(len(labels.dictionary), feature_no, np.int32),
                    "beats": np.diff(label_bounds),
                    "values": pa.ListArray.from_arrays(offsets, column[finite_indices]),
                }
            )


def _pack_feature_values(beats: DataFrame) -> DataFrame:
    """Pack each batch's finite `values` into arrays by `label` and `feature_no`, without a shuffle.

    Downstream joins and shuffles then process one row for thousands of values.
    """
    schema = "label string, feature_no int, beats bigint, values array<double>"
    transposed = beats.select("label", "vector").mapInArrow(_transpose, schema)
    null_weights = F.lit(None).cast("array<bigint>")
    return transposed.withColumns(
        {"weights": null_weights, "task": F.spark_partition_id()}
    )


def profile_by_label(beats: DataFrame) -> DataFrame:
    """Compute missing count, mean, standard deviation, range and exact median by label and feature."""
    # Medians are computed with joins, so null labels need a non-null join key.
    keys = ["unlabelled", "label", "feature_no"]
    null_safe_values = _pack_feature_values(
        beats.withColumn("vector", feature_vector())
    ).withColumns(
        {"unlabelled": F.expr("label IS NULL"), "label": F.expr("coalesce(label, '')")}
    )
    with cached(null_safe_values) as packed_values:
        summary = (
            packed_values.selectExpr(
                *keys, "beats", "posexplode_outer(values) AS (at, value)"
            )
            .groupBy(*keys)
            .agg(
                F.expr("count(value) AS finite_values"),
                F.expr("sum(if(at > 0, 0, beats)) - count(value) AS missing_values"),
                F.expr("avg(value) AS mean"),
                F.expr("stddev_pop(value) AS std"),
                F.expr("min(value) AS minimum"),
                F.expr("max(value) AS maximum"),
            )
        )
        profile = materialize(
            summary.join(exact_medians(packed_values, keys), keys, "left")
        )
    return profile.withColumn("label", F.expr("if(unlabelled, NULL, label)")).drop(
        "unlabelled"
    )


def quantiles_by_label(
    beats: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of each feature's finite values per label in a single pass."""
    probabilities = [percent / 100 for percent in percents]
    return (
        beats.filter("label IS NOT NULL")
        .select(
            "label", F.posexplode_outer(feature_vector()).alias("feature_no", "value")
        )
        .filter(is_finite(F.col("value")))
        .groupBy("label", "feature_no")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumn("percents", F.lit([*percents]))
        .selectExpr(
            "*", "inline(arrays_zip(percents, estimates)) AS (percent, estimate)"
        )
        .select("label", "feature_no", "percent", "value_count", "estimate")
    )


def compute_correlations(complete_beats: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, or null if either is constant."""
    moments = compute_moments(complete_beats)
    feature_a, feature_b = np.triu_indices(len(FEATURES), 1)
    is_undefined = (moments.std[feature_a] == 0) | (moments.std[feature_b] == 0)
    columns = {
        "feature_a": feature_a.astype(np.int32),
        "feature_b": feature_b.astype(np.int32),
        "correlation": pa.array(
            moments.correlation[feature_a, feature_b].clip(-1, 1), mask=is_undefined
        ),
        "rows_used": np.full(len(feature_a), moments.count),
    }
    return complete_beats.sparkSession.createDataFrame(pa.table(columns))


def compute_class_separation(classified_beats: DataFrame) -> DataFrame:
    """Compute and rank each feature's one-way ANOVA `f_score` across beat classes.

    The score is null if there are fewer than two classes or the feature is constant in every class.
    """
    class_moments = list(
        compute_group_moments(classified_beats, F.col("beat_class")).values()
    )
    total = sum(class_moments, Moments())
    scores = np.full(len(FEATURES), np.nan)
    if len(class_moments) > 1:
        ss_between = sum(
            moments.count * (moments.mean - total.mean) ** 2
            for moments in class_moments
        )
        ss_within = sum(np.diag(moments.scatter) for moments in class_moments)
        dof_ratio = (total.count - len(class_moments)) / (len(class_moments) - 1)
        np.divide(ss_between * dof_ratio, ss_within, out=scores, where=ss_within > 0)
    columns = {
        "feature_no": np.arange(len(FEATURES), dtype=np.int32),
        "f_score": pa.array(scores, mask=np.isnan(scores)),
        "feature_rank": np.argsort(np.argsort(-scores, kind="stable")).astype(np.int32)
        + 1,
    }
    return classified_beats.sparkSession.createDataFrame(pa.table(columns))


def _sweep(scatter: np.ndarray, feature_no: int) -> np.ndarray:
    """Return the residual scatter matrix after regressing out one feature."""
    return (
        scatter
        - np.outer(scatter[feature_no], scatter[feature_no])
        / scatter[feature_no, feature_no]
    )


def select_features(classified_beats: DataFrame, max_features: int = 10) -> DataFrame:
    """Run forward stepwise selection, adding the feature that minimizes `wilks_lambda` each step.

    Wilks' lambda is det(within-class scatter) / det(total scatter), so each step multiplies it by
    the selected feature's ratio of residual within-class to residual total scatter. Ties are
    broken by lowest `feature_no`. The result is empty if there are fewer than two classes.
    """
    class_moments = list(
        compute_group_moments(classified_beats, F.col("beat_class")).values()
    )
    steps = []
    total_scatter = sum(class_moments, Moments()).scatter
    within_scatter = sum(
        (moments.scatter for moments in class_moments), np.zeros_like(total_scatter)
    )
    min_residual = MIN_TOLERANCE * np.diag(within_scatter)
    wilks_lambda = 1.0
    while len(class_moments) > 1 and len(steps) < max_features:
        eligible = np.flatnonzero(np.diag(within_scatter) > min_residual)
        if not len(eligible):
            break
        ratios = np.diag(within_scatter)[eligible] / np.diag(total_scatter)[eligible]
        best = np.argmax(ratios <= ratios.min() * (1 + LAMBDA_TIE_TOLERANCE))
        feature_no = int(eligible[best])
        wilks_lambda = wilks_lambda * min(float(ratios[best]), 1.0)
        steps.append((len(steps) + 1, feature_no, wilks_lambda))
        within_scatter = _sweep(within_scatter, feature_no)
        total_scatter = _sweep(total_scatter, feature_no)
    schema = "step_no int, feature_no int, wilks_lambda double"
    return classified_beats.sparkSession.createDataFrame(steps, schema)


def _compute_medians_and_mads(complete_beats: DataFrame) -> DataFrame:
    """Compute feature `medians` and median absolute deviations for labels with enough beats."""
    keys = ["label", "feature_no"]
    with cached(
        _pack_feature_values(complete_beats.filter("label IS NOT NULL"))
    ) as packed_values:
        medians = materialize(
            exact_medians(packed_values, keys, min_values=OUTLIER_MIN_BEATS)
        )
        with_medians = join_lookup(
            packed_values, medians.withColumnRenamed("median", "centre"), keys, "task"
        )
        abs_deviations = F.expr("transform(values, value -> abs(value - centre))")
        return materialize(
            exact_medians(
                with_medians.withColumn("values", abs_deviations), [*keys, "centre"]
            )
            .groupBy("label")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(feature_no, centre, median))) AS usual"
                )
            )
            .selectExpr("label", "usual.centre AS medians", "usual.median AS mads")
        )


def find_outliers(complete_beats: DataFrame) -> DataFrame:
    """Return beats with any feature more than `OUTLIER_DEVIATION` MADs from its label's median."""
    label_stats = _compute_medians_and_mads(complete_beats)
    deviations_sql = (
        "transform(vector, (value, i) -> try_divide(abs(value - medians[i]), mads[i]))"
    )
    return (
        join_lookup(complete_beats, label_stats, ["label"], spread_by="beat_id")
        .selectExpr("beat_id", "label", f"{deviations_sql} AS deviations")
        .selectExpr(
            "beat_id",
            "label",
            "array_max(deviations) AS deviation",
            "int(array_position(deviations, array_max(deviations))) - 1 AS feature_no",
            f"size(filter(deviations, each -> each > {OUTLIER_DEVIATION})) AS far_features",
        )
        .filter(f"deviation > {OUTLIER_DEVIATION}")
    )


def compute_drift(beats: DataFrame, baseline: Moments, period_col: str) -> DataFrame:
    """Compute each feature's mean shift and spread per period, in baseline standard deviations."""
    baseline_mean = array_literal(baseline.mean)[F.col("feature_no")]
    baseline_std = array_literal(baseline.std)[F.col("feature_no")]
    return (
        beats.selectExpr(period_col, "posexplode_outer(vector) AS (feature_no, value)")
        .groupBy(period_col, "feature_no")
        .agg(
            F.count("*").alias("messages"),
            F.try_divide(F.avg("value") - baseline_mean, baseline_std).alias(
                "mean_shift"
            ),
            F.try_divide(F.stddev_pop("value"), baseline_std).alias("spread_ratio"),
        )
    )
