"""Rhythm analysis of annotated recordings: RR intervals, heart rate and ventricular runs.

A recording's beats are its distinct annotated positions. They are bucketed by position and sorted
within each bucket, and only a summary of each bucket is carried over to the next.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.operators.joins import join_lookup
from pulseloom.operators.ordered import with_running_aggregates
from pulseloom.operators.recordings import with_sample_rate

VENTRICULAR_CLASS = "ventricular"

_BUCKET_BITS = 20


def _bucket() -> Column:
    return F.shiftright("peak_no", _BUCKET_BITS)


def get_annotated_beats(annotations: DataFrame, label_codes: DataFrame) -> DataFrame:
    """Return the annotations whose label denotes a heartbeat, with their `beat_class`."""
    beat_labels = label_codes.filter("is_beat").select("label", "beat_class")
    # Filter nulls now: later joins would add this filter to one branch only, breaking shuffle reuse.
    valid_annotations = annotations.filter(
        "record_id IS NOT NULL AND peak_no IS NOT NULL"
    )
    return join_lookup(
        valid_annotations, beat_labels, ["label"], spread_by="annotation_id"
    )


def _compute_rr_intervals(beats: DataFrame) -> DataFrame:
    """Return each distinct `peak_no` with its RR interval `gap` and the previous `gap_before`."""
    buckets = beats.groupBy("record_id", _bucket().alias("bucket")).agg(
        F.expr("sort_array(collect_set(peak_no)) AS peaks")
    )
    bucket_tails = buckets.selectExpr(
        "record_id",
        "bucket",
        "element_at(peaks, -1) AS last",
        "try_element_at(peaks, -2) AS last_but_one",
    )
    bucket_window = Window.partitionBy("record_id").orderBy("bucket")
    second_last_peak = F.coalesce(
        F.lag("last_but_one").over(bucket_window), F.lag("last", 2).over(bucket_window)
    )
    preceding_peaks = F.array(
        second_last_peak, F.lag("last").over(bucket_window)
    ).alias("lead_in")
    triples_sql = (
        "arrays_zip(peaks, slice(chain, 2, size(peaks)), slice(chain, 1, size(peaks)))"
    )
    return (
        buckets.join(
            bucket_tails.select("record_id", "bucket", preceding_peaks),
            ["record_id", "bucket"],
        )
        .withColumn("chain", F.expr("concat(lead_in, peaks)"))
        .selectExpr(
            "record_id", f"inline({triples_sql}) AS (peak_no, previous, earlier)"
        )
        .selectExpr(
            "record_id",
            "peak_no",
            "peak_no - previous AS gap",
            "previous - earlier AS gap_before",
        )
    )


def summarize_rr_intervals(beats: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute mean, standard deviation, maximum and RMSSD of RR intervals per recording, in ms."""
    stats_in_samples = (
        _compute_rr_intervals(beats)
        .groupBy("record_id")
        .agg(
            F.expr("count(*) AS beats"),
            F.expr("avg(gap) AS mean"),
            F.expr("stddev_pop(gap) AS std"),
            F.expr("max(gap) AS longest"),
            F.expr("sqrt(avg(pow(gap - gap_before, 2))) AS rmssd"),
        )
        .filter("beats >= 2")
    )
    metric_cols = ("mean", "std", "longest", "rmssd")
    return with_sample_rate(
        stats_in_samples, headers, spread_by="record_id"
    ).selectExpr(
        "record_id",
        "beats",
        *(f"{name} * 1000D / rate_hz AS {name}_ms" for name in metric_cols),
    )


def heart_rate_by_minute(beats: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute the beat count, heart rate and longest RR interval per recording and minute.

    Each interval is assigned to the minute in which it ends.
    """
    minute_sql = "(peak_no - pmod(peak_no, 60L * rate_hz)) div (60L * rate_hz)"
    return (
        with_sample_rate(_compute_rr_intervals(beats), headers, spread_by="peak_no")
        .groupBy("record_id", F.expr(minute_sql).alias("minute_no"))
        .agg(
            F.expr("count(*) AS beats"),
            F.expr("60 / avg(gap / rate_hz) AS rate_bpm"),
            F.expr("1000 * max(gap / rate_hz) AS longest_ms"),
        )
    )


def find_ventricular_runs(beats: DataFrame, headers: DataFrame) -> DataFrame:
    """Find every run of two or more consecutive ventricular beats, with its length and rate.

    When annotations share a position, the lowest `annotation_id` determines the beat class.
    """
    distinct_beats = beats.groupBy("record_id", "peak_no").agg(
        F.expr(
            f"min_by(beat_class <=> '{VENTRICULAR_CLASS}', annotation_id) AS ventricular"
        )
    )
    last_non_ventricular = (F.max, F.expr("if(ventricular, NULL, peak_no)"))
    runs = (
        with_running_aggregates(
            distinct_beats,
            ["record_id"],
            ["peak_no"],
            _bucket(),
            follows=last_non_ventricular,
        )
        .filter("ventricular")
        .groupBy("record_id", "follows")
        .agg(
            F.expr("min(peak_no) AS first_peak_no"),
            F.expr("max(peak_no) AS last_peak_no"),
            F.expr("count(*) AS beats"),
        )
        .filter("beats >= 2")
        .drop("follows")
    )
    return with_sample_rate(runs, headers, spread_by="first_peak_no").selectExpr(
        *runs.columns,
        "60D * rate_hz * (beats - 1) / (last_peak_no - first_peak_no) AS rate_bpm",
    )
