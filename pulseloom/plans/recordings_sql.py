"""DuckDB SQL reference implementations of `recordings` queries, used to verify results in tests."""

from pulseloom.plans.segments_sql import summary_statistics_sql

SAMPLES = "(SELECT DISTINCT * FROM ecg_samples)"
ANNOTATIONS = "(SELECT DISTINCT * FROM ecg_annotations)"
MARKED_BEATS = (
    "(SELECT * FROM ecg_annotations JOIN label_codes USING (label) WHERE is_beat)"
)
RATE = "if(rate_hz > 0, rate_hz, 360) AS rate"
INTERVALS = f"""(
    SELECT record_id, peak_no, {RATE},
        (peak_no - lag(peak_no) OVER (PARTITION BY record_id ORDER BY peak_no)) * 1000 / rate AS ms
    FROM (SELECT DISTINCT record_id, peak_no FROM {MARKED_BEATS})
    LEFT JOIN ecg_recordings USING (record_id))"""

SEGMENTS_AROUND_ANNOTATIONS = f"""
SELECT annotation_id, record_id, peak_no, label, len(cut)::INT AS cut_samples,
    list_transform(range(1, 201), lambda i: cut[least(i, len(cut))]) AS ecg_signal
FROM (SELECT annotation_id, record_id, peak_no, label, list(lead1_mv ORDER BY sample_no) AS cut
      FROM (SELECT *, unnest(range(peak_no - 100, peak_no + 100)) AS sample_no FROM {ANNOTATIONS})
      JOIN {SAMPLES} USING (record_id, sample_no) GROUP BY ALL)"""

RECORDING_WINDOWS = f"""
SELECT record_id, floor(sample_no / 200)::BIGINT AS window_no, min(sample_no) AS first_sample_no,
    count(*)::INT AS sample_count, list(lead1_mv ORDER BY sample_no) AS ecg_signal
FROM {SAMPLES} GROUP BY ALL"""

RECORDING_TEAGER = f"""
SELECT record_id, sample_no,
    lead1_mv * lead1_mv - lag(lead1_mv) OVER along * lead(lead1_mv) OVER along AS teager
FROM {SAMPLES} WHERE isfinite(lead1_mv)
WINDOW along AS (PARTITION BY record_id ORDER BY sample_no)
QUALIFY lead(sample_no) OVER along - lag(sample_no) OVER along = 2"""

RECORDING_STATS = summary_statistics_sql(
    f"""SELECT * FROM (
        SELECT record_id, unnest([1, 2]) AS lead_no, unnest([lead1_mv, lead2_mv]) AS v
        FROM {SAMPLES}) WHERE isfinite(v)""",
    "record_id, lead_no",
    also="count(*) AS sample_count,",
)

RECORDING_AUDIT = """
WITH counted AS (
    SELECT record_id, count(*) AS stored, count(DISTINCT sample_no) AS positions,
        max(sample_no) - min(sample_no) + 1 AS span,
        count(DISTINCT sample_no) FILTER (isfinite(lead1_mv)) AS finite
    FROM ecg_samples GROUP BY ALL),
marked AS (
    SELECT record_id, count(DISTINCT annotation_id) AS marks,
        count(DISTINCT annotation_id) FILTER (found IS NULL) AS strays
    FROM ecg_annotations
    LEFT JOIN (SELECT record_id, sample_no AS peak_no, true AS found FROM ecg_samples)
    USING (record_id, peak_no) GROUP BY ALL)
SELECT record_id, record_id IN (SELECT record_id FROM ecg_recordings) AS has_header,
    coalesce(rate_hz = 360, false) AS rate_ok, declared_samples,
    coalesce(positions, 0) AS sample_count, coalesce(stored - positions, 0) AS repeated_rows,
    coalesce(span - positions, 0) AS missing_samples,
    coalesce(positions - finite, 0) AS invalid_samples,
    coalesce(marks, 0) AS annotations, coalesce(strays, 0) AS stray_annotations
FROM ecg_recordings FULL JOIN counted USING (record_id) FULL JOIN marked USING (record_id)"""

RECORDING_DROPOUTS = """
SELECT record_id, lag(sample_no) OVER (PARTITION BY record_id ORDER BY sample_no) + 1 AS gap_start,
    sample_no - 1 AS gap_end, sample_no - gap_start AS lost_samples
FROM ecg_samples WHERE isfinite(lead1_mv) QUALIFY lost_samples > 0"""

PEAKS = f"""(
    WITH energy AS (SELECT * REPLACE (round(teager, 9) AS teager) FROM ({RECORDING_TEAGER})),
    levels AS (SELECT record_id, avg(abs(teager)) AS level FROM energy GROUP BY ALL)
    SELECT * FROM energy JOIN levels USING (record_id)
    WINDOW along AS (PARTITION BY record_id ORDER BY sample_no)
    QUALIFY teager > 4 * level
        AND teager > coalesce(
            max(teager) OVER (along RANGE BETWEEN 72 PRECEDING AND 1 PRECEDING), 0)
        AND teager >= max(teager) OVER (along RANGE BETWEEN CURRENT ROW AND 72 FOLLOWING))"""


def nearest_annotation_sql(annotations: str) -> str:
    """Return SQL that left joins each peak to the nearest row of `annotations` within 54 samples."""
    return f"""
SELECT p.record_id, sample_no, teager, annotation_id, (peak_no - sample_no)::INT AS annotation_gap
FROM {PEAKS} p LEFT JOIN {annotations} a
    ON a.record_id = p.record_id AND peak_no BETWEEN sample_no - 54 AND sample_no + 54
QUALIFY row_number() OVER (PARTITION BY p.record_id, sample_no
                           ORDER BY abs(peak_no - sample_no), annotation_id) = 1"""


RECORDING_PEAKS = nearest_annotation_sql("ecg_annotations")

PEAK_DETECTION_SCORES = f"""
WITH matched AS (
    SELECT record_id, count(*) AS detected, count(DISTINCT annotation_id) AS hit
    FROM ({nearest_annotation_sql(MARKED_BEATS)}) GROUP BY ALL),
marked AS (SELECT record_id, count(DISTINCT peak_no) AS marks FROM {MARKED_BEATS} GROUP BY ALL)
SELECT record_id, coalesce(marks, 0) AS marked_beats, coalesce(detected, 0) AS peaks,
    coalesce(hit, 0) AS found_beats, found_beats / marks AS sensitivity,
    found_beats / detected AS precision
FROM marked FULL JOIN matched USING (record_id)"""

HEART_RATE_BY_MINUTE = f"""
SELECT record_id, floor(peak_no / (60 * rate))::BIGINT AS minute_no, count(*) AS beats,
    60000 / avg(ms) AS rate_bpm, max(ms) AS longest_ms
FROM {INTERVALS} GROUP BY ALL"""

VENTRICULAR_RUNS = f"""
WITH beats AS (
    SELECT record_id, peak_no, first(beat_class ORDER BY annotation_id) AS kind,
        row_number() OVER (PARTITION BY record_id ORDER BY peak_no) AS turn
    FROM {MARKED_BEATS} GROUP BY record_id, peak_no),
runs AS (
    SELECT *, {RATE}, turn - row_number() OVER (PARTITION BY record_id ORDER BY peak_no) AS run
    FROM beats LEFT JOIN ecg_recordings USING (record_id) WHERE kind = 'ventricular')
SELECT record_id, min(peak_no) AS first_peak_no, max(peak_no) AS last_peak_no, count(*) AS beats,
    60 * rate * (count(*) - 1) / (last_peak_no - first_peak_no) AS rate_bpm
FROM runs GROUP BY record_id, rate, run HAVING count(*) >= 2"""

BEAT_INTERVALS = f"""
SELECT record_id, count(*) AS beats, avg(ms) AS mean_ms, stddev_pop(ms) AS std_ms,
    max(ms) AS longest_ms, sqrt(avg(change * change)) AS rmssd_ms
FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY record_id ORDER BY peak_no) AS change
      FROM {INTERVALS})
GROUP BY record_id HAVING count(*) >= 2"""
