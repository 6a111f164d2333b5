"""Tests that run queries on small synthetic inputs and compare with hand-computed results."""

from datetime import date, timedelta
from math import inf, log, nan, sqrt

import pytest

from pulseloom.plans import all_queries
from pulseloom.schemas import TOPIC
from tests.odd_tables import LABEL_CODES, START, payload
from tests.support import to_tuples, write_tables

QUERIES = all_queries()
RAMP = [float(i) for i in range(28)]


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query on the given tables and asserts its result.

    Result rows are sorted by their string representation, so list expected rows in that order.
    """

    def assert_query_result(query_name, expected, **tables):
        rows = sorted(
            to_tuples(QUERIES[query_name](spark, write_tables(tmp_path, **tables))),
            key=str,
        )
        assert len(rows) == len(expected)
        for row, expected_row in zip(rows, expected):
            assert list(row) == [
                pytest.approx(v) if isinstance(v, float) else v for v in expected_row
            ]

    return assert_query_result


def at(seconds):
    return START + timedelta(seconds=seconds)


def make_kafka_message(offset, seconds=0, value=None, partition=0, topic=TOPIC):
    return (topic, partition, offset, at(seconds), value)


def saved(version, job, offsets_json):
    return (version, job, at(version), f'{{"{TOPIC}": {offsets_json}}}')


def lead(record_id, values_by_index):
    return [(record_id, index, value, None) for index, value in values_by_index.items()]


def beats(*rows):
    """Build feature rows from (label, feature 0, feature 1) tuples; all other features are 0."""
    return [(i, None, *row, *[0.0] * 52) for i, row in enumerate(rows)]


def test_partition_bounds_and_offset_gaps(check):
    rows = [
        make_kafka_message(5, 9, b"abc"),
        make_kafka_message(6, 30),
        make_kafka_message(70, 2, b""),
        make_kafka_message(1, topic="other"),
    ]
    expected_bounds = [
        (TOPIC, 0, 5, 71, 3, 1, 3, at(2)),
        ("other", 0, 1, 2, 1, 1, 0, at(0)),
    ]
    check("log_partition_bounds", expected_bounds, ecg_log=rows)
    check("offset_gaps", [(TOPIC, 0, 7, 69, 63)], ecg_log=rows)


def test_out_of_order_timestamp_assigns_earlier_offsets_to_its_run(check):
    rows = [
        make_kafka_message(3, 10),
        make_kafka_message(4, 130),
        make_kafka_message(6, 59),
        make_kafka_message(7, 60),
        make_kafka_message(9, 200),
    ]
    expected_runs = [
        (at(60), 0, 0, 7, 3),
        (at(120), 0, 7, 8, 1),
        (at(240), 0, 8, 10, 1),
    ]
    check("minute_run_ledger", expected_runs, ecg_log=rows)


def test_message_is_late_only_when_delay_exceeds_one_minute(check):
    event_times = [
        "2025-03-10T23:49:00",
        "2025-03-10T23:48:59.5",
        "2025-03-10 20:00:00",
        None,
    ]
    rows = [
        make_kafka_message(n, 0, payload(event_time, "N", None))
        for n, event_time in enumerate(event_times)
    ]
    check("late_messages", [(0, 1, 60_500_000, 500_000)], ecg_log=rows)
    expected_counts = [(at(-120), "N", 1), (at(-60), "N", 1)]
    check("stream_label_minute_counts", expected_counts, ecg_log=rows)


def test_reports_first_matching_reject_reason(check):
    signals = [None, [nan] * 27, [*RAMP, inf], RAMP]
    payloads = [None, *(payload(None, None, signal) for signal in signals)]
    reasons = [
        ("no_payload", None),
        ("no_signal", None),
        ("too_short", 27),
        ("bad_sample", 29),
    ]
    expected = [(TOPIC, 0, offset, *reason) for offset, reason in enumerate(reasons)]
    check(
        "signal_rejects",
        expected,
        ecg_log=[make_kafka_message(n, 0, p) for n, p in enumerate(payloads)],
    )


def test_only_standard_infinity_literals_parse_as_samples(check):
    literals = ['"Infinity"', "-Infinity", '"+INF"', '"-INF"', '"+Infinity"']
    payloads = [
        f'{{"label": "+INF", "ecg_signal": [null, {literal}]}}' for literal in literals
    ]
    signals = [[None, inf], [None, -inf], None, None, None]
    expected = [(TOPIC, 0, n, None, "+INF", signal) for n, signal in enumerate(signals)]
    rows = [
        make_kafka_message(n, 0, payload_json.encode())
        for n, payload_json in enumerate(payloads)
    ]
    check("payload_decode", expected, ecg_log=rows)


def test_field_drift_ignores_nested_fields_even_with_duplicate_keys(check):
    payload_json = (
        rb'{"label": "[\"1", "meta": {"a": 1, "a": 2}, "n": NaN, "q": "1", "z": null}'
    )
    field_types = {
        "label": "string",
        "meta": "object",
        "n": "number",
        "q": "string",
        "z": "null",
    }
    expected = [
        (date(2025, 3, 10), name, json_type, 1, name == "label")
        for name, json_type in field_types.items()
    ]
    check(
        "payload_field_drift",
        expected,
        ecg_log=[
            make_kafka_message(0, 0, payload_json),
            make_kafka_message(1, 0, b"[{}]"),
        ],
    )


def test_offset_files_with_rewound_offsets_or_dropped_partitions(check):
    offset_files = [
        saved(1, "raw", '{"0": 5, "1": 2}'),
        saved(2, "raw", '{"0": "cut'),
        saved(3, "raw", '{"0": 4}'),
        saved(4, "raw", '{"0": 5, "2": 1}'),
        saved(5, "features", '{"0": 1}'),
    ]
    expected_faults = [
        (1, "raw", True, 2, 0, 0),
        (2, "raw", False, None, None, None),
        (3, "raw", True, 1, 1, 1),
        (4, "raw", True, 2, 0, 1),
        (5, "features", True, 1, 0, 0),
    ]
    check("progress_faults", expected_faults, offset_files=offset_files)
    check("progress_decode", [(3, "raw", TOPIC, 0, 4)], offset_files=offset_files[1:3])
    expected_lags = [
        ("combined", 0, 0, 3, 5, at(1), 3),
        ("features", 0, 1, 3, 5, at(1), 2),
        ("raw", 0, 5, 2, 3, at(7), 0),
    ]
    rows = [
        make_kafka_message(3, 1, b"ab"),
        make_kafka_message(5, 8, b"cde"),
        make_kafka_message(9, 7),
    ]
    check("consumer_lag", expected_lags, offset_files=offset_files, ecg_log=rows)


def test_reconciliation_finds_lost_and_duplicate_records(check):
    lost, duplicated, matched, unconsumed = (
        payload(timestamp, "N", [nan]) for timestamp in "abcd"
    )
    rows = [
        make_kafka_message(n, 0, p)
        for n, p in enumerate([lost, duplicated, lost, matched, unconsumed])
    ]
    lines = [
        (n, "file", p.decode())
        for n, p in enumerate([lost, duplicated, duplicated, matched])
    ]
    expected = [(0, 0, "a", 2, 1, "lost"), (0, 1, "b", 1, 2, "repeated")]
    offset_files = [saved(1, "raw", '{"0": 4}')]
    check(
        "archive_reconcile",
        expected,
        ecg_log=rows,
        archive_lines=lines,
        offset_files=offset_files,
    )


def test_each_job_resumes_from_its_own_committed_offsets(check):
    rows = [
        make_kafka_message(n, 0, payload(None, "N", RAMP if n else None))
        for n in range(3)
    ]
    rows += [make_kafka_message(7, partition=1), make_kafka_message(0, partition=2)]
    offset_files = [
        saved(1, "raw", '{"0": 2}'),
        saved(2, "features", '{"0": 1, "1": 3, "2": 9}'),
    ]
    expected_counts = [
        ("combined", "N", 3, 2, 1),
        ("combined", None, 2, 0, 2),
        ("features", "N", 0, 2, 0),
        ("features", None, 0, 0, 1),
        ("raw", "N", 1, 0, 0),
        ("raw", None, 2, 0, 0),
    ]
    check(
        "ingest_live_services", expected_counts, ecg_log=rows, offset_files=offset_files
    )
    expected_losses = [
        (0, 1, None, 0, 0, 2, 3),
        (1, 3, "expired", 4, 0, 1, 8),
        (2, 9, "ahead", 8, 0, 0, 9),
    ]
    check(
        "ingest_lost_offsets", expected_losses, ecg_log=rows, offset_files=offset_files
    )
    rows_with_gap = [rows[0], rows[2]]
    check(
        "ingest_lost_offsets",
        [(0, 1, None, 0, 1, 0, 3)],
        ecg_log=rows_with_gap,
        offset_files=offset_files,
    )


def test_duplicate_signals_match_regardless_of_timestamp_and_label(check):
    records = [("t1", "N", RAMP), ("t2", None, [-0.0, *RAMP[1:]]), ("t1", "V", RAMP)]
    records += [("t1", "V", [*RAMP, 0.0])]
    rows = [
        make_kafka_message(n, 9 - n, payload(*record))
        for n, record in enumerate(records)
    ]
    check("replayed_signals", [(0, 2, 3, 2, 2, at(9))], ecg_log=rows)
    segments = [(segment_id, *record) for segment_id, record in enumerate(records)]
    check("label_conflicts", [(0, 2, 2, "V", 1)], ecg_segments=segments)


def test_signal_quality_for_flat_and_stuck_signals(check):
    signals = [[0.5] * 28, [*RAMP, 27.0, 27.0, 0.0], RAMP[:27]]
    expected = [(0, 28, 0.0, 28, 28, True), (1, 31, 27.0, 3, 5, False)]
    segments = [
        (segment_id, None, None, signal) for segment_id, signal in enumerate(signals)
    ]
    check("signal_quality", expected, ecg_segments=segments)


def test_recording_with_missing_samples(check):
    samples = lead(1, {0: 1.0, 1: 3.0, 2: 3.0, 3: nan, 6: 1.0}) + lead(1, {1: 3.0})
    headers = [(2, 500, 9, None, None)]
    annotations = [(1, 1, 2, "N"), (1, 1, 2, "N"), (2, 1, 4, "N")]
    expected_audit = [
        (1, False, False, None, 5, 1, 2, 1, 2, 1),
        (2, True, False, 9, 0, 0, 0, 0, 0, 0),
    ]
    tables = {
        "ecg_samples": samples,
        "ecg_recordings": headers,
        "ecg_annotations": annotations,
    }
    check("recording_audit", expected_audit, **tables)
    check("recording_dropouts", [(1, 3, 5, 3)], **tables)
    check("recording_teager", [(1, 1, 6.0)], **tables)
    entropy = log(8) - 0.75 * log(3)
    expected_stats = (2.0, 1.0, 3.0, 1.0, 2.0, 20.0, entropy, 0.0, -2.0)
    check("recording_stats", [(1, 1, 4, *expected_stats)], **tables)


def test_peak_detection_at_window_boundaries(check):
    """A spike suppresses an equal one 72 samples later; one 73 samples later is a separate peak."""
    spikes = dict.fromkeys([100, 172, 400, 473, 700], 1.0)
    samples = lead(1, dict.fromkeys(range(800), 0.0) | spikes)
    annotations = [
        (1, 1, 46, "N"),
        (3, 1, 390, "N"),
        (2, 1, 410, "N"),
        (4, 1, 755, "N"),
    ]
    matches = {100: (1, -54), 400: (2, 10), 473: (None, None), 700: (None, None)}
    tables = {
        "ecg_samples": samples,
        "ecg_annotations": annotations,
        "label_codes": LABEL_CODES,
    }
    check(
        "recording_peaks",
        [(1, peak, 1.0, *match) for peak, match in matches.items()],
        **tables,
    )
    check("peak_detection_scores", [(1, 4, 4, 2, 0.5, 0.5)], **tables)


def test_beat_intervals_use_sampling_rate_and_distinct_beats(check):
    annotations = [(0, "N"), (250, "V"), (250, "N"), (300, "no beat"), (750, "N")]
    tables = {
        "ecg_annotations": [
            (i, 1, *annotation) for i, annotation in enumerate(annotations)
        ],
        "ecg_recordings": [(1, 250, None, None, None)],
        "label_codes": LABEL_CODES,
    }
    check("beat_intervals", [(1, 3, 1500.0, 500.0, 2000.0, 1000.0)], **tables)


def test_outlier_detection_requires_twenty_beats_and_nonzero_mad(check):
    """Feature 0 has median 9.5 and MAD 5. Feature 1 has MAD 0, so it is skipped."""
    inliers = [(float(i), 0.0) for i in range(19)]
    groups = {
        "N": [*inliers, (164.5, 1e6)],
        "V": [*inliers[1:], (1e6, 0)],
        "A": [*inliers, (159.5, 0)],
    }
    rows = beats(
        *((label, *values) for label, group in groups.items() for values in group)
    )
    check("feature_outliers", [(19, "N", 31.0, 0, 1)], feature_history=rows)


def test_feature_profiles_correlations_and_class_separation(spark, tmp_path):
    rows = beats(("N", 0, 1), ("N", 2, 0), ("V", 4, 0), ("V", 6, 3), ("V", nan, 9))
    data_dir = write_tables(tmp_path, feature_history=rows, label_codes=LABEL_CODES)

    def collect_values(query_name, condition="true"):
        result_df = QUERIES[query_name](spark, data_dir).filter(condition)
        return [value for row in to_tuples(result_df) for value in row]

    profile = collect_values(
        "feature_profile_by_label", "label = 'V' AND feature_no = 0"
    )
    assert profile == ["V", 0, 2, 1, 5.0, 1.0, 4.0, 6.0, 5.0]
    assert collect_values("feature_correlation", "feature_b = 1") == pytest.approx(
        [0, 1, 6 / sqrt(120), 4]
    )
    separation = collect_values("feature_class_separation", "feature_no < 3")
    assert separation == pytest.approx([0, 8.0, 1, 1, 0.4, 2, 2, None, 3])
    # The within-class scatter matrix is [[4, 2], [2, 5]]; the total scatter is [[20, 6], [6, 6]].
    assert collect_values("feature_subset_selection") == pytest.approx(
        [1, 0, 4 / 20, 2, 1, 16 / 84]
    )
