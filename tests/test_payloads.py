"""Test payload encoding, decoding and approximate distinct counts."""

import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseloom.functions.clock import format_sent_at, parse_sent_at
from pulseloom.operators import log_audit, messages
from pulseloom.plans import log
from pulseloom.plans.log_sql import LOG_DAY, TOPIC_MESSAGES, USABLE
from pulseloom.schemas import TABLE_SCHEMAS
from tests.support import make_arrow_table, assert_tables_equal, make_df, to_tuples

TEXT_STRATEGY = st.none() | st.text()
RECORD_STRATEGY = st.tuples(
    TEXT_STRATEGY, TEXT_STRATEGY, st.none() | st.lists(st.none() | st.floats())
)


@settings(deadline=None, max_examples=8, derandomize=True, database=None)
@given(st.lists(RECORD_STRATEGY, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, records):
    rows = [(segment_id, *record) for segment_id, record in enumerate(records)]
    decoded_df = messages.decode_messages(
        messages.encode_messages(make_df(spark, rows, "ecg_segments"), "segment_id")
    )
    assert_tables_equal(
        decoded_df.drop("payload"),
        make_arrow_table(rows, TABLE_SCHEMAS["ecg_segments"]),
        tolerance=0,
    )


def test_truncated_payload_decodes_to_nulls(spark):
    # Synthetic payload, deliberately truncated at every byte offset.
    payload = '{"timestamp": "t", "ecg_signal": [-0.5, NaN, null, 1e-3], "x": {"a": [1]}, "label": "é"}'
    truncated_rows = [
        (payload.encode()[:length],) for length in range(len(payload.encode()))
    ]
    decoded_df = messages.decode_messages(
        make_df(spark, truncated_rows, "payload binary")
    ).drop("payload")
    assert set(to_tuples(decoded_df)) == {(None, None, None)}


def test_sent_at_format_parse_round_trip(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 70, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    formatted = format_sent_at(F.col("at"))
    df = make_df(spark, [(ts,) for ts in timestamps], "at timestamp").select(
        formatted, parse_sent_at(formatted)
    )
    assert set(to_tuples(df)) == {
        (ts.replace(tzinfo=None).isoformat(), ts) for ts in timestamps
    }


def test_payload_encode(data):
    result = data.run(log.payload_encode)
    assert_tables_equal(
        result.drop_columns("payload"), data.sql("FROM ecg_segments"), tolerance=0
    )
    for _, payload, sent_at, label, signal in to_tuples(result):
        input_fields = {"timestamp": sent_at, "ecg_signal": signal, "label": label}
        assert list(json.loads(payload)) == [
            k for k, v in input_fields.items() if v is not None
        ]


def test_approx_distinct_signals(data):
    exact = data.rows(
        f"""SELECT coalesce(day, 'all'), count(*), count(DISTINCT ecg_signal)
            FROM (SELECT {LOG_DAY}::VARCHAR AS day, * FROM {TOPIC_MESSAGES} WHERE {USABLE})
            GROUP BY ROLLUP (day)"""
    )
    estimated = to_tuples(data.run(log.approx_distinct_signals))
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= max(0.02 * expected[2], 1)


def test_distinct_estimate_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    signal_expr = "concat(array(double(id % 100000)), array_repeat(0D, 27))"
    log_df = spark.range(150_000).selectExpr(
        "timestamp_seconds(id) AS logged_at",
        f"binary(to_json(named_struct('ecg_signal', {signal_expr}))) AS payload",
    )
    estimates = {
        row[0]: row[2] for row in to_tuples(log_audit.estimate_distinct_signals(log_df))
    }
    for period, expected in {
        "1970-01-01": 86_400,
        "1970-01-02": 63_600,
        "all": 100_000,
    }.items():
        assert abs(estimates[period] - expected) < 0.02 * expected
