"""Tests for streaming jobs across micro-batches and restarts."""

import math
import os
import random
from datetime import timedelta
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulseloom.plans import streams, streams_sql
from pulseloom.plans.log_sql import TOPIC_MESSAGES
from pulseloom.schemas import LOG_SCHEMA, TABLE_SCHEMAS
from pulseloom.sources.files import Journal
from pulseloom.sources.sinks import AppendOnlyFolder
from pulseloom.streaming import monitors, runner
from pulseloom.streaming.ingest import start_ingest
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.runner import create_stream_writer
from pulseloom.streaming.scoring import OnlineClassifier
from pulseloom.streaming.windows import WINDOWS_SCHEMA, WindowAssembler
from tests import odd_tables
from tests.odd_tables import LABEL_CODES, START, messages
from tests.support import (
    DataFolder,
    Stop,
    add_parquet_file,
    make_arrow_table,
    assert_tables_equal,
    make_df,
    to_tuples,
    write_tables,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that adds input rows and runs a query from its checkpoint to completion."""

    def run_stream(start_query, rows, schema=LOG_SCHEMA):
        input_dir = f"{tmp_path}/inbox"
        if rows:
            add_parquet_file(input_dir, rows, schema)
        start_query(
            spark.readStream.schema(schema).parquet(input_dir)
        ).awaitTermination()

    return run_stream


@pytest.fixture
def feed_and_fail(feed, monkeypatch):
    """Like `feed`, but inject a failure right after the given method of `target` returns."""

    def run_with_failure(start_query, rows, target, method_name):
        original = getattr(target, method_name)

        def call_then_fail(*args):
            original(*args)
            raise Stop

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(target, method_name, call_then_fail)
            feed(start_query, rows)

    return run_with_failure


def test_stream_drop_resends(data):
    source_rows = data.rows(f"""SELECT payload, sent_at, label, partition_id, msg_offset
            FROM {TOPIC_MESSAGES} WHERE payload IS NOT NULL""")
    allowed_rows = {
        (sha256(payload).hexdigest(), *rest) for payload, *rest in source_rows
    }
    rows = to_tuples(data.run(streams.stream_drop_resends))
    assert set(rows) <= allowed_rows
    assert sorted(row[0] for row in rows) == sorted({row[0] for row in allowed_rows})


@pytest.mark.parametrize(
    ("files", "name", "in_place"),
    [(1, "part", False), (7, "part", True), (7, "[a],", False)],
)
def test_table_is_replayed_exactly_once_in_three_batches(
    spark, tmp_path, files, name, in_place
):
    """Each file's modification time is about a month earlier than the previous file's."""
    table_dir, batches = tmp_path / "table", []
    table_dir.mkdir()
    for file_index in range(files):
        file = table_dir / f"{name}-{file_index}.parquet"
        pq.write_table(
            make_arrow_table([(i,) for i in range(file_index, 70, files)], "id bigint"),
            file,
        )
        os.utime(file, (1e9 - file_index * 3e6,) * 2)

    def start_query(df):
        writer = create_stream_writer(
            df.select("id", "_metadata.file_path"), f"{tmp_path}/checkpoint", None
        )
        return writer.foreachBatch(
            lambda batch_df, _: batches.append(to_tuples(batch_df))
        ).start()

    Replay(spark, str(table_dir), "id bigint").with_restart(start_query)
    assert len(batches) == 3
    assert sorted(row_id for batch in batches for row_id, _ in batch) == list(range(70))
    assert {str(table_dir) in path for batch in batches for _, path in batch} == {
        in_place
    }


def test_partitioned_table_is_replayed_in_place(spark, tmp_path):
    table_dir, replayed_rows = f"{tmp_path}/table", []
    spark.range(0, 12, 1, 2).selectExpr("id", "int(id % 3) AS third").write.parquet(
        table_dir, partitionBy="third"
    )

    def start_query(df):
        writer = create_stream_writer(
            df.select("*", "_metadata.file_path"), f"{tmp_path}/checkpoint", None
        )
        return writer.foreachBatch(
            lambda batch_df, _: replayed_rows.extend(to_tuples(batch_df))
        ).start()

    Replay(spark, table_dir, "id bigint, third int").with_restart(start_query)
    assert sorted(row[:2] for row in replayed_rows) == [(i, i % 3) for i in range(12)]
    assert all(table_dir in row[2] for row in replayed_rows)


@pytest.mark.parametrize(
    "name",
    [
        "stream_partition_health",
        "stream_label_minute_counts",
        "stream_partition_sessions",
        "stream_recording_windows",
    ],
)
def test_results_are_independent_of_arrival_order(spark, tmp_path, name):
    tables = odd_tables.build_tables()
    rng = random.Random(2)
    for table in ("ecg_log", "ecg_samples"):
        shuffled_rows = rng.sample(tables[table], len(tables[table]))
        for file_index in range(3):
            add_parquet_file(
                f"{tmp_path}/{table}.parquet",
                shuffled_rows[file_index::3],
                TABLE_SCHEMAS[table],
            )
    ordered_data = DataFolder(spark, write_tables(tmp_path / "in-order", **tables))
    expected = ordered_data.sql(getattr(streams_sql, name.upper()))
    assert_tables_equal(getattr(streams, name)(spark, str(tmp_path)), expected)


def test_replayed_batch_is_idempotent_for_all_sinks(spark, settings, feed):
    sinks = settings.open_sinks(spark, "combined")
    checkpoint = settings.checkpoint("combined")
    written_batch_ids = []

    def fail_once(batch_id):
        written_batch_ids.append(batch_id)
        if written_batch_ids == [0, 1]:
            raise Stop

    def start_query(log_df):
        return start_ingest(log_df, sinks, checkpoint, on_written=fail_once)

    feed(start_query, messages(0, range(3)))
    with pytest.raises(StreamingQueryException):
        feed(start_query, messages(0, range(3, 6)))
    feed(start_query, messages(0, range(6, 9)))
    assert written_batch_ids == [0, 1, 1, 2]
    all_sinks = (sinks.archive, sinks.table, sinks.quarantine)
    assert [sink.read().count() for sink in all_sinks] == [9, 6, 3]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, settings, feed):
    sinks = settings.open_sinks(spark, "raw")
    feed(
        lambda log_df: start_ingest(log_df, sinks, settings.checkpoint("one")),
        messages(0, range(2)),
    )
    feed(lambda log_df: start_ingest(log_df, sinks, settings.checkpoint("two")), [])
    assert sinks.archive.read().count() == 4


def test_stream_with_processing_time_trigger_keeps_running(spark, settings):
    Path(settings.source).mkdir()
    sinks = settings.open_sinks(spark, "raw")
    log_df = settings.open_log(spark).stream()
    query = start_ingest(
        log_df, sinks, settings.checkpoint("raw"), every="200 milliseconds"
    )
    try:
        for batch_index in range(2):
            rows = messages(batch_index, range(2))
            add_parquet_file(
                settings.source, [*rows, ("other-topic", *rows[0][1:])], LOG_SCHEMA
            )
            query.processAllAvailable()
            assert sinks.archive.read().count() == 2 * (batch_index + 1)
    finally:
        query.stop()


def uses_rocksdb_state_store(job_dir):
    return (
        "RocksDBStateStoreProvider" in Path(job_dir, "checkpoint/offsets/0").read_text()
    )


def test_changelog_reads_only_latest_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_SNAPSHOT", 2)
    changelog = runner.ChangeLog(spark, str(tmp_path), "key string, n int", ["key"])
    for batch_id, key in enumerate("abcbd"):
        changelog.store(
            str(batch_id),
            batch_id,
            make_df(spark, [(key, batch_id)], "key string, n int"),
        )
    assert sorted(to_tuples(changelog.read())) == [
        ("a", 0),
        ("b", 3),
        ("c", 2),
        ("d", 4),
    ]
    assert not any("span-000000000" in file for file in changelog.read().inputFiles())


def test_health_counts_handle_restart_and_late_offsets(
    spark, tmp_path, feed, feed_and_fail, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_SNAPSHOT", 1)
    health = monitors.PartitionHealth(spark, f"{tmp_path}/health")
    feed(health.start, messages(0, [30, 31]))
    assert to_tuples(health.result()) == [("ecg-signals", 0, 2, 32, 0, 1, 0, 1)]
    feed_and_fail(health.start, messages(0, [4]), AppendOnlyFolder, "append")
    feed(health.start, messages(0, [5]))
    assert to_tuples(health.result()) == [("ecg-signals", 0, 4, 32, 0, 1, 0, 3)]
    assert uses_rocksdb_state_store(tmp_path / "health")


def test_payloads_are_deduplicated_across_batches(spark, tmp_path, feed, feed_and_fail):
    def make_messages(first_offset, *payloads):
        return [
            ("t", 0, first_offset + i, START, payload)
            for i, payload in enumerate(payloads)
        ]

    def get_emitted_offsets():
        return sorted(
            offset
            for (offset,) in to_tuples(deduplicator.result().select("msg_offset"))
        )

    deduplicator = monitors.FirstCopies(spark, f"{tmp_path}/first")
    feed(deduplicator.start, make_messages(20, b"a", b"a", b"", None))
    assert get_emitted_offsets() == [20, 22]
    feed_and_fail(
        deduplicator.start, make_messages(10, b"a", b"b"), AppendOnlyFolder, "append"
    )
    feed(deduplicator.start, make_messages(0, b"b", b"", b"c", b"a"))
    assert get_emitted_offsets() == [2, 11, 20, 22]
    assert uses_rocksdb_state_store(tmp_path / "first")


def test_late_message_merges_two_sessions(spark, tmp_path, feed):
    def make_messages_at(*seconds):
        return [
            ("t", 0, int(second), START + timedelta(seconds=second), None)
            for second in seconds
        ]

    sessions = monitors.PartitionSessions(spark, f"{tmp_path}/sessions")
    feed(sessions.start, make_messages_at(0, 120, 180.000001))
    assert [row[3] for row in sorted(to_tuples(sessions.result()))] == [1, 1, 1]
    feed(sessions.start, make_messages_at(60))
    assert [row[3] for row in sorted(to_tuples(sessions.result()))] == [3, 1]


def test_window_is_emitted_once_when_complete(spark, tmp_path, feed):
    values = [None, math.nan, math.inf, *map(float, range(397))]
    rows = [(1, index - 200, value, None) for index, value in enumerate(values)]
    assembler = WindowAssembler(spark, f"{tmp_path}/windows")
    schema = TABLE_SCHEMAS["ecg_samples"]
    feed(assembler.start, rows[:199] + rows[:50] + rows[201:], schema)
    assert assembler.result().isEmpty()
    feed(assembler.start, rows[199:200], schema)
    assert_tables_equal(
        assembler.result(), make_arrow_table([(1, -1, values[:200])], WINDOWS_SCHEMA)
    )
    feed(assembler.start, rows[::-1], schema)
    expected_windows = [(1, -1, values[:200]), (1, 0, values[200:])]
    assert_tables_equal(
        assembler.result(), make_arrow_table(expected_windows, WINDOWS_SCHEMA)
    )
    assert uses_rocksdb_state_store(tmp_path / "windows")


def test_classifier_does_not_retrain_on_replayed_batch(
    spark, tmp_path, feed, feed_and_fail
):
    learner = OnlineClassifier(
        spark, f"{tmp_path}/learner", make_df(spark, LABEL_CODES, "label_codes")
    )
    training_rows = messages(0, range(30), label="N") + messages(
        1, range(30), label="V"
    )
    feed_and_fail(learner.start, training_rows, Journal, "offer")
    feed(learner.start, messages(2, [1], label="V"))
    latest_batch_df = (
        learner.result().filter("batch_no = 1").select("trained_on", "predicted_class")
    )
    assert to_tuples(latest_batch_df) == [(40, "ventricular")]
    assert learner.result().count() == 41
    assert learner.classifier().classes == ["normal", "ventricular"]
