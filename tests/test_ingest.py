"""Test the output, crash recovery and idempotency of the ingest and maintenance jobs."""

import json
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import count
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from pulseloom.jobs import upkeep
from pulseloom.jobs.recordings import build_features, publish
from pulseloom.plans import features, ingest, streams
from pulseloom.plans.log_sql import (
    LINES,
    LOG_DAY,
    PROGRESS,
    TOPIC_MESSAGES,
    USABLE,
    with_position_sql,
)
from pulseloom.plans.recordings_sql import SEGMENTS_AROUND_ANNOTATIONS
from pulseloom.schemas import (
    FEATURE_FIELDS_DDL,
    FEATURE_TABLE_SCHEMA,
    FEATURES,
    LOG_SCHEMA,
)
from pulseloom.sources import log as table_log
from pulseloom.sources.feature_table import ParquetFeatureTable
from pulseloom.sources.files import ConflictError, Folder, Journal
from pulseloom.sources.sinks import AppendOnlyFolder, VersionedTable
from tests import naive
from tests.odd_tables import make_beat, messages, payload, make_recording
from tests.support import (
    Stop,
    add_parquet_file,
    make_arrow_table,
    assert_tables_equal,
    make_df,
    to_tuples,
)

STORED_SCHEMA = f"sent_at string, label string, {FEATURE_FIELDS_DDL}"
STORED_WITH_OFFSETS_SCHEMA = f"partition_id int, msg_offset bigint, {STORED_SCHEMA}"
RECORD_COLUMNS = "sent_at, label, ecg_signal"
HISTORY_SQL = "SELECT * EXCLUDE beat_id FROM feature_history"


def expected_pending_features(data, job_name, columns):
    pending_sql = f"SELECT {columns} FROM {with_position_sql(job_name)} WHERE msg_offset >= position"
    return naive.with_features(data.rows(f"WITH {PROGRESS} {pending_sql}"))


def get_sink_labels(sinks):
    """Return label counts for the archive, and for the feature table and quarantine combined."""
    archive_counts, feature_counts, quarantine_counts = (
        Counter(label for (label,) in to_tuples(sink.read().select("label")))
        for sink in (sinks.archive, sinks.table, sinks.quarantine)
    )
    return archive_counts, feature_counts + quarantine_counts


def expected_exactly_once_labels(*rows):
    return (Counter(f"{row[1]}/{row[2]}" for row in rows),) * 2


def make_feature_df(spark, *pairs):
    """Build a feature DataFrame with one row per `(timestamp, label)` pair."""
    return make_df(
        spark, [(*pair, *[0.5] * 54) for pair in pairs], FEATURE_TABLE_SCHEMA
    )


def content(table):
    return Counter(to_tuples(table.read().select("timestamp", "label")))


def test_ingest_raw_and_features(data, settings, monkeypatch):
    job_settings = replace(settings, source=f"{data.folder}/ecg_log.parquet")
    monkeypatch.setattr(ingest, "new_settings", lambda *_: job_settings)
    expected = make_arrow_table(
        expected_pending_features(
            data, "combined", f"partition_id, msg_offset, {RECORD_COLUMNS}"
        ),
        STORED_WITH_OFFSETS_SCHEMA,
    )
    assert_tables_equal(data.run(ingest.ingest_raw_and_features), expected, 1e-7)
    catalog_df = data.spark.table(settings.table).withColumnRenamed(
        "timestamp", "sent_at"
    )
    assert_tables_equal(
        catalog_df, expected.drop_columns(["partition_id", "msg_offset"]), 1e-7
    )


def test_live_publish_to_table(data):
    expected = data.rows(
        f"""SELECT label, count(*), count(*), count_if({USABLE}), count_if(NOT {USABLE}), 0
            FROM ({SEGMENTS_AROUND_ANNOTATIONS}) GROUP BY label"""
    )
    assert Counter(to_tuples(data.run(ingest.live_publish_to_table))) == Counter(
        expected
    )


def test_archive_replay_to_log(data):
    result = data.run(ingest.archive_replay_to_log).sort_by("msg_offset")
    missing_sql = f"""SELECT {RECORD_COLUMNS} FROM {LINES} EXCEPT SELECT {RECORD_COLUMNS} FROM {TOPIC_MESSAGES}
                 EXCEPT SELECT NULL, NULL, NULL"""
    assert_tables_equal(
        result.drop_columns(["partition_id", "msg_offset"]), data.sql(missing_sql)
    )
    keys_by_partition = defaultdict(list)
    for partition, offset, sent_at, *_ in to_tuples(result):
        assert offset == len(keys_by_partition[partition])
        keys_by_partition[partition].append(
            (sent_at is not None, (sent_at or "").encode())
        )
    assert all(
        sort_keys == sorted(sort_keys) for sort_keys in keys_by_partition.values()
    )


def test_repeated_archive_replay_appends_only_new_records(spark, tmp_path):
    target = table_log.TableLog(spark, str(tmp_path), partitions=1)
    log_df = make_df(spark, [], LOG_SCHEMA)
    for timestamps in ("baa", "bac"):
        lines = [
            (n, "file", payload(ts, None, None).decode())
            for n, ts in enumerate(timestamps)
        ]
        upkeep.replay_archive(make_df(spark, lines, "archive_lines"), log_df, target)
    replayed = to_tuples(
        target.scan().orderBy("msg_offset").select("msg_offset", "payload")
    )
    assert [(n, json.loads(value)["timestamp"]) for n, value in replayed] == list(
        enumerate("abc")
    )


def test_ingest_features_only(data):
    expected = make_arrow_table(
        data.rows(HISTORY_SQL)
        + expected_pending_features(data, "features", RECORD_COLUMNS),
        STORED_SCHEMA,
    )
    assert_tables_equal(data.run(ingest.ingest_features_only), expected, 1e-7)


def test_stream_raw_and_features(data):
    rows = data.rows(
        f"SELECT partition_id, msg_offset, {RECORD_COLUMNS} FROM {TOPIC_MESSAGES}"
    )
    expected = make_arrow_table(naive.with_features(rows), STORED_WITH_OFFSETS_SCHEMA)
    assert_tables_equal(data.run(streams.stream_raw_and_features), expected, 1e-7)


def test_backfill_features_from_archive(data):
    rows = naive.with_features(
        data.rows(f"SELECT line_id, {RECORD_COLUMNS} FROM {LINES}")
    )
    expected = make_arrow_table(rows, f"line_id bigint, {STORED_SCHEMA}")
    assert_tables_equal(data.run(ingest.backfill_features_from_archive), expected, 1e-7)


def test_feature_table_upsert(data):
    timestamped_sql = f"SELECT {RECORD_COLUMNS} FROM ecg_segments WHERE sent_at != '' ORDER BY segment_id"
    latest_by_timestamp = {
        row[0]: row for row in naive.with_features(data.rows(timestamped_sql))
    }
    unchanged_rows = [
        row for row in data.rows(HISTORY_SQL) if row[0] not in latest_by_timestamp
    ]
    expected = make_arrow_table(
        [*unchanged_rows, *latest_by_timestamp.values()], STORED_SCHEMA
    )
    assert_tables_equal(data.run(ingest.feature_table_upsert), expected, 1e-7)


def test_feature_daily_drift(data):
    history = np.array(
        [
            row[2:]
            for row in data.rows(HISTORY_SQL)
            if all(map(naive.is_finite, row[2:]))
        ]
    )
    vectors_by_day, rows = defaultdict(list), []
    for day, signal in data.rows(f"SELECT {LOG_DAY}, ecg_signal FROM {TOPIC_MESSAGES}"):
        if naive.is_usable(signal) and len(set(signal)) > 1:
            vectors_by_day[day].append(naive.features(signal))
    for day, vectors in vectors_by_day.items():
        for feature_no, (current, baseline) in enumerate(
            zip(np.array(vectors).T, history.T)
        ):
            metrics = (current.mean() - baseline.mean(), current.std())
            scaled = [
                metric / baseline.std() if np.ptp(baseline) else None
                for metric in metrics
            ]
            rows.append((day, feature_no, len(current), *scaled))
    schema = "log_day date, feature_no int, messages long, mean_shift double, spread_ratio double"
    assert_tables_equal(
        data.run(features.feature_daily_drift), make_arrow_table(rows, schema), 1e-7
    )


def test_runs_are_incremental_and_retain_idle_partition_offsets(spark, settings):
    initial_rows = messages(0, range(5, 9)) + messages(1, range(3))
    new_rows = messages(1, [3, 7])
    new_rows += messages(2, [2**33])
    job = settings.open_job(spark, "combined")
    add_parquet_file(settings.source, initial_rows, LOG_SCHEMA)
    assert job.run().ranges == {0: (5, 9), 1: (0, 3)}
    add_parquet_file(settings.source, new_rows, LOG_SCHEMA)
    assert job.run().ranges == {1: (3, 8), 2: (2**33, 2**33 + 1)}
    assert job.run() is None
    committed_offsets = json.loads(Path(job.store.latest_path()).read_text())
    assert committed_offsets == {"ecg-signals": {"0": 9, "1": 8, "2": 2**33 + 1}}
    assert get_sink_labels(job.sinks) == expected_exactly_once_labels(
        *initial_rows, *new_rows
    )
    assert spark.table(settings.table).columns == ["timestamp", "label", *FEATURES]
    assert settings.open_job(spark, "raw").store.positions() == {}


def test_ingest_is_exactly_once_after_crash_at_each_file_move(
    spark, settings, monkeypatch
):
    """Each restart completes one more file move, and new messages arrive between attempts."""
    original_move = Folder.move
    rows = messages(0, range(4))
    add_parquet_file(settings.source, rows, LOG_SCHEMA)
    for attempt in count():
        move_counter = count()

        def crash_on_second_move(*args, move_counter=move_counter):
            if next(move_counter):
                raise Stop
            original_move(*args)

        monkeypatch.setattr(Folder, "move", crash_on_second_move)
        try:
            assert settings.open_job(spark, "combined").run().ranges == {0: (0, 4)}
            break
        except Stop:
            rows += messages(0, [4 + attempt])
            add_parquet_file(settings.source, rows[-1:], LOG_SCHEMA)
    monkeypatch.undo()
    job = settings.open_job(spark, "combined")
    job.run()
    assert attempt >= 7
    assert get_sink_labels(job.sinks) == expected_exactly_once_labels(*rows)


def test_sinks_stay_consistent_after_cache_loss(spark, settings, monkeypatch):
    """After each write, clear the cache to simulate executor loss and add a message to the log."""
    original_append = AppendOnlyFolder.append
    rows = messages(0, range(9))
    new_offsets = count(9)

    def append_and_clear_cache(*args):
        original_append(*args)
        spark.catalog.clearCache()
        add_parquet_file(settings.source, messages(0, [next(new_offsets)]), LOG_SCHEMA)

    add_parquet_file(settings.source, rows, LOG_SCHEMA)
    monkeypatch.setattr(AppendOnlyFolder, "append", append_and_clear_cache)
    job = settings.open_job(spark, "combined")
    job.run()
    assert get_sink_labels(job.sinks) == expected_exactly_once_labels(*rows)
    assert job.store.positions() == {0: 9}


def test_concurrent_runs_ingest_each_message_once(spark, settings):
    job_a, job_b, job_c, job_d = (settings.open_job(spark, "raw") for _ in range(4))
    add_parquet_file(settings.source, messages(0, range(6)), LOG_SCHEMA)
    batch_a, batch_b = job_a.plan(), job_b.plan()
    job_a.write(batch_a)
    job_a.commit(batch_a)
    add_parquet_file(settings.source, messages(0, range(6, 12)), LOG_SCHEMA)
    batch_c = job_c.plan()
    job_b.write(batch_b)
    job_b.commit(batch_b)
    job_c.write(batch_c)
    job_d.run()
    job_c.commit(batch_c)
    assert job_a.run() is None and job_a.store.positions() == {0: 12}
    assert job_a.sinks.archive.read().count() == 12


def test_commit_fails_after_concurrent_offset_update(spark, settings):
    add_parquet_file(settings.source, messages(0, range(3)), LOG_SCHEMA)
    job = settings.open_job(spark, "raw")
    batch = job.plan()
    job.store.advance({0: 1})
    with pytest.raises(ConflictError):
        job.commit(batch)


def test_multi_file_batch_is_published_with_single_rename(spark, tmp_path, monkeypatch):
    original_move, destinations = Folder.move, []
    monkeypatch.setattr(
        Folder,
        "move",
        lambda *args: (destinations.append(args[2]), original_move(*args)),
    )
    sink = AppendOnlyFolder(spark, str(tmp_path), "id bigint", "json")
    sink.append("many", spark.range(0, 500, numPartitions=500))
    assert destinations == ["_batches/many.receipt", "/batch=many"]
    assert len(list(tmp_path.glob("batch=many/part-*"))) == 500


def test_append_completes_interrupted_rename(spark, tmp_path):
    """Directory renames are not atomic on object stores, which copy files one by one."""
    sink = AppendOnlyFolder(spark, str(tmp_path), "id bigint")
    df = spark.range(0, 4, 1, 4)
    sink.append("half", df)
    staging_dir = tmp_path / (tmp_path / "_batches/half.receipt").read_text()
    staging_dir.mkdir()
    for file in sorted(tmp_path.glob("batch=half/part-*"))[:2]:
        file.rename(staging_dir / file.name)
    sink.append("half", df)
    assert sorted(to_tuples(sink.read())) == [(0,), (1,), (2,), (3,)]


def test_journal_finds_latest_entry_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    journal = Journal(spark, str(tmp_path))
    for i in range(19):
        journal.append(str(i))
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "last_name")
        assert journal.latest() == "18"
    (tmp_path / "_hint").write_text("1x")
    assert journal.latest() == "18"


def test_max_offsets_splits_backlog_into_bounded_batches(spark, settings, monkeypatch):
    monkeypatch.setattr(table_log, "PUSHED_BOUNDS", 1)
    rows = messages(0, [100, 101, 102, 103, 105, 10**9]) + messages(3, range(4))
    add_parquet_file(settings.source, rows, LOG_SCHEMA)
    job = settings.open_job(spark, "combined")
    batches = [job.run(max_offsets=3) for _ in range(4)]
    assert [batch and batch.ranges[0] for batch in batches] == [
        (100, 103),
        (103, 106),
        (10**9, 10**9 + 1),
        None,
    ]
    assert get_sink_labels(job.sinks) == expected_exactly_once_labels(*rows)


def test_missing_log_raises_error(spark, settings):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        settings.open_job(spark, "raw").run()


def test_archive_is_json_lines_without_null_fields(spark, settings):
    payloads = [
        b'{"ecg_signal": [1, NaN, null], "label": "N", "more": 1}',
        b"ping",
        None,
    ]
    rows = [
        (*row[:4], payload) for row, payload in zip(messages(0, range(3)), payloads)
    ]
    add_parquet_file(settings.source, rows, LOG_SCHEMA)
    settings.open_job(spark, "raw").run()
    files = Path(settings.location("archive")).glob("batch=*/*.json")
    lines = sorted(line for file in files for line in file.read_text().splitlines())
    assert lines == ['{"label":"N","ecg_signal":[1.0,"NaN",null]}', "{}", "{}"]


def test_append_to_existing_table_resolves_columns_by_name(spark, settings, tmp_path):
    columns = reversed(FEATURE_TABLE_SCHEMA.split(", "))
    spark.sql(f"CREATE NAMESPACE {settings.table.split('.')[0]}")
    spark.sql(f"CREATE TABLE {settings.table} ({', '.join(columns)}) USING parquet")
    (row,) = messages(0, [1])
    add_parquet_file(settings.source, [row], LOG_SCHEMA)
    settings.open_job(spark, "features").run()
    (stored_row,) = to_tuples(spark.table(settings.table).select("label", *FEATURES))
    assert stored_row == pytest.approx(
        ("0/1", *naive.features(json.loads(row[4])["ecg_signal"]))
    )


def test_upsert_is_atomic_idempotent_and_visible_to_new_catalog(
    spark, settings, tmp_path, monkeypatch
):
    rng = random.Random(4)
    table = settings.open_table(spark)
    existing = [
        ("t1", "old"),
        ("t1", "old"),
        ("t2", "kept"),
        (None, "kept"),
        ("", "kept"),
    ]
    table.append("old", make_feature_df(spark, *existing))
    updates = [("t1", "outdated"), ("t1", None), ("t3", "new"), ("", "untimed")]
    rows = [(i, *row, make_beat(rng)) for i, row in enumerate(updates)] + [
        (9, "t2", "short", [1])
    ]
    segments_df = make_df(spark, rows, "ecg_segments")
    rejects = VersionedTable(spark, f"{tmp_path}/no")

    original_move = Folder.move

    def crash_on_feature_table_move(folder, *names):
        if folder.uri.startswith(settings.location("features")):
            raise Stop
        original_move(folder, *names)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "move", crash_on_feature_table_move)
        upkeep.merge_segments(segments_df, table, rejects)
    assert content(table) == Counter(existing)

    expected = Counter([*existing[2:], ("t1", None), ("t3", "new")])
    for _ in range(2):
        upkeep.merge_segments(segments_df, table, rejects)
        assert content(table) == expected
    assert (
        content(replace(settings, table=f"{settings.table}_again").open_table(spark))
        == expected
    )
    assert dict(to_tuples(rejects.read().select("label", "reason"))) == {
        "untimed": "no_time",
        "short": "too_short",
    }


def test_catalogs_agree_after_crash_between_journal_and_catalog_updates(
    spark, settings, monkeypatch
):
    def crash(*_):
        raise Stop

    table = settings.open_table(spark)
    table.append("old", make_feature_df(spark, ("t1", "old"), ("t2", "kept")))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ParquetFeatureTable, "_declare", crash)
        table.upsert(make_feature_df(spark, ("t1", "new")))
    settings.open_table(spark).append("later", make_feature_df(spark, ("t3", "later")))
    reregistered_table = replace(settings, table=f"{settings.table}_again").open_table(
        spark
    )
    expected = Counter([("t1", "new"), ("t2", "kept"), ("t3", "later")])
    assert content(table) == content(reregistered_table) == expected


def test_upsert_rewrites_only_affected_day_and_ingest_works_after_compaction(
    spark, settings
):
    def list_data_files():
        files_df = table.read_traced().selectExpr(
            "left(timestamp, 10)", "_metadata.file_path"
        )
        return set(to_tuples(files_df))

    table = settings.open_table(spark)
    days = ["2025-03-01", "2025-03-02"]
    for batch_id in "ab":
        table.append(
            batch_id,
            make_feature_df(spark, *((f"{d}T0{h}", "N") for d in days for h in "12")),
        )
    files_before = list_data_files()
    table.upsert(make_feature_df(spark, ("2025-03-02T01", "V")))
    assert {day for day, _ in list_data_files() ^ files_before} == {"2025-03-02"}
    assert content(table).total() == 7

    table.compact()
    assert (
        sorted(day for day, _ in list_data_files()) == days
        and content(table).total() == 4
    )
    add_parquet_file(settings.source, messages(0, [1]), LOG_SCHEMA)
    settings.open_job(spark, "features").run()
    assert spark.table(settings.table).count() == 5


def test_uncommitted_batch_is_not_duplicated_after_upsert(spark, settings, tmp_path):
    rows = messages(0, range(6))
    job = settings.open_job(spark, "combined")
    add_parquet_file(settings.source, rows, LOG_SCHEMA)
    job.write(job.plan())
    rejects = VersionedTable(spark, f"{tmp_path}/rejects")
    upkeep.merge_segments(
        make_df(spark, [], "ecg_segments"), settings.open_table(spark), rejects
    )
    job.run()
    assert get_sink_labels(job.sinks) == expected_exactly_once_labels(*rows)


def test_rejects_partitioned_table_that_would_hide_appended_files(spark, settings):
    spark.sql(f"CREATE NAMESPACE {settings.table.split('.')[0]}")
    layout = "USING parquet PARTITIONED BY (label)"
    spark.sql(f"CREATE TABLE {settings.table} ({FEATURE_TABLE_SCHEMA}) {layout}")
    add_parquet_file(settings.source, messages(0, [1]), LOG_SCHEMA)
    job = settings.open_job(spark, "features")
    with pytest.raises(ValueError, match="unpartitioned"):
        job.run()
    assert job.store.positions() == {}


def test_archive_jobs_reconcile_line_counts_and_overwrite_previous_output(
    data, tmp_path
):
    lines_df = data.spark.read.parquet(f"{data.folder}/archive_lines.parquet")
    table, rejects = (VersionedTable(data.spark, f"{tmp_path}/{name}") for name in "ab")
    upkeep.backfill_features(lines_df, table, rejects)
    assert table.read().count() + rejects.read().count() == lines_df.count()

    upkeep.compact_archive(lines_df, table, rejects)
    ((total_copies,),) = to_tuples(table.read().groupBy().sum("copies"))
    assert total_copies + rejects.read().count() == lines_df.count()
    assert set(to_tuples(rejects.read().drop("reason"))) <= set(to_tuples(lines_df))
    partition_dirs = list(Path(table.location()).glob("sent_day=*"))
    assert partition_dirs and all(
        len(list(path.glob("*.parquet"))) == 1 for path in partition_dirs
    )


def test_publish_then_ingest_matches_build_features(spark, settings, tmp_path):
    rows, annotations = make_recording(random.Random(5), 1, 40)
    rows[annotations[2][1]] = (1, annotations[2][1], None, None)
    annotations = [
        (i, *annotation) for i, annotation in enumerate([*annotations, (2, 0, "N")])
    ]
    samples_df = make_df(spark, rows, "ecg_samples")
    log = settings.open_log(spark)
    for batch_id, chunk in [
        ("first", annotations[:25]),
        ("first", annotations[:25]),
        ("second", annotations[25:]),
    ]:
        publish(samples_df, make_df(spark, chunk, "ecg_annotations"), log, batch_id)
    assert sum(end for _, end in log.bounds().values()) == log.scan().count() == 40
    settings.open_job(spark, "features").run()

    table, rejects = (VersionedTable(spark, f"{tmp_path}/{name}") for name in "ab")
    build_features(
        samples_df, make_df(spark, annotations, "ecg_annotations"), table, rejects
    )
    ingested_df = spark.table(settings.table).drop("timestamp")
    assert_tables_equal(ingested_df, table.read().select(ingested_df.columns).toArrow())
    reasons = dict(to_tuples(rejects.read().select("annotation_id", "reason")))
    assert reasons == {2: "bad_sample", 40: "no_signal"}
