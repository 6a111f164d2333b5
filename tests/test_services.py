"""Tests for settings, the CLI, and the Kafka and Iceberg adapters (using test doubles)."""

import json
import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from pulseloom import cli
from pulseloom.jobs.ingest import LostOffsetsError
from pulseloom.plans import ingest
from pulseloom.schemas import FEATURE_TABLE_SCHEMA, LOG_SCHEMA, TABLE_SCHEMAS
from pulseloom.session import service_options, unless_set
from pulseloom.settings import Settings, build_kafka_config
from pulseloom.sources import kafka
from pulseloom.sources.feature_table import IcebergFeatureTable
from tests import stand_ins
from tests.odd_tables import LABEL_CODES, make_beat, messages, make_recording
from tests.support import add_parquet_file, make_df, to_tuples, write_tables


@pytest.fixture
def run(spark, settings, monkeypatch, capsys):
    """Return a function that runs a CLI command configured from `settings` and returns stdout."""
    for name in ("source", "output", "table", "lost_offsets"):
        monkeypatch.setenv(f"PULSELOOM_{name.upper()}", getattr(settings, name))

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_cli


def test_credentials_are_read_from_env_and_excluded_from_settings():
    # The credential is a dummy value.
    env = {
        "PULSELOOM_KAFKA_SASL_JAAS_CONFIG": "made-up",
        "PULSELOOM_TOPIC": "t",
        "X": "y",
    }
    assert Settings.in_environment(env) == {"topic": "t"}
    assert build_kafka_config("a:1,b:2", env) == {
        "sasl.jaas.config": "made-up",
        "bootstrap.servers": "a:1,b:2",
    }


def test_service_options_are_set_only_for_configured_services():
    assert service_options(catalog="ecg") == {}
    options = service_options("http://store.invalid", "lake", "s3a://tables")
    assert options["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert options["spark.sql.catalog.lake.warehouse"] == "s3a://tables"


def test_s3_and_catalog_settings_support_per_job_overrides(spark):
    env = {
        "PULSELOOM_S3_ENDPOINT": "http://store.invalid",
        "PULSELOOM_TABLE": "lake.ecg.features",
        "PULSELOOM_WAREHOUSE": "s3a://shared",
        "PULSELOOM_FEATURES_WAREHOUSE": "s3a://own",
    }
    session = spark.newSession()
    Settings(**Settings.in_environment(env, "features")).configure(session)
    assert session.conf.get("spark.sql.catalog.lake.warehouse") == "s3a://own"
    assert session.conf.get("fs.s3a.endpoint") == "http://store.invalid"


def test_temporary_defaults_preserve_existing_session_config(spark):
    preset_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with unless_set(spark, {preset_key: "3", unset_key: "5"}):
        assert (spark.conf.get(preset_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(preset_key), spark.conf.get(unset_key, None)) == ("8", None)


@pytest.mark.parametrize(
    ("given", "job"),
    [
        ({"output": "/x"}, "raw"),
        ({"source": "/x"}, "raw"),
        ({"source": "/x", "output": "/x"}, "other"),
        ({"source": "/x", "output": "/x", "table_format": "csv"}, "features"),
        ({"source": "/x", "output": "/x", "table": "a.b; c"}, "features"),
    ],
)
def test_rejects_missing_or_invalid_settings(spark, given, job):
    with pytest.raises(ValueError):
        Settings(**given).open_job(spark, job)


@pytest.fixture
def broker(spark, tmp_path_factory, monkeypatch):
    """Mock Kafka and yield a dict for the test to fill with each partition's offset range."""
    offset_ranges = {}
    package = stand_ins.mock_kafka_client_package(offset_ranges)
    spark.dataSource.register(
        stand_ins.fake_kafka_connector(tmp_path_factory.mktemp("topic"))
    )
    monkeypatch.setattr(kafka, "CONNECTOR", "KafkaStandIn")
    monkeypatch.setattr(kafka, "_client_package", lambda _: package)
    yield offset_ranges
    assert (
        package.consumer.close.call_count
        == package.clients.consumer.KafkaConsumer.call_count
    )


def test_job_reads_exactly_the_planned_kafka_offsets(spark, tmp_path, broker):
    broker.update({0: (0, 4), 1: (7, 9), 2: (3, 5), 3: (0, 2)})
    settings = Settings(
        source="kafka://broker.invalid:1", topic="beats", output=str(tmp_path)
    )
    strict_job = settings.open_job(spark, "raw")
    strict_job.store.advance({0: 3, 1: 2, 2: 5, 3: 6})
    with pytest.raises(LostOffsetsError, match="1 is expired by 5 .* 3 is ahead by 4"):
        strict_job.run()
    assert (
        strict_job.sinks.archive.read().isEmpty()
        and not strict_job.store.latest_faults()
    )

    job = replace(strict_job, accepts_losses=True)
    job.run()
    labels = sorted(
        label for (label,) in to_tuples(job.sinks.archive.read().select("label"))
    )
    assert labels == [f"broker.invalid:1/{suffix}" for suffix in ("0/3", "1/7", "1/8")]
    assert job.store.positions() == {0: 4, 1: 9, 2: 5, 3: 6}
    assert job.store.latest_faults() == [(1, 2, "expired", 5), (3, 6, "ahead", 4)]


def test_recordings_are_ingested_through_kafka_into_table(
    spark, tmp_path, broker, monkeypatch
):
    samples, beats = make_recording(random.Random(8), 1, 5)
    samples[beats[0][1]] = (1, beats[0][1], None, None)
    annotations = [(i, record, peak, "N") for i, (record, peak, _) in enumerate(beats)]
    data_dir = write_tables(tmp_path, ecg_samples=samples, ecg_annotations=annotations)
    monkeypatch.setenv("PULSELOOM_SOURCE", "kafka://broker.invalid:1")
    monkeypatch.setenv("PULSELOOM_TOPIC", "beats")
    broker[0] = (0, 5)
    assert to_tuples(ingest.live_publish_to_table(spark, data_dir)) == [
        ("N", 5, 5, 4, 1, 0)
    ]


def test_live_jobs_commit_offsets_only_after_writing_to_their_own_sinks(
    spark, settings, tmp_path, monkeypatch, run
):
    add_parquet_file(settings.source, messages(0, range(3), "N"), LOG_SCHEMA)
    run("ingest", "raw")
    add_parquet_file(settings.source, messages(0, range(3, 6), "N"), LOG_SCHEMA)
    data_dir = write_tables(tmp_path / "tables")
    with pytest.raises(ValueError, match="PULSELOOM_COMBINED_OUTPUT"):
        ingest.ingest_live_services(spark, data_dir)
    assert settings.open_job(spark, "raw").store.positions() == {0: 3}

    monkeypatch.setenv("PULSELOOM_COMBINED_OUTPUT", f"{tmp_path}/combined")
    monkeypatch.setenv("PULSELOOM_COMBINED_TABLE", f"{settings.table}_combined")
    assert sorted(to_tuples(ingest.ingest_live_services(spark, data_dir))) == [
        ("combined", "N", 6, 4, 2),
        ("features", "N", 0, 4, 2),
        ("raw", "N", 6, 0, 0),
    ]
    assert spark.table(settings.table).count() == 4
    assert [json.loads(run("ingest", job))["batch"] for job in ingest.JOBS] == [
        None
    ] * 3


def test_iceberg_table_issues_valid_sql_and_appends_idempotently(spark, monkeypatch):
    session = stand_ins.FakeIcebergSession(spark, ["old"])
    write_to = MagicMock()
    table = IcebergFeatureTable(session, "lake.ecg.features")
    df = make_df(spark, [("t1", "N", *[0.5] * 54)], FEATURE_TABLE_SCHEMA)
    monkeypatch.setattr(type(df), "writeTo", write_to)
    for batch_id in ("old", "new"):
        table.append(batch_id, df)
    write_to.assert_called_once_with("lake.ecg.features")
    write_to().option.assert_called_once_with(
        "snapshot-property.pulseloom-batch", "new"
    )

    table.upsert(df)
    assert "USING iceberg PARTITIONED BY" in session.statements[1]
    assert session.statements[-1].startswith("MERGE INTO lake.ecg.features")
    changes_df = session.arguments["changes"].select("timestamp", "removes")
    assert sorted(to_tuples(changes_df)) == [("t1", False), ("t1", True)]


def test_ingest_resumes_from_imported_offsets_file(settings, tmp_path, run):
    add_parquet_file(settings.source, messages(0, range(9)), LOG_SCHEMA)
    offsets_file = tmp_path / "offsets.json"
    offsets_file.write_text('{"ecg-signals":\n {"0": 6}}')
    assert json.loads(run("ingest", "raw", "--adopt", offsets_file))["batch"][
        "ranges"
    ] == {"0": [6, 9]}
    assert json.loads(run("ingest", "raw", "--adopt", offsets_file))["batch"] is None


def test_cli_commands_end_to_end(spark, settings, tmp_path, run):
    def count_rows(path):
        return spark.read.parquet(str(path)).count()

    rng = random.Random(6)
    samples, beats = make_recording(rng, 1, 6)
    data_dir = write_tables(
        tmp_path / "tables",
        ecg_samples=samples,
        ecg_annotations=[(i, *beat) for i, beat in enumerate(beats)],
        ecg_segments=[(1, "2025-03-01T00:00:00", "N", make_beat(rng))],
    )
    run("publish", data_dir, "--batch", "first")
    run("stream", "combined", "--source-option", "maxFilesPerTrigger", "100")
    run("ingest", "combined")
    assert spark.table(settings.table).count() == 12

    run(
        "upsert",
        Path(data_dir, "ecg_segments.parquet"),
        "--rejects",
        tmp_path / "rejects",
    )
    assert count_rows(run("compact-features", "--into", tmp_path / "a")) == 7
    run("compact-features")
    assert spark.table(settings.table).count() == 7
    run("replay-archive", "--into", tmp_path / "replayed")
    assert count_rows(tmp_path / "replayed") == 0
    assert count_rows(run("compact-archive", "--into", tmp_path / "b")) == 6
    assert count_rows(run("backfill", "--into", tmp_path / "c")) == 12
    assert "ecg-signals" in run("monitor", "health", "--into", tmp_path / "d")
    run("query", "segments_around_annotations", data_dir, "--into", tmp_path / "e")
    assert count_rows(tmp_path / "e") == 6


def test_cli_model_and_recording_commands(spark, settings, tmp_path, run):
    def run_and_read(*command):
        output_dir = tmp_path / command[0]
        run(*command, "--into", output_dir)
        return spark.read.parquet(f"{output_dir}/result")

    samples, beats = make_recording(random.Random(7), 1, 4)
    annotations = [(i, *beat) for i, beat in enumerate(beats)]
    data_dir = write_tables(
        tmp_path / "tables",
        ecg_samples=samples,
        ecg_annotations=annotations,
        label_codes=LABEL_CODES,
    )
    assert (
        spark.read.parquet(
            run("build-features", data_dir, "--into", tmp_path / "a")
        ).count()
        == 4
    )
    add_parquet_file(f"{tmp_path}/samples", samples, TABLE_SCHEMAS["ecg_samples"])
    assert run_and_read("assemble", tmp_path / "samples").count() == len(samples) // 200

    add_parquet_file(
        settings.source, messages(0, range(30), "N") + messages(1, [1], "V"), LOG_SCHEMA
    )
    run("ingest", "features")
    assert json.loads(run("fit-novelty", "--into", tmp_path / "model")) == {
        "fitted_beats": 20
    }
    assert (
        run_and_read("score", tmp_path / "model").orderBy("novelty").tail(1)[0].label
        == "V"
    )
    assert run_and_read("learn", Path(data_dir, "label_codes.parquet")).count() == 21
