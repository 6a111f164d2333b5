"""Run the streaming jobs by replaying an entire stored table in several micro-batches.

Each query returns the stored result after the last micro-batch. Results without a `topic` column
cover only the `ecg-signals` topic.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from pulseloom.models.novelty import NoveltyModel
from pulseloom.models.store import save_model
from pulseloom.operators.beats import complete
from pulseloom.plans.workspace import new_settings
from pulseloom.schemas import LOG_SCHEMA
from pulseloom.sources.scratch import new_workspace_path
from pulseloom.sources.tables import filter_topic, read_table, table_path
from pulseloom.streaming import monitors
from pulseloom.streaming.ingest import start_ingest
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.scoring import OnlineClassifier, NoveltyScorer
from pulseloom.streaming.windows import WindowAssembler

_DRILL = "stopped on purpose for a recovery drill"


def _create_log_replay(
    spark: SparkSession, data_dir: str, columns: str = LOG_SCHEMA
) -> Replay:
    return Replay(spark, table_path(data_dir, "ecg_log"), columns)


def _read_topic_stream(
    spark: SparkSession, data_dir: str, columns: str = LOG_SCHEMA
) -> DataFrame:
    return filter_topic(_create_log_replay(spark, data_dir, columns).whole())


def stream_raw_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `combined` job as a stream and return its feature rows with partition and offset."""
    settings = new_settings(spark, data_dir)
    sinks = settings.open_sinks(spark, "combined")
    checkpoint = settings.checkpoint("combined")
    start_ingest(
        _read_topic_stream(spark, data_dir), sinks, checkpoint
    ).awaitTermination()
    return sinks.table.read_traced().withColumnRenamed("timestamp", "sent_at")


def stream_archive_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the `raw` job with an injected failure and return the archive, one row per message.

    The stream fails after the second batch is written but before Spark commits it. On restart,
    that batch is replayed and skipped by the idempotent archive sink, and processing continues.
    """

    def fail_on_second_batch(batch_id: int) -> None:
        if batch_id == 1:
            raise RuntimeError(_DRILL)

    settings = new_settings(spark, data_dir)
    log_df = _read_topic_stream(spark, data_dir)
    sinks = settings.open_sinks(spark, "raw")
    checkpoint = settings.checkpoint("raw")
    try:
        start_ingest(
            log_df, sinks, checkpoint, on_written=fail_on_second_batch
        ).awaitTermination()
    except StreamingQueryException as exc:
        if _DRILL not in str(exc):
            raise
    start_ingest(log_df, sinks, checkpoint).awaitTermination()
    return sinks.archive.read().withColumnRenamed("timestamp", "sent_at")


def stream_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each partition's usable and rejected message counts and next offset across a restart."""
    monitor = monitors.PartitionHealth(spark, new_workspace_path(spark, "health"))
    _create_log_replay(spark, data_dir).with_restart(monitor.start)
    return monitor.result()


def stream_label_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count beats per label and event-time minute, including late arrivals."""
    monitor = monitors.LabelMinuteCounts(spark, new_workspace_path(spark, "labels"))
    monitor.start(_read_topic_stream(spark, data_dir)).awaitTermination()
    return monitor.result()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent payloads by SHA-256 hash, preserving state across a restart."""
    deduplicator = monitors.FirstCopies(
        spark, new_workspace_path(spark, "first-copies")
    )
    _create_log_replay(spark, data_dir).with_restart(
        lambda log_df: deduplicator.start(filter_topic(log_df))
    )
    return deduplicator.result()


def stream_partition_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each partition's messages into session windows with a maximum gap of one minute."""
    monitor = monitors.PartitionSessions(spark, new_workspace_path(spark, "sessions"))
    schema = "topic string, partition_id int, logged_at timestamp"
    monitor.start(_read_topic_stream(spark, data_dir, schema)).awaitTermination()
    return monitor.result()


def stream_recording_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each 200-sample window once it is complete, preserving open windows across a restart."""
    assembler = WindowAssembler(spark, new_workspace_path(spark, "windows"))
    schema = "record_id bigint, sample_no bigint, lead1_mv double"
    Replay(spark, table_path(data_dir, "ecg_samples"), schema).with_restart(
        assembler.start
    )
    return assembler.result()


def stream_novelty_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving beat's distance from the stored ordinary beats, for alerts on unusual ones."""
    workspace = new_workspace_path(spark, "novelty")
    model = NoveltyModel.fit(complete(read_table(spark, data_dir, "feature_history")))
    save_model(spark, f"{workspace}/model", model)
    scorer = NoveltyScorer(spark, workspace, f"{workspace}/model")
    scorer.start(_read_topic_stream(spark, data_dir)).awaitTermination()
    return scorer.result()


def stream_classifier_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming beat with a model `trained_on` the labelled beats of prior batches."""
    label_codes_df = read_table(spark, data_dir, "label_codes")
    classifier = OnlineClassifier(
        spark, new_workspace_path(spark, "learning"), label_codes_df
    )
    classifier.start(_read_topic_stream(spark, data_dir)).awaitTermination()
    return classifier.result()
