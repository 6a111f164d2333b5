"""Queries that run the ingest and maintenance jobs from a data directory into a fresh workspace.

Each query reads back and returns what it wrote. `python -m pulseloom` runs the same jobs against
persistent locations.
"""

from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.jobs import upkeep
from pulseloom.jobs.ingest import IngestJob, LostOffsetsError, Sinks
from pulseloom.jobs.recordings import publish
from pulseloom.operators import progress
from pulseloom.operators.messages import (
    decode_messages,
    decode_headers,
    repartition_if_underutilized,
)
from pulseloom.plans.workspace import (
    load_and_apply_settings,
    new_settings,
    create_tables,
)
from pulseloom.schemas import JOBS, TOPIC
from pulseloom.settings import Settings, check_no_shared_sinks
from pulseloom.sources.feature_table import FeatureTable
from pulseloom.sources.log import TableLog, collect_partition_rows
from pulseloom.sources.progress_store import OFFSET_FAULTS_SCHEMA, ProgressStore
from pulseloom.sources.scratch import materialize, new_workspace_path
from pulseloom.sources.sinks import VersionedTable
from pulseloom.sources.tables import read_table, read_topic
from pulseloom.streaming.ingest import start_ingest


def _resume(job: IngestJob, spark: SparkSession, data_dir: str) -> None:
    job.adopt(read_table(spark, data_dir, "offset_files"))
    job.run()


def _restore_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings
) -> FeatureTable:
    """Seed the feature table from its `feature_history` export and return it."""
    table = settings.open_table(spark)
    history = read_table(spark, data_dir, "feature_history")
    table.append("history", history.withColumnRenamed("sent_at", "timestamp"))
    return table


def _read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underutilized(
        read_table(spark, data_dir, "archive_lines"), "line_id"
    )


def _with_sent_at(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("timestamp", "sent_at")


def _count_sink_rows(sinks: Sinks, **extra_dfs: DataFrame) -> DataFrame:
    """Count rows per label in any `extra_dfs` and in the archive, feature table and quarantine."""
    sinks_by_name = {
        "archived_rows": sinks.archive,
        "feature_rows": sinks.table,
        "rejected_rows": sinks.quarantine,
    }
    dfs_by_name = extra_dfs | {
        name: sink.read() for name, sink in sinks_by_name.items() if sink
    }
    tagged_dfs = [
        df.select("label", F.lit(name).alias("sink"))
        for name, df in dfs_by_name.items()
    ]
    counts = [
        F.count_if(F.col("sink") == name).alias(name)
        for name in extra_dfs | sinks_by_name
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy("label").agg(*counts)


def ingest_raw_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled `combined` job once from its committed offsets.

    The job archives every new message, then either appends its features to the feature table or
    quarantines it. Returns the new feature rows with their log partitions and offsets.
    """
    job = new_settings(spark, data_dir).open_job(spark, "combined")
    _resume(job, spark, data_dir)
    return _with_sent_at(job.sinks.table.read_traced())


def ingest_features_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `features` job once against the existing feature table and return the whole table."""
    settings = new_settings(spark, data_dir)
    table = _restore_feature_table(spark, data_dir, settings)
    _resume(settings.open_job(spark, "features"), spark, data_dir)
    return _with_sent_at(table.read())


def ingest_raw_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `raw` job once and return the archive; undecodable messages yield all-null rows."""
    job = new_settings(spark, data_dir).open_job(spark, "raw")
    _resume(job, spark, data_dir)
    return _with_sent_at(job.sinks.archive.read())


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery for the `combined` job and count rows per label in its three sinks.

    The first run reads each partition only up to its middle offset. The second writes the rest
    and stops before committing offsets. The third restarts, and the fourth is a no-op.
    Each run uses a new job instance and relies only on persisted state.
    """
    settings = new_settings(spark, data_dir)
    initial_job, interrupted_job, restarted_job, noop_job = (
        settings.open_job(spark, "combined") for _ in range(4)
    )

    first_half_bounds = {
        partition: (start, (start + end - 1) // 2 + 1)
        for partition, (start, end) in initial_job.log.bounds().items()
    }
    first_batch = initial_job.store.begin(0, first_half_bounds)
    initial_job.write(first_batch)
    initial_job.commit(first_batch)
    if batch := interrupted_job.plan():
        interrupted_job.write(batch)
    restarted_job.run()
    noop_job.run()
    return _count_sink_rows(noop_job.sinks)


def _count_ingested_messages(sinks: Sinks, name: str) -> DataFrame:
    """Count the messages currently in the feature table and the quarantine, per partition."""
    sink_dfs = (sinks.table.read_traced(), sinks.quarantine.read())
    ingested = reduce(DataFrame.union, (df.select("partition_id") for df in sink_dfs))
    return materialize(ingested.groupBy("partition_id").agg(F.count("*").alias(name)))


def ingest_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise the `features` job with out-of-range offsets and return one row per partition.

    A strict run refuses to start if any committed offset has `expired` or is `ahead` of the log.
    A tolerant run then records these faults and ingests the available messages.
    """
    tolerant_job = new_settings(spark, data_dir).open_job(spark, "features")
    tolerant_job.adopt(read_table(spark, data_dir, "offset_files"))
    saved_offsets = tolerant_job.store.positions()
    with suppress(LostOffsetsError):
        replace(tolerant_job, accepts_losses=False).run()
    strict_counts = _count_ingested_messages(tolerant_job.sinks, "strict_messages")
    tolerant_job.run()

    next_offsets = tolerant_job.store.positions()
    report = spark.createDataFrame(
        [
            (partition, saved_offsets.get(partition, 0), next_offsets.get(partition, 0))
            for partition in tolerant_job.log.bounds()
        ],
        "partition_id int, saved_offset bigint, next_offset bigint",
    )
    faults = spark.createDataFrame(
        tolerant_job.store.latest_faults(), OFFSET_FAULTS_SCHEMA
    ).drop("saved_offset")
    for metrics in (
        faults,
        strict_counts,
        _count_ingested_messages(tolerant_job.sinks, "all_messages"),
    ):
        report = report.join(metrics, "partition_id", "left")
    return report.fillna(0).selectExpr(
        "partition_id",
        "saved_offset",
        "fault",
        "fault_offsets",
        "strict_messages",
        "all_messages - strict_messages AS tolerant_messages",
        "next_offset",
    )


def ingest_live_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three jobs against the services set in `PULSELOOM_*` and count their sink rows.

    Each job uses the same sinks and progress store as it would from the CLI, and no job runs if
    two share a sink. If the variables are unset, each job reads `ecg_log` into its own workspace.
    """
    settings_by_job = {
        job: load_and_apply_settings(spark, new_settings(spark, data_dir), job)
        for job in JOBS
    }
    check_no_shared_sinks(settings_by_job)
    counts = []
    for name, settings in settings_by_job.items():
        job = settings.open_job(spark, name)
        _resume(job, spark, data_dir)
        counts.append(_count_sink_rows(job.sinks).select(F.lit(name).alias("job"), "*"))
    return reduce(DataFrame.union, counts)


def live_publish_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the annotated recordings, stream the log through the `combined` job, and reconcile.

    Uses the broker and table set in the `PULSELOOM_*` variables, defaulting to new ones in a
    workspace. Returns, per label, the `logged_messages` between the log's start and end offsets,
    the row count of each sink, and the number of messages `unaccounted` for by features or rejects.
    """
    defaults = replace(
        new_settings(spark, data_dir), source=new_workspace_path(spark, "published-log")
    )
    settings = load_and_apply_settings(spark, defaults, "combined")
    log = settings.open_log(spark)
    sinks = settings.open_sinks(spark, "combined")
    recordings = (
        read_table(spark, data_dir, name) for name in ("ecg_samples", "ecg_annotations")
    )
    publish(*recordings, log, "recordings")
    start_ingest(
        log.stream(), sinks, settings.checkpoint("combined")
    ).awaitTermination()

    logged_messages = decode_headers(log.read(log.bounds()))
    counts = _count_sink_rows(sinks, logged_messages=logged_messages)
    return counts.selectExpr(
        "*", "logged_messages - feature_rows - rejected_rows AS unaccounted"
    )


def progress_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance every job to the end of the log and return its committed offsets before and after.

    Partitions without messages keep their offset, and offsets never decrease.
    """
    settings = new_settings(spark, data_dir)
    offset_files = read_table(spark, data_dir, "offset_files")
    saved_offsets = collect_partition_rows(
        progress.positions(offset_files, TOPIC, JOBS)
    )
    end_offsets = {
        partition: end
        for partition, (_, end) in settings.open_log(spark).bounds().items()
    }

    old_paths, new_paths = [], []
    for job in JOBS:
        store = ProgressStore(spark, settings.location("progress"), job, TOPIC)
        store.advance(
            {
                row.partition_id: row.saved_offset
                for row in saved_offsets
                if row.job == job
            }
        )
        old_paths.append(store.latest_path())
        store.advance(end_offsets)
        new_paths.append(store.latest_path())

    def read_offsets(paths: list[str], name: str) -> DataFrame:
        job = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias("job")
        documents = spark.read.text(paths).select(
            job, F.col("value").alias("file_text")
        )
        entries = progress.entries(documents, "job")
        return entries.select("job", "partition_id", F.col("next_offset").alias(name))

    old_offsets = read_offsets(old_paths, "old_offset")
    new_offsets = read_offsets(new_paths, "next_offset")
    return old_offsets.join(new_offsets, ["job", "partition_id"], "right").fillna(
        0, ["old_offset"]
    )


def backfill_features_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table from the archive, which has longer retention than the log."""
    table, quarantine = create_tables(spark, "backfill", "features", "quarantine")
    upkeep.backfill_features(_read_archive_lines(spark, data_dir), table, quarantine)
    return table.read()


def archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's small JSON files into a deduplicated Parquet table by day."""
    table, quarantine = create_tables(spark, "compact", "archive", "quarantine")
    upkeep.compact_archive(_read_archive_lines(spark, data_dir), table, quarantine)
    return table.read()


def archive_replay_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay records found only in the archive to a new log, in send order, and return that log."""
    target_log = TableLog(spark, new_workspace_path(spark, "replayed-log"))
    messages = repartition_if_underutilized(read_topic(spark, data_dir))
    upkeep.replay_archive(_read_archive_lines(spark, data_dir), messages, target_log)
    return decode_messages(target_log.scan()).drop("topic", "logged_at", "payload")


def feature_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feature table by day, deduplicating rows appended by retried runs."""
    (table,) = create_tables(spark, "compact", "features")
    upkeep.compact_features(read_table(spark, data_dir, "feature_history"), table)
    return table.read()


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected segments into the feature table on `sent_at`; return the table."""
    settings = new_settings(spark, data_dir)
    table = _restore_feature_table(spark, data_dir, settings)
    quarantine = VersionedTable(spark, settings.location("quarantine"))
    upkeep.merge_segments(
        read_table(spark, data_dir, "ecg_segments"), table, quarantine
    )
    return _with_sent_at(table.read())
