"""Queries that read and audit the `ecg_log` message log and committed offsets in `offset_files`.

Queries without a `topic` column cover only the `ecg-signals` topic.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators import log_audit, messages, progress, records
from pulseloom.operators.messages import MESSAGE_KEY, repartition_if_underutilized
from pulseloom.schemas import JOBS, TOPIC
from pulseloom.sources.scratch import new_workspace_path
from pulseloom.sources.sinks import compact_partitions, open_quarantine
from pulseloom.sources.tables import read_table, read_topic


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed record with its key; malformed payloads yield nulls."""
    log = repartition_if_underutilized(read_table(spark, data_dir, "ecg_log"))
    return messages.decode_messages(log).select(
        *MESSAGE_KEY, "sent_at", "label", "ecg_signal"
    )


def payload_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each typed segment as a payload and return it with its round-trip decoded record."""
    segments = read_table(spark, data_dir, "ecg_segments")
    return messages.decode_messages(messages.encode_messages(segments, "segment_id"))


def signal_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages unusable for feature extraction and return each with its reason.

    The reason is the first match among `no_payload`, `no_signal`, `too_short` and `bad_sample`.
    """
    log = repartition_if_underutilized(read_table(spark, data_dir, "ecg_log"))
    quarantine = open_quarantine(spark, new_workspace_path(spark, "quarantine"))
    rejected = (
        messages.validate_messages(log).filter("reason IS NOT NULL").drop("ecg_signal")
    )
    quarantine.append("whole-log", compact_partitions(rejected))
    return quarantine.read().select(*MESSAGE_KEY, "reason", "sample_count")


def log_partition_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's start offset, exclusive end offset, and message and byte counts."""
    return log_audit.compute_partition_bounds(read_table(spark, data_dir, "ecg_log"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges within each partition."""
    return log_audit.offset_gaps(read_table(spark, data_dir, "ecg_log"))


def minute_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges each per-minute run consumes, for replays or capacity planning."""
    return log_audit.compute_run_offset_ranges(read_topic(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages logged over a minute after being sent, and their lag within the partition."""
    return log_audit.late_messages(
        repartition_if_underutilized(read_topic(spark, data_dir))
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types used each day, including those decoding drops."""
    return log_audit.count_field_usage(
        repartition_if_underutilized(read_topic(spark, data_dir))
    )


def replayed_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate signals: retries share a send timestamp, while replays have several."""
    return log_audit.replayed_signals(
        repartition_if_underutilized(read_topic(spark, data_dir))
    )


def approx_distinct_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct signal counts of usable messages, per day and overall, using a sketch."""
    return log_audit.estimate_distinct_signals(
        repartition_if_underutilized(read_topic(spark, data_dir))
    )


def progress_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries of all offset files; a file with any corruption is skipped entirely."""
    return progress.entries(
        read_table(spark, data_dir, "offset_files"), "version_id", "job"
    )


def progress_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each offset file for corruption, rewound offsets and missing partitions."""
    return progress.faults(read_table(spark, data_dir, "offset_files"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per job and partition, and the offsets that expired unread."""
    saved_offsets = progress.positions(
        read_table(spark, data_dir, "offset_files"), TOPIC, JOBS
    )
    return progress.compute_lag(read_topic(spark, data_dir), saved_offsets, JOBS)


def archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records consumed by the `raw` job that are `lost` from or `repeated` in its archive."""
    saved_offsets = progress.positions(
        read_table(spark, data_dir, "offset_files"), TOPIC, ["raw"]
    )
    consumed = progress.filter_consumed(
        read_topic(spark, data_dir), saved_offsets, "raw"
    )
    return records.reconcile(consumed, read_table(spark, data_dir, "archive_lines"))
