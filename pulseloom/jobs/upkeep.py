"""Backfill, repair and compaction jobs for stored tables. Each is safe to rerun or interrupt."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.signal import reject_reason
from pulseloom.functions.transforms import features
from pulseloom.operators.beats import expand_feature_vector, feature_vector
from pulseloom.operators.messages import encode_messages
from pulseloom.operators.records import (
    decode_archive_lines,
    is_blank,
    deduplicate_records,
    find_archive_only_records,
)
from pulseloom.sources.feature_table import FeatureTable
from pulseloom.sources.log import TableLog
from pulseloom.sources.scratch import cached
from pulseloom.sources.sinks import VersionedTable, compact_partitions


def _to_quarantine_rows(lines: DataFrame) -> DataFrame:
    rejected = lines.filter("reason IS NOT NULL")
    return compact_partitions(
        rejected.select("line_id", "file_name", "reason", "line_text")
    )


def _clear_valid_line_text(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_text", F.expr("if(reason IS NULL, NULL, line_text)"))


def backfill_features(
    lines: DataFrame, table: VersionedTable, quarantine: VersionedTable
) -> None:
    """Overwrite `table` with the features of all valid archive lines and quarantine the rest."""
    signal = F.col("ecg_signal")
    reason = F.when(is_blank(), "no_record").otherwise(reject_reason(signal))
    featurized = decode_archive_lines(lines).withColumns(
        {"reason": reason, "features": features(signal)}
    )
    with cached(_clear_valid_line_text(featurized).drop("ecg_signal")) as cached_df:
        quarantine.replace(_to_quarantine_rows(cached_df))
        valid = cached_df.filter("reason IS NULL")
        table.replace(valid.select("line_id", "sent_at", "label", "features.*"))


def compact_archive(
    lines: DataFrame, table: VersionedTable, quarantine: VersionedTable
) -> None:
    """Overwrite `table` with deduplicated records, partitioned by day; quarantine blank lines."""
    validated = decode_archive_lines(lines).withColumn(
        "reason", F.when(is_blank(), "no_record")
    )
    with cached(_clear_valid_line_text(validated)) as cached_df:
        quarantine.replace(_to_quarantine_rows(cached_df))
        records = cached_df.filter("reason IS NULL").select(
            "line_id", "sent_at", "label", "ecg_signal"
        )
        table.replace(deduplicate_records(records, "line_id", "ecg_signal"), "sent_day")


def replay_archive(lines: DataFrame, messages: DataFrame, target: TableLog) -> None:
    """Append to `target`, once each, the archived records missing from both it and `messages`.

    Records keep their original `timestamp`. Within a run, each partition is written in that order.
    """
    target.create_if_absent()
    existing = messages.select("payload").union(target.scan().select("payload"))
    missing = find_archive_only_records(lines, existing).withColumnRenamed(
        "line_id", "message_id"
    )
    batch_id = f"replay-{uuid.uuid4().hex}"
    target.append(
        batch_id, encode_messages(missing, "message_id", "sent_at"), order=["sent_at"]
    )


def compact_features(beats: DataFrame, table: VersionedTable) -> None:
    """Overwrite `table` with the deduplicated feature rows, partitioned by day."""
    deduplicated = deduplicate_records(
        beats.withColumn("vector", feature_vector()), "beat_id", "vector"
    )
    table.replace(expand_feature_vector(deduplicated), "sent_day")


def merge_segments(
    segments: DataFrame, table: FeatureTable, quarantine: VersionedTable
) -> None:
    """Upsert the features of the most recently loaded valid segment for each `sent_at`."""
    signal = F.col("ecg_signal")
    no_time_reason = F.expr("if(length(sent_at) > 0, NULL, 'no_time')")
    validated = segments.withColumn(
        "reason", F.coalesce(reject_reason(signal), no_time_reason)
    )
    quarantine.replace(compact_partitions(validated.filter("reason IS NOT NULL")))
    # Features are a quarter the size of signals, so compute them before the shuffle.
    latest = (
        validated.filter("reason IS NULL")
        .withColumn("features", features(signal))
        .groupBy(F.col("sent_at").alias("timestamp"))
        .agg(F.max_by(F.struct("label", "features"), "segment_id").alias("winner"))
    )
    table.upsert(latest.select("timestamp", "winner.label", "winner.features.*"))
