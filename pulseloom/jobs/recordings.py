"""Jobs that load annotated recordings into the message log or directly into a feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.clock import format_sent_at
from pulseloom.functions.signal import reject_reason
from pulseloom.functions.transforms import features
from pulseloom.operators.cutting import annotated_segments
from pulseloom.operators.messages import encode_messages
from pulseloom.sources.log import MessageLog
from pulseloom.sources.scratch import cached
from pulseloom.sources.sinks import VersionedTable, compact_partitions


def publish(
    samples: DataFrame, annotations: DataFrame, log: MessageLog, batch_name: str
) -> None:
    """Publish the segment around each annotation to the log, with the current time as `sent_at`."""
    segments = (
        annotated_segments(samples, annotations)
        .filter("cut_samples > 0")
        .withColumn("sent_at", format_sent_at(F.current_timestamp()))
        .withColumnRenamed("annotation_id", "message_id")
    )
    log.append(batch_name, encode_messages(segments, "message_id"))


def build_features(
    samples: DataFrame,
    annotations: DataFrame,
    table: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Overwrite `table` with each annotation's features and `quarantine` with the rejected rows."""
    signal = F.col("ecg_signal")
    features_df = annotated_segments(samples, annotations).withColumns(
        {"reason": reject_reason(signal), "features": features(signal)}
    )
    with cached(features_df.drop("ecg_signal")) as cached_df:
        quarantine.replace(
            compact_partitions(cached_df.filter("reason IS NOT NULL").drop("features"))
        )
        valid_df = cached_df.filter("reason IS NULL")
        table.replace(
            valid_df.select("annotation_id", "record_id", "label", "features.*")
        )
