"""Record deduplication and reconciliation for the archive, log, segments and feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.clock import sent_day
from pulseloom.functions.payload import decode_record
from pulseloom.functions.signal import fingerprint
from pulseloom.operators.messages import decode_messages
from pulseloom.operators.segments import usable

_RECORD_KEY = ["sent_at", "label", "print_a", "print_b"]


def decode_archive_lines(lines: DataFrame) -> DataFrame:
    """Add `sent_at`, `label` and `ecg_signal`, decoded from the archive's `line_text`."""
    return lines.select("*", decode_record(F.col("line_text")))


def is_blank() -> Column:
    """Return true if all fields of a record are null, as for an empty or malformed line."""
    return F.expr("sent_at IS NULL AND label IS NULL AND ecg_signal IS NULL")


def deduplicate_records(df: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """Deduplicate on `sent_at`, `label` and `array_col`, keeping the row with the lowest `id_col`.

    Adds the number of `copies` and the `sent_day`. Partial aggregation merges duplicates within
    each task first, so a heavily duplicated row is shuffled only once per task.
    """
    return (
        df.groupBy("sent_at", "label", *fingerprint(F.col(array_col)))
        .agg(
            F.min(id_col).alias(id_col),
            F.count("*").alias("copies"),
            F.min_by(array_col, id_col).alias(array_col),
        )
        .withColumn("sent_day", sent_day(F.col("sent_at")))
        .select(id_col, "sent_day", "copies", "sent_at", "label", array_col)
    )


def find_archive_only_records(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each distinct archive record missing from `messages`, with its first `line_id`."""
    fingerprint_cols = fingerprint(F.col("ecg_signal"))
    archive_records = decode_archive_lines(lines).filter(~is_blank())
    log_records = decode_messages(messages).select(
        "sent_at", "label", *fingerprint_cols
    )
    return (
        archive_records.select(
            "sent_at", "label", *fingerprint_cols, "line_id", "ecg_signal"
        )
        .unionByName(log_records, allowMissingColumns=True)
        .groupBy(*_RECORD_KEY)
        .agg(
            F.bool_or(F.col("line_id").isNull()).alias("logged"),
            F.min("line_id").alias("line_id"),
            F.min_by("ecg_signal", "line_id").alias("ecg_signal"),
        )
        .filter("NOT logged")
        .select("line_id", "sent_at", "label", "ecg_signal")
    )


def reconcile(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the records in `messages` that have fewer or more copies in the archive's `lines`."""

    def select_record_keys(records: DataFrame, *extra_cols: Column) -> DataFrame:
        fingerprint_cols = fingerprint(F.col("ecg_signal"))
        return records.filter(~is_blank()).select(
            "sent_at", "label", *fingerprint_cols, *extra_cols
        )

    log_records = select_record_keys(
        decode_messages(messages), F.struct("partition_id", "msg_offset").alias("place")
    )
    return (
        log_records.unionByName(
            select_record_keys(decode_archive_lines(lines)), allowMissingColumns=True
        )
        .groupBy(*_RECORD_KEY)
        .agg(
            F.min("place").alias("place"),
            F.count("place").alias("log_copies"),
            F.count_if(F.col("place").isNull()).alias("archive_copies"),
        )
        .filter("log_copies > 0 AND log_copies != archive_copies")
        .selectExpr(
            "place.*",
            "sent_at",
            "log_copies",
            "archive_copies",
            "if(archive_copies < log_copies, 'lost', 'repeated') AS status",
        )
    )


def label_conflicts(segments: DataFrame) -> DataFrame:
    """Return one row per usable signal that appears with more than one non-null label.

    Each signal is identified by its lowest `segment_id`. The `usual_label` is the most frequent
    label, with ties going to the most recently loaded one.
    """
    label_counts = (
        usable(segments.filter("label IS NOT NULL"))
        .groupBy(*fingerprint(F.col("ecg_signal")), "label")
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("min(segment_id) AS first_id"),
            F.expr("max(segment_id) AS last_id"),
        )
    )
    return (
        label_counts.groupBy("print_a", "print_b")
        .agg(
            F.expr("min(first_id) AS segment_id"),
            F.expr("sum(uses) AS segments"),
            F.expr("count(*) AS labels"),
            F.expr("max_by(label, struct(uses, last_id)) AS usual_label"),
            F.expr("sum(uses) - max(uses) AS dissenting_segments"),
        )
        .filter("labels > 1")
        .drop("print_a", "print_b")
    )
