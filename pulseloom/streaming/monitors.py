"""Streaming aggregations over the message log.

Each `Monitor` benefits from partial aggregation before the shuffle, so a hot partition or label
sends only a few rows to the state store. No query here uses a watermark, because sender clocks
can be off by years and a watermark would drop valid messages.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseloom.functions.clock import MINUTE_US, minute_start, parse_sent_at, utc_date
from pulseloom.functions.signal import reject_reason
from pulseloom.operators.messages import decode_messages, decode_headers
from pulseloom.operators.ordered import with_running_aggregates
from pulseloom.sources.scratch import materialize
from pulseloom.sources.sinks import AppendOnlyFolder
from pulseloom.streaming.runner import ChangeLog, start_update_stream

# Number of salt buckets per payload in the first deduplication stage.
_SALTS_PER_PAYLOAD = 1_024


class Monitor(ABC):
    """A streaming aggregation that stores its checkpoint and result under one directory."""

    keys: tuple[str, ...]
    stored_columns: str

    def __init__(self, spark: SparkSession, uri: str):
        self._checkpoint = f"{uri}/checkpoint"
        self._changes = ChangeLog(
            spark, f"{uri}/result", self.stored_columns, self.keys
        )

    @abstractmethod
    def aggregate(self, log_df: DataFrame) -> DataFrame:
        """Aggregate a message stream into the rows to store."""

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, updating the stored result after each batch."""
        return start_update_stream(
            self.aggregate(log_df), self._changes.store, self._checkpoint, every
        )

    def result(self) -> DataFrame:
        """Return the result for all batches processed so far."""
        return self._changes.read()


class PartitionHealth(Monitor):
    """Tracks each partition's next offset and its message counts by validation outcome."""

    keys = ("topic", "partition_id")
    stored_columns = (
        "topic string, partition_id int, messages long, next_offset long, "
        "no_signal long, too_short long, bad_sample long, usable long"
    )

    def aggregate(self, log_df: DataFrame) -> DataFrame:
        outcome = F.coalesce(reject_reason(F.col("ecg_signal")), F.lit("usable"))
        outcome_names = ("no_signal", "too_short", "bad_sample", "usable")
        return (
            decode_messages(log_df)
            .withColumn("outcome", outcome)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("messages"),
                (F.max("msg_offset") + 1).alias("next_offset"),
                *(
                    F.count_if(F.col("outcome") == name).alias(name)
                    for name in outcome_names
                ),
            )
        )


class LabelMinuteCounts(Monitor):
    """Counts messages per label and minute sent, skipping null labels and invalid timestamps."""

    keys = ("minute_start", "label")
    stored_columns = "minute_start timestamp, label string, messages long"

    def aggregate(self, log_df: DataFrame) -> DataFrame:
        return (
            decode_headers(log_df)
            .select(parse_sent_at(F.col("sent_at")).alias("sent"), "label")
            .dropna()
            .groupBy(minute_start(F.col("sent")).alias("minute_start"), "label")
            .agg(F.count("*").alias("messages"))
        )


class PartitionSessions(Monitor):
    """Sessionizes each partition's messages, splitting on gaps of more than one minute.

    Such a gap cannot fall within a single minute, so the state is one row per partition and
    minute, regardless of message volume. Sessions are built from these rows day by day at read
    time, which also lets a late message merge two sessions.
    """

    keys = ("partition_id", "minute")
    stored_columns = "partition_id int, minute timestamp, first timestamp, last timestamp, messages long"

    def aggregate(self, log_df: DataFrame) -> DataFrame:
        return log_df.groupBy(
            "partition_id", minute_start(F.col("logged_at")).alias("minute")
        ).agg(
            F.min("logged_at").alias("first"),
            F.max("logged_at").alias("last"),
            F.count("*").alias("messages"),
        )

    def result(self) -> DataFrame:
        def with_running_max(df: DataFrame, name: str, value: Column) -> DataFrame:
            day = F.unix_date(utc_date(F.col("minute")))
            aggregates = {name: (F.max, value)}
            return with_running_aggregates(
                materialize(df), ["partition_id"], ["minute"], day, **aggregates
            )

        gap_us = F.unix_micros("first") - F.unix_micros("previous")
        session_start = F.when(
            F.coalesce(gap_us > MINUTE_US, F.lit(True)), F.col("first")
        )
        minutes_df = with_running_max(super().result(), "previous", F.col("last"))
        return (
            with_running_max(minutes_df, "opened", session_start)
            .groupBy(
                "partition_id",
                F.coalesce(session_start, "opened").alias("first_logged_at"),
            )
            .agg(
                F.max("last").alias("last_logged_at"),
                F.sum("messages").alias("messages"),
            )
        )


class FirstCopies:
    """Emits each distinct payload once, in the batch where it first appears.

    The state holds only digests. Deduplication runs in two stages, first within each salt bucket
    and then across buckets, so that a very frequent payload does not overload a single task.
    """

    stored_columns = "payload_sha256 string, sent_at string, label string, partition_id int, msg_offset long"

    def __init__(self, spark: SparkSession, uri: str):
        self._checkpoint = f"{uri}/checkpoint"
        self._sink = AppendOnlyFolder(spark, f"{uri}/result", self.stored_columns)

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query; deduplication state persists across restarts."""
        offset_range_hash = F.xxhash64("partition_id", F.shiftright("msg_offset", 10))
        deduplicated_df = (
            decode_headers(log_df.filter("payload IS NOT NULL"))
            .withColumn("payload_sha256", F.sha2("payload", 256))
            .withColumn("share", F.pmod(offset_range_hash, _SALTS_PER_PAYLOAD))
            .drop("payload")
            .dropDuplicates(["payload_sha256", "share"])
            .dropDuplicates(["payload_sha256"])
        )
        return start_update_stream(
            deduplicated_df, self._store, self._checkpoint, every
        )

    def _store(self, batch_name: str, batch_id: int, batch_df: DataFrame) -> bool:
        is_new = not self._sink.holds(batch_name)
        self._sink.append(batch_name, batch_df)
        return is_new

    def result(self) -> DataFrame:
        """Return one row for each distinct payload seen so far."""
        return self._sink.read()
