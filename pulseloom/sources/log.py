"""A partitioned, offset-addressed message log for a single topic, backed by Parquet files."""

from collections.abc import Sequence
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.operators.joins import join_lookup
from pulseloom.operators.ordered import with_running_aggregates, with_range_bucket
from pulseloom.schemas import LOG_SCHEMA, TOPIC
from pulseloom.sources.files import Folder
from pulseloom.sources.scratch import materialize
from pulseloom.sources.sinks import AppendOnlyFolder
from pulseloom.sources.tables import filter_topic, read_files, stream_files

# Partition ID -> offset. Like broker metadata, this holds only one value per partition.
Offsets = dict[int, int]
# Partition ID -> (inclusive start offset, exclusive end offset).
OffsetRanges = dict[int, tuple[int, int]]

MAX_PARTITIONS = 1_000_000
# Maximum range predicates pushed down to the scan. Partitions with similar offsets share one.
PUSHED_BOUNDS = 128

_LAST_OFFSET = 2**63 - 1


class MessageLog(Protocol):
    """The log interface used by the jobs. Messages follow `schemas.LOG_SCHEMA`."""

    topic: str

    def bounds(self, start_offsets: Offsets | None = None) -> OffsetRanges:
        """Return each partition's available range from its start offset, omitting empty ranges."""

    def read(self, ranges: OffsetRanges) -> DataFrame:
        """Read the messages in the offset ranges. Repeated reads return the same messages."""

    def stream(self, **options: str) -> DataFrame:
        """Stream all messages from the earliest offset, passing `options` to the source."""

    def append(self, batch: str, messages: DataFrame) -> None:
        """Write unkeyed messages, given as rows with a `payload` and a unique `message_id`."""


def collect_partition_rows(df: DataFrame) -> list:
    """Collect a DataFrame with one row per log partition; raise if it exceeds `MAX_PARTITIONS`."""
    rows = df.orderBy("partition_id").take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(
            f"a progress document cannot name over {MAX_PARTITIONS} partitions"
        )
    return rows


def _any_of(conditions: list[str]) -> str:
    """Combine conditions with OR in a balanced tree, which keeps the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_any_of(conditions[:mid])} OR {_any_of(conditions[mid:])})"


def _covering_predicate(ranges: OffsetRanges) -> str:
    """Build a predicate covering all the ranges that Parquet can use to skip row groups."""
    starts, ends = zip(*ranges.values())
    return (
        f"partition_id IN ({', '.join(map(str, ranges))}) "
        f"AND msg_offset >= {min(starts)}L AND msg_offset < {max(ends)}L"
    )


class TableLog:
    """A Parquet-backed message log that hashes new messages across `partitions` partitions."""

    def __init__(
        self, spark: SparkSession, uri: str, topic: str = TOPIC, partitions: int = 24
    ):
        self.topic = topic
        self._spark = spark
        self._uri = uri
        self._partitions = partitions

    def create_if_absent(self) -> None:
        """Create an empty log if it does not exist."""
        Folder(self._spark, self._uri).create()

    def scan(self) -> DataFrame:
        """Read all messages in the topic."""
        return filter_topic(read_files(self._spark, self._uri, LOG_SCHEMA), self.topic)

    def bounds(self, start_offsets: Offsets | None = None) -> OffsetRanges:
        unread_ranges = {
            p: (start, _LAST_OFFSET) for p, start in (start_offsets or {}).items()
        }
        bounds_df = (
            self._within(unread_ranges, keep_others=True)
            .groupBy("partition_id")
            .agg(F.min("msg_offset"), F.max("msg_offset"))
        )
        return {
            partition: (first, last + 1)
            for partition, first, last in collect_partition_rows(bounds_df)
        }

    def read(self, ranges: OffsetRanges) -> DataFrame:
        return self._within(ranges, keep_others=False)

    def _within(self, ranges: OffsetRanges, keep_others: bool) -> DataFrame:
        """Filter the log to `ranges`, also keeping unlisted partitions if `keep_others` is set.

        Coarse bounds for groups of partitions are pushed down to the scan. A join then applies
        the exact bounds of each partition.
        """
        if not ranges:
            return self.scan().filter(F.lit(keep_others))
        group_size = -(-len(ranges) // PUSHED_BOUNDS)
        groups = batched(sorted(ranges.items(), key=lambda item: item[1]), group_size)
        others_filter = (
            f"{keep_others} AND partition_id NOT IN ({', '.join(map(str, ranges))})"
        )
        log = self.scan().filter(
            _any_of(
                [*(_covering_predicate(dict(group)) for group in groups), others_filter]
            )
        )
        if group_size == 1:
            return log
        return (
            join_lookup(
                log, self._as_rows(ranges), ["partition_id"], "msg_offset", "left"
            )
            .filter(
                f"coalesce(msg_offset BETWEEN start_offset AND end_offset - 1, {keep_others})"
            )
            .select(log.columns)
        )

    def _as_rows(self, ranges: OffsetRanges) -> DataFrame:
        columns = {
            "partition_id": pa.array(list(ranges), pa.int32()),
            "start_offset": pa.array(
                [start for start, _ in ranges.values()], pa.int64()
            ),
            "end_offset": pa.array([end for _, end in ranges.values()], pa.int64()),
        }
        return self._spark.createDataFrame(pa.table(columns))

    def stream(self, **options: str) -> DataFrame:
        return filter_topic(
            stream_files(self._spark, self._uri, LOG_SCHEMA, **options), self.topic
        )

    def append(
        self, batch: str, messages: DataFrame, order: Sequence[str] = ()
    ) -> None:
        """Append messages with contiguous offsets per partition. Replaying a batch is a no-op.

        Within the batch, offsets are assigned in ascending `order` column order, nulls first.
        """
        id_hash = F.xxhash64("message_id")
        partition = F.pmod(id_hash, self._partitions).cast("int").alias("partition_id")
        partitioned = messages.select("message_id", "payload", *order, partition)
        if order:
            partitioned = with_range_bucket(partitioned, "lot", *order, "message_id")
        else:
            partitioned = materialize(
                partitioned.withColumn("lot", F.shiftright(id_hash, 52))
            )
        numbered = with_running_aggregates(
            partitioned,
            ["partition_id"],
            [*order, "message_id"],
            F.col("lot"),
            ahead=(F.sum, F.lit(1)),
        )
        self.create_if_absent()
        bounds_df = self._as_rows(self.bounds())
        records = join_lookup(
            numbered, bounds_df, ["partition_id"], "message_id", "left"
        ).withColumns(
            {
                "topic": F.lit(self.topic),
                "msg_offset": F.expr("coalesce(end_offset, 0) + coalesce(ahead, 0)"),
                "logged_at": F.current_timestamp(),
            }
        )
        AppendOnlyFolder(self._spark, self._uri, LOG_SCHEMA).append(batch, records)
