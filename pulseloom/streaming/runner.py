"""Helpers for streaming queries that resume from a checkpoint and write each batch exactly once."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulseloom.session import unless_set
from pulseloom.sources.files import Folder
from pulseloom.sources.sinks import AppendOnlyFolder

# These queries can never evict state, so they store it in RocksDB instead of on the executor heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BATCHES_PER_SNAPSHOT = 100


def create_stream_writer(
    df: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a checkpointed stream writer.

    `every` is the trigger interval, such as `"1 minute"`. If it is None, the query processes all
    available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def get_batch_name(spark: SparkSession, checkpoint: str, number: int) -> str:
    """Return a batch name that is stable across retries and unique across queries."""
    query_id = json.loads(Folder(spark, checkpoint).read_text("metadata"))["id"]
    return f"{query_id}-{number}"


def start_update_stream(
    updates_df: DataFrame,
    store_batch: Callable[[str, int, DataFrame], bool],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stateful query in update mode, passing each batch's updated rows to `store_batch`.

    `store_batch` receives the batch name, ID and rows, and returns whether the batch was new.
    """

    def write_batch(batch_df: DataFrame, number: int) -> None:
        if not store_batch(
            get_batch_name(batch_df.sparkSession, checkpoint, number), number, batch_df
        ):
            # Force evaluation: Spark commits a batch's state only when its rows are computed.
            batch_df.write.format("noop").mode("append").save()

    with unless_set(updates_df.sparkSession, STATE_ON_DISK):
        return (
            create_stream_writer(updates_df, checkpoint, every)
            .outputMode("update")
            .foreachBatch(write_batch)
            .start()
        )


class ChangeLog:
    """Stores the latest row for each key as periodic snapshots plus per-batch changes.

    Every `BATCHES_PER_SNAPSHOT`-th batch starts a new span with a full snapshot, so readers need
    only the latest span, plus the previous one in case the snapshot is still being written.
    """

    def __init__(
        self, spark: SparkSession, uri: str, columns: str, keys: Sequence[str]
    ):
        self._folder = Folder(spark, uri)
        self._sink = AppendOnlyFolder(spark, uri, f"{columns}, batch_no long")
        self._keys = keys

    def store(self, name: str, number: int, batch_df: DataFrame) -> bool:
        """Append a batch's updated rows and return whether the batch was new."""
        is_new, (span, span_offset) = not self._sink.holds(name), divmod(
            number, BATCHES_PER_SNAPSHOT
        )
        output_df = batch_df.withColumn("batch_no", F.lit(number).cast("long"))
        if span and not span_offset:
            output_df = self._newest(
                output_df.unionByName(self._sink.read(f"span-{span - 1:09d}"))
            )
        self._sink.append(name, output_df, f"span-{span:09d}")
        return is_new

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        latest_span = self._folder.last_name("span-*") or "span-0"
        spans = (
            f"span-{int(latest_span.removeprefix('span-')) - lag:09d}" for lag in (0, 1)
        )
        return self._newest(self._sink.read(*spans)).drop("batch_no")

    def _newest(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self._keys]
        latest_values = F.max_by(F.struct(*value_columns), "batch_no").alias("newest")
        return (
            changes.groupBy(*self._keys)
            .agg(latest_values)
            .select(*self._keys, "newest.*")
        )
