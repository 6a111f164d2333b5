"""Streaming ingest jobs that reuse the batch sinks and track progress in a Spark checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulseloom.jobs.ingest import Sinks
from pulseloom.streaming.runner import get_batch_name, create_stream_writer


def start_ingest(
    log_df: DataFrame,
    sinks: Sinks,
    checkpoint: str,
    every: str | None = None,
    on_written: Callable[[int], None] = lambda batch_id: None,
) -> StreamingQuery:
    """Start a query that appends each incoming message to the sinks exactly once.

    `on_written` is called with the batch ID after the sinks are written and before Spark commits
    the batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sinks.append(
            get_batch_name(batch_df.sparkSession, checkpoint, batch_id), batch_df
        )
        on_written(batch_id)

    return (
        create_stream_writer(log_df, checkpoint, every)
        .foreachBatch(write_batch)
        .start()
    )
