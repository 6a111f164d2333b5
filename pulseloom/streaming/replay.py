"""Replay a stored table as a stream, for backfills or for testing a streaming job."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseloom.sources.scratch import new_workspace_path
from pulseloom.sources.tables import read_files, stream_files

DEFAULT_NUM_BATCHES = 3

# Spark's file source duplicates rows from files whose names look like glob patterns.
_SAFE_NAME_PATTERN = r"^[\w.-]+$"


class Replay:
    """Streams all rows of a Parquet table, unchanged, in about `num_batches` micro-batches.

    A directory is read in place, whether or not it is partitioned. A batch consumes whole files,
    so the table is copied first only if it has fewer files than batches, or file names that the
    file source would misinterpret.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str,
        num_batches: int = DEFAULT_NUM_BATCHES,
    ):
        file_summary = _summarize_files(spark, uri)
        if file_summary.n_files < num_batches or not file_summary.plainly_named:
            uri = _split_into_batch_files(read_files(spark, uri, schema), num_batches)
            file_summary = _summarize_files(spark, uri)
        self._spark = spark
        self._uri = uri
        self._columns = schema
        self._batches = num_batches
        self._files = file_summary

    def whole(self) -> DataFrame:
        """Return a stream of all rows in the table."""
        return self._in_batches(self._files.n_files, self._batches)

    def with_restart(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Run a query on the first file, then restart it from its checkpoint for the rest."""
        start_query(
            self._stream(pathGlobFilter=self._files.first_name)
        ).awaitTermination()
        start_query(
            self._in_batches(self._files.n_files - 1, self._batches - 1)
        ).awaitTermination()

    def _in_batches(self, num_files: int, num_batches: int) -> DataFrame:
        return self._stream(
            maxFilesPerTrigger=str(max(math.ceil(num_files / max(num_batches, 1)), 1))
        )

    def _stream(self, **options: str) -> DataFrame:
        return stream_files(self._spark, self._uri, self._columns, **options)


def _summarize_files(spark: SparkSession, uri: str) -> Row:
    """Aggregate a table's file names in Spark, without collecting them or opening any file."""
    file_name = F.substring_index("path", "/", -1)
    files_df = spark.read.load(uri, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.count("*").alias("n_files"),
        F.min(file_name).alias("first_name"),
        F.bool_and(file_name.rlike(_SAFE_NAME_PATTERN)).alias("plainly_named"),
    ).first()


def _split_into_batch_files(df: DataFrame, num_batches: int) -> str:
    """Copy `df` to a workspace, with enough files per batch to preserve its parallelism."""
    uri = new_workspace_path(df.sparkSession, "replay")
    num_files = num_batches * max(df.rdd.getNumPartitions(), 1)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(uri)
    return uri
