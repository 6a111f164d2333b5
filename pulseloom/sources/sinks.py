"""File sinks that remain consistent when a job is interrupted and retried.

The sinks never delete anything. Files from interrupted runs or old versions are invisible to
readers and are left for the storage retention policy to clean up.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseloom.schemas import QUARANTINE_SCHEMA, RECORD_SCHEMA
from pulseloom.sources.files import Folder, Journal


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance sparse output, such as rejected rows, to avoid writing many small files."""
    return df.hint("rebalance")


def write_files(
    df: DataFrame, uri: str, file_format: str, divided_by: str | None
) -> None:
    """Write `df` to a new folder, optionally partitioned by the `divided_by` column."""
    # Rebalancing writes one file per small partition while still splitting skewed ones.
    output_df = df.hint("rebalance", divided_by) if divided_by else df
    output_df.write.option("ignoreNullFields", True).save(
        uri, file_format, partitionBy=divided_by
    )


class AppendOnlyFolder:
    """An append-only file sink that writes each named batch exactly once.

    Spark stages a batch under `_batches`, which readers ignore. A commit marker (`.receipt`)
    records the successful attempt, and a single rename publishes it as `batch=<name>`, regardless
    of the number of files. Retrying a committed batch only completes that rename.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str | StructType,
        file_format: str = "parquet",
        divided_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, uri)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = file_format
        self._divided_by = divided_by

    def holds(self, batch: str) -> bool:
        """Return whether the batch has a commit marker."""
        return self._folder.exists(f"_batches/{batch}.receipt")

    def append(self, batch: str, df: DataFrame, subfolder: str = "") -> None:
        """Append `df`, matching columns by name, unless the batch exists in any subfolder."""
        commit_marker = f"_batches/{batch}.receipt"
        if self.holds(batch):
            staging_dir = self._folder.read_text(commit_marker)
        else:
            attempt_dir = f"_batches/{batch}.{uuid.uuid4().hex}"
            conformed_df = df.to(self._schema)
            uri = f"{self._folder.uri}/{attempt_dir}"
            write_files(conformed_df, uri, self._format, self._divided_by)
            staging_dir = self._folder.write_text_once(commit_marker, attempt_dir)
        if self._folder.exists(staging_dir):
            self._publish(staging_dir, subfolder, batch)

    def _publish(self, staging_dir: str, subfolder: str, batch: str) -> None:
        target = f"{subfolder}/batch={batch}"
        self._folder.create(subfolder)
        self._folder.move(staging_dir, target)
        # Object stores rename by copying, so an interrupted run may have moved only some files.
        if self._folder.exists(staging_dir):
            self._folder.move_each(staging_dir, target)

    def read(self, *subfolders: str) -> DataFrame:
        """Read all appended rows, or only those in the given subfolders."""
        folder = self._folder
        paths = [
            f"{folder.uri}/{name}" for name in subfolders or [""] if folder.exists(name)
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.load(
            paths, self._format, self._schema, recursiveFileLookup=True
        )


class FlatFolder(AppendOnlyFolder):
    """An `AppendOnlyFolder` for non-recursive readers. Files are published individually."""

    def _publish(self, staging_dir: str, subfolder: str, batch: str) -> None:
        self._folder.move_each(staging_dir, subfolder)


class VersionedTable:
    """A Parquet table that is overwritten atomically; readers only see complete versions."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._uri = uri.rstrip("/")
        self._versions = Journal(spark, f"{self._uri}/_versions")

    def replace(self, df: DataFrame, divided_by: str | None = None) -> "VersionedTable":
        """Write a new version, optionally partitioned by the `divided_by` column."""
        folder = f"data-{uuid.uuid4().hex}"
        write_files(df, f"{self._uri}/{folder}", "parquet", divided_by)
        self._versions.append(
            json.dumps({"folder": folder, "schema": df.schema.jsonValue()})
        )
        return self

    def location(self) -> str | None:
        """Return the folder of the current version, or None if nothing has been written."""
        metadata_json = self._versions.latest()
        return (
            f"{self._uri}/{json.loads(metadata_json)['folder']}"
            if metadata_json
            else None
        )

    def read(self) -> DataFrame:
        """Read the current version with the schema it was written with."""
        metadata_json = self._versions.latest()
        if metadata_json is None:
            raise FileNotFoundError(f"no table has been written to {self._uri}")
        metadata = json.loads(metadata_json)
        schema = StructType.fromJson(metadata["schema"])
        df = self._spark.read.schema(schema).parquet(
            f"{self._uri}/{metadata['folder']}"
        )
        return df.to(schema.toNullable())


def open_archive(spark: SparkSession, uri: str) -> AppendOnlyFolder:
    """Open the raw archive, which stores one JSON line per message and omits null fields."""
    return AppendOnlyFolder(spark, uri, RECORD_SCHEMA, "json")


def open_quarantine(spark: SparkSession, uri: str) -> AppendOnlyFolder:
    """Open the sink for messages that produced no features, stored with reason and raw payload."""
    return AppendOnlyFolder(spark, uri, QUARANTINE_SCHEMA)
