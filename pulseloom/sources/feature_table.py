"""Catalog-backed feature tables, stored as plain Parquet or Apache Iceberg."""

import json
import uuid
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseloom.functions.clock import sent_day
from pulseloom.operators.joins import join_lookup
from pulseloom.schemas import FEATURE_TABLE_SCHEMA, FEATURE_TABLE_WITH_OFFSETS_SCHEMA
from pulseloom.sources.files import Folder, Journal
from pulseloom.sources.scratch import materialize
from pulseloom.sources.sinks import AppendOnlyFolder, FlatFolder, write_files

_STORAGE_SCHEMA = f"{FEATURE_TABLE_WITH_OFFSETS_SCHEMA}, sent_day string"
# Data file layout: <folder>/<generation>/batch=<name>/sent_day=<day>/<file>.
_FILE_GENERATION_SQL = "split_part(_metadata.file_path, '/', -4)"
_FILE_DAY_SQL = "substring_index(split_part(_metadata.file_path, '/', -2), '=', -1)"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe_table(spark: SparkSession, name: str) -> dict:
    ((text,),) = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()
    return json.loads(text)


def _to_storage_schema(df: DataFrame) -> DataFrame:
    day = F.coalesce(sent_day(F.col("timestamp")).cast("string"), F.lit("none"))
    return df.withColumn("sent_day", day).to(StructType.fromDDL(_STORAGE_SCHEMA))


class FeatureTable(ABC):
    """A table named `[catalog.]namespace.table`, with `timestamp`, `label` and the 54 features."""

    def __init__(self, spark: SparkSession, name: str):
        parts = name.split(".")
        if len(parts) < 2 or not all(part.isidentifier() for part in parts):
            raise ValueError(
                f"not a table name of the form [catalog.]namespace.table: {name!r}"
            )
        self.name = name
        self._spark = spark
        self._namespace = name.rpartition(".")[0]

    def read(self) -> DataFrame:
        """Return all rows, creating the table first if needed."""
        self.create_if_absent()
        return self._spark.table(self.name)

    @abstractmethod
    def create_if_absent(self) -> None:
        """Create the namespace and an empty table with the feature schema if they do not exist."""

    @abstractmethod
    def append(self, batch: str, df: DataFrame) -> None:
        """Append `df`, matching columns by name, unless this batch has already been written."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert `df`, replacing all existing rows with a matching `timestamp`."""

    @abstractmethod
    def compact(self) -> None:
        """Atomically rewrite the table into fewer files, dropping exact duplicate rows."""


@dataclass(frozen=True)
class _Snapshot:
    """The live data files of one table version.

    Files in any of `generations` are live, except that `rewritten` maps a day to the index of
    the generation that last rewrote it, which supersedes that day's files in earlier generations.
    """

    folder: str = "files"
    generations: list[str] = field(default_factory=lambda: ["first"])
    rewritten: dict[str, int] = field(default_factory=dict)

    @property
    def current(self) -> str:
        """The folder of the latest generation, where new files are written."""
        return f"{self.folder}/{self.generations[-1]}"

    @property
    def condition(self) -> str:
        """A file path predicate that lets Spark prune non-live files without opening them."""
        entries = ", ".join(
            f"'{day}', {index}" for day, index in self.rewritten.items()
        )
        min_index = (
            f"coalesce(try_element_at(map({entries}), {_FILE_DAY_SQL}), 0)"
            if entries
            else "0"
        )
        generations = ", ".join(map(_sql_literal, self.generations))
        return f"array_position(array({generations}), {_FILE_GENERATION_SQL}) > {min_index}"


class ParquetFeatureTable(FeatureTable):
    """A Parquet table partitioned by `sent_day` that stores each row's log partition and offset.

    An upsert rewrites the affected days as a new generation and commits it with a single journal
    entry. The journal is the source of truth, and the catalog is synced to it before every use:
    an external table covers all the files, and `name` is a view over the live ones.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        super().__init__(spark, name)
        self._root = Folder(spark, location)
        self._journal = Journal(spark, f"{self._root.uri}/_versions")
        self._declared = None

    def _follow_journal(self) -> tuple[int, _Snapshot]:
        """Sync the catalog to the journal; return the next version number and latest snapshot."""
        next_version = len(self._journal)
        snapshot = _Snapshot(**json.loads(self._journal.get(next_version - 1) or "{}"))
        if snapshot != self._declared:
            self._declare(snapshot)
        return next_version, snapshot

    def _declare(self, snapshot: _Snapshot) -> None:
        sql = self._spark.sql
        root = self._root.uri
        base_table = f"{self.name}_{snapshot.folder}"
        self._root.create(snapshot.folder)
        sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} "
            f"LOCATION {_sql_literal(f'{root}/_namespace')}"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {base_table} ({FEATURE_TABLE_WITH_OFFSETS_SCHEMA}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {_sql_literal(f'{root}/{snapshot.folder}')}"
        )
        sql(
            f"CREATE OR REPLACE VIEW {self.name} AS "
            f"SELECT * EXCEPT (partition_id, msg_offset) FROM {base_table} WHERE {snapshot.condition}"
        )
        self._declared = snapshot

    def _rows(self, snapshot: _Snapshot) -> DataFrame:
        base_table = f"{self.name}_{snapshot.folder}"
        self._spark.catalog.refreshTable(base_table)
        return self._spark.table(base_table).filter(snapshot.condition)

    def create_if_absent(self) -> None:
        self.read_traced()

    def read_traced(self) -> DataFrame:
        """Return all rows with `partition_id` and `msg_offset` (null for rows not from the log)."""
        return self._rows(self._follow_journal()[1])

    def append(self, batch: str, df: DataFrame) -> None:
        _, snapshot = self._follow_journal()
        sink = AppendOnlyFolder(
            self._spark, self._root.uri, _STORAGE_SCHEMA, divided_by="sent_day"
        )
        sink.append(batch, _to_storage_schema(df), snapshot.current)
        self._spark.catalog.refreshTable(f"{self.name}_{snapshot.folder}")

    def upsert(self, df: DataFrame) -> None:
        next_version, old = self._follow_journal()
        changes = materialize(_to_storage_schema(df))
        days = [day for (day,) in changes.select("sent_day").distinct().collect()]
        if not days:
            return
        existing = self._rows(old).filter(F.expr(_FILE_DAY_SQL).isin(days))
        existing = existing.select("*", F.col("_metadata.row_index").alias("place"))
        unchanged = join_lookup(
            existing, changes.select("timestamp"), ["timestamp"], "place", "anti"
        )
        rewritten = old.rewritten | dict.fromkeys(days, len(old.generations))
        new = _Snapshot(old.folder, [*old.generations, uuid.uuid4().hex], rewritten)
        self._commit(next_version, new, _to_storage_schema(unchanged).union(changes))

    def compact(self) -> None:
        next_version, old = self._follow_journal()
        new = _Snapshot(f"files_{uuid.uuid4().hex}")
        self._commit(next_version, new, _to_storage_schema(self._rows(old).distinct()))

    def _commit(self, version: int, snapshot: _Snapshot, df: DataFrame) -> None:
        write_files(
            df, f"{self._root.uri}/{snapshot.current}/batch=_", "parquet", "sent_day"
        )
        self._journal.put(version, json.dumps(asdict(snapshot)))
        self.create_if_absent()


class ExternalParquetTable(FeatureTable):
    """An externally managed, unpartitioned Parquet table. Append-only; never rewritten."""

    def create_if_absent(self) -> None:
        self._spark.catalog.refreshTable(self.name)

    def append(self, batch: str, df: DataFrame) -> None:
        details = _describe_table(self._spark, self.name)
        if details.get("provider", "").lower() != "parquet" or details.get(
            "partition_columns"
        ):
            raise ValueError(f"{self.name} is not an unpartitioned Parquet table")
        sink = FlatFolder(self._spark, unquote(details["location"]), self.read().schema)
        sink.append(batch, df)
        self._spark.catalog.refreshTable(self.name)

    def upsert(self, df: DataFrame) -> None:
        raise ValueError(f"{self.name} was made elsewhere; upsert into a copy of it")

    def compact(self) -> None:
        raise ValueError(f"{self.name} was made elsewhere; compact it into a copy")


def open_parquet_table(spark: SparkSession, name: str, location: str) -> FeatureTable:
    """Open the table at `location`, or the externally managed table already using this name."""
    managed_table = ParquetFeatureTable(spark, name, location)
    if not spark.catalog.tableExists(name):
        return managed_table
    is_managed = _FILE_GENERATION_SQL in _describe_table(spark, name).get(
        "view_text", ""
    )
    return managed_table if is_managed else ExternalParquetTable(spark, name)


class IcebergFeatureTable(FeatureTable):
    """An Iceberg table partitioned by sent day. Requires the Iceberg runtime and a catalog.

    Committed batches are identified by a snapshot property, so snapshots must be retained until
    an interrupted run has been retried.
    """

    _BATCH_PROPERTY = "pulseloom-batch"

    def create_if_absent(self) -> None:
        self._spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({FEATURE_TABLE_SCHEMA}) "
            "USING iceberg PARTITIONED BY (truncate(10, timestamp))"
        )

    def append(self, batch: str, df: DataFrame) -> None:
        schema = self.read().schema
        snapshots = self._spark.table(f"{self.name}.snapshots")
        if snapshots.filter(F.col("summary")[self._BATCH_PROPERTY] == batch).isEmpty():
            writer = df.to(schema).writeTo(self.name)
            writer.option(f"snapshot-property.{self._BATCH_PROPERTY}", batch).append()

    def upsert(self, df: DataFrame) -> None:
        changes = materialize(df.to(self.read().schema))
        # Duplicate each source row: one copy deletes the matching rows, the other is inserted.
        delete_flag = F.explode(F.lit([True, False])).alias("removes")
        self._spark.sql(
            f"MERGE INTO {self.name} stored USING {{changes}} changes "
            "ON stored.timestamp = changes.timestamp AND changes.removes "
            "WHEN MATCHED THEN DELETE "
            "WHEN NOT MATCHED AND NOT changes.removes THEN INSERT *",
            changes=changes.select("*", delete_flag),
        )

    def compact(self) -> None:
        self.read().distinct().writeTo(self.name).overwrite(F.lit(True))
