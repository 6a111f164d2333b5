"""Source and sink configuration for the ingest jobs."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession

from pulseloom.jobs.ingest import IngestJob, Sinks
from pulseloom.schemas import JOBS, TOPIC
from pulseloom.session import service_options
from pulseloom.sources.feature_table import (
    FeatureTable,
    IcebergFeatureTable,
    open_parquet_table,
)
from pulseloom.sources.kafka import KafkaLog
from pulseloom.sources.log import MessageLog, TableLog
from pulseloom.sources.progress_store import ProgressStore
from pulseloom.sources.sinks import open_archive, open_quarantine

ENV_PREFIX = "PULSELOOM_"
KAFKA_ENV_PREFIX = f"{ENV_PREFIX}KAFKA_"
KAFKA_SCHEME = "kafka://"
SINKS_BY_JOB = {
    "raw": ("archive",),
    "features": ("features", "quarantine"),
    "combined": ("archive", "features", "quarantine"),
}


def build_kafka_config(servers: str, environment: Mapping[str, str]) -> dict[str, str]:
    """Kafka's settings: `PULSELOOM_KAFKA_SASL_JAAS_CONFIG` becomes `sasl.jaas.config`."""
    config = {
        name.removeprefix(KAFKA_ENV_PREFIX).lower().replace("_", "."): value
        for name, value in environment.items()
        if name.startswith(KAFKA_ENV_PREFIX)
    }
    return {**config, "bootstrap.servers": servers}


def _setting(help_text: str, default: str | None = None):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Settings:
    """Input and output settings for the ingest jobs. Never contains credentials."""

    source: str | None = _setting(
        "the log: a Parquet folder, or kafka://host:port[,host:port]"
    )
    topic: str = _setting("the topic to read", TOPIC)
    output: str | None = _setting(
        "the parent of each of the four folders that is not given"
    )
    archive: str | None = _setting("the folder of the JSON-lines archive")
    quarantine: str | None = _setting("the folder of rejected messages")
    progress: str | None = _setting("the folder of saved progress")
    features: str | None = _setting("the folder of a Parquet feature table")
    table: str = _setting(
        "the feature table, as [catalog.]namespace.table", "ecg.features"
    )
    table_format: str = _setting("parquet or iceberg", "parquet")
    warehouse: str | None = _setting(
        "the folder of the Iceberg catalog that the table names"
    )
    s3_endpoint: str | None = _setting("the address of an S3-compatible object store")
    lost_offsets: str = _setting(
        "refuse or record progress that lies outside the log", "refuse"
    )

    @classmethod
    def in_environment(
        cls, environment: Mapping[str, str] = os.environ, job: str | None = None
    ) -> dict[str, str]:
        """Read settings from the environment, e.g. `PULSELOOM_TABLE_FORMAT` sets `table_format`.

        If `job` is given, a variable like `PULSELOOM_RAW_OUTPUT` overrides `PULSELOOM_OUTPUT`.
        """
        prefixes = [ENV_PREFIX, f"{ENV_PREFIX}{job.upper()}_"] if job else [ENV_PREFIX]
        return {
            setting.name: environment[prefix + setting.name.upper()]
            for prefix in prefixes
            for setting in fields(cls)
            if prefix + setting.name.upper() in environment
        }

    def session_options(self) -> dict[str, str]:
        """Return the Spark options needed to access the configured object store and catalog."""
        return service_options(
            self.s3_endpoint, self.table.partition(".")[0], self.warehouse
        )

    def configure(self, spark: SparkSession) -> None:
        """Apply `session_options` to a running session, which expects unprefixed Hadoop keys."""
        for name, value in self.session_options().items():
            spark.conf.set(name.removeprefix("spark.hadoop."), value)

    def location(self, name: str) -> str:
        """Return the folder path for `archive`, `quarantine`, `progress` or `features`."""
        if not (getattr(self, name) or self.output):
            raise ValueError(f"set the {name} folder or the output folder")
        return (getattr(self, name) or f"{self.output}/{name}").rstrip("/")

    def checkpoint(self, job: str) -> str:
        """Return a job's streaming checkpoint path, which is separate from its batch progress."""
        return f"{self.location('progress')}/{job}-stream"

    def open_log(self, spark: SparkSession) -> MessageLog:
        """Open the configured message log."""
        if not self.source:
            raise ValueError("set the source of the log")
        if self.source.startswith(KAFKA_SCHEME):
            config = build_kafka_config(
                self.source.removeprefix(KAFKA_SCHEME), os.environ
            )
            return KafkaLog(spark, config, self.topic)
        return TableLog(spark, self.source, self.topic)

    def open_table(self, spark: SparkSession) -> FeatureTable:
        """Open the configured feature table."""
        if self.table_format == "iceberg":
            return IcebergFeatureTable(spark, self.table)
        if self.table_format == "parquet":
            return open_parquet_table(spark, self.table, self.location("features"))
        raise ValueError(f"unknown table format {self.table_format!r}")

    def open_sinks(self, spark: SparkSession, job: str) -> Sinks:
        """Open the sinks for a job.

        `raw` writes the archive, `features` the table and quarantine, and `combined` all three.
        """
        if job not in JOBS:
            raise ValueError(f"unknown job {job!r}; the jobs are {', '.join(JOBS)}")
        archive = (
            None if job == "features" else open_archive(spark, self.location("archive"))
        )
        if job == "raw":
            return Sinks(archive)
        quarantine = open_quarantine(spark, self.location("quarantine"))
        return Sinks(archive, self.open_table(spark), quarantine)

    def open_job(self, spark: SparkSession, job: str) -> IngestJob:
        """Build the named ingest job with its source, sinks and progress store."""
        if self.lost_offsets not in ("refuse", "record"):
            raise ValueError(
                f"lost offsets are refused or recorded, not {self.lost_offsets!r}"
            )
        store = ProgressStore(spark, self.location("progress"), job, self.topic)
        log = self.open_log(spark)
        sinks = self.open_sinks(spark, job)
        return IngestJob(
            job, log, sinks, store, accepts_losses=self.lost_offsets == "record"
        )


def check_no_shared_sinks(settings_by_job: Mapping[str, Settings]) -> None:
    """Raise if concurrent jobs share a sink, since every message would be written to it twice."""
    job_by_target = {}
    for job, settings in settings_by_job.items():
        targets = [settings.table] if job != "raw" else []
        for sink in SINKS_BY_JOB[job]:
            if sink != "features" or settings.table_format == "parquet":
                targets.append(settings.location(sink))
        for target in targets:
            if job_by_target.setdefault(target, job) != job:
                raise ValueError(
                    f"jobs {job_by_target[target]} and {job} would both fill {target}; "
                    f"set {ENV_PREFIX}{job.upper()}_OUTPUT and {ENV_PREFIX}{job.upper()}_TABLE"
                )
