"""Unique output locations for the built-in queries, keeping runs isolated from each other."""

import uuid
from dataclasses import replace

from pyspark.sql import SparkSession

from pulseloom.settings import Settings
from pulseloom.sources.scratch import new_workspace_path
from pulseloom.sources.sinks import VersionedTable
from pulseloom.sources.tables import table_path


def new_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Return settings that read `ecg_log` and write to empty sinks in a unique namespace."""
    return Settings(
        source=table_path(data_dir, "ecg_log"),
        output=new_workspace_path(spark, "ingest"),
        table=f"ecg_{uuid.uuid4().hex}.features",
        lost_offsets="record",
    )


def load_and_apply_settings(
    spark: SparkSession, defaults: Settings, job: str
) -> Settings:
    """Load a job's settings and apply them to the session.

    `PULSELOOM_*` environment variables take precedence over `defaults`.
    """
    settings = replace(defaults, **Settings.in_environment(job=job))
    settings.configure(spark)
    return settings


def create_tables(
    spark: SparkSession, workspace_name: str, *table_names: str
) -> list[VersionedTable]:
    """Create empty tables with the given names in a single new workspace."""
    workspace = new_workspace_path(spark, workspace_name)
    return [VersionedTable(spark, f"{workspace}/{name}") for name in table_names]
