"""SparkSession setup for the jobs. All functions also work with an externally created session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    # Capturing the Python call site of every column operation can dominate the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let streaming queries share compiled code and Python workers instead of creating their own.
    "spark.sql.artifact.isolation.enabled": "false",
    # Have Spark clean up its checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Spark's default limit is 64 MB, and a Python worker uses several times the batch size in memory.
SMALL_BATCH_OPTIONS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}


def service_options(
    s3_endpoint: str | None = None,
    catalog: str | None = None,
    warehouse: str | None = None,
) -> dict[str, str]:
    """Return session options for an S3-compatible store and an Iceberg Hadoop catalog.

    Credentials are not included: Hadoop reads `AWS_ACCESS_KEY_ID` and `AWS_SECRET_ACCESS_KEY` itself.
    """
    options = {}
    if s3_endpoint:
        options["spark.hadoop.fs.s3a.endpoint"] = s3_endpoint
        options["spark.hadoop.fs.s3a.path.style.access"] = "true"
    if catalog and warehouse:
        prefix = f"spark.sql.catalog.{catalog}"
        options[prefix] = "org.apache.iceberg.spark.SparkCatalog"
        options[f"{prefix}.type"] = "hadoop"
        options[f"{prefix}.warehouse"] = warehouse
    return options


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session; master, memory and `spark.checkpoint.dir` are the cluster's."""
    builder = SparkSession.builder.appName("pulseloom")
    return builder.config(map={**DEFAULT_OPTIONS, **(options or {})}).getOrCreate()


def set_defaults(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    """Apply the options that are not already set on the session, and return their keys."""
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    return missing_keys


@contextmanager
def unless_set(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Apply the options that are not already set on the session, and unset them on exit."""
    applied_keys = set_defaults(spark, options)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
