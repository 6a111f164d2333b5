"""Readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseloom.schemas import TABLE_SCHEMAS, TOPIC
from pulseloom.sources.files import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def filter_topic(log: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Filter the log to messages whose topic matches exactly."""
    return log.filter(F.col("topic") == topic)


def read_topic(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Read the messages of one topic from `ecg_log`."""
    return filter_topic(read_table(spark, data_dir, "ecg_log"), topic)


def _layout_options(
    spark: SparkSession, uri: str, schema: StructType
) -> dict[str, bool]:
    """Return options for recursive file lookup, unless the schema includes a partition column."""
    folder = Folder(spark, uri)
    partition_glob = f"{{{','.join(schema.names)}}}=*"
    prefix = ""
    while partition_dir := folder.last_name(f"{prefix}*=*"):
        if folder.last_name(prefix + partition_glob):
            return {}
        prefix += f"{partition_dir}/"
    return {"recursiveFileLookup": True}


def read_files(spark: SparkSession, uri: str, schema_ddl: str) -> DataFrame:
    """Read the declared columns from a Parquet file or a folder of files, batches or partitions."""
    schema = StructType.fromDDL(schema_ddl)
    reader = spark.read.schema(schema).options(**_layout_options(spark, uri, schema))
    return reader.parquet(uri).select(schema.names)


def stream_files(
    spark: SparkSession, uri: str, schema_ddl: str, **options: str
) -> DataFrame:
    """Streaming version of `read_files`.

    Overrides `maxFileAge`, since by default Spark skips files that arrive over a week late.
    """
    schema = StructType.fromDDL(schema_ddl)
    reader = spark.readStream.schema(schema).options(
        **_layout_options(spark, uri, schema)
    )
    return (
        reader.options(**{"maxFileAge": "36500d", **options})
        .parquet(uri)
        .select(schema.names)
    )


def read_archive_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read archive files into the `archive_lines` schema, including malformed lines."""
    return spark.read.text(uri, recursiveFileLookup=True).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name",
        "value AS line_text",
    )


def read_progress_files(spark: SparkSession, uri: str, job: str) -> DataFrame:
    """Read a job's progress file, or a folder of its versions, as `job` and `file_text` columns."""
    files = spark.read.text(uri, wholetext=True)
    return files.select(F.lit(job).alias("job"), F.col("value").alias("file_text"))
