"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators.messages import repartition_if_underutilized
from pulseloom.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the table is too small for the scan to use all cores."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )
    return repartition_if_underutilized(documents, "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages, repartitioning as in `read_documents`."""
    return repartition_if_underutilized(
        spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages")),
        "page_id",
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training corpus."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(
        table_path(data_dir, "benchmark")
    )
