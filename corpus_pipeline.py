"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. In every stage, long texts are never truncated, extra
columns pass through regardless of name, and empty input produces empty output. Rows that share
only an id, or have a null id, are treated as distinct documents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.llm.decontamination import drop_contaminated
from pulseloom.llm.line_dedup import drop_duplicate_lines
from pulseloom.llm.mixing import mix_documents
from pulseloom.llm.quality import filter_by_quality
from pulseloom.llm.queries import TRAINING_MIX
from pulseloom.llm.simhash import drop_near_duplicates
from pulseloom.llm.tables import read_benchmark, read_documents
from pulseloom.session import build_session
from pulseloom.sources.scratch import as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the heuristic rules or fall outside their language's perplexity range.

    Null and empty texts are dropped as too short. A null `lang` is treated as a separate language.
    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute `n_chars`.

    No rows are dropped: null text stays null, and text with every line removed becomes empty.
    Duplicate rows count as one document and are rewritten identically.
    """
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of SimHashes within Hamming distance 3.

    The smallest id is kept (nulls last), with ties broken by text hash. Null and empty texts form
    a single cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each `epoch` in which the training mix samples it.

    A null `source` is treated as a separate source, null and empty texts have zero weight, and
    duplicate rows are sampled equally often. An existing `epoch` column is overwritten.
    """
    return mix_documents(docs, **TRAINING_MIX)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each result in shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the training mix."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("into", help="a new folder for the mix as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.into)


if __name__ == "__main__":
    main()
