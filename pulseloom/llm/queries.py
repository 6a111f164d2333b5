"""Report queries that run each corpus operator on its full table with production parameters."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.llm.decontamination import find_contamination
from pulseloom.llm.html_extraction import extract_main_text
from pulseloom.llm.licenses import scan_licenses
from pulseloom.llm.line_dedup import dedup_lines
from pulseloom.llm.mixing import mix_sources
from pulseloom.llm.pii import pseudonymise
from pulseloom.llm.quality import evaluate_quality
from pulseloom.llm.simhash import near_duplicate_groups
from pulseloom.llm.suffix_dedup import dedup_substrings
from pulseloom.llm.tables import read_benchmark, read_documents, read_pages
from pulseloom.llm.text import null_to_empty
from pulseloom.sources.scratch import new_workspace_path

TRAINING_MIX = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
PII_KEY_CONF = "spark.pulseloom.pii.secret"
DEMO_PII_KEY = "public key for trial runs"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license families each document declares, along with the matching notices."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "notices"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents; report line counts and the result's hash."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms, using the secret key set in `PII_KEY_CONF`."""
    key = spark.conf.get(PII_KEY_CONF, DEMO_PII_KEY)
    if key == DEMO_PII_KEY:
        warnings.warn(
            f"{PII_KEY_CONF} is unset: anyone can undo these pseudonyms", stacklevel=2
        )
    pseudonymised = pseudonymise(read_documents(spark, data_dir), key.encode())
    return pseudonymised.select(
        "doc_id", "text", F.size("pii").cast("long").alias("n_pii"), "pii"
    )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's surface statistics and perplexity, and whether it passes the filter."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains, verbatim or re-parameterised."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id", "contaminated", "item_ids", "n_reparameterised"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "fingerprint", "component_id")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix takes from each document, and its source's target."""
    mixed = mix_sources(read_documents(spark, data_dir), **TRAINING_MIX)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier; report removal counts and the result's hash."""
    return dedup_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
