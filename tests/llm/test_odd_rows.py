"""Edge-case tests for pipeline stages: nulls, long texts, duplicates and column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from pulseloom.llm.suffix_dedup import dedup_substrings
from tests.llm.support import documents, make_prose, records

LEAKED_TEXT = make_prose(9, 20)
# The email address and token at the end of the long text are synthetic test data.
LONG_TEXT = f"{make_prose(0, 150_000)}\n{LEAKED_TEXT}\nann@example.org token=abcdef\nAll rights reserved."
EDGE_CASE_ROWS = {
    "null text": (1, None),
    "empty": (2, ""),
    "long": (3, LONG_TEXT),
    "repeated": (4, make_prose(4)),
    "repeated again": (4, make_prose(4)),
    "same id": (4, make_prose(5)),
    "null id": (None, make_prose(6)),
    "copy with null id": (None, make_prose(4)),
}
CONFLICTING_COLUMNS = """id variant rest position bitmap lines KEPT size draw blob findings fingerprint first
    language data tokens window result notices cut spans row_no epoch _salt a.b c`d""".split()


def make_benchmark(docs):
    return docs.sparkSession.range(1).select(
        F.lit(7).alias("item_id"), F.lit(LEAKED_TEXT).alias("text")
    )


# Expected number of occurrences of each EDGE_CASE_ROWS entry in each stage's output.
EXPECTED_KEPT_COUNTS = {
    "quality_rules": [0, 0, 1, 1, 1, 1, 1, 1],
    "line_dedup": [1] * 8,
    "simhash_near_dedup": [1, 0, 1, 0, 1, 1, 1, 0],
    "benchmark_decontamination": [1] * 8,
}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    ids, texts = zip(*EDGE_CASE_ROWS.values())
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, ["own", None] * 4)
    nullable_values = ["en", None, "en", *[None] * 5]
    docs = documents(
        spark,
        texts,
        ids,
        lang=nullable_values,
        source=nullable_values,
        case=list(EDGE_CASE_ROWS),
        **extra_columns,
    )
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    docs.write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", EXPECTED_KEPT_COUNTS)
def test_filter_stages_preserve_schema_and_keep_expected_rows(
    spark, odd, corpus_dir, name
):
    docs = odd.withColumn("n_chars", F.length("text").cast("long"))
    result = dict(STAGES)[name](spark, docs, corpus_dir)
    assert result.dtypes == docs.dtypes
    input_by_case = {row["case"]: row for row in records(docs)}
    output_rows = records(result)
    assert all(row == input_by_case[row["case"]] for row in output_rows)
    assert [
        sum(row["case"] == case for row in output_rows) for case in EDGE_CASE_ROWS
    ] == EXPECTED_KEPT_COUNTS[name]


def test_mixing_stage_upsamples_edge_case_rows_consistently(spark, odd, corpus_dir):
    case_counts = Counter(
        row["case"] for row in records(STAGES[-1][1](spark, odd, corpus_dir))
    )
    assert case_counts["long"] == 1 and all(
        case_counts[case] == 2 for case in list(EDGE_CASE_ROWS)[3:]
    )
