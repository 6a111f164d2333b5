"""Tests for line deduplication against SQL and pure-Python reference implementations."""

import random
from collections import defaultdict

import duckdb
import pytest

from pulseloom.llm import queries, queries_sql
from pulseloom.llm.line_dedup import (
    _line_occurrences,
    _mark_salted_groups,
    dedup_lines,
    build_keep_bitmaps,
)
from pulseloom.operators import joins
from tests.llm.support import documents, records, values
from tests.support import assert_tables_equal


def reference_line_dedup(texts, min_docs, keep_first):
    doc_ids_by_line = defaultdict(set)
    seen = set()
    kept_lines = []
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line[line.encode().strip().lower()].add(doc_id)
    for text in texts:
        kept_lines.append([])
        for line in text.split("\n"):
            key = line.encode().strip().lower()
            if (
                not key
                or len(doc_ids_by_line[key]) < min_docs
                or keep_first
                and key not in seen
            ):
                kept_lines[-1].append(line)
            seen.add(key)
    return ["\n".join(lines) for lines in kept_lines]


def test_query_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.LINE_DEDUP).to_arrow_table()
    assert_tables_equal(queries.line_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_reference_with_skewed_lines_and_long_bitmaps(
    spark, monkeypatch, keep_first
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 5)
    rng = random.Random(1)
    lines = ["Menu", " menu\t", "MENU\r", "", " ", "É", "é"] * 60 + [
        f"l{n}" for n in range(500)
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.choice([1, 63, 64, 65, 200])))
        for _ in range(40)
    ]
    texts.append(
        "\n".join(f"own {n}" if n % 300 != 130 else "menu" for n in range(1_000))
    )
    result_df = dedup_lines(documents(spark, texts), min_docs=5, keep_first=keep_first)
    assert values(result_df, "text") == reference_line_dedup(texts, 5, keep_first)


def test_threshold_counts_distinct_documents(spark):
    texts = ["nine\nnine\nten\nÄ"] * 9 + ["TEN \nä", "nine\nnine\nten\nÄ"]
    rows = records(dedup_lines(documents(spark, texts, ids=[*range(10), 0])))
    assert {(row["text"], row["n_lines"], row["n_dropped"]) for row in rows} == {
        ("nine\nnine\nÄ", 4, 1),
        ("ä", 2, 1),
    }


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    texts = ["\n".join([*map(str, range(130)), "shared"]), "shared", "alone"]
    bitmaps = records(build_keep_bitmaps(documents(spark, texts), min_docs=2), "id")
    assert [row["bitmap"] for row in bitmaps] == [
        [{"word_no": 2, "bits": ~0b100}],
        [{"word_no": 0, "bits": ~0b1}],
    ]


def test_window_functions_reuse_range_partitioning(spark):
    marked_df = _mark_salted_groups(_line_occurrences(documents(spark, ["a"]), 1))
    plan = marked_df._jdf.queryExecution().executedPlan().toString()
    post_shuffle_plan = plan.partition("Exchange rangepartitioning(hash_high")[0]
    assert (
        "Window" in post_shuffle_plan
        and "Exchange" not in post_shuffle_plan
        and post_shuffle_plan.count("Sort [") == 1
    )
