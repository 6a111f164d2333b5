"""Test suffix sorting, encoding and merging against a brute-force sliding-window reference."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseloom.llm import queries, suffix_dedup
from pulseloom.llm.loser_tree import merge_runs
from pulseloom.llm.suffix_runs import WindowSpec, bucket_ids
from tests.llm.support import documents, make_prose, records


def reference_suffix_dedup(texts, length):
    """Return the retained bytes and the number of removed spans for each text."""
    seen, results = set(), []
    for data in (text.encode() for text in texts):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (kept_bytes, int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum()))
        )
    return results


def with_common_prefix_lengths(strings):
    return [(len(commonprefix([a, b])), b, 0) for a, b in zip([b"", *strings], strings)]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab\0", max_size=6).map(str.encode)), max_size=9))
def test_loser_tree_merges_runs_with_common_prefix_lengths(runs):
    merged = merge_runs([iter(with_common_prefix_lengths(sorted(run))) for run in runs])
    assert list(merged) == with_common_prefix_lengths(
        sorted(string for run in runs for string in run)
    )


def test_loser_tree_skips_known_common_prefixes():
    read_positions = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            read_positions.append(index)
            return super().__getitem__(index)

    strings = [b"x" * 500 + b"%04d" % number for number in range(400)]
    runs = [
        [
            (lcp, TrackedBytes(s), 0)
            for lcp, s, _ in with_common_prefix_lengths(strings[i::4])
        ]
        for i in range(4)
    ]
    assert len(list(merge_runs([iter(run) for run in runs]))) == 400
    # Only the three comparisons that initialise the tree read the prefix, once per operand.
    assert sum(index < 500 for index in read_positions) == 3 * 2 * 500


def test_hot_seed_is_distributed_across_buckets():
    window_spec = WindowSpec(100)
    no_hot_cells = np.empty(0, np.uint64)
    texts = [make_prose(number, 20) + make_prose(0)[:90] for number in range(1, 301)]
    chunks = [(n, 0, 0, text.encode()) for n, text in enumerate(texts)]
    cells, counts = np.unique(
        window_spec.records(chunks, 16, no_hot_cells)["cell"], return_counts=True
    )
    hottest_cell = cells[[counts.argmax()]].astype(np.uint64)
    salted_records = window_spec.records(chunks, 16, hottest_cell)
    assert counts.max() > len(texts) / 2
    assert (
        len(set(bucket_ids(salted_records[salted_records["cell"] == hottest_cell])))
        == 16
    )


@pytest.mark.parametrize(
    ("length", "fan_out"), [(8, 5), (9, 256), (100, 256), (100, 3)]
)
def test_matches_reference_with_small_runs_hot_seeds_and_multiple_levels(
    spark, monkeypatch, length, fan_out
):
    monkeypatch.setattr(suffix_dedup, "FAN_OUT", fan_out)
    monkeypatch.setattr(suffix_dedup, "STRETCH_BYTES", 700)
    monkeypatch.setattr(suffix_dedup, "RUN_BYTES", 30_000)
    monkeypatch.setattr(suffix_dedup, "TEXT_BYTES_PER_BUCKET", 4_000)
    monkeypatch.setattr(suffix_dedup, "PLANNING_STRIDE", 1)
    rng = random.Random(length)
    source = make_prose(0, 600)
    texts = [
        "a" * 1_500,
        "ab\0" * 400,
        "\0" * 150,
        "é" * 90,
        source[:99],
        source[:100],
        source,
    ]
    for number in range(200):
        start = rng.randrange(len(source))
        passage = source[start : start + rng.choice([30, 99, 100, 101, 250])]
        texts.append(
            f"{make_prose(number, 8)}{source[500:595]}{number}{passage}{make_prose(-number, 5)}"
        )
    rows = records(suffix_dedup.dedup_substrings(documents(spark, texts), length))
    assert [
        (row["kept"], len(row["removed"])) for row in rows
    ] == reference_suffix_dedup(texts, length)


def test_task_output_is_independent_of_input_row_order(spark, monkeypatch):
    """Output must be deterministic, or a task retried after executor loss could drop spans."""
    monkeypatch.setattr(suffix_dedup, "STRETCH_BYTES", 700)
    monkeypatch.setattr(suffix_dedup, "RUN_BYTES", 30_000)
    docs = documents(spark, [make_prose(number % 7) for number in range(30)]).coalesce(
        1
    )
    sorted_dfs = (docs.sortWithinPartitions(name) for name in ("doc_id", "text"))
    first, second = (
        sorted(suffix_dedup.find_duplicate_spans(df).collect()) for df in sorted_dfs
    )
    assert first == second


def test_orders_documents_by_id_and_replaces_split_utf8_characters(spark):
    texts = ["0123456789é", "0123456789è", "0123456789è", "ab0123456789"]
    docs = documents(spark, texts, ids=[5, -3, -3, None])
    rows = records(suffix_dedup.dedup_substrings(docs, 8))
    assert [row["text"] for row in rows] == ["0123456789è", "0123456789è", "�", "ab"]
    assert rows[2]["removed"] == [{"start": 0, "end": 11}]


def test_corpus_deduplication_matches_reference(spark, corpus_dir, corpus):
    texts = [corpus[doc_id]["text"] for doc_id in sorted(corpus)]
    expected = [
        (
            len(text.encode()) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, n_spans) in zip(
            texts, reference_suffix_dedup(texts, 100)
        )
    ]
    rows = records(queries.suffix_dedup(spark, corpus_dir))
    assert [
        (row["n_removed"], row["n_spans"], row["kept_sha256"]) for row in rows
    ] == expected
