"""Tests that water-filling yields hand-computed targets and that sampling meets its targets."""

from collections import Counter, defaultdict

import pytest

from pulseloom.llm import queries
from pulseloom.llm.mixing import mix_documents, mix_sources
from tests.llm.support import documents, records, values


def make_sized_docs(spark, **words_per_source):
    """Create ten-word documents up to each source's word count; `null` denotes a null source."""
    source_names = [
        name for name, n_words in words_per_source.items() for _ in range(n_words // 10)
    ]
    sources = [None if name == "null" else name for name in source_names]
    return documents(spark, ["word " * 10] * len(source_names), source=sources)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights 3, 1, 2, 3 split a budget of 3,000: B is capped at 200, then c at 900; a and null
    # split the remainder.
    docs_df = make_sized_docs(spark, B=100, a=700, c=450, null=750)
    rows = records(mix_sources(docs_df, (3, 1, 2), budget_share=1.5, max_epochs=2))
    targets = {row["source"]: row["target"] for row in rows}
    assert targets == pytest.approx({"B": 200, "a": 475, "c": 900, None: 1_425})
    for source, target in targets.items():
        assert (
            abs(sum(row["taken"] for row in rows if row["source"] == source) - target)
            <= 5
        )


def test_named_weights_with_unreachable_budget_stop_at_max_epochs(spark):
    mixed_df = mix_documents(
        make_sized_docs(spark, a=20, b=30, null=10),
        {"a": 1, None: 5},
        100,
        max_epochs=3,
    )
    counts = Counter((row["source"], row["epoch"]) for row in records(mixed_df))
    assert counts == {
        (source, epoch): n_docs
        for source, n_docs in [("a", 2), (None, 1)]
        for epoch in range(3)
    }


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_sized_docs(spark, a=1_000)
    baseline = values(mix_sources(docs_df, [1], 0.5), "repeats")
    assert sum(baseline) == 50
    assert values(mix_sources(docs_df.coalesce(1), [1], 0.5), "repeats") == baseline
    assert values(mix_sources(docs_df, [1], 0.5, seed=1), "repeats") != baseline


@pytest.mark.parametrize(
    ("share", "long_repeats"), [(0.25, 0), (0.5, 0), (0.7, 1), (1.95, 2)]
)
def test_short_documents_compensate_for_long_document(spark, share, long_repeats):
    # A sample covers at most 0.45 epochs without the long document, and at least 0.55 with it.
    docs_df = documents(spark, ["word " * 1_100] + ["word " * 10] * 90)
    rows = records(mix_sources(docs_df, [1], share))
    assert rows[0]["repeats"] == long_repeats
    assert sum(row["taken"] for row in rows) == (
        900 if share == 0.5 else round(2_000 * share)
    )


def test_sampling_is_not_biased_by_document_length(spark):
    texts = (["word " * 40] + ["word"] * 120) * 200
    docs_df = documents(
        spark, texts, source=[str(index // 121) for index in range(len(texts))]
    )
    rows = records(mix_sources(docs_df, [1], 0.3))
    sampled_words = Counter()
    for row in rows:
        sampled_words[row["source"]] += row["taken"]
    assert set(sampled_words.values()) == {48}
    assert sum(row["repeats"] for row in rows if row["size"] == 40) == pytest.approx(
        60, abs=20
    )


def test_supplied_sources_are_within_half_a_document_of_target(
    spark, corpus_dir, corpus
):
    rows_by_source = defaultdict(list)
    for row in records(queries.source_mixing(spark, corpus_dir)):
        assert row["size"] == len(corpus[row["doc_id"]]["text"].encode().split())
        assert row["taken"] <= 2 * row["size"]
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        deviation = sum(row["taken"] for row in rows) - rows[0]["target"]
        assert abs(deviation) <= max(row["size"] for row in rows) / 2 + 1
    first_rows = [rows[0] for rows in rows_by_source.values()]
    total_size = sum(row["source_size"] for row in first_rows)
    assert sum(row["target"] for row in first_rows) == pytest.approx(1.5 * total_size)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_sized_docs(spark, a=10), [1, -1])
