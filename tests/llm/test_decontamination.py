"""Tests that re-parameterised questions are flagged, but not chance matches or clean documents."""

import random

import pyarrow.parquet as pq
import pytest

from pulseloom.llm import decontamination, queries
from pulseloom.llm.decontamination import find_contamination
from pulseloom.operators import joins
from tests.llm.support import documents, make_prose, records
from tests.support import make_df

# These benchmark questions are synthetic test data.
QUESTION_TEMPLATE = "If {} walks {} to the market and {} walks {} to the river, how far ahead of {} is {}?"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Mia", "3 km", "Noor", "5 km", "Mia", "Noor")),
    (2, "which large straße crosses the old town"),
    (2, "which large straße crosses the old town"),
    (3, "Ann Bo Cy Di 1 2 3 4 Ed Flo"),
    (4, "yes it is"),
    (5, None),
    (None, "an item that has lost its own number"),
]
CASES = {
    QUESTION_TEMPLATE.format("Mia", "3 km", "Noor", "5 km", "Mia", "Noor"): ([1], 0),
    QUESTION_TEMPLATE.format("mia", "3 km", "noor", "5 km", "mia", "noor").lower(): (
        [1],
        0,
    ),
    QUESTION_TEMPLATE.format("Omar", "1,200.5 feet", "Éva", "7 feet", "Omar", "Éva"): (
        [1],
        1,
    ),
    QUESTION_TEMPLATE.format(
        "Omar", "twelve miles", "Éva", "Forty-two miles", "Omar", "Éva"
    ): ([1], 1),
    QUESTION_TEMPLATE.format("Omar", "many miles", "Éva", "few miles", "Omar", "Éva"): (
        [],
        0,
    ),
    QUESTION_TEMPLATE.format("Omar", "12 miles", "Éva", "7 miles", "Kim", "Lee"): (
        [],
        0,
    ),
    QUESTION_TEMPLATE.format("Omar", "12 miles", "Omar", "7 miles", "Omar", "Omar"): (
        [],
        0,
    ),
    QUESTION_TEMPLATE.format("Omar", "12 miles", "Éva", "7 hours", "Omar", "Éva"): (
        [],
        0,
    ),
    "If Mia walks 3 km to the market and": ([], 0),
    "WHICH!! LARGE!! STRASSE!!\nCROSSES!! THE!! OLD!! TOWN!!": ([2], 0),
    "Ann Bo Cy Di 1 2 3 4 Ed Flo; which large straße crosses the old town": ([2, 3], 0),
    "Al Ben Cal Dan 5 6 7 8 Eve Fay": ([], 0),
    "yes it is": ([], 0),
    "an item that has lost its own number": ([None], 0),
}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_matches_on_template_and_slot_consistency(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs_df = documents(
        spark,
        [
            f"{make_prose(seed)} {case} {make_prose(-seed)}"
            for seed, case in enumerate(CASES, 1)
        ],
    )
    rows = records(
        find_contamination(
            docs_df, make_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")
        )
    )
    assert [(row["item_ids"], row["n_reparameterised"]) for row in rows] == list(
        CASES.values()
    )
    assert all(row["contaminated"] == bool(row["item_ids"]) for row in rows)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_detects_reparameterised_number_heavy_questions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # These questions are synthetic test data.
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who ran faster?"
    )
    mean_template = "Average {}, {}, {}, {}, {}, {}, {}, {} and {}."
    items = [
        race_template.format("Tom", 3, 20, "Ann", 5, 30),
        mean_template.format(*range(9)),
        "What is 2 plus 3?",
    ]
    cases = {
        items[0]: ([0], 0),
        race_template.format("Raj", 4, 25, "Eva", 6, 35): ([0], 1),
        "Raj ran 4 km in 25 minutes and Eva ran 6 km in 35 minutes.": ([0], 1),
        race_template.format("Raj", 4, 25, "Raj", 6, 35): ([], 0),
        race_template.format("Raj", 4, 25, "Eva", 6, 35).replace("ran", "swam"): (
            [],
            0,
        ),
        mean_template.format(*range(20, 29)): ([1], 1),
        "Average 20, 21, 22, 23, 24, 25, 26, 27 or 28.": ([], 0),
        "What is 12 plus 30?": ([2], 1),
    }
    docs_df = documents(
        spark, [*cases, *(f"{make_prose(1)} {case} {make_prose(2)}" for case in cases)]
    )
    benchmark_df = make_df(spark, list(enumerate(items)), "item_id bigint, text string")
    rows = records(find_contamination(docs_df, benchmark_df))
    assert [(row["item_ids"], row["n_reparameterised"]) for row in rows] == [
        *cases.values()
    ] * 2


def test_numeric_sequences_join_only_to_exact_copies(spark, monkeypatch):
    def compare_slots_spy(matches_df):
        match_counts.append(matches_df.count())
        return compare_slots(matches_df)

    match_counts = []
    compare_slots = decontamination._compare_slots
    monkeypatch.setattr(decontamination, "_compare_slots", compare_slots_spy)
    numeric_texts = [
        " ".join(map(str, random.Random(seed).sample(range(999), 30)))
        for seed in range(99)
    ]
    benchmark_df = make_df(
        spark, list(enumerate(numeric_texts[:50])), "item_id bigint, text string"
    )
    rows = records(
        find_contamination(documents(spark, numeric_texts[49:]), benchmark_df)
    )
    assert [row["item_ids"] for row in rows] == [[49]] + [[]] * 49
    assert match_counts == [30 - 8 + 1]


def test_detects_questions_in_scripts_without_spaces(spark):
    # These questions and the closing phrase are synthetic test data.
    items = [
        "小明有三个苹果，吃了一个，还剩几个？",
        "日本で一番高い山は何ですか",
        "แม่น้ำสายใดยาวที่สุด",
        "谢谢",
    ]
    texts = [
        f"{make_prose(1)} {text} {make_prose(2)}"
        for text in (*items, "小明有三个苹果，都很甜。")
    ]
    benchmark_df = make_df(spark, list(enumerate(items)), "item_id bigint, text string")
    rows = records(find_contamination(documents(spark, texts), benchmark_df))
    assert [row["item_ids"] for row in rows] == [[0], [1], [2], [], []]


def test_empty_benchmark_flags_no_documents(spark):
    empty_df = make_df(spark, [], "item_id bigint, text string")
    (row,) = records(find_contamination(documents(spark, [make_prose(1)]), empty_df))
    assert not row["contaminated"]


def test_detects_supplied_leaks_and_requires_ngram_overlap(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    questions_by_id = {item["item_id"]: item["text"] for item in items}
    rows = records(queries.benchmark_decontamination(spark, corpus_dir))
    assert len(rows) == len(corpus) and any(row["contaminated"] for row in rows)
    for row in rows:
        text = corpus[row["doc_id"]]["text"]
        assert {
            item_id for item_id, question in questions_by_id.items() if question in text
        } <= set(row["item_ids"])
        for words in (
            questions_by_id[item_id].split(" ") for item_id in row["item_ids"]
        ):
            assert any(
                " ".join(words[start : start + 6]) in text
                for start in range(len(words) - 5)
            )
