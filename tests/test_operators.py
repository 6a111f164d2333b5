"""Test the generic operators that handle hot keys and large groups against naive equivalents."""

import math
import random
import re
import statistics
from collections import Counter
from itertools import batched
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulseloom.operators import joins
from pulseloom.operators.components import connected_components
from pulseloom.operators.ordered import with_running_aggregates
from pulseloom.operators.quantiles import exact_medians, exact_quantiles
from pulseloom.sources.scratch import get_shared_folder
from tests.support import assert_tables_equal, make_df, get_physical_plan, to_tuples


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 300 + [None] * 120 + [f"key {i % 40}" for i in range(200)]
    lookup_rows = [("hot", 1), ("hot", 2), ("key 3", 3), ("unused", 4), (None, 5)]
    df = make_df(spark, list(enumerate(keys)), "id int, key string")
    return df, make_df(spark, lookup_rows, "key string, found int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_uses_salted_join(skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 50)
    df, lookup_df = skewed
    joined_df = joins.join_lookup(df, lookup_df, ["key"], "id", how)
    assert Counter(to_tuples(joined_df)) == Counter(
        to_tuples(df.join(lookup_df, "key", how))
    )
    assert re.search(r"SortMergeJoin.*_salt", get_physical_plan(joined_df), re.DOTALL)


def test_hot_keys_are_salted_to_fit_a_partition(spark):
    df = spark.range(24_000).selectExpr("id", "if(id % 4 = 3, id, id % 4) AS key")
    salt_counts_df = (
        joins.SkewProfile(df, ["key"]).deal(df, "id").groupBy("key", "_salt").count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[
        0
    ] < 1.1 * 24_000 / joins.get_shuffle_partitions(df)


def test_small_lookup_is_broadcast(skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_lookup(*skewed, ["key"], "id")
    )


def test_few_rows_with_large_strings_exceed_broadcast_threshold(spark):
    text_df = spark.range(40).selectExpr("repeat(string(id), 1000000) AS text")
    assert not joins.fits_broadcast(text_df)


@pytest.mark.parametrize("tiers", [1, 3])
def test_bucketed_running_aggregates_match_single_window(spark, tiers):
    rng = random.Random(tiers)
    positions = {
        rng.randrange(-(2**bits), 2**bits) for bits in (5, 20, 40) for _ in range(90)
    }
    rows = [
        (rng.choice("aab"), pos, rng.choice([None, rng.randint(-9, 99)]))
        for pos in positions
    ]
    df = make_df(spark, rows, "key string, at bigint, value bigint")
    aggregates = {
        agg_fn.__name__: (agg_fn, F.col("value")) for agg_fn in (F.max, F.min, F.sum)
    }
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = {
        name: agg_fn(value).over(window) for name, (agg_fn, value) in aggregates.items()
    }
    bucketed_df = with_running_aggregates(
        df, ["key"], ["at"], F.shiftright("at", 3), tiers, **aggregates
    )
    assert_tables_equal(bucketed_df, df.withColumns(expected_cols).toArrow())


@pytest.mark.parametrize("limit", [1, 20, 10_000])
def test_medians_and_quantiles_are_exact_across_distributions(spark, limit):
    rng = random.Random(limit)
    groups = {
        "odd count": [(rng.gauss(0, 1), 1) for _ in range(3001)],
        "even count": [(rng.lognormvariate(0, 6), 1) for _ in range(3000)],
        "two far halves": [(rng.random() + 1e9 * (i % 2), 1) for i in range(400)],
        "mostly one value": [(0.25 if i % 3 else rng.random(), 1) for i in range(900)],
        "constant": [(0.1, 1)] * 50,
        "extremes": [
            (-1.7e308, 1),
            (1.7e308, 1),
            *((5e-324 * i, 1) for i in range(99)),
        ],
        "weighted": [(rng.random(), rng.randint(1, 30)) for _ in range(500)],
        "single": [(7.0, 1)],
    }
    rows = [
        (name, *zip(*batch))
        for name, pairs in groups.items()
        for batch in batched(pairs, 37)
    ]
    schema = "name string, values array<double>, weights array<bigint>"
    weighted_df = make_df(spark, [*rows, ("single", [], []), ("empty", [], [])], schema)
    sorted_values = {
        name: sorted(value for value, weight in pairs for _ in range(weight))
        for name, pairs in groups.items()
    }
    medians = {
        name: statistics.median(values) for name, values in sorted_values.items()
    }
    assert dict(to_tuples(exact_medians(weighted_df, ["name"], limit))) == medians
    assert set(
        to_tuples(exact_quantiles(weighted_df, ["name"], [1, 75, 99], limit))
    ) == {
        (name, p, len(x), x[math.ceil(len(x) * p / 100) - 1], x[len(x) * p // 100])
        for name, x in sorted_values.items()
        for p in (1, 75, 99)
    }


def test_connected_components_merge_across_spans(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 600)
    edges = []
    expected = {}
    for first, last in ((0, 399), (400, 401), (402, 599)):
        edges += [
            (7, (i - 300) // 3, nodes[i], nodes[i + 1]) for i in range(first, last)
        ]
        expected |= dict.fromkeys(nodes[first : last + 1], min(nodes[first : last + 1]))
    edges_df = make_df(spark, edges, "line bigint, cell bigint, a bigint, b bigint")
    assert sorted(to_tuples(connected_components(edges_df, span=5))) == sorted(
        expected.items()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("filter_words", "most"), [(joins.FILTER_WORDS, 1_010), (4, 100_000)]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, filter_words, most):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    keys_df = spark.range(0, 100_000, 100).selectExpr("int(id) AS id")
    candidates = [
        key
        for (key,) in to_tuples(
            joins.bloom_filter_matches(spark.range(100_000), keys_df, "id")
        )
    ]
    assert set(range(0, 100_000, 100)) <= set(candidates)
    assert len(set(candidates)) == len(candidates) <= most


@pytest.mark.parametrize("filter_words", [joins.FILTER_WORDS, 4])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    df = spark.range(3_000).selectExpr("id", "nullif(id % 500, 0) AS a", "id % 2 AS b")
    keys_df = df.filter("id % 35 = 0").select("a", "b")
    expected_df = df.join(keys_df, ["a", "b"], "left_anti").select(df.columns)
    assert_tables_equal(
        joins.bloom_anti_join(df, keys_df, "a", "b"), expected_df.toArrow()
    )


def test_bloom_anti_join_filters_rows_before_shuffle(spark):
    keys_df = spark.range(5).hint("merge")
    plan = get_physical_plan(joins.bloom_anti_join(spark.range(3_000), keys_df, "id"))
    assert "BroadcastHashJoin" in plan.partition("SortMergeJoin")[2]
