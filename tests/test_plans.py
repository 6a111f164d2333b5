"""Test physical plan structure and the behaviour of every query on empty input."""

import pytest

from pulseloom.plans import all_queries
from pulseloom.schemas import LOG_SCHEMA, TOPIC
from pulseloom.sources.log import TableLog
from tests import odd_tables
from tests.support import add_parquet_file, get_physical_plan, to_tuples, write_tables

QUERIES = all_queries()
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_signals": 1,
    "feature_class_separation": 54,
    "feature_correlation": 1431,
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shapes"), **odd_tables.build_tables())


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty, name):
    result_df = QUERIES[name](spark, empty)
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    assert len(to_tuples(result_df)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name", ["segment_features", "signal_bandpass", "wavelet_details"]
)
def test_segment_queries_evaluate_udf_once_without_shuffle(spark, built, name):
    plan = get_final_plan(QUERIES[name](spark, built))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "sent_at" not in plan


@pytest.mark.parametrize("name", ["replayed_signals", "feature_daily_drift"])
def test_signals_are_parsed_only_once(spark, built, name):
    assert (
        get_final_plan(QUERIES[name](spark, built)).count("StructField(ecg_signal") == 1
    )


@pytest.mark.parametrize("name", ["offset_gaps", "minute_run_ledger"])
def test_offset_audits_prune_payload_column(spark, built, name):
    assert "payload" not in get_final_plan(QUERIES[name](spark, built))


@pytest.mark.parametrize(
    "name",
    ["recording_bandpass", "recording_wavelet_energy", "segments_around_annotations"],
)
def test_samples_are_shuffled_once_and_use_equi_joins(spark, built, name):
    plan = get_final_plan(QUERIES[name](spark, built))
    reused_exchanges = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert plan.count("ArrowEvalPython [pack(") == 1 and "lead2_mv" not in plan
    assert not any("lead1_mv" in line for line in reused_exchanges)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_offset_ranges_are_pushed_down_to_parquet_scan(spark, built):
    plan = get_physical_plan(
        TableLog(spark, f"{built}/ecg_log.parquet").read({3: (510, 520)}), "formatted"
    )
    assert "GreaterThanOrEqual(msg_offset,510)" in plan.partition("PushedFilters")[2]


def test_offset_bounds_are_pushed_down_for_many_partitions(spark, tmp_path):
    offsets = [
        (partition, 10 * partition + step)
        for partition in range(1_001)
        for step in range(3)
    ]
    add_parquet_file(
        str(tmp_path),
        [(TOPIC, *pair, odd_tables.START, None) for pair in offsets],
        LOG_SCHEMA,
    )
    ranges = {
        partition: (10 * partition + 1, 10 * partition + 2)
        for partition in range(1_000)
    }
    messages_df = TableLog(spark, str(tmp_path)).read(ranges)
    pushed_filters = (
        get_physical_plan(messages_df, "formatted")
        .partition("PushedFilters")[2]
        .splitlines()[0]
    )
    assert (
        "GreaterThanOrEqual(msg_offset,9921)" in pushed_filters
        and "LessThan(msg_offset,72)" in pushed_filters
    )
    assert (
        sorted(to_tuples(messages_df.select("partition_id", "msg_offset")))
        == offsets[1:-3:3]
    )


def test_tile_values_are_pruned_before_window_feature_udf(spark, built):
    plan = get_physical_plan(
        QUERIES["recording_window_features"](spark, built), "formatted"
    )
    udf_input = plan.rpartition(") ArrowEvalPython\n")[2].splitlines()[0]
    assert "ecg_signal" in udf_input and "values" not in udf_input
