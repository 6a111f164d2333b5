"""Tests for per-signal band-pass filtering, wavelets, Teager energy, statistics and features."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseloom.functions import dsp, signal, transforms
from pulseloom.plans import segments
from pulseloom.schemas import FEATURE_FIELDS_DDL
from tests import naive
from tests.odd_tables import make_beat, make_edge_case_signals
from tests.support import make_arrow_table, assert_tables_equal, make_df, to_tuples

SIGNAL_STRATEGY = st.lists(
    st.integers(-1024, 1023).map(lambda adc_value: adc_value / 200),
    min_size=28,
    max_size=400,
)


def apply_to_signals(spark, function, signals):
    df = make_df(spark, list(enumerate(signals)), "number int, x array<double>")
    return [
        value
        for _, value in sorted(to_tuples(df.select("number", function(F.col("x")))))
    ]


def get_usable_segments(data):
    rows = data.rows("SELECT segment_id, label, ecg_signal FROM ecg_segments")
    return [row for row in rows if naive.is_usable(row[2])]


@pytest.mark.parametrize(
    ("hertz", "gain"), [(0.05, 0), (0.5, 0.5), (5, 1), (45, 0.5), (150, 0)]
)
def test_bandpass_has_expected_gain_and_zero_phase_shift(hertz, gain):
    sine_wave = np.sin(2 * np.pi * hertz * np.arange(40_000) / 360)
    filtered = dsp.zero_phase_bandpass(sine_wave[None])[0]
    np.testing.assert_allclose(
        filtered[15_000:25_000], gain * sine_wave[15_000:25_000], atol=1e-7
    )


@settings(deadline=None, derandomize=True, database=None)
@given(SIGNAL_STRATEGY)
def test_kernels_match_reference_implementation_at_any_length(x):
    matrix = np.array([x])
    np.testing.assert_allclose(
        dsp.zero_phase_bandpass(matrix)[0], naive.bandpass(x), atol=1e-10
    )
    for actual, expected in zip(
        dsp.detail_bands(matrix), naive.wavelet_details(x).values(), strict=True
    ):
        np.testing.assert_allclose(actual[0], expected, atol=1e-11)


def test_wavelet_band_lengths_for_200_samples():
    assert [band.shape[1] for band in dsp.detail_bands(np.ones((1, 200)))] == [
        55,
        31,
        19,
        13,
        10,
    ]


def test_teager_energy_of_sine_wave_is_constant(spark):
    sine_wave = [2 * math.sin(0.3 * i + 1) for i in range(120)]
    (energy,) = apply_to_signals(spark, signal.teager, [sine_wave])
    assert energy == pytest.approx([(2 * math.sin(0.3)) ** 2] * 118)


def test_statistics_match_known_values(spark):
    varying, flat, zero = apply_to_signals(
        spark, transforms.statistics, [[1, 2, 4, 9], [0.1] * 3, [0, 0]]
    )
    assert list(varying.values()) == pytest.approx(
        [4, 3.082207001484488, 9, 1, 3, 102, 1.1034329096381919, 0.7684172579878226, -1]
    )
    assert (flat["std"], flat["skewness"], flat["kurtosis"]) == (0, None, None)
    assert flat["entropy"] == pytest.approx(math.log(3))
    assert zero["entropy"] is None


def test_features_are_invariant_to_dc_offset(spark):
    x = make_beat(random.Random(1))
    original, shifted, flat = apply_to_signals(
        spark, transforms.features, [x, [v + 3 for v in x], [3.3] * 200]
    )
    assert shifted == pytest.approx(original, abs=1e-9)
    assert list(flat.values()) == ([0] * 6 + [None] * 3) * 6


@pytest.mark.parametrize(
    "function", [transforms.bandpass, transforms.wavelet_bands, transforms.features]
)
def test_unusable_signal_returns_null_without_affecting_other_rows(spark, function):
    signals = make_edge_case_signals(random.Random(2))
    results = apply_to_signals(spark, function, signals)
    assert [result is not None for result in results] == list(
        map(naive.is_usable, signals)
    )
    assert apply_to_signals(spark, function, [None, []]) == [None, None]


def test_fingerprints_distinguish_signals_by_value(spark):
    distinct_signals = [
        None,
        [],
        [None],
        [math.nan],
        [0],
        [1, None],
        [None, 1],
        [1, 2],
        [2, 1],
        [1],
    ]
    fingerprints = apply_to_signals(
        spark, lambda x: F.array(*signal.fingerprint(x)), [*distinct_signals, [-0.0]]
    )
    assert len(set(map(tuple, fingerprints))) == len(distinct_signals)
    assert fingerprints[-1] == fingerprints[distinct_signals.index([0])]


def test_segment_features(data):
    rows = naive.with_features(get_usable_segments(data))
    expected = make_arrow_table(
        rows, f"segment_id bigint, label string, {FEATURE_FIELDS_DDL}"
    )
    assert_tables_equal(data.run(segments.segment_features), expected, 1e-7)


def test_signal_bandpass(data):
    rows = [
        (segment_id, naive.bandpass(x))
        for segment_id, _, x in get_usable_segments(data)
    ]
    expected = make_arrow_table(rows, "segment_id bigint, filtered array<double>")
    assert_tables_equal(data.run(segments.signal_bandpass), expected)


def test_wavelet_details(data):
    rows = [
        (segment_id, *band)
        for segment_id, _, x in get_usable_segments(data)
        for band in naive.wavelet_details(x).items()
    ]
    expected = make_arrow_table(
        rows, "segment_id bigint, detail_level int, coefficients array<double>"
    )
    assert_tables_equal(data.run(segments.wavelet_details), expected)


def test_label_mean_waveform(data):
    signals_by_label = {}
    for _, label, x in get_usable_segments(data):
        if label is not None and len(x) == 200:
            signals_by_label.setdefault(label, []).append(naive.bandpass(x))
    rows = [
        (label, index, len(values), np.mean(values), np.std(values))
        for label, filtered in signals_by_label.items()
        for index, values in enumerate(zip(*filtered))
    ]
    schema = (
        "label string, sample_index int, segments bigint, mean_mv double, std_mv double"
    )
    assert_tables_equal(
        data.run(segments.label_mean_waveform), make_arrow_table(rows, schema)
    )
