"""Test continuous recording operators against references that process each recording in full."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from pulseloom.functions import dsp
from pulseloom.operators import cutting, joins, patterns, peaks, recordings, rhythm
from pulseloom.operators.alignment import align_beats
from pulseloom.operators.cutting import annotated_segments
from pulseloom.operators.families import cluster_beats_by_shape
from pulseloom.operators.runs import pack_runs
from pulseloom.operators.spectrum import compute_power_spectra
from pulseloom.plans import recordings as plans
from pulseloom.plans import recordings_sql
from pulseloom.schemas import FEATURE_FIELDS_DDL
from pulseloom.sources.tables import read_table
from tests import naive
from tests.odd_tables import LABEL_CODES, make_beat, make_recording
from tests.support import (
    DataFolder,
    make_arrow_table,
    assert_quantiles,
    assert_tables_equal,
    make_df,
    to_tuples,
    write_tables,
)

SEGMENTS = f"({recordings_sql.SEGMENTS_AROUND_ANNOTATIONS})"


@pytest.fixture(scope="module")
def long(spark, tmp_path_factory):
    """A multi-tile recording with gaps at and near tile edges and a heavily annotated position."""
    samples, annotations = make_recording(random.Random(3), 1, 170, first=-3000)
    missing_positions = {
        -1024,
        952,
        1023,
        1024,
        1976,
        2047,
        3072,
        3100,
        4096 - 73,
        5119,
        6146,
    }
    samples = [row for row in samples if row[1] not in missing_positions]
    annotations += [annotations[100]] * 80
    annotation_rows = [(-i, *annotation) for i, annotation in enumerate(annotations)]
    data_dir = tmp_path_factory.mktemp("long")
    return DataFolder(
        spark,
        write_tables(data_dir, ecg_samples=samples, ecg_annotations=annotation_rows),
    )


def tables(data):
    names = ("ecg_samples", "ecg_annotations")
    return [read_table(data.spark, data.folder, name) for name in names]


def expected_bandpass_output(data):
    rows = [
        (record_id, start + i, start, value)
        for record_id, start, x in naive.find_stretches(data.rows("FROM ecg_samples"))
        for i, value in enumerate(naive.bandpass(x))
    ]
    schema = (
        "record_id bigint, sample_no bigint, stretch_start bigint, filtered_mv double"
    )
    return make_arrow_table(rows, schema)


def expected_wavelet_energy(data):
    rows = [
        (
            record_id,
            start,
            level,
            len(band),
            sum(c * c for c in band),
            max(map(abs, band)),
        )
        for record_id, start, x in naive.find_stretches(data.rows("FROM ecg_samples"))
        for level, band in naive.wavelet_details(x).items()
    ]
    return make_arrow_table(
        rows,
        "record_id bigint, stretch_start bigint, detail_level int, coefficient_count bigint, "
        "energy double, largest double",
    )


def get_complete_windows(data):
    return [
        (record_id, start + i, x[i : i + 200])
        for record_id, start, x in naive.find_stretches(data.rows("FROM ecg_samples"))
        for i in range(len(x) - 199)
        if (start + i) % 100 == 0
    ]


def get_complete_beat_segments(data, half_width):
    lead = naive.finite_leads(data.rows("FROM ecg_samples"))
    for annotation_id, record_id, peak, label in set(data.rows("FROM ecg_annotations")):
        segment = [
            lead.get((record_id, pos))
            for pos in range(peak - half_width, peak + half_width)
        ]
        if None not in segment:
            yield annotation_id, record_id, peak, label, np.array(segment)


def expected_clusters(data):
    beats = [
        beat for beat in get_complete_beat_segments(data, 100) if np.ptp(beat[4]) > 0
    ]
    roots = {beat[0]: beat[0] for beat in beats}
    for (a, record_a, peak_a, _, x), (b, record_b, peak_b, _, y) in combinations(
        beats, 2
    ):
        is_nearby = record_a == record_b and abs(peak_a - peak_b) <= 3600
        if is_nearby and roots[a] != roots[b] and np.corrcoef(x, y)[0, 1] >= 0.98:
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = {
                annotation_id: new_root if root == old_root else root
                for annotation_id, root in roots.items()
            }
    sizes = Counter(roots.values())
    rows = [
        (annotation_id, record_id, roots[annotation_id], sizes[roots[annotation_id]])
        for annotation_id, record_id, *_ in beats
    ]
    schema = (
        "annotation_id bigint, record_id bigint, family_id bigint, family_size bigint"
    )
    return make_arrow_table(rows, schema)


def expected_alignment(data):
    groups, rows = defaultdict(dict), []
    for annotation_id, record_id, _, label, segment in get_complete_beat_segments(
        data, 125
    ):
        if label is not None:
            windows = {
                shift: segment[25 + shift : 225 + shift] for shift in range(-25, 26)
            }
            groups[record_id, label][annotation_id] = {
                s: x - x.mean() for s, x in windows.items()
            }
    for (record_id, _), group in groups.items():
        best_fits = dict.fromkeys(group, (0, None))
        for _ in range(3):
            template = np.mean(
                [
                    group[annotation_id][shift]
                    for annotation_id, (shift, _) in best_fits.items()
                ],
                axis=0,
            )
            for annotation_id, windows in group.items():
                errors = {
                    shift: np.sum((x - template) ** 2) for shift, x in windows.items()
                }
                min_error = min(errors.values())
                _, shift = min(
                    (abs(s), s)
                    for s, error in errors.items()
                    if error <= min_error + 1e-9
                )
                best_fits[annotation_id] = (shift, errors[shift])
        rows += [
            (annotation_id, record_id, *fit) for annotation_id, fit in best_fits.items()
        ]
    schema = "annotation_id bigint, record_id bigint, best_shift int, residual double"
    return make_arrow_table(rows, schema)


def test_recording_bandpass(data):
    assert_tables_equal(
        data.run(plans.recording_bandpass), expected_bandpass_output(data)
    )


def test_recording_wavelet_energy(data):
    assert_tables_equal(
        data.run(plans.recording_wavelet_energy), expected_wavelet_energy(data)
    )


def test_recording_window_features(data):
    rows = naive.with_features(get_complete_windows(data))
    expected = make_arrow_table(
        rows, f"record_id bigint, window_start bigint, {FEATURE_FIELDS_DDL}"
    )
    assert_tables_equal(data.run(plans.recording_window_features), expected, 1e-7)


def test_recordings_to_features(data):
    segments = data.rows(
        f"SELECT annotation_id, record_id, label, ecg_signal FROM {SEGMENTS}"
    )
    schema = (
        f"annotation_id bigint, record_id bigint, label string, {FEATURE_FIELDS_DDL}"
    )
    expected = make_arrow_table(naive.with_features(segments), schema)
    assert_tables_equal(data.run(plans.recordings_to_features), expected, 1e-7)


def test_publish_recordings(data):
    published = data.run(plans.publish_recordings)
    expected = data.sql(f"SELECT label, ecg_signal FROM {SEGMENTS}")
    assert_tables_equal(
        published.select(["label", "ecg_signal"]), expected, tolerance=0
    )
    offsets = sorted(to_tuples(published.select(["partition_id", "msg_offset"])))
    sizes = Counter(partition for partition, _ in offsets)
    assert offsets == [
        (partition, offset)
        for partition, size in sizes.items()
        for offset in range(size)
    ]


def test_approx_recording_quantiles(data):
    groups = data.rows(
        f"""SELECT record_id, list(lead1_mv) FROM {recordings_sql.SAMPLES}
            WHERE isfinite(lead1_mv) GROUP BY ALL"""
    )
    assert_quantiles(data.run(plans.approx_recording_quantiles), groups, [1, 50, 99])


def test_beat_shape_families(data):
    assert_tables_equal(data.run(plans.beat_shape_families), expected_clusters(data))


def test_beat_alignment(data):
    assert_tables_equal(data.run(plans.beat_alignment), expected_alignment(data))


def test_tiled_bandpass_matches_untiled_reference(long):
    assert_tables_equal(
        recordings.bandpass_recordings(tables(long)[0], tile=4096),
        expected_bandpass_output(long),
    )


@pytest.mark.parametrize("tile", [1024, 1500])
def test_tiled_wavelet_energy_matches_untiled_reference(long, tile):
    assert_tables_equal(
        recordings.compute_wavelet_energy(tables(long)[0], tile),
        expected_wavelet_energy(long),
    )


def test_teager_energy_windows_and_peaks_are_independent_of_tiling(long):
    samples_df = tables(long)[0]
    assert_tables_equal(
        recordings.compute_teager_energy(samples_df, 1024),
        long.sql(recordings_sql.RECORDING_TEAGER),
    )
    assert sorted(
        to_tuples(recordings.sliding_windows(samples_df, tile=1024))
    ) == get_complete_windows(long)
    expected_peaks = long.sql(
        f"SELECT record_id, sample_no, teager FROM ({recordings_sql.RECORDING_PEAKS})"
    )
    assert_tables_equal(peaks.detect_peaks(samples_df, tile=1024), expected_peaks)


def test_shape_clusters_merge_across_tiles(long, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 30)
    expected = expected_clusters(long)
    assert max(expected["family_size"].to_pylist()) > 50
    assert_tables_equal(cluster_beats_by_shape(*tables(long), tile=100), expected)


def test_alignment_is_independent_of_batch_size(long):
    assert_tables_equal(align_beats(*tables(long), bundle=16), expected_alignment(long))


def test_salting_heavily_annotated_position_preserves_segments(long, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 10)
    assert_tables_equal(annotated_segments(*tables(long)), long.sql(f"FROM {SEGMENTS}"))


def test_unannotated_recordings_are_not_packed(spark, monkeypatch):
    def tiles_spy(df, *args, **kwargs):
        packed_ids.extend(to_tuples(df.select("record_id").distinct()))
        return original_tiles(df, *args, **kwargs)

    packed_ids, original_tiles = [], cutting.tiles
    monkeypatch.setattr(cutting, "tiles", tiles_spy)
    samples_df = spark.range(9_000).selectExpr(
        "id % 9 record_id", "id div 9 sample_no", "1D lead1_mv"
    )
    annotations_df = make_df(
        spark, [(1, 4, 500, "N"), (2, 77, 500, "N")], "ecg_annotations"
    )
    segments_df = annotated_segments(samples_df, annotations_df).select(
        "annotation_id", "cut_samples"
    )
    assert sorted(to_tuples(segments_df)) == [(1, 200), (2, 0)] and packed_ids == [(4,)]


def test_samples_are_deduplicated_across_partitions(long):
    samples_df, annotations_df = tables(long)
    duplicated_df = samples_df.filter("sample_no < 9000").repartition(5, "sample_no")
    for predicate in ("sample_no BETWEEN 8000 AND 20000", "sample_no > 15000"):
        duplicated_df = duplicated_df.union(samples_df.filter(predicate))
    expected_windows = long.sql(recordings_sql.RECORDING_WINDOWS)
    assert_tables_equal(recordings.consecutive_windows(duplicated_df), expected_windows)
    assert_tables_equal(
        recordings.compute_wavelet_energy(duplicated_df, 4096),
        expected_wavelet_energy(long),
    )
    assert_tables_equal(
        annotated_segments(duplicated_df, annotations_df), long.sql(f"FROM {SEGMENTS}")
    )


def test_resampling_to_360_hz_preserves_sine_wave(spark):
    def sample_sine(position, rate):
        return float(np.sin(2 * np.pi * 3 * position / rate))

    rates = (250, 500)
    rows = [
        (rate, pos, sample_sine(pos, rate), None)
        for rate in rates
        for pos in range(-rate, rate + 1)
    ]
    headers_df = make_df(
        spark, [(rate, rate, None, None, None) for rate in rates], "ecg_recordings"
    )
    resampled_df = recordings.resample_recordings(
        make_df(spark, rows, "ecg_samples"), headers_df, tile=64
    )
    expected = [
        (rate, pos, sample_sine(pos, 360)) for rate in rates for pos in range(-360, 361)
    ]
    schema = "record_id bigint, sample_no bigint, lead1_mv double"
    assert_tables_equal(resampled_df, make_arrow_table(expected, schema), 1e-3)


def test_downsampling_does_not_alias_frequencies_above_nyquist(spark):
    rows = [
        (1, pos, float(np.sin(2 * np.pi * 200 * pos / 500)), None)
        for pos in range(2_001)
    ]
    headers_df = make_df(spark, [(1, 500, None, None, None)], "ecg_recordings")
    resampled = to_tuples(
        recordings.resample_recordings(
            make_df(spark, rows, "ecg_samples"), headers_df, 512
        )
    )
    assert len(resampled) == 1_441 and max(abs(row[2]) for row in resampled) < 0.01


def get_sampling_rates(data):
    header_rates = data.rows(
        "SELECT record_id, rate_hz FROM ecg_recordings WHERE rate_hz > 0"
    )
    return defaultdict(lambda: 360, header_rates)


def test_recording_resample(data):
    rows, rates = [], get_sampling_rates(data)
    for record_id, start, values in naive.find_stretches(
        data.rows("FROM ecg_samples"), least=1
    ):
        rate = rates[record_id]
        last = start + len(values) - 1
        filtered = dsp.low_pass(np.array(values), rate) if rate > 360 else values
        grid = np.arange(-(-start * 360 // rate), last * 360 // rate + 1)
        interpolated = np.interp(
            (grid * rate - start * 360) / 360, range(len(values)), filtered
        )
        rows += [
            (record_id, *sample) for sample in zip(grid.tolist(), interpolated.tolist())
        ]
    schema = "record_id bigint, sample_no bigint, lead1_mv double"
    assert_tables_equal(
        data.run(plans.recording_resample), make_arrow_table(rows, schema)
    )


def expected_spectra(data):
    hann = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(512) / 512)
    rates = get_sampling_rates(data)
    powers = defaultdict(list)
    for record_id, start, values in naive.find_stretches(data.rows("FROM ecg_samples")):
        for pos in range(-start % 256, len(values) - 511, 256):
            window = np.array(values[pos : pos + 512])
            powers[record_id].append(
                abs(np.fft.fft((window - window.mean()) * hann)[:257]) ** 2
            )
    rows = [
        (
            record_id,
            k,
            k * rates[record_id] / 512,
            len(periodograms),
            power * (2 - (k in (0, 256))),
        )
        for record_id, periodograms in powers.items()
        for k, power in enumerate(
            np.mean(periodograms, axis=0) / (rates[record_id] * np.sum(hann**2))
        )
    ]
    schema = "record_id bigint, bin_no int, frequency_hz double, windows bigint, density double"
    return make_arrow_table(rows, schema)


def test_recording_spectrum(data):
    assert_tables_equal(
        data.run(plans.recording_spectrum), expected_spectra(data), 1e-12
    )


def expected_matches(data, pattern):
    rows = []
    for record_id, start, values in naive.find_stretches(data.rows("FROM ecg_samples")):
        windows = (values[pos : pos + 200] for pos in range(len(values) - 199))
        scores = [
            round(np.corrcoef(w, pattern)[0, 1], 9) if np.ptp(w) else -1
            for w in windows
        ]
        for pos, score in enumerate(scores):
            if (
                score >= 0.9
                and max(scores[max(pos - 100, 0) : pos], default=-1) < score
            ):
                if score == max(scores[pos : pos + 101]):
                    rows.append((record_id, start + pos + 100, score))
    return make_arrow_table(rows, patterns.MATCHES_SCHEMA)


def test_recording_pattern_search(data):
    signals = data.rows("SELECT ecg_signal FROM ecg_segments WHERE label = 'V'")
    complete_signals = [
        signal
        for (signal,) in signals
        if naive.is_usable(signal) and len(signal) == 200
    ]
    expected = expected_matches(data, np.mean(complete_signals, axis=0))
    assert len(expected)
    assert_tables_equal(data.run(plans.recording_pattern_search), expected, 2e-9)


def test_spectra_and_matches_are_independent_of_tiling_and_dc_offset(spark, tmp_path):
    """The second recording repeats every 60 samples, so only its first best match is reported."""
    rng = random.Random(3)
    rows, pattern = make_recording(rng, 1, 12, -700)[0], make_beat(rng)
    rows += [(2, pos, pattern[70 + pos % 60], None) for pos in range(600)]
    reference_data = DataFolder(spark, write_tables(tmp_path, ecg_samples=rows))
    dc_offset_df = make_df(
        spark, [(r, pos, value + 1e3, None) for r, pos, value, _ in rows], "ecg_samples"
    )
    spectra_df = compute_power_spectra(
        dc_offset_df, make_df(spark, [], "ecg_recordings"), tile=300
    )
    assert_tables_equal(spectra_df, expected_spectra(reference_data), 1e-12)
    for template in (pattern, [row[2] for row in rows[-200:]]):
        matches_df = patterns.find_pattern(dc_offset_df, np.array(template), tile=300)
        assert_tables_equal(
            matches_df, expected_matches(reference_data, template), 2e-9
        )
    assert patterns.find_pattern(dc_offset_df, np.full(200, 0.3)).isEmpty()


def test_rhythm_metrics_span_bucket_boundaries(spark):
    annotations = [
        (5, "N"),
        (2**20 - 1, "V"),
        (2**20, "V"),
        (2**20, "N"),
        (2**22, "V"),
        (2**23, "N"),
    ]
    rows = [
        (i, 1, *annotation)
        for i, annotation in enumerate([*annotations, (2**21, '"'), (2**24, "V")])
    ]
    codes_df = make_df(spark, LABEL_CODES, "label_codes")
    headers_df = make_df(spark, [], "ecg_recordings")
    beats_df = rhythm.get_annotated_beats(
        make_df(spark, rows, "ecg_annotations"), codes_df
    )
    expected_bpm = 60 * 360 * 2 / (2**22 - 2**20 + 1)
    assert to_tuples(rhythm.find_ventricular_runs(beats_df, headers_df)) == [
        (1, 2**20 - 1, 2**22, 3, expected_bpm)
    ]
    last_minute = max(to_tuples(rhythm.heart_rate_by_minute(beats_df, headers_df)))
    assert last_minute == pytest.approx((1, 776, 1, 60 * 360 / 2**23, 2**23 / 0.36))


def test_samples_are_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(0, 1_000_000, numPartitions=2).selectExpr(
        "1L AS record_id", "7L AS sample_no", "0.5D AS lead1_mv"
    )
    assert pack_runs(duplicates_df, tile=200).count() <= 10
    assert to_tuples(recordings.consecutive_windows(duplicates_df)) == [
        (1, 0, 7, 1, [0.5])
    ]
