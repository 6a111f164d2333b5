"""Small tables of edge-case rows. All content, including malformed text, is synthetic test data."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np

from tests import naive

START = datetime(2025, 3, 10, 23, 50, tzinfo=UTC)
LABEL_CODES = [
    ("N", True, "normal", "ordinary beat"),
    ("V", True, "ventricular", "early beat from a lower chamber"),
    ("F", True, "fusion", "blend of two beats"),
    ("f", True, "other", "blend with a paced beat"),
    ('"', False, None, "remark"),
]
LABELS = ["N"] * 6 + ["V"] * 3 + ["F", "f", '"', "N ", "", "é\\\n", None]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T10:00:00",
    "2025-03-10 23:00:00",
    "2025-03-10T23:00:00Z",
    "2025-03-10T23:00:00\n",
    "2025-03-10T24:00:00",
    "2025-03-10T23:00:60",
    "2025-03-10T23:00:00.1234567",
    "2025-03-10T23:00:00.5",
    "2025-3-10T23:00:00",
    "0000-01-01T00:00:00",
    "1969-12-31T23:59:59.999999",
    "2031-01-01T00:00:00",
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"ping",
    b"17",
    b"null",
    b"{}",
    b"\xff\xfe{}",
    b'{"label": "\xff"}',
    b'[{"timestamp": "a", "label": "N", "ecg_signal": [1]}]',
    b'{"timestamp": "a", "label": "N", "ecg_signal": [1, 2',
    b'{"timestamp": "a", "ecg_signal": [1, 2], "label": "N"',
    b'{"timestamp": "a", "ecg_signal": [1, oops, 2], "label": "N"}',
    b'{"timestamp": 1741650600, "label": 7, "ecg_signal": "[1, 2]"}',
    b'{"timestamp": "a", "ecg_signal": [1, "2", 3], "label": "N"}',
    b'{"timestamp": "a", "ecg_signal": [1, {"label": "V"}, [2]], "label": "N"}',
    b'{"ecg_signal": [1, "NaN", NaN, "-Infinity", null, 2e-3], "Label": "N", "gain": NaN}',
    b'{\n "label": null,\n "device": {"label": "x"},\n "ok": true,\n "fs": "360",\n "": 1.5\n}',
]
EDGE_CASE_PROGRESS = [
    None,
    "",
    "{}",
    "[]",
    '{"ecg-signals": {}}',
    '{"ecg-signals": null}',
    '{"ecg-signals": 5}',
    '{"ecg-signals": {"0": 99999999',
    '{"ecg-signals": {"0": 99999999}} and more',
    '{"ecg-signals": {"0": 99999999, "1": "5"}}',
    '{"ecg-signals": {"0": 99999999, "1": 5.0}}',
    '{"ecg-signals": {"0": 99999999, "1": -1}}',
    '{"ecg-signals": {"0": 99999999, "1": null}}',
    '{"ecg-signals": {"0": 99999999, "x": 1}}',
    '{"ecg-signals": {"0": 9223372036854775808}}',
    '{"ecg-signals": {"0": 99999999}, "other": []}',
    '{"ECG-SIGNALS": {"0": 9223372036854775807}, "say \\"\\u00e9\\"": {"3": 1}}',
    '\n{\n\t"ecg-signals" : { "9" : 12 , "4" : 0 }\r\n}\n',
]
# Offsets cross 2^16 in partition 0 and 2^32 in partition 1, both bucket boundaries in the audits.
FIRST_OFFSETS = {0: 2**16 - 40, 1: 2**32 - 20, 2: 0, 3: 500}


def make_beat(
    rng: random.Random, label: str | None = "N", length: int = 200
) -> list[float]:
    """Generate a noisy pulse quantised to ADC steps; label `V` gives a wide, inverted pulse."""
    width, amplitude = (14, -1.2) if label == "V" else (4, 1.0)
    waveform = amplitude * np.exp(-(((np.arange(length) - length / 2) / width) ** 2))
    return [
        round(round((value + rng.gauss(0, 0.012)) * 200) / 200, 3) for value in waveform
    ]


def make_edge_case_signals(rng: random.Random) -> list[list | None]:
    normal_beat = make_beat(rng)
    return [
        None,
        [],
        [0.0],
        [0.1] * 3,
        [1.0, 2.0, 4.0, 9.0],
        [0.0] * 200,
        [0.335] * 200,
        [0.0, -0.0, *normal_beat[2:]],
        [-0.0, 0.0, *normal_beat[2:]],
        [*normal_beat[:150], *[0.5] * 50],
        [None, *normal_beat],
        [*normal_beat, None],
        *([*normal_beat[:-1], non_finite] for non_finite in (nan, inf, -inf)),
        *(make_beat(rng, "N", length) for length in (27, 28, 29, 99, 100, 101, 1001)),
    ]


def _make_records(rng: random.Random) -> list[tuple]:
    def make_timestamp() -> str:
        return (
            (START + timedelta(seconds=rng.uniform(-600, 1500)))
            .replace(tzinfo=None)
            .isoformat()
        )

    records = [(make_timestamp(), label, make_beat(rng, label)) for label in LABELS * 4]
    records += [(timestamp, "N", make_beat(rng)) for timestamp in EDGE_CASE_TIMESTAMPS]
    records += [
        ("2025-03-10T23:45:00", "N", signal) for signal in make_edge_case_signals(rng)
    ]
    records += [(make_timestamp(), label, records[0][2]) for label in ("N", "V", None)]
    return records + records[:6] + [records[1]] * 20


def payload(sent_at: str | None, label: str | None, signal: list | None) -> bytes:
    return json.dumps(
        {"timestamp": sent_at, "ecg_signal": signal, "label": label}
    ).encode()


def messages(
    partition: int, offsets: Iterable[int], label: str | None = None
) -> list[tuple]:
    """Build log rows, labelled `partition/offset` by default; every third signal is too short."""
    rng, rows = random.Random(partition), []
    for offset in offsets:
        signal = make_beat(rng, label, 200 if offset % 3 else 10)
        content = payload(
            "2025-03-10T23:49:00", label or f"{partition}/{offset}", signal
        )
        rows.append(("ecg-signals", partition, offset, START, content))
    return rows


def _make_log(rng: random.Random, payloads: list[bytes | None]) -> list[tuple]:
    offsets = dict(FIRST_OFFSETS)
    partition_times = dict.fromkeys(FIRST_OFFSETS, START)
    rows = []
    for content in rng.sample(payloads, len(payloads)):
        partition = rng.choice([0, 0, 0, 1, 1, 2, 3])
        partition_times[partition] += timedelta(
            seconds=rng.choice([0, 5, 5, 5, 30, 60, 60.000001, 200])
        )
        logged_at = partition_times[partition] - timedelta(
            seconds=rng.choice([0] * 8 + [150])
        )
        rows.append(("ecg-signals", partition, offsets[partition], logged_at, content))
        offsets[partition] += rng.choice([1] * 12 + [2, 3, 70])
    rows.append(("ecg-signals", 0, 2**40, START + timedelta(days=2), payloads[0]))
    return rows + [("ECG-SIGNALS", *row[1:]) for row in rows[:5]]


def _make_progress(rng: random.Random) -> list[tuple]:
    def make_offsets_json() -> str:
        partitions = rng.sample([0, 1, 3], rng.randint(0, 3))
        offsets = {
            partition: FIRST_OFFSETS[partition] + rng.randint(-30, 25)
            for partition in partitions
        }
        return json.dumps({"ecg-signals": offsets})

    checkpoints = [
        (job, text) for job in ("raw", "combined", "Raw") for text in EDGE_CASE_PROGRESS
    ]
    checkpoints += [
        (job, make_offsets_json()) for job in ("raw", "combined") for _ in range(12)
    ]
    checkpoints.append(("raw", '{"ecg-signals": {"3": 100000}}'))
    return [
        (row_id, job, START + timedelta(minutes=rng.randint(0, 9)), text)
        for row_id, (job, text) in enumerate(rng.sample(checkpoints, len(checkpoints)))
    ]


def _make_archive(rng: random.Random, records: list[tuple]) -> list[tuple]:
    def to_json_line(
        sent_at: str | None, label: str | None, signal: list | None
    ) -> str:
        fields = {"timestamp": sent_at, "label": label, "ecg_signal": signal}
        text = json.dumps(
            {name: value for name, value in fields.items() if value is not None}
        )
        return text.replace("NaN", '"NaN"')

    lines = [
        to_json_line(*record)
        for record in records
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    lines += ["{}", "", lines[0][:60]]
    return [
        (row_id, f"file-{row_id // 4}.json", text) for row_id, text in enumerate(lines)
    ]


def _make_history(rng: random.Random, records: list[tuple]) -> list[tuple]:
    rows = naive.with_features([r for r in records if r[2] and len(r[2]) == 200][::2])
    rows += naive.with_features(
        [(None, label, make_beat(rng, label)) for label in LABELS * 8]
    )
    complete_features = rows[0][2:]
    rows += [("a", "N", *[value] * 54) for value in (None, None, nan, nan)]
    rows += [
        ("a", "N", value, *complete_features[1:]) for value in (inf, None, 0.0, -0.0)
    ]
    rows.append(("a", "only missing", *[None] * 54))
    # Make feature 7 constant across all rows where it is finite.
    rows = [
        (*row[:9], row[9] if not naive.is_finite(row[9]) else 0.1, *row[10:])
        for row in rows
    ]
    return [(index - 20, *row) for index, row in enumerate(rows)]


def make_recording(
    rng: random.Random, record_id: int, n_beats: int, first: int = 0
) -> tuple[list, list]:
    """Generate sample rows and `(record_id, position, label)` annotations, some of them off-peak."""
    values, annotations = [], []
    for _ in range(n_beats):
        label = rng.choice(LABELS)
        length = rng.randrange(220, 320, 2)
        peak_offset = rng.choice([0] * 6 + [-9, 1, 30])
        annotations.append(
            (record_id, first + len(values) + length // 2 + peak_offset, label)
        )
        values += make_beat(rng, label, length)
    return [
        (record_id, first + i, value, -value / 2) for i, value in enumerate(values)
    ], annotations


def _make_recordings(rng: random.Random) -> tuple[list, list]:
    samples, annotations = make_recording(rng, 1, 30)
    for position, invalid_value in {
        700: None,
        701: nan,
        1500: inf,
        1528: -inf,
        1557: None,
    }.items():
        samples[position] = (1, position, invalid_value, 0.5)
    del samples[4000:4300], samples[3000:3040], samples[2047:2049]
    for record_id, n_beats, first in ((2, 4, -530), (3, 5, 2**33 - 600)):
        extra_samples, extra_annotations = make_recording(
            rng, record_id, n_beats, first
        )
        samples += [(*row[:3], None) for row in extra_samples]
        annotations += extra_annotations
    samples += [(4, i, 0.335, 0.0) for i in range(450)]
    samples += [(5, i, 0.1 * i if i < 19 else None, nan) for i in range(20)]
    samples += [(6, i, None, None) for i in range(200)]
    annotations += [
        (1, 0, "N"),
        (1, 4150, "N"),
        (1, 10**7, "V"),
        (4, 200, "N"),
        (4, 210, "N"),
    ]
    annotations += [
        (5, 10, None),
        (6, 50, "N"),
        (8, 5, "N"),
        (8, 2**20, "N"),
        (8, 2**22, "V"),
        annotations[3],
    ]
    annotation_rows = [
        (row_id, *row)
        for row_id, row in enumerate(rng.sample(annotations, len(annotations)))
    ]
    samples += samples[650:800] + samples[:1] * 300
    return (
        samples[5000:] + rng.sample(samples[:5000], 5000),
        annotation_rows + annotation_rows[:9],
    )


def build_tables() -> dict[str, list[tuple]]:
    """Return the rows of every test table, keyed by table name."""
    rng = random.Random(7)
    records = _make_records(rng)
    samples, annotations = _make_recordings(rng)
    sample_rates = {1: 360, 2: 250, 4: 0, 5: None, 7: 360}
    return {
        "ecg_log": _make_log(
            rng, [payload(*record) for record in records] + EDGE_CASE_PAYLOADS * 2
        ),
        "offset_files": _make_progress(rng),
        "archive_lines": _make_archive(rng, records),
        "ecg_segments": [(row_id, *record) for row_id, record in enumerate(records)],
        "feature_history": _make_history(rng, records),
        "ecg_recordings": [
            (record_id, rate, rate and 9000, None, None)
            for record_id, rate in sample_rates.items()
        ],
        "ecg_samples": samples,
        "ecg_annotations": annotations,
        "label_codes": LABEL_CODES,
    }
