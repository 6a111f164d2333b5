"""Naive reference implementations of the signal processing, sharing no code with the library."""

import math
import statistics
from functools import cache
from itertools import groupby

import numpy as np

# Scaling filter coefficients of the db4 wavelet.
DB4 = [
    0.230377813308855,
    0.714846570552542,
    0.630880767929590,
    -0.027983769416984,
    -0.187034811718881,
    0.030841381835987,
    0.032883011666983,
    -0.010597401784997,
]


@cache
def _filter_sections() -> tuple[float, list[tuple[float, float]]]:
    """Return the gain and denominators of four biquads `(1 - z^-2) / (1 + a1 z^-1 + a2 z^-2)`."""
    low = math.tan(math.pi * 0.5 / 360)
    high = math.tan(math.pi * 45 / 360)
    prototype_poles = [
        root for root in np.roots([1, 0, 0, 0, 0, 0, 0, 0, 1]) if root.real < 0
    ]
    analog_poles = [
        s for p in prototype_poles for s in np.roots([1, -p * (high - low), low * high])
    ]
    digital_poles = [(1 + s) / (1 - s) for s in analog_poles if s.imag > 0]
    sections = [
        (float(-2 * pole.real), float(abs(pole) ** 2)) for pole in digital_poles
    ]
    centre = np.exp(2j * math.atan(math.sqrt(low * high)))
    response = np.prod(
        [(1 - centre**-2) / (1 + a / centre + b / centre**2) for a, b in sections]
    )
    return float(1 / abs(response)), sections


def _filter(values: list[float]) -> list[float]:
    gain, sections = _filter_sections()
    for a1, a2 in sections:
        inputs = [values[0], values[0], *values]
        outputs = [0.0, 0.0]
        for i in range(2, len(inputs)):
            outputs.append(
                inputs[i] - inputs[i - 2] - a1 * outputs[-1] - a2 * outputs[-2]
            )
        values = outputs[2:]
    return [gain * value for value in values]


def bandpass(x: list[float]) -> list[float]:
    left_pad = [2 * x[0] - x[j] for j in range(27, 0, -1)]
    right_pad = [2 * x[-1] - x[-1 - j] for j in range(1, 28)]
    return _filter(_filter([*left_pad, *x, *right_pad])[::-1])[::-1][27:-27]


def _wavelet_step(x: list[float], taps: list[float]) -> list[float]:
    extended = [*x, *reversed(x)]
    return [
        sum(taps[j] * extended[(2 * k + 1 - j) % len(extended)] for j in range(8))
        for k in range((len(x) + 7) // 2)
    ]


def wavelet_details(x: list[float]) -> dict[int, list[float]]:
    details = {}
    for level in range(2, 7):
        x = _wavelet_step(x, DB4[::-1])
        details[level] = _wavelet_step(x, [(-1) ** (j + 1) * DB4[j] for j in range(8)])
    return details


def summary_statistics(values: list[float]) -> list[float | None]:
    mean = statistics.fmean(values)
    l1_norm = sum(map(abs, values))
    m2, m3, m4 = (statistics.fmean((x - mean) ** k for x in values) for k in (2, 3, 4))
    entropy = (
        -sum(abs(x) / l1_norm * math.log(abs(x) / l1_norm) for x in values if x)
        if l1_norm
        else None
    )
    skew_kurtosis = (
        [m3 / m2**1.5, m4 / m2**2 - 3] if min(values) < max(values) else [None, None]
    )
    energy = sum(x * x for x in values)
    return [
        mean,
        math.sqrt(m2),
        max(values),
        min(values),
        statistics.median(values),
        energy,
        entropy,
        *skew_kurtosis,
    ]


@cache
def _features(signal: tuple[float, ...]) -> list[float | None]:
    filtered = bandpass(list(signal))
    bands = wavelet_details(filtered)
    x = filtered + [0.0] * (100 - len(filtered))
    teager = [x[i] ** 2 - x[i - 1] * x[i + 1] for i in range(1, len(x) - 1)]
    ordered_bands = [bands[6], bands[5], bands[4], bands[3], bands[2], teager]
    return [value for band in ordered_bands for value in summary_statistics(band)]


def features(signal: list[float]) -> list[float | None]:
    return _features(tuple(signal))


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_usable(signal: list[float | None] | None) -> bool:
    return signal is not None and len(signal) >= 28 and all(map(is_finite, signal))


def with_features(rows: list[tuple]) -> list[tuple]:
    """Keep rows whose last field is a usable signal and replace that field with its features."""
    return [(*row[:-1], *features(row[-1])) for row in rows if is_usable(row[-1])]


def finite_leads(samples: list[tuple]) -> dict[tuple[int, int], float]:
    """Return the finite values of the first lead, keyed by (recording ID, position)."""
    return {
        (record_id, position): value
        for record_id, position, value, _ in samples
        if is_finite(value)
    }


def find_stretches(
    samples: list[tuple], least: int = 28
) -> list[tuple[int, int, list[float]]]:
    """Return (recording ID, start, values) for each run of `least` or more finite samples."""
    lead_values, runs = finite_leads(samples), []
    for _, group in groupby(
        enumerate(sorted(lead_values)), lambda item: (item[1][0], item[1][1] - item[0])
    ):
        keys = [key for _, key in group]
        runs.append((*keys[0], [lead_values[key] for key in keys]))
    return [run for run in runs if len(run[2]) >= least]
