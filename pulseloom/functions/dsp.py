"""NumPy signal processing kernels for feature extraction, on matrices with one signal per row.

Spark has no IIR filter or convolution, and its higher-order functions are interpreted per
element, so `transforms` runs these kernels on whole Arrow batches instead.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pulseloom.schemas import SEGMENT_SAMPLES

# Butterworth band-pass parameters: sampling rate, passband, order and reflection padding per end.
RATE_HZ = 360
PASS_BAND_HZ = (0.5, 45.0)
FILTER_ORDER = 4
PAD_SAMPLES = 27
MIN_SAMPLES = PAD_SAMPLES + 1

# Daubechies db4 scaling filter coefficients, and the detail levels used for features.
DB4 = (
    0.23037781330885523,
    0.7148465705525415,
    0.6308807679295904,
    -0.02798376941698385,
    -0.18703481171888114,
    0.030841381835986965,
    0.032883011666982945,
    -0.010597401784997278,
)
DETAIL_LEVELS = (2, 3, 4, 5, 6)

TEAGER_MIN_SAMPLES = 100

# Anti-aliasing filter for downsampling to RATE_HZ: passband to 120 Hz, stopband from 180 Hz.
# The kernel half-width is LOW_PASS_SECONDS, capped at LOW_PASS_MAX_HALF_WIDTH samples.
LOW_PASS_HZ = 150
LOW_PASS_SECONDS = 1 / 24
LOW_PASS_MAX_HALF_WIDTH = 512
_KAISER_BETA = 7.0

_BLOCK_SAMPLES = 32


def _design_filter() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Design the band-pass filter as four parallel resonators in block state-space form.

    Returns the input-to-output, input-to-state and state-to-output matrices and the per-block
    state decay. Unlike the transfer function (polynomial) form, this form is numerically stable
    even though the poles are close to 1.
    """
    low, high = np.tan(np.pi * np.array(PASS_BAND_HZ) / RATE_HZ)
    angles = (
        np.pi * (2 * np.arange(FILTER_ORDER) + FILTER_ORDER + 1) / (2 * FILTER_ORDER)
    )
    scaled_poles = np.exp(1j * angles) * (high - low) / 2
    offset = np.sqrt(scaled_poles**2 - low * high)
    analog_poles = np.concatenate([scaled_poles + offset, scaled_poles - offset])
    gain = ((high - low) ** FILTER_ORDER / np.prod(1 - analog_poles)).real
    digital_poles = (1 + analog_poles) / (1 - analog_poles)

    poles = digital_poles[digital_poles.imag > 0]
    residue_denoms = np.array(
        [np.prod(1 - digital_poles[digital_poles != pole] / pole) for pole in poles]
    )
    steps = np.arange(_BLOCK_SAMPLES)[:, None]
    modal_responses = (
        2 * gain * (1 - poles**-2) ** FILTER_ORDER / residue_denoms * poles**steps
    )
    impulse_response = np.append(gain, modal_responses[1:].real.sum(axis=1))
    return (
        np.triu(impulse_response[np.abs(steps - steps.T)]),
        (poles ** (_BLOCK_SAMPLES - steps)).view(float),
        modal_responses.conj().view(float).T.copy(),
        poles**_BLOCK_SAMPLES,
    )


_DIRECT, _INTO_STATE, _FROM_STATE, _DECAY = _design_filter()


def _filter_forward(signals: np.ndarray) -> np.ndarray:
    """Apply one causal pass. DC gain is zero, so subtracting the first sample gives steady state."""
    num_rows, length = signals.shape
    blocks = np.zeros((num_rows, length + -length % _BLOCK_SAMPLES))
    np.subtract(signals, signals[:, :1], out=blocks[:, :length])
    blocks = blocks.reshape(-1, _BLOCK_SAMPLES)

    states = np.roll(
        (blocks @ _INTO_STATE).view(complex).reshape(num_rows, -1, len(_DECAY)),
        1,
        axis=1,
    )
    states[:, 0] = 0
    stride = 1
    while stride < states.shape[1]:
        states[:, stride:] += states[:, :-stride] * _DECAY**stride
        stride *= 2

    filtered = (
        blocks @ _DIRECT + states.reshape(len(blocks), -1).view(float) @ _FROM_STATE
    )
    return filtered.reshape(num_rows, -1)[:, :length]


def zero_phase_bandpass(signals: np.ndarray) -> np.ndarray:
    """Apply the band-pass filter forward and backward, padding both ends by odd reflection."""
    pad_width = PAD_SAMPLES
    padded = np.pad(
        signals, ((0, 0), (pad_width, pad_width)), mode="reflect", reflect_type="odd"
    )
    backward = _filter_forward(_filter_forward(padded)[:, ::-1])
    return backward[:, ::-1][:, pad_width:-pad_width]


def low_pass(signal: np.ndarray, rate_hz: int) -> np.ndarray:
    """Apply a windowed-sinc low-pass filter to one signal, padding both ends by odd reflection."""
    if len(signal) < 2:
        return signal
    half_width = min(int(rate_hz * LOW_PASS_SECONDS), LOW_PASS_MAX_HALF_WIDTH)
    taps = np.sinc(2 * LOW_PASS_HZ / rate_hz * np.arange(-half_width, half_width + 1))
    taps *= np.kaiser(len(taps), _KAISER_BETA)
    padded = np.pad(signal, half_width, mode="reflect", reflect_type="odd")
    return np.convolve(padded, taps / taps.sum(), "valid")


def detail_bands(signals: np.ndarray) -> list[np.ndarray]:
    """Return the db4 detail coefficients for each of `DETAIL_LEVELS`, using symmetric padding."""
    scaling = np.array(DB4)
    num_taps = len(scaling)
    filters = np.column_stack([scaling, scaling[::-1] * (-1) ** np.arange(num_taps)])
    approximation, details = signals, []
    for level in range(1, DETAIL_LEVELS[-1] + 1):
        padded = np.pad(
            approximation, ((0, 0), (num_taps - 2, num_taps - 1)), mode="symmetric"
        )
        windows = sliding_window_view(padded, num_taps, axis=1)[:, ::2]
        subbands = (windows.reshape(-1, num_taps) @ filters).reshape(
            len(signals), -1, 2
        )
        approximation = subbands[:, :, 0]
        if level in DETAIL_LEVELS:
            details.append(subbands[:, :, 1])
    return details


def band_statistics(band: np.ndarray) -> np.ndarray:
    """Compute the nine summary statistics for each row; undefined statistics are NaN."""
    sorted_band = np.sort(band, axis=1)
    length = sorted_band.shape[1]
    minimum = sorted_band[:, 0]
    maximum = sorted_band[:, -1]
    median = (sorted_band[:, (length - 1) // 2] + sorted_band[:, length // 2]) / 2
    mean = np.where(minimum == maximum, minimum, sorted_band.mean(axis=1))

    centred = sorted_band - mean[:, None]
    squared = centred * centred
    variance = squared.mean(axis=1)
    skewness = np.vecdot(squared, centred) / length / variance**1.5
    kurtosis = np.vecdot(squared, squared) / length / variance**2 - 3

    probs = np.abs(sorted_band)
    probs /= probs.sum(axis=1, keepdims=True)
    entropy = -np.vecdot(probs, np.log(np.maximum(probs, np.finfo(float).tiny)))

    energy = np.vecdot(sorted_band, sorted_band)
    return np.column_stack(
        [
            mean,
            np.sqrt(variance),
            maximum,
            minimum,
            median,
            energy,
            entropy,
            skewness,
            kurtosis,
        ]
    )


def teager_energy(signals: np.ndarray) -> np.ndarray:
    """Compute the Teager energy `x[i]^2 - x[i-1] * x[i+1]` for each interior sample."""
    prev_sample, sample, next_sample = np.moveaxis(
        sliding_window_view(signals, 3, axis=-1), -1, 0
    )
    return sample * sample - prev_sample * next_sample


def _filter_and_decompose(signals: np.ndarray) -> list[np.ndarray]:
    filtered = zero_phase_bandpass(signals)
    return [filtered, *detail_bands(filtered)]


_impulse_responses: list[np.ndarray] = []


def _apply_impulse_responses(segments: np.ndarray) -> list[np.ndarray]:
    """Filter and decompose standard-length segments by matrix product, as both steps are linear."""
    if not _impulse_responses:
        _impulse_responses[:] = map(
            np.ascontiguousarray, _filter_and_decompose(np.eye(SEGMENT_SAMPLES))
        )
    baseline_corrected = segments - segments[:, :1]
    return [baseline_corrected @ response for response in _impulse_responses]


def feature_matrix(signals: np.ndarray) -> np.ndarray:
    """Band-pass, then compute 54 features: statistics of detail levels 6 to 2 and Teager energy."""
    length = signals.shape[1]
    transform = (
        _apply_impulse_responses if length == SEGMENT_SAMPLES else _filter_and_decompose
    )
    filtered, *details = transform(signals)
    if length < TEAGER_MIN_SAMPLES:
        filtered = np.pad(filtered, ((0, 0), (0, TEAGER_MIN_SAMPLES - length)))
    bands = [*reversed(details), teager_energy(filtered)]
    return np.hstack([band_statistics(band) for band in bands])
