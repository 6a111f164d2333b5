"""Validation checks and metrics for `array<double>` signals, as built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.functions.dsp import MIN_SAMPLES, TEAGER_MIN_SAMPLES


def all_finite(signal: Column) -> Column:
    """Return whether a signal is non-empty with no null, NaN or infinite samples; never null."""
    # array_contains returns null instead of false when the array contains a null.
    finite = ~F.array_contains(signal, float("-inf")) & (
        F.array_max(signal) < float("inf")
    )
    return F.coalesce(finite, F.lit(False))


def is_usable(signal: Column) -> Column:
    """Return whether features can be extracted: the signal is finite and long enough to filter."""
    return all_finite(signal) & (F.array_size(signal) >= MIN_SAMPLES)


def is_constant(signal: Column) -> Column:
    """Return whether all samples of a finite signal are equal."""
    return F.array_min(signal) == F.array_max(signal)


def reject_reason(signal: Column) -> Column:
    """Return the reason a signal is rejected, or null if it is usable."""
    return (
        F.when(signal.isNull(), "no_signal")
        .when(F.array_size(signal) < MIN_SAMPLES, "too_short")
        .when(~all_finite(signal), "bad_sample")
    )


def null_indexes(signal: Column) -> Column:
    """Return the indexes of null samples, short-circuiting for the common all-finite case."""
    indexes = F.array_compact(
        F.transform(signal, lambda sample, i: F.when(sample.isNull(), i))
    )
    return F.when(all_finite(signal), F.array()).otherwise(indexes)


def fingerprint(signal: Column) -> list[Column]:
    """Return two 64-bit hashes to use as shuffle keys in place of the full signal.

    Samples are compared by value: the sign of zero is ignored, NaN equals NaN and null equals null.
    Across 10^11 signals, the probability of any collision on both hashes is about 10^-17.
    """
    # xxhash64 skips nulls, so hash their positions as well.
    null_positions = null_indexes(signal)
    return [
        F.xxhash64(F.lit(name), F.array_size(signal), signal, null_positions).alias(
            name
        )
        for name in ("print_a", "print_b")
    ]


def teager(signal: Column) -> Column:
    """Compute the Teager energy `x[i]^2 - x[i-1] * x[i+1]` for each interior sample."""

    def compute_energy(sample: Column, prev_index: Column) -> Column:
        return sample * sample - signal[prev_index] * signal[prev_index + 2]

    return F.transform(
        F.slice(signal, 2, F.greatest(F.array_size(signal) - 2, F.lit(0))),
        compute_energy,
    )


def pad_for_teager(signal: Column) -> Column:
    """Zero-pad a short signal, as feature extraction does before computing the Teager energy."""
    return F.concat(
        signal, F.array_repeat(F.lit(0.0), TEAGER_MIN_SAMPLES - F.array_size(signal))
    )


def pad_with_last(signal: Column, length: int) -> Column:
    """Pad a short signal to `length` by repeating its last sample, even if that sample is null."""
    last_sample = F.try_element_at(signal, F.lit(-1))
    return F.concat(signal, F.array_repeat(last_sample, length - F.array_size(signal)))


def longest_run(signal: Column) -> Column:
    """Return the length of the longest run of consecutive equal samples in a finite signal."""
    repeat_indexes = F.filter(
        F.sequence(F.lit(0), F.array_size(signal) - 1),
        lambda i: F.get(signal, i - 1) == signal[i],
    )

    def update_run(state: Column, i: Column) -> Column:
        start = F.when(state["end"] == i - 1, state["start"]).otherwise(i - 1)
        max_length = F.greatest(state["best"], i - start + 1)
        return F.struct(start.alias("start"), i.alias("end"), max_length.alias("best"))

    initial_state = F.expr("named_struct('start', 0, 'end', 0, 'best', 1)")
    return F.aggregate(repeat_indexes, initial_state, update_run)["best"]


def count_at_extremes(signal: Column) -> Column:
    """Count the samples of a finite signal that equal its maximum or minimum."""
    non_extremes = F.array_remove(
        F.array_remove(signal, F.array_max(signal)), F.array_min(signal)
    )
    return F.array_size(signal) - F.array_size(non_extremes)
