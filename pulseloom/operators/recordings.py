"""Signal processing over whole recordings stored as one row per sample.

Duplicate rows count once and row order does not matter. A *stretch* is a maximal run of
consecutive positions with a finite first lead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions import transforms
from pulseloom.functions.batches import list_udf
from pulseloom.functions.columns import evaluate_once, floor_div
from pulseloom.functions.dsp import (
    DETAIL_LEVELS,
    LOW_PASS_MAX_HALF_WIDTH,
    MIN_SAMPLES,
    RATE_HZ,
    low_pass,
)
from pulseloom.operators.joins import join_lookup
from pulseloom.operators.runs import (
    LEAD,
    TILE_SAMPLES,
    split_into_chunks,
    tiles,
    split_into_chunks_with_stretch_start,
)
from pulseloom.schemas import SEGMENT_SAMPLES
from pulseloom.sources.scratch import materialize

# The filter's slowest pole has radius 0.9967, so edge effects decay below 1e-11 within this halo.
FILTER_HALO = 8_192
FILTER_TILE_SAMPLES = 5 * FILTER_HALO
# A level-6 coefficient depends on 442 samples; the remainder leaves room to align a chunk.
WAVELET_HALO = 1_024


def with_sample_rate(df: DataFrame, headers: DataFrame, spread_by: str) -> DataFrame:
    """Add each recording's `rate_hz`, defaulting to 360 unless its header has a positive rate."""
    nonstandard_rates = headers.filter(f"rate_hz > 0 AND rate_hz != {RATE_HZ}").select(
        "record_id", "rate_hz"
    )
    joined = join_lookup(df, nonstandard_rates, ["record_id"], spread_by, "left")
    return joined.fillna(RATE_HZ, ["rate_hz"])


def _lowpass_chunks(samples: DataFrame, headers: DataFrame, tile: int) -> DataFrame:
    """Split samples into chunks with their `rate_hz`, and low-pass filter those above 360 Hz."""
    lowpass_udf = list_udf(
        lambda values, rate: (low_pass(values, rate.item()),), "values array<double>"
    )
    needs_lowpass = F.col("rate_hz") > RATE_HZ
    filtered = lowpass_udf(F.when(needs_lowpass, F.col("values")), F.array("rate_hz"))[
        "values"
    ]
    values = F.when(needs_lowpass, filtered).otherwise(F.col("values"))
    chunks = with_sample_rate(
        split_into_chunks(samples, LOW_PASS_MAX_HALF_WIDTH + 1, tile),
        headers,
        spread_by="start",
    )
    return chunks.withColumn("values", evaluate_once(values))


def _interpolate_chunks(chunks: DataFrame) -> DataFrame:
    """Interpolate the owned range of each chunk from `_lowpass_chunks` to sample rows at 360 Hz."""

    def ceil_div_by_rate(position: str) -> str:
        return f"({position} + pmod(-({position}), rate_hz)) div rate_hz"

    scaled_end = f"least(own_end * {RATE_HZ}, (end - 1) * {RATE_HZ} + 1)"
    offset = f"(k * rate_hz - start * {RATE_HZ})"
    left, right = (
        f"values[int(({offset} + {round_up}) div {RATE_HZ})]"
        for round_up in (0, RATE_HZ - 1)
    )
    interpolated_value = (
        f"{left} + ({right} - {left}) * ({offset} % {RATE_HZ}) / {RATE_HZ}"
    )
    interpolated = f"transform(sequence(first, after - 1), k -> {interpolated_value})"
    unchanged = "slice(values, int(first - start) + 1, int(after - first))"
    resampled = f"if(rate_hz = {RATE_HZ}, {unchanged}, {interpolated})"
    return (
        chunks.withColumn("first", F.expr(ceil_div_by_rate(f"own_start * {RATE_HZ}")))
        .withColumn("after", F.expr(ceil_div_by_rate(scaled_end)))
        .filter("first < after")
        .selectExpr("record_id", "first", f"posexplode({resampled}) AS (i, {LEAD})")
        .selectExpr("record_id", "first + i AS sample_no", LEAD)
    )


def resample_recordings(
    samples: DataFrame, headers: DataFrame, tile: int = TILE_SAMPLES
) -> DataFrame:
    """Resample each stretch to 360 Hz by linear interpolation, never interpolating across a gap.

    Recordings with a higher rate are low-pass filtered first to prevent aliasing. Output position
    k maps to input position `k * rate_hz / 360`. Integer arithmetic keeps this mapping exact for
    recordings of any length.
    """
    return _interpolate_chunks(_lowpass_chunks(samples, headers, tile))


def standardize_sample_rate(samples: DataFrame, headers: DataFrame) -> DataFrame:
    """Resample as in `resample_recordings`, but pass recordings already at 360 Hz through.

    The other recordings are low-pass filtered once and materialized, so a downstream task that
    chunks the rows again does not need a second Python worker.
    """
    samples_with_rate = with_sample_rate(
        samples.select("record_id", "sample_no", LEAD), headers, "sample_no"
    )
    is_standard = F.col("rate_hz") == RATE_HZ
    nonstandard_chunks = _lowpass_chunks(
        samples_with_rate.filter(~is_standard).drop("rate_hz"), headers, TILE_SAMPLES
    )
    resampled = _interpolate_chunks(materialize(nonstandard_chunks))
    return samples_with_rate.filter(is_standard).drop("rate_hz").unionByName(resampled)


def to_native_positions(
    df: DataFrame, headers: DataFrame, position_col: str
) -> DataFrame:
    """Convert a column of 360 Hz positions to the nearest ones at each recording's native rate."""
    native_position = floor_div(
        F.col(position_col) * F.col("rate_hz") + RATE_HZ // 2, RATE_HZ
    )
    return (
        with_sample_rate(df, headers, position_col)
        .withColumn(position_col, native_position)
        .select(df.columns)
    )


def consecutive_windows(samples: DataFrame) -> DataFrame:
    """Group samples into tumbling windows of 200 positions, skipping gaps but keeping null/NaN."""
    return tiles(samples, SEGMENT_SAMPLES).selectExpr(
        "record_id",
        "tile_no AS window_no",
        "spans[0].start AS first_sample_no",
        f"size({LEAD}) AS sample_count",
        f"{LEAD} AS ecg_signal",
    )


def sliding_windows(
    samples: DataFrame, step: int = SEGMENT_SAMPLES // 2, tile: int = TILE_SAMPLES
) -> DataFrame:
    """Return every window of 200 finite samples whose `window_start` is a multiple of `step`."""
    window_values = F.expr(
        f"slice(values, int(window_start - start) + 1, {SEGMENT_SAMPLES})"
    )
    return (
        split_into_chunks(samples, SEGMENT_SAMPLES, tile)
        .withColumn("first", F.expr(f"own_start + pmod(-own_start, {step})"))
        .withColumn("last", F.expr(f"least(own_end - 1, end - {SEGMENT_SAMPLES})"))
        .filter("first <= last")
        .withColumn("window_start", F.expr(f"explode(sequence(first, last, {step}))"))
        .select(
            "record_id",
            "window_start",
            evaluate_once(window_values).alias("ecg_signal"),
        )
    )


def compute_teager_energy(samples: DataFrame, tile: int = TILE_SAMPLES) -> DataFrame:
    """Compute the `teager` energy of every sample that has both neighbours in its stretch."""
    shifted_slices = [
        F.expr(f"slice(values, int(first - start) + {shift}, length)").alias(name)
        for shift, name in enumerate(("before", "sample", "after"))
    ]
    return (
        split_into_chunks(samples, 1, tile)
        .withColumn("first", F.expr("greatest(own_start, start + 1)"))
        .withColumn("length", F.expr("int(least(own_end, end - 1) - first)"))
        .filter("length > 0")
        .select(
            "record_id",
            "first",
            F.posexplode(F.arrays_zip(*shifted_slices)).alias("i", "x"),
        )
        .selectExpr(
            "record_id",
            "first + i AS sample_no",
            "x.sample * x.sample - x.before * x.after AS teager",
        )
    )


def _filterable_chunks(samples: DataFrame, halo: int, tile: int) -> DataFrame:
    return split_into_chunks_with_stretch_start(samples, halo, tile).filter(
        f"end - start >= {MIN_SAMPLES}"
    )


def bandpass_recordings(
    samples: DataFrame, tile: int = FILTER_TILE_SAMPLES
) -> DataFrame:
    """Band-pass filter each stretch of 28 or more samples as one signal, giving `filtered_mv`."""
    owned_slice = (
        "slice(filtered, int(own_start - start) + 1, int(own_end - own_start))"
    )
    return (
        _filterable_chunks(samples, FILTER_HALO, tile)
        .withColumn("filtered", transforms.bandpass(F.col("values")))
        .selectExpr("*", f"posexplode({owned_slice}) AS (i, filtered_mv)")
        .selectExpr(
            "record_id", "own_start + i AS sample_no", "stretch_start", "filtered_mv"
        )
    )


def compute_wavelet_energy(samples: DataFrame, tile: int = TILE_SAMPLES) -> DataFrame:
    """Compute coefficient count, energy and maximum magnitude per stretch and detail band.

    Stretches shorter than 28 samples are skipped. Each chunk is trimmed to align with the dyadic
    grid of its whole stretch, and contributes the coefficients whose last sample it owns. The
    final chunk also contributes those past the end of the stretch.
    """
    grid_step = 2 ** DETAIL_LEVELS[-1]

    def slice_owned_coefficients(level: int) -> str:
        band = f"bands.detail_{level}"
        start_index = f"int(own_start - origin) >> {level}"
        end_index = f"if(own_end = end, size({band}), int(own_end - origin) >> {level})"
        return f"{level}, slice({band}, ({start_index}) + 1, {end_index} - ({start_index}))"

    aligned_values = F.expr("slice(values, int(origin - start) + 1, int(end - origin))")
    stack_args = ", ".join(map(slice_owned_coefficients, DETAIL_LEVELS))
    return (
        _filterable_chunks(samples, WAVELET_HALO, tile)
        .withColumn(
            "origin", F.expr(f"start + pmod(stretch_start - start, {grid_step})")
        )
        .withColumn("bands", transforms.wavelet_bands(aligned_values))
        .selectExpr(
            "*",
            f"stack({len(DETAIL_LEVELS)}, {stack_args}) AS (detail_level, coefficients)",
        )
        .withColumn("coefficient", F.explode_outer("coefficients"))
        .groupBy("record_id", "stretch_start", "detail_level")
        .agg(
            F.count("coefficient").alias("coefficient_count"),
            F.sum(F.col("coefficient") * F.col("coefficient")).alias("energy"),
            F.max(F.abs("coefficient")).alias("largest"),
        )
    )
