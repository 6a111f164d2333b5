"""Extraction of segments around given peaks in continuous recordings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.columns import evaluate_once, floor_div
from pulseloom.functions.signal import pad_with_last
from pulseloom.operators.joins import salted_join, bloom_filter_matches
from pulseloom.operators.runs import LEAD, tiles
from pulseloom.schemas import SEGMENT_SAMPLES

_TILE_SAMPLES = 2_048


def _count_samples_before(position: str) -> str:
    """Build a SQL expression that counts a tile's samples before `position`."""
    span_count_expr = f"int(greatest(least({position}, span.end) - span.start, 0))"
    return f"aggregate(spans, 0, (seen, span) -> seen + {span_count_expr})"


def extract_windows(
    samples: DataFrame, peaks: DataFrame, id_col: str, half_width: int
) -> DataFrame:
    """Add a `cut` array to `peaks` with samples in `[peak_no - half_width, peak_no + half_width)`.

    The range join is implemented as an equi-join: tiles overlap by the window length, so each peak
    needs only the tile where its window ends. Missing positions are skipped, so `cut` may be short
    or empty. Recordings without peaks are filtered out before their samples are packed and shuffled.
    """
    tile_no = floor_div(F.expr(f"peak_no + {half_width - 1}"), _TILE_SAMPLES)
    joined = salted_join(
        peaks.withColumn("tile_no", tile_no),
        tiles(
            bloom_filter_matches(samples, peaks, "record_id"),
            _TILE_SAMPLES,
            overlap=2 * half_width - 1,
        ),
        ["record_id", "tile_no"],
        spread_by=id_col,
        how="left",
    )
    window_samples = F.expr(
        f"coalesce(slice({LEAD}, skipped + 1, reached - skipped), array())"
    )
    return joined.selectExpr(
        *peaks.columns,
        LEAD,
        f"{_count_samples_before(f'peak_no - {half_width}')} AS skipped",
        f"{_count_samples_before(f'peak_no + {half_width}')} AS reached",
    ).select(*peaks.columns, evaluate_once(window_samples).alias("cut"))


def padded_segments(samples: DataFrame, peaks: DataFrame, id_col: str) -> DataFrame:
    """Add the 200-sample `ecg_signal` around each peak and its unpadded length, `cut_samples`.

    Short windows are right-padded with their last value. If there are no samples near the peak,
    `cut_samples` is 0 and the signal is null.
    """
    windows = extract_windows(samples, peaks, id_col, SEGMENT_SAMPLES // 2)
    num_samples = F.array_size("cut")
    padded = F.when(num_samples > 0, pad_with_last(F.col("cut"), SEGMENT_SAMPLES))
    return windows.select(
        *peaks.columns, num_samples.alias("cut_samples"), padded.alias("ecg_signal")
    )


def annotated_segments(samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Deduplicate the annotations and return their `padded_segments`."""
    peaks = annotations.select(
        "annotation_id", "record_id", "peak_no", "label"
    ).distinct()
    return padded_segments(samples, peaks, "annotation_id")
