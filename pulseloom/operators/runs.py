"""Pack sample rows into arrays, the first step in processing continuous recordings.

A *run* holds the samples at the consecutive positions `[start, end)`. Tasks pack their rows into
runs before the shuffle, so arrays are shuffled instead of individual rows. The shuffle key is the
*tile*, a fixed-size range of positions, which bounds group size for recordings of any length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulseloom.functions.batches import rebatch
from pulseloom.functions.columns import floor_div, is_finite
from pulseloom.operators.ordered import with_running_aggregates
from pulseloom.session import SMALL_BATCH_OPTIONS, set_defaults

LEAD = "lead1_mv"
# Keep tiles small: a task buffers up to 128 at once in memory that Spark cannot spill.
TILE_SAMPLES = 16_384

_TILE_KEY = ("record_id", "tile_no")
_ROWS_PER_CHUNK = 200_000
_TILES_PER_BUCKET_BITS = 12


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Return the rows whose first lead is not null, NaN or infinite."""
    return samples.filter(is_finite(F.col(LEAD)))


def _runs_by_first_row(batch: pa.RecordBatch, tile: int) -> pa.Array:
    """Return the run starting at each (record, position, *leads) row, or null if none does."""
    record_ids, positions = (column.to_numpy() for column in batch.columns[:2])
    order = np.lexsort((positions, record_ids))
    is_new_key = (np.diff(record_ids[order]) != 0) | (np.diff(positions[order]) != 0)
    order = order[np.append(True, is_new_key)]
    record_ids = record_ids[order]
    positions = positions[order]

    is_boundary = (
        (np.diff(record_ids) != 0)
        | (np.diff(positions) != 1)
        | (np.diff(positions // tile) != 0)
    )
    offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]])).astype(
        np.int32
    )
    lead_arrays = [
        pa.ListArray.from_arrays(offsets, lead.take(order))
        for lead in batch.columns[2:]
    ]

    run_indices = np.full(len(batch), -1)
    run_indices[order[offsets[:-1]]] = np.arange(len(offsets) - 1)
    runs = pa.StructArray.from_arrays(lead_arrays, batch.column_names[2:])
    return runs.take(pa.array(run_indices, mask=run_indices < 0))


def pack_runs(
    samples: DataFrame, tile: int, leads: Sequence[str] = (LEAD,)
) -> DataFrame:
    """Pack samples into runs of `record_id`, `start` and one array per lead, without a shuffle.

    Runs never cross a tile boundary. Positions are deduplicated only within a batch, so runs from
    different batches may still overlap. `mapInArrow` would be simpler, but it is several times
    slower on rows this narrow.
    """
    columns = ["record_id", "sample_no", *leads]

    def pack(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        record_batches = (pa.record_batch(list(batch), columns) for batch in batches)
        for record_batch in rebatch(record_batches, _ROWS_PER_CHUNK):
            yield _runs_by_first_row(record_batch, tile)

    run_schema = ", ".join(f"{lead} array<double>" for lead in leads)
    # A row's result depends on its neighbours, so Spark must not push filters below the UDF.
    run = F.arrow_udf(pack, run_schema).asNondeterministic()(*columns)
    return (
        samples.select(columns)
        .withColumn("run", run)
        .filter("run IS NOT NULL AND record_id IS NOT NULL")
        .selectExpr("record_id", "sample_no AS start", "run.*")
    )


def _trim_runs_before(
    runs: DataFrame, cutoff_expr: str, leads: Sequence[str]
) -> DataFrame:
    """Drop each run's samples before position `cutoff_expr`; a null cutoff drops nothing."""
    trim_template = "if({0} > start, slice({1}, int({0} - start) + 1, size({1})), {1})"
    trimmed_leads = {
        lead: F.expr(trim_template.format(cutoff_expr, lead)) for lead in leads
    }
    return runs.withColumns(
        {**trimmed_leads, "start": F.expr(f"greatest(start, {cutoff_expr})")}
    )


def _tile_window_up_to(frame_end: int) -> WindowSpec:
    window = Window.partitionBy(*_TILE_KEY).orderBy("given_start", "end")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _build_tile_runs(
    samples: DataFrame, tile: int, overlap: int, leads: Sequence[str]
) -> DataFrame:
    """Return each tile's runs, deduplicated by position, with the prior run's `end` as `previous`.

    Runs are sorted by `given_start`, their start position before deduplication.

    Packed rows are so large that only a byte limit keeps the batches sent to Python small.
    Spark reads that limit when the caller executes the plan, so it must stay set in the session.
    """
    set_defaults(samples.sparkSession, SMALL_BATCH_OPTIONS)
    last_with_overlap = F.expr(f"start + size({leads[0]}) - 1 + {overlap}")
    tile_numbers = F.sequence(
        floor_div(F.col("start"), tile), floor_div(last_with_overlap, tile)
    )
    tiled_runs = pack_runs(samples, tile, leads).withColumn(
        "tile_no", F.explode(tile_numbers)
    )
    sorted_runs = (
        _trim_runs_before(tiled_runs, f"tile_no * {tile} - {overlap}", leads)
        .repartition(*_TILE_KEY)
        .selectExpr("*", "start AS given_start", f"start + size({leads[0]}) AS end")
        .withColumn("previous", F.max("end").over(_tile_window_up_to(-1)))
        .filter("previous IS NULL OR previous < end")
    )
    return _trim_runs_before(sorted_runs, "previous", leads)


def tiles(
    samples: DataFrame, tile: int, overlap: int = 0, leads: Sequence[str] = (LEAD,)
) -> DataFrame:
    """Return one row per `record_id` and `tile_no` n, covering `[n*tile - overlap, (n+1)*tile)`.

    Each column in `leads` becomes an array ordered by position, with missing positions skipped.
    `spans` lists the `start` and `end` of each range of positions present.
    """
    return (
        _build_tile_runs(samples, tile, overlap, leads)
        .groupBy(*_TILE_KEY)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(start, end, {', '.join(leads)}))) AS runs"
            )
        )
        .selectExpr(
            *_TILE_KEY,
            "arrays_zip(runs.start, runs.end) AS spans",
            *(f"flatten(runs.{lead}) AS {lead}" for lead in leads),
        )
    )


def split_into_chunks(
    samples: DataFrame, halo: int, tile: int = TILE_SAMPLES, bridge: int = 0
) -> DataFrame:
    """Split the first lead into overlapping chunks of bounded length.

    Each chunk lies within one *stretch*, a contiguous range of finite samples, and holds `values`
    for positions `[start, end)`. It exclusively owns `[own_start, own_end)` and includes `halo`
    extra positions on each side, unless its stretch ends sooner. Gaps of up to `bridge` positions
    are filled with nulls instead of ending a stretch.
    """
    chunk_start = F.expr(f"max(if(gap <= {bridge}, NULL, start))").over(
        _tile_window_up_to(Window.currentRow)
    )
    null_padded_expr = f"concat(array_repeat(NULL, int(gap)), {LEAD})"
    return (
        _build_tile_runs(filter_finite_samples(samples), tile, 2 * halo, [LEAD])
        .withColumn("gap", F.expr("start - previous"))
        .withColumn("opened", chunk_start)
        .withColumn(
            "values",
            F.expr(f"if(gap BETWEEN 1 AND {bridge}, {null_padded_expr}, {LEAD})"),
        )
        .groupBy(*_TILE_KEY, "opened")
        .agg(
            F.expr("max(end) AS end"),
            F.expr("sort_array(collect_list(struct(start, values))) AS runs"),
        )
        .selectExpr(
            *_TILE_KEY,
            "opened AS start",
            "end",
            f"greatest(opened, tile_no * {tile} - {halo}) AS own_start",
            f"least(end, (tile_no + 1) * {tile} - {halo}) AS own_end",
            "flatten(runs.values) AS values",
        )
        .filter("own_start < own_end")
    )


def _find_stretch_starts(samples: DataFrame, halo: int, tile: int) -> DataFrame:
    """For each tile, find the start of the stretch that contains its first position.

    Only positions are shuffled, encoded as bitmasks. Each tile checks the `tile` positions up to
    its first. If all are present, the stretch extends into the previous tile's lookback range.
    """
    shifted_position = F.col("sample_no") + (2 * halo - 1)
    lookback_offset = tile - 1 - F.pmod(shifted_position, tile)
    bitmasks = (
        filter_finite_samples(samples)
        .filter("record_id IS NOT NULL AND sample_no IS NOT NULL")
        .select(
            "record_id",
            (floor_div(shifted_position, tile) + 1).alias("tile_no"),
            lookback_offset.alias("back"),
        )
        .groupBy(*_TILE_KEY, F.expr("back - back % 32 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(back % 32))) AS mask"))
    )
    # Emit an empty mask for the previous tile so that it gets a row even if it has no positions.
    stack_expr = (
        "stack(2, tile_no, word, mask, tile_no - 1, -1L, 0L) AS (tile_no, word, mask)"
    )
    contiguous_length_expr = """aggregate(sort_array(collect_set(struct(word, mask))), 0L, (reach, each) ->
        if(reach = each.word, reach + bit_count(each.mask & ~(each.mask + 1)), reach))"""
    contiguous_lengths = (
        bitmasks.selectExpr("record_id", stack_expr)
        .groupBy(*_TILE_KEY)
        .agg(F.expr(f"{contiguous_length_expr} reach"))
    )
    local_start = F.expr(
        f"if(reach < {tile}, tile_no * {tile} - {2 * halo} - reach + 1, NULL)"
    )
    bucket = F.shiftright("tile_no", _TILES_PER_BUCKET_BITS)
    running_starts = with_running_aggregates(
        contiguous_lengths,
        ["record_id"],
        ["tile_no"],
        bucket,
        earlier=(F.max, local_start),
    )
    return running_starts.select(
        *_TILE_KEY, F.coalesce(local_start, "earlier").alias("carried_start")
    )


def split_into_chunks_with_stretch_start(
    samples: DataFrame, halo: int, tile: int = TILE_SAMPLES
) -> DataFrame:
    """Like `split_into_chunks`, but add `stretch_start`, which may lie in any earlier chunk."""
    stretch_starts = _find_stretch_starts(samples, halo, tile).hint("shuffle_hash")
    starts_within_tile = f"start > tile_no * {tile} - {2 * halo}"
    return (
        split_into_chunks(samples, halo, tile)
        .join(stretch_starts, list(_TILE_KEY), "left")
        .withColumn(
            "stretch_start", F.expr(f"if({starts_within_tile}, start, carried_start)")
        )
        .drop("carried_start")
    )
