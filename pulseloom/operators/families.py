"""Cluster beats into families: connected components of nearby beats with similar shapes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.batches import list_offsets, to_matrix
from pulseloom.functions.columns import floor_div
from pulseloom.functions.signal import is_constant
from pulseloom.operators.components import (
    connected_components,
    resolve_roots,
    merge_roots,
)
from pulseloom.operators.cutting import extract_windows
from pulseloom.operators.joins import salted_join
from pulseloom.operators.runs import filter_finite_samples
from pulseloom.schemas import SEGMENT_SAMPLES
from pulseloom.sources.scratch import materialize

# Two beats are linked if they are at most ten seconds apart and meet the correlation threshold.
MAX_LINK_DISTANCE_SAMPLES = 3_600
MIN_LINK_CORRELATION = 0.98

TILE_SAMPLES = 32_768
_BEATS_PER_CHUNK = 256


def _cluster_tile_beats(peaks: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Return, for each beat, the index of the first beat in its family.

    `peaks` must be sorted, and `shapes` must be mean-centred and normalized to unit length.
    """
    roots = np.arange(len(peaks))
    for start in range(0, len(peaks), _BEATS_PER_CHUNK):
        chunk = slice(start, start + _BEATS_PER_CHUNK)
        candidates = slice(
            np.searchsorted(peaks, peaks[start] - MAX_LINK_DISTANCE_SAMPLES), chunk.stop
        )
        in_range = (
            np.abs(peaks[chunk, None] - peaks[candidates]) <= MAX_LINK_DISTANCE_SAMPLES
        )
        left, right = np.nonzero(
            in_range & (shapes[chunk] @ shapes[candidates].T >= MIN_LINK_CORRELATION)
        )
        roots = merge_roots(roots, left + chunk.start, right + candidates.start)
    return roots


def _min_linked_ids(beats: Column) -> Column:
    """Return the minimum `first_id` in each beat's component, given one tile's sorted beats."""

    def compute_min_ids(tiles: pa.Array) -> pa.Array:
        offsets = list_offsets(tiles)
        flat_beats = tiles.flatten()
        peaks, ids = (
            flat_beats.field(name).to_numpy() for name in ("peak_no", "first_id")
        )
        shapes = to_matrix(flat_beats.field("cut"))
        shapes = shapes - shapes.mean(axis=1, keepdims=True)
        shapes /= np.linalg.norm(shapes, axis=1, keepdims=True)
        roots = np.concatenate(
            [
                lo + _cluster_tile_beats(peaks[lo:hi], shapes[lo:hi])
                for lo, hi in pairwise(offsets)
            ]
        )
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        return pa.ListArray.from_arrays(offsets, min_ids[roots])

    return F.arrow_udf(compute_min_ids, "array<bigint>")(beats)


def cluster_beats_by_shape(
    samples: DataFrame, annotations: DataFrame, tile: int = TILE_SAMPLES
) -> DataFrame:
    """Return `family_id` and `family_size` for each annotation with a full, non-constant window.

    `family_id` is the lowest annotation ID in the family. Annotations at the same position are
    clustered as one beat. Beats are first clustered within tiles of positions, each overlapping
    the last ten seconds of the previous tile; beats in the overlap then merge families across
    tiles. This avoids generating a row for every pair of beats.
    """
    unique_annotations = annotations.select(
        "annotation_id", "record_id", "peak_no"
    ).distinct()
    positions = unique_annotations.groupBy("record_id", "peak_no").agg(
        F.min("annotation_id").alias("first_id"), F.count("*").alias("marks")
    )
    primary_tile = floor_div(F.col("peak_no"), tile)
    covering_tiles = F.sequence(
        primary_tile, floor_div(F.col("peak_no") + MAX_LINK_DISTANCE_SAMPLES, tile)
    )
    tile_clusters = materialize(
        extract_windows(
            filter_finite_samples(samples), positions, "first_id", SEGMENT_SAMPLES // 2
        )
        .filter((F.array_size("cut") == SEGMENT_SAMPLES) & ~is_constant(F.col("cut")))
        .withColumn("tile_no", F.explode(covering_tiles))
        .groupBy("record_id", "tile_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(peak_no, first_id, marks, cut))) AS beats"
            )
        )
        .withColumn("root", _min_linked_ids(F.col("beats")))
        .selectExpr(
            "record_id",
            "tile_no",
            "inline(arrays_zip(beats.peak_no, beats.marks, root))",
        )
    )

    join_keys = ["record_id", "peak_no"]
    primary_beats = tile_clusters.filter(F.col("tile_no") == primary_tile)
    overlap_beats = tile_clusters.filter(F.col("tile_no") != primary_tile).selectExpr(
        *join_keys, "root AS b"
    )
    edges = (
        primary_beats.join(overlap_beats, join_keys)
        .selectExpr("record_id AS line", "tile_no AS cell", "root AS a", "b")
        .filter("a != b")
    )
    members = resolve_roots(
        primary_beats, connected_components(edges), spread_by="peak_no"
    )
    family_sizes = members.groupBy("root").agg(F.sum("marks").alias("family_size"))
    members_with_size = salted_join(
        members, family_sizes, ["root"], spread_by="peak_no"
    )
    return salted_join(
        unique_annotations, members_with_size, join_keys, spread_by="annotation_id"
    ).selectExpr("annotation_id", "record_id", "root AS family_id", "family_size")
