"""Approximate nearest neighbour search over beats using a hierarchical k-means tree.

Each beat is a member of one cell and also probes a few other nearby cells (rows marked `away`).
Cells are split until none is oversized; each beat is then compared with the members of the cells
it probes. The work per beat is bounded, and the full set of centroids need not fit on one machine.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pulseloom.functions.batches import from_matrix, to_matrix
from pulseloom.operators.joins import join_lookup
from pulseloom.sources.scratch import as_table, materialize

MEMBERS_PER_CELL = 500
VISITED_CELLS = 4

# A cell larger than _CROWDING times its target size is split into about _MAX_CHILDREN cells at most.
_CROWDING = 4
_MAX_CHILDREN = 1_024
_SAMPLE_PER_CHILD = 24
_LLOYD_STEPS = 5
_NUDGE = 1e-3
_VISITS_PER_TASK = 20_000
_DISTANCES_AT_ONCE = 200_000


def _find_k_nearest(
    points: np.ndarray, targets: np.ndarray, count: int, ranked_as: type = np.float64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of and exact distances to each point's `count` nearest targets.

    Candidates are ranked by a matrix product computed in the dtype `ranked_as`.
    """
    count = min(count, len(targets))
    chunk_size = _DISTANCES_AT_ONCE // len(targets) + 1
    origin = targets.mean(axis=0)
    centred_points, centred_targets = (
        (x - origin).astype(ranked_as) for x in (points, targets)
    )
    half_sq_norms = np.vecdot(centred_targets, centred_targets) / 2
    indices = np.empty((len(points), count), np.int32)
    distances = np.empty((len(points), count))
    for start in range(0, len(points), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = centred_points[chunk] @ centred_targets.T
        scores -= half_sq_norms
        for rank in range(count):
            indices[chunk, rank] = best = scores.argmax(axis=1)
            scores[np.arange(len(best)), best] = -np.inf
        deltas = points[chunk, None] - targets[indices[chunk]]
        distances[chunk] = np.sqrt(np.vecdot(deltas, deltas))
    return indices, distances


def _places(probes: pa.Table) -> np.ndarray:
    """Append two jitter coordinates from the `lot` hash so cells of duplicates can be split."""
    jitter = probes["lot"].to_numpy().view(np.uint32).reshape(-1, 2) * (_NUDGE / 2**32)
    return np.hstack([to_matrix(probes["vector"].combine_chunks()), jitter])


def _fit_child_centroids(sample: pa.Table, min_members: int) -> pa.Table:
    """Fit k-means centroids to split a cell, keeping those with at least `min_members` points."""
    points = _places(sample.sort_by("lot"))
    centroids = points[:: max(len(points) // sample["children"][0].as_py(), 1)]
    for _ in range(_LLOYD_STEPS):
        assignments = _find_k_nearest(points, centroids, 1)[0].ravel()
        _, starts, sizes = np.unique(
            np.sort(assignments), return_index=True, return_counts=True
        )
        centroids = (
            np.add.reduceat(points[np.argsort(assignments)], starts) / sizes[:, None]
        )
    cluster_ids, sizes = np.unique(
        _find_k_nearest(points, centroids, 1)[0], return_counts=True
    )
    centroids = centroids[cluster_ids[sizes >= min_members]]
    if len(centroids) < 2:
        # Nearly all members are duplicates, so bisect the cell along a jitter coordinate.
        centroids = np.tile(np.median(points, axis=0), (2, 1))
        centroids[:, -1] += [-_NUDGE, _NUDGE]
    cell = sample.select(["cell", "shares"]).slice(0, 1)
    return cell.append_column("centres", from_matrix(centroids.reshape(1, -1)))


def _group_by_salt(df: DataFrame) -> GroupedData:
    return df.withColumn("share", F.pmod("lot", "shares")).groupBy("cell", "share")


def _replicate_and_group_by_salt(df: DataFrame) -> GroupedData:
    salts = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    return df.withColumn("share", salts).groupBy("cell", "share")


def _with_cell_sizes(probes: DataFrame) -> tuple[DataFrame, int]:
    """Add each cell's size (`members`) and salt count (`shares`), and a per-row hash (`lot`).

    Also return the size of the largest cell.
    """
    cell_sizes = materialize(
        probes.groupBy("cell").agg(
            F.count_if(~F.col("away")).alias("members"),
            F.ceil(F.count("*") / _VISITS_PER_TASK).alias("shares"),
        )
    )
    with_sizes = join_lookup(probes, cell_sizes, ["cell"], spread_by="beat_id")
    largest_size = cell_sizes.agg(F.max("members")).first()[0] or 0
    return with_sizes.withColumn("lot", F.xxhash64("beat_id", "cell")), largest_size


def _split_cells(
    oversized: DataFrame, cell_size: int, num_probes: int, min_members: int
) -> DataFrame:
    """Split cells, routing members to `num_probes` nearest children and non-members to just one."""

    def assign_children(probes: pa.Table, cell_centroids: pa.Table) -> pa.Table:
        if not len(probes):
            return pa.table({})
        points = _places(probes)
        centroids = (
            cell_centroids["centres"][0].values.to_numpy().reshape(-1, points.shape[1])
        )
        children = from_matrix(_find_k_nearest(points, centroids, num_probes)[0])
        projected = probes.select(["beat_id", "vector", "away", "cell"])
        return projected.append_column("children", children)

    samples_per_child = max(_SAMPLE_PER_CHILD, 4 * min_members)
    child_centroids = (
        oversized.withColumn(
            "children", F.expr(f"least(members div {cell_size}, {_MAX_CHILDREN})")
        )
        .filter(f"NOT away AND pmod(lot, members) < children * {samples_per_child}")
        .groupBy("cell")
        .applyInArrow(
            lambda sample: _fit_child_centroids(sample, min_members),
            "cell bigint, shares bigint, centres array<double>",
        )
    )
    schema = "beat_id bigint, vector array<double>, away boolean, cell bigint, children array<int>"
    assigned = (
        _group_by_salt(oversized)
        .cogroup(_replicate_and_group_by_salt(child_centroids))
        .applyInArrow(assign_children, schema)
    )
    return (
        as_table(assigned, "cells")
        .selectExpr("*", "posexplode(children) AS (nearer, child)")
        .filter("nearer = 0 OR NOT away")
        .selectExpr(
            "beat_id",
            "vector",
            "away OR nearer > 0 AS away",
            "xxhash64(cell, child) cell",
        )
    )


def _assign_leaf_cells(
    points: DataFrame, cell_size: int, num_probes: int, min_members: int
) -> DataFrame:
    """Split cells until none is oversized. Rows already in a leaf cell are never reassigned."""
    split_threshold = _CROWDING * cell_size
    leaf_dfs = []
    largest_size = points.count()
    probes = points.selectExpr(
        "beat_id",
        "vector",
        "false AS away",
        "0L AS cell",
        f"{largest_size}L AS members",
        f"{largest_size // _VISITS_PER_TASK + 1}L AS shares",
        "xxhash64(beat_id) AS lot",
    )
    while largest_size > split_threshold:
        oversized = probes.filter(F.col("members") > split_threshold)
        probes, largest_size = _with_cell_sizes(
            _split_cells(oversized, cell_size, num_probes, min_members)
        )
        leaf_dfs.append(probes.filter(F.col("members") <= split_threshold))
    return reduce(DataFrame.union, leaf_dfs or [probes]).drop("members")


def find_nearest_neighbours(
    points: DataFrame,
    count: int = 5,
    cell_size: int = MEMBERS_PER_CELL,
    num_probes: int = VISITED_CELLS,
) -> DataFrame:
    """Return `count` approximate nearest neighbours of each `beat_id`, with exact distances.

    Each `vector` must be finite. Raising `num_probes` improves recall at a proportional cost.
    """

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries):
            return pa.table({})
        vectors = (
            to_matrix(table["vector"].combine_chunks())
            for table in (queries, candidates)
        )
        indices, distances = _find_k_nearest(*vectors, count + 1, ranked_as=np.float32)
        return pa.table(
            {
                "beat_id": queries["beat_id"],
                "distance": from_matrix(distances),
                "neighbour_id": from_matrix(candidates["beat_id"].to_numpy()[indices]),
            }
        )

    probes = _assign_leaf_cells(
        points, max(cell_size, 4 * (count + 1)), num_probes, count + 1
    )
    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    members = probes.filter("NOT away").toDF(*probes.columns)
    exclude_self_sql = (
        "filter(flatten(collect_list(found)), near -> near.neighbour_id != beat_id)"
    )
    return (
        _group_by_salt(probes)
        .cogroup(_replicate_and_group_by_salt(members))
        .applyInArrow(
            search_cell,
            "beat_id bigint, distance array<double>, neighbour_id array<bigint>",
        )
        .withColumn("found", F.arrays_zip("distance", "neighbour_id"))
        .groupBy("beat_id")
        .agg(F.slice(F.sort_array(F.expr(exclude_self_sql)), 1, count).alias("nearest"))
        .selectExpr("beat_id", "posexplode(nearest) AS (closer, near)")
        .selectExpr(
            "beat_id",
            "closer + 1 AS neighbour_rank",
            "near.neighbour_id",
            "near.distance",
        )
    )
