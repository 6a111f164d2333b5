"""Connected components of a graph whose edges lie along a line, such as beats in a recording.

Edges are merged locally within spans of adjacent cells, and only edges that connect two spans are
passed to the next level of wider spans. A chain of a million cells takes three levels, whereas
label propagation would take a million iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.joins import join_lookup
from pulseloom.sources.scratch import materialize

CELLS_PER_SPAN = 256


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of `left` and `right`; `roots` holds the lowest index in each element's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _find_span_roots(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    roots = nodes[merge_roots(np.arange(len(nodes)), *endpoints)]
    key_columns = {
        name: pa.repeat(links[name][0], len(nodes)) for name in ("line", "cell")
    }
    return pa.table({**key_columns, "node": nodes, "root": roots})


def connected_components(links: DataFrame, span: int = CELLS_PER_SPAN) -> DataFrame:
    """Return each `node` in `links` with the lowest node ID of its component as `root`.

    `links` is an edge list with bigint columns: the endpoints `a` and `b`, the `line` both lie on,
    and the edge's `cell` along that line. Each cell must hold a bounded number of edges, and each
    node must appear in only a few cells.
    """
    local_components = materialize(
        links.withColumn("cell", F.expr(f"cell div {span}"))
        .groupBy("line", "cell")
        .applyInArrow(
            _find_span_roots, "line bigint, cell bigint, node bigint, root bigint"
        )
        .groupBy("line", "node")
        .agg(F.min("cell").alias("cell"), F.collect_set("root").alias("roots"))
        .withColumn("root", F.array_min("roots"))
    )
    cross_span_edges = local_components.selectExpr(
        "line", "cell", "root AS a", "explode(roots) AS b"
    ).filter("a != b")
    if cross_span_edges.isEmpty():
        return local_components.select("node", "root")
    return resolve_roots(
        local_components, connected_components(cross_span_edges, span), "node"
    ).select("node", "root")


def resolve_roots(df: DataFrame, components: DataFrame, spread_by: str) -> DataFrame:
    """Replace each `root` with its own root in `components`, leaving unmatched values unchanged."""
    root_lookup = materialize(components.selectExpr("node AS root", "root AS onward"))
    joined = join_lookup(df, root_lookup, ["root"], spread_by, "left")
    return joined.withColumn("root", F.coalesce("onward", "root")).drop("onward")
