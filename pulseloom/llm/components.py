"""Connected components of an arbitrary graph, computed by iterative local contraction.

Each round co-locates a node's edges and replaces them with stars whose roots are chosen by a
per-round hash. Only edges between roots enter the next round, so the graph shrinks by a constant
factor each time. Any partitioning of the edges is correct, so Spark can split high-degree nodes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.batches import coalesce_arrays, mix64
from pulseloom.operators.components import resolve_roots, merge_roots
from pulseloom.operators.joins import join_lookup
from pulseloom.sources.scratch import as_table, materialize

EDGES_PER_TASK = 1_000_000
STAR_EDGE_SCHEMA = "node bigint, root bigint"


def contract_edges(
    edges: Iterable[np.ndarray], round_no: int = 0
) -> Iterator[pa.RecordBatch]:
    """Contract edges to `STAR_EDGE_SCHEMA` batches with the same connectivity, in bounded memory."""
    for pairs in coalesce_arrays(edges, EDGES_PER_TASK):
        ranks = mix64(pairs ^ round_no)
        _, first_indices, endpoints = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = pairs.ravel()[first_indices]
        roots = merge_roots(np.arange(len(nodes)), *endpoints.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, round_no: int = 0
) -> DataFrame:
    """Return each connected `node` with the `root` that identifies its component.

    `edges` has two bigint columns. Recursion stops once the remaining edges fit in a single task.
    """

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (np.column_stack(batch.columns) for batch in batches), round_no
        )

    edges = materialize(edges.toDF("a", "b").filter("a != b"))
    if edges.count() <= edges_per_task:
        return materialize(edges.coalesce(1).mapInArrow(to_stars, STAR_EDGE_SCHEMA))

    symmetric_edges = edges.union(edges.select("b", "a")).hint("rebalance", "a")
    stars = materialize(
        symmetric_edges.sortWithinPartitions("a").mapInArrow(to_stars, STAR_EDGE_SCHEMA)
    )
    min_roots = materialize(stars.groupBy("node").agg(F.min("root").alias("root")))
    root_pairs = join_lookup(
        stars.toDF("node", "other_root"), min_roots, ["node"], "other_root"
    )
    next_edges = as_table(root_pairs.select("root", "other_root").distinct(), "links")
    roots = connected_components(next_edges, edges_per_task, round_no + 1)
    return materialize(resolve_roots(min_roots, roots, "node").select("node", "root"))
