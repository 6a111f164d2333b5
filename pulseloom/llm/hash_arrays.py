"""Per-language lookup tables stored as sorted hash arrays, and their distribution to tasks.

The tables are broadcast if their combined size is small. Otherwise each language's texts are split
into slices, and each slice is cogrouped with its own copy of that language's table in a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.joins import join_lookup
from pulseloom.sources.scratch import materialize

BROADCAST_ENTRIES = 5_000_000
SLICE_BYTES = 128 * 2**20
PART_BITS = 8
CACHED_LANGUAGES = 256
# The five primes of XXH64, and the seed that Spark's `xxhash64` uses.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SEED = 42


def xxhash64(keys: np.ndarray) -> np.ndarray:
    """Hash each bigint key, matching Spark's `xxhash64`."""
    p1, p2, p3, p4, p5 = _PRIMES
    lane = keys.view(np.uint64) * p2
    state = (lane << 31 | lane >> 33) * p1 ^ (_SEED + p5 + 8)
    state = (state << 27 | state >> 37) * p1 + p4
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return (state ^ state >> 32).view(np.int64)


@dataclass(frozen=True)
class HashArray:
    """A lookup table for one language: the sorted `hashes` of its keys, and their `values`."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: Iterable[pa.RecordBatch]) -> "HashArray":
        """Build a lookup table from the `to_hash_arrays` rows of a single language."""
        rows = [row for part in parts for row in part.to_struct_array()]
        rows.sort(key=lambda row: row["part"].as_py())
        hashes = [
            np.empty(0, np.int64),
            *(row["hashes"].values.to_numpy() for row in rows),
        ]
        values = [
            np.empty(0, np.float32),
            *(row["values"].values.to_numpy() for row in rows),
        ]
        return cls(np.concatenate(hashes), np.concatenate(values))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up the value of each key, using `default` for missing keys."""
        if not len(self.hashes):
            return np.full(len(keys), default)
        key_hashes, inverse = np.unique(xxhash64(keys), return_inverse=True)
        positions = np.searchsorted(self.hashes, key_hashes).clip(
            max=len(self.hashes) - 1
        )
        return np.where(
            self.hashes[positions] == key_hashes, self.values[positions], default
        )[inverse]


def to_hash_arrays(entries: DataFrame) -> DataFrame:
    """Store rows of `language`, bigint `key` and `value` as sorted `hashes` with their `values`.

    Each language's arrays are partitioned by the leading hash bits, with one row per `part`.
    """
    hashed = entries.select(
        "language",
        F.xxhash64("key").alias("hash"),
        F.col("value").cast("float").alias("value"),
    ).withColumn("part", F.shiftright("hash", 64 - PART_BITS))
    return materialize(
        hashed.repartition("language", "part")
        .groupBy("language", "part")
        .agg(F.sort_array(F.collect_list(F.struct("hash", "value"))).alias("entries"))
        .selectExpr(
            "language", "part", "entries.hash AS hashes", "entries.value AS values"
        )
    )


def split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by its non-null `language` column."""
    for batch in batches:
        for language in batch["language"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _map_broadcast(
    texts: DataFrame, arrays: DataFrame, prepare: Callable, work: Callable, schema: str
) -> DataFrame:
    parts = split_by_language(arrays.toArrow().combine_chunks().to_batches())
    tables = {language: vars(HashArray.of([rows])) for language, rows in parts}
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(tables)

    def attach_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        cache = {}
        for language, batch in split_by_language(batches):
            if len(cache) > CACHED_LANGUAGES:
                cache.clear()
            if language not in cache:
                table = broadcast_tables.value.get(language)
                cache[language] = prepare(
                    HashArray(**table) if table else HashArray.of([])
                )
            yield language, cache[language], batch

    sorted_texts = texts.sortWithinPartitions("language", "id", "data")
    return sorted_texts.mapInArrow(lambda batches: work(attach_tables(batches)), schema)


def _map_shuffled(
    texts: DataFrame, arrays: DataFrame, prepare: Callable, work: Callable, schema: str
) -> DataFrame:
    def process_slice(texts: pa.Table, parts: pa.Table) -> pa.Table:
        prepared = prepare(HashArray.of(parts.to_batches()))
        batches = split_by_language(texts.drop_columns("slice_no").to_batches())
        results = list(work((language, prepared, batch) for language, batch in batches))
        return pa.Table.from_batches(results) if results else pa.table({})

    n_slices = (F.floor(F.sum(F.length("data")) / SLICE_BYTES) + 1).alias("n_slices")
    slice_counts = materialize(texts.groupBy("language").agg(n_slices))
    salted_texts = join_lookup(texts, slice_counts, ["language"], "id").select(
        *texts.columns,
        F.pmod(F.xxhash64("id", "data"), F.col("n_slices")).alias("slice_no"),
    )
    replicated_arrays = arrays.join(slice_counts, "language").select(
        *(F.col(name).alias(name) for name in arrays.columns),
        F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice_no"),
    )
    keys = ("language", "slice_no")
    sorted_texts = salted_texts.repartition(*keys).sortWithinPartitions(
        *keys, "id", "data"
    )
    return (
        sorted_texts.groupBy(*keys)
        .cogroup(replicated_arrays.groupBy(*keys))
        .applyInArrow(process_slice, schema)
    )


def map_with_arrays(
    texts: DataFrame, arrays: DataFrame, prepare: Callable, work: Callable, schema: str
) -> DataFrame:
    """Like `mapInArrow`, but `work` receives (language, `prepare(hash_array)`, batch) tuples.

    `texts` has `id`, `language` and binary `data` columns; `arrays` comes from `to_hash_arrays`.
    A language without arrays gets an empty `HashArray`. Texts are sorted within each task so that
    batching is deterministic across task retries.
    """
    n_entries = arrays.agg(F.sum(F.size("hashes"))).first()[0] or 0
    strategy = _map_broadcast if n_entries <= BROADCAST_ENTRIES else _map_shuffled
    return strategy(texts, arrays, prepare, work, schema)
