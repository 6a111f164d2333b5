"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most `d` bits, one of their `m` segments differs in at most
`d // m` bits (Norouzi, Punjani and Fleet, 2012). Each segment is therefore indexed in its own
table, the small Hamming ball around every key is probed, and the candidates are verified on all
64 bits. There are no false negatives. Identical fingerprints are deduplicated before matching, and
edges are emitted as star graphs rather than as all pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulseloom.llm.batches import concat_ranges, chunk_texts, slice_by_weight
from pulseloom.llm.components import (
    STAR_EDGE_SCHEMA,
    connected_components,
    contract_edges,
)
from pulseloom.llm.rows import KEY_COLUMNS, given_id, to_keyed_rows, from_keyed_rows
from pulseloom.llm.text import utf8_bytes
from pulseloom.operators.joins import join_lookup
from pulseloom.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLES_PER_STEP = 60_000
FINGERPRINTS_PER_TILE = 512
PAIRS_PER_STEP = 500_000


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash: the bits set in more than half of the text's shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a bigint.

    Each shingle is `shingle_words` words with ASCII letters lowercased; repeated shingles count
    every time. A shorter text forms a single shingle. Null and blank texts have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            compute_fingerprint(t, shingle_words)
            for chunk in chunk_texts(texts)
            for t in chunk
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    return simhash(utf8_bytes(text))


def _build_segment_tiles(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Index fingerprints by `segment` and `key`, splitting hot keys into tiles of bounded size."""
    width = BITS // n_segments
    keys = (
        F.shiftrightunsigned(F.shiftleft("fingerprint", width * index), BITS - width)
        for index in range(n_segments)
    )
    entries = fingerprints.select(
        "*", F.posexplode(F.array(*keys)).alias("segment", "key")
    )
    n_tiles = F.ceil(F.count("*") / FINGERPRINTS_PER_TILE).alias("n_tiles")
    hot_keys = materialize(
        entries.groupBy("segment", "key").agg(n_tiles).filter("n_tiles > 1")
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_tiles", F.lit(1))).alias(
        "tile"
    )
    return (
        join_lookup(entries, hot_keys, ["segment", "key"], "fingerprint", "left")
        .groupBy("segment", "key", tile)
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _match_tiles(tiles: DataFrame, width: int, radius: int) -> DataFrame:
    """Return one row per pair of tiles whose `width`-bit keys differ in at most `radius` bits."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]
    probes = (
        tiles.withColumn(
            "flip",
            F.expr(f"explode(array({', '.join(f'{mask}L' for mask in flip_masks)}))"),
        )
        .filter("key ^ flip <= key")
        .selectExpr(
            "segment", "key ^ flip AS key", "flip", "tile AS own_tile", "members AS own"
        )
    )
    return (
        probes.join(tiles, ["segment", "key"])
        .filter("flip != 0 OR own_tile < tile OR own_tile = tile AND size(members) > 1")
        .repartition("segment", "key", "flip", "own_tile", "tile")
        .select("own", "members")
    )


def _verify_candidate_pairs(
    tile_pairs: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each tile pair's unequal fingerprint pairs that are within `max_distance` bits."""
    left, right = (column.flatten().to_numpy() for column in tile_pairs.columns)
    n_left, n_right = (
        column.value_lengths().to_numpy().astype(int) for column in tile_pairs.columns
    )
    left_offsets = np.cumsum(n_left) - n_left
    right_offsets = np.cumsum(n_right) - n_right
    n_pairs = n_left * n_right
    for chunk in slice_by_weight(n_pairs, PAIRS_PER_STEP):
        row_idx = np.repeat(np.arange(chunk.start, chunk.stop), n_pairs[chunk])
        left_idx, right_idx = np.divmod(concat_ranges(n_pairs[chunk]), n_right[row_idx])
        a = left[left_offsets[row_idx] + left_idx]
        b = right[right_offsets[row_idx] + right_idx]
        is_match = (a != b) & (
            np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        )
        yield np.column_stack([a[is_match], b[is_match]])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, n_segments: int = 2
) -> DataFrame:
    """Return edges (`node`, `root`) between the distinct values of `fingerprint`.

    The edges have the same connected components as linking every pair within `max_distance` bits.

    Segment width should be about log2 of the number of fingerprints: two 32-bit segments keep
    accidental key collisions rare for up to billions of fingerprints.
    """
    if n_segments < 2 or BITS % n_segments:
        raise ValueError(f"segments must be at least 2 and divide {BITS}")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            pairs
            for batch in batches
            for pairs in _verify_candidate_pairs(batch, max_distance)
        )

    tiles = materialize(
        _build_segment_tiles(fingerprints.select("fingerprint"), n_segments)
    )
    tile_pairs = _match_tiles(tiles, BITS // n_segments, max_distance // n_segments)
    return tile_pairs.mapInArrow(verify_candidates, STAR_EDGE_SCHEMA)


def _assign_groups(
    rows: DataFrame, shingle_words: int, max_distance: int, n_segments: int
) -> DataFrame:
    """Return one row per document: `KEY_COLUMNS`, `fingerprint` and its group's `first` key."""
    doc_fingerprints = rows.select(
        *KEY_COLUMNS, fingerprint("text", shingle_words).alias("fingerprint")
    )
    doc_fingerprints = materialize(doc_fingerprints.distinct())
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY_COLUMNS)).alias("first"), F.count("*").alias("n_docs")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, n_segments)
    )
    duplicates = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("root IS NOT NULL OR n_docs > 1")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    canonical_keys = materialize(
        duplicates.groupBy("root").agg(F.min("first").alias("first"))
    )
    labels = join_lookup(
        duplicates.drop("first"), canonical_keys, ["root"], "fingerprint"
    ).drop("root")
    labelled = join_lookup(
        doc_fingerprints, materialize(labels), ["fingerprint"], "id", "left"
    )
    return labelled.withColumn("first", F.coalesce("first", F.struct(*KEY_COLUMNS)))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, n_segments: int = 2
) -> DataFrame:
    """Add a hex `fingerprint` and a `component_id`, the smallest id in each document's group.

    Fingerprints that differ in at most `max_distance` bits are linked, and groups are the resulting
    connected components. Null and empty texts have fingerprint 0 and are linked like any other.
    Long texts are hashed without truncation. See `rows` for the handling of null ids, ties,
    duplicate rows, other columns and empty tables.
    """
    rows = to_keyed_rows(docs)
    result_columns = {
        "fingerprint": F.format_string("%016x", "fingerprint"),
        "component_id": given_id(F.col("first.id")),
    }
    grouped = rows.join(
        _assign_groups(rows, shingle_words, max_distance, n_segments), KEY_COLUMNS
    )
    return from_keyed_rows(
        grouped.withColumns(result_columns), docs.columns, list(result_columns)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, n_segments: int = 2
) -> DataFrame:
    """Keep exactly one row of the first document in each group from `near_duplicate_groups`."""
    rows = to_keyed_rows(docs)
    groups = _assign_groups(rows, shingle_words, max_distance, n_segments)
    canonical_keys = groups.filter(F.col("first") == F.struct(*KEY_COLUMNS)).select(
        *KEY_COLUMNS
    )
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(F.to_json("rest"))
    )
    canonical_rows = rows.join(
        canonical_keys.hint("merge"), KEY_COLUMNS, "left_semi"
    ).withColumn("row_no", row_number)
    return from_keyed_rows(canonical_rows.filter("row_no = 1"), docs.columns, [])
