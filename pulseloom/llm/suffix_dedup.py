"""Exact substring deduplication: remove passages seen earlier in a corpus, using a suffix array.

The suffix array is built by a distributed merge sort that tracks longest common prefixes (LCPs).
Each task sorts its suffixes in bounded runs (`suffix_runs`), which are front-coded, partitioned
into buckets by their leading bytes and shuffled. Each bucket merges its runs with a `loser_tree`,
producing its part of the suffix array along with the LCPs. Equal passages are then adjacent.
Hashes are used only to select and partition suffixes; every match is verified on the actual bytes.

A run is never split into more than `FAN_OUT` parts. With more buckets than that, the sort uses
multiple stages: runs are shuffled to ranges of buckets, merged there, and split again more finely.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from pulseloom.llm.batches import coalesce_arrays
from pulseloom.llm.loser_tree import Entry
from pulseloom.llm.rows import KEY_COLUMNS, to_keyed_rows, from_keyed_rows
from pulseloom.llm.suffix_runs import (
    BUCKET_BYTES,
    LOCATION_DTYPE,
    RUN_PARTS,
    FrontCodedRun,
    MergedRuns,
    TextChunk,
    WindowSpec,
    content_keys,
    covered_bytes,
    front_encode,
    sort_run,
)
from pulseloom.llm.text import utf8_bytes
from pulseloom.operators.joins import get_shuffle_partitions
from pulseloom.session import unless_set
from pulseloom.sources.scratch import materialize

STRETCH_BYTES = 2**16
RUN_BYTES = 20 * 2**20
FAN_OUT = 256
TEXT_BYTES_PER_BUCKET = 24 * 2**20
PLANNING_STRIDE = 64
SPANS_PER_BATCH = 100_000

# Once the spans are materialized to shared storage, Spark can delete the runs' shuffle files
# before the texts are shuffled.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_SPAN = np.dtype([*LOCATION_DTYPE.descr, ("end", "<i4")])
_EXCHANGED = pa.schema(
    [("bucket", pa.int32()), *((n, pa.binary()) for n in (*RUN_PARTS, "spans"))]
)
_Span = tuple[int, int, int, int]


def _chunk_texts(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[list[TextChunk]]:
    """Yield small lists of text chunks, overlapping so that every window fits within one chunk."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for *key, text in zip(
            *(batch[name].to_pylist() for name in KEY_COLUMNS), batch["data"]
        ):
            data = text.as_py()
            for start in range(0, len(data) - length + 1, STRETCH_BYTES):
                chunks.append(
                    (*key, start, data[start : start + STRETCH_BYTES + length - 1])
                )
                buffered_bytes += len(chunks[-1][3])
                if buffered_bytes >= STRETCH_BYTES:
                    yield chunks
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge those that are adjacent or overlap within a document."""
    spans = spans[np.lexsort([spans[name] for name in reversed(LOCATION_DTYPE.names)])]
    # Offset each document past the previous one so that a single running maximum covers them all.
    doc_offsets = (
        np.cumsum(np.append(False, spans[KEY_COLUMNS][1:] != spans[KEY_COLUMNS][:-1]))
        << 32
    )
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        np.append(True, (doc_offsets + spans["start"])[1:] > running_max_end[:-1])
    )
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def _find_hot_seed_cells(
    texts: DataFrame, windows: WindowSpec, bytes_per_bucket: float
) -> np.ndarray:
    """Return the cells whose seeds occur in enough distinct contexts to skew a bucket.

    Like the splitters of a sample sort, these are estimated from a sample (one in `PLANNING_STRIDE`
    documents) and affect only load balancing, not the result. At most `SEED_CELLS` are returned.
    """

    def hash_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _chunk_texts(batches, windows.length):
            records = windows.records(chunks, 1, np.empty(0, np.uint64))
            hashes = np.fromiter(
                map(xxh32_intdigest, content_keys(records).tolist()), int
            )
            yield pa.record_batch(
                {"cell": records["cell"].astype(int), "context": hashes}
            )

    records_per_bucket = 2 * bytes_per_bucket / (windows.length - windows.seed + 2)
    hot_cells = (
        texts.filter(F.pmod(F.xxhash64(*KEY_COLUMNS), PLANNING_STRIDE) == 0)
        .mapInArrow(hash_contexts, "cell bigint, context bigint")
        .groupBy("cell")
        .agg(F.count_distinct("context").alias("n_contexts"))
        .filter(F.col("n_contexts") > max(16, records_per_bucket / PLANNING_STRIDE / 2))
    )
    return np.sort(
        hot_cells.select("cell").toArrow()["cell"].to_numpy().astype(np.uint64)
    )


def _read_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[MergedRuns, list[dict]]]:
    """For each bucket in a partition, yield its merged runs and its rows of already found spans."""
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for _, bucket_rows in groupby(rows, itemgetter("bucket")):
        runs, span_rows = [], []
        for row in bucket_rows:
            if row["spans"] is None:
                runs.append(FrontCodedRun(row[name] for name in RUN_PARTS))
            else:
                span_rows.append(row)
        yield MergedRuns(runs), span_rows


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle of runs, routing each suffix to the range of `span` buckets containing its own."""

    windows: WindowSpec
    buckets: int
    span: int

    @property
    def run_length(self) -> int:
        """The number of suffixes per sorted run."""
        return RUN_BYTES // self.windows.record.itemsize

    def send_texts(
        self, hot_cells: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator:
        """Extract suffixes from a partition's texts and emit them as sorted runs."""
        chunk_lists = _chunk_texts(batches, self.windows.length)
        record_arrays = (
            self.windows.records(chunks, self.buckets, hot_cells)
            for chunks in chunk_lists
        )
        return map(self._send, coalesce_arrays(record_arrays, self.run_length))

    def send_on(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the partial runs from the previous stage and emit them as longer runs."""
        for merged_runs, span_rows in _read_buckets(batches):
            yield pa.RecordBatch.from_pylist(span_rows, _EXCHANGED)
            for suffixes in batched(
                map(merged_runs.complete, merged_runs), self.run_length
            ):
                yield self._send(self.windows.pack(suffixes))

    def _send(self, records: np.ndarray) -> pa.RecordBatch:
        """Sort and encode one run. Duplicates within it are resolved here and emitted as spans."""
        run, duplicates = sort_run(records)
        salt = hash(run["place"].item(0))
        rows = [
            dict(
                zip(RUN_PARTS, parts),
                bucket=first_bucket
                + salt % min(self.span, self.buckets - first_bucket),
            )
            for first_bucket, parts in front_encode(run, self.span)
        ]
        if len(duplicates):
            spans = np.empty(len(duplicates), _SPAN)
            spans[list(LOCATION_DTYPE.names)] = duplicates["place"]
            spans["end"] = spans["start"] + covered_bytes(duplicates)
            rows.append(
                {"bucket": salt % self.buckets, "spans": _merge_spans(spans).tobytes()}
            )
        return pa.RecordBatch.from_pylist(rows, _EXCHANGED)


def _duplicate_window_spans(
    records: list[tuple[tuple, bytes]], length: int
) -> Iterator[_Span]:
    """Yield the spans of windows that also occur in an earlier record.

    `records` are (location, bytes) pairs that share the same seed.
    """
    records = sorted(set(records))
    all_identical = all(data == records[0][1] for _, data in records)
    seen_records, seen_windows = set(), set()
    for (id_, variant, start), data in records:
        if data in seen_records:
            yield id_, variant, start, start + len(data)
        elif not all_identical:
            record_windows = [
                data[offset : offset + length]
                for offset in range(len(data) - length + 1)
            ]
            if not seen_windows.isdisjoint(record_windows):
                # Every window of a record contains its seed, so any subset forms a contiguous span.
                match_offsets = [
                    offset
                    for offset, window in enumerate(record_windows)
                    if window in seen_windows
                ]
                yield id_, variant, start + match_offsets[0], start + match_offsets[
                    -1
                ] + length
            seen_windows.update(record_windows)
        seen_records.add(data)


def _group_by_seed(merged_runs: MergedRuns, seed: int) -> Iterator[list[Entry]]:
    """Yield each group of two or more consecutive suffixes that start with the same seed."""
    group, min_lcp = [], BUCKET_BYTES + seed
    for entry in merged_runs:
        if entry[0] >= min_lcp:
            group.append(entry)
        else:
            if len(group) > 1:
                yield group
            group = [entry]
    if len(group) > 1:
        yield group


def _find_bucket_spans(
    merged_runs: MergedRuns, span_rows: list[dict], windows: WindowSpec
) -> Iterator[_Span]:
    for row in span_rows:
        yield from np.frombuffer(row["spans"], _SPAN).tolist()
    for group in _group_by_seed(merged_runs, windows.seed):
        suffixes = map(merged_runs.complete, group)
        records = [
            (location, left_context + suffix[BUCKET_BYTES:])
            for location, left_context, suffix in suffixes
        ]
        yield from _duplicate_window_spans(records, windows.length)


def _find_spans(
    windows: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for merged_runs, span_rows in _read_buckets(batches):
        for span_batch in batched(
            _find_bucket_spans(merged_runs, span_rows, windows), SPANS_PER_BATCH
        ):
            spans = _merge_spans(np.array(list(span_batch), _SPAN))
            yield pa.record_batch({name: spans[name].copy() for name in _SPAN.names})


def find_duplicate_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return possibly overlapping spans (`KEY_COLUMNS`, `start`, `end`); see `dedup_substrings`."""

    def shuffle_runs(df: DataFrame, emit_runs: Callable) -> DataFrame:
        schema = ", ".join(
            ["bucket int", *(f"{name} binary" for name in _EXCHANGED.names[1:])]
        )
        shuffled = df.mapInArrow(emit_runs, schema).repartitionById(
            n_partitions, F.col("bucket") % n_partitions
        )
        return shuffled.sortWithinPartitions("bucket", "places")

    windows = WindowSpec(min_bytes)
    n_partitions = get_shuffle_partitions(docs)
    texts = to_keyed_rows(docs).select(*KEY_COLUMNS, utf8_bytes("text").alias("data"))
    n_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    n_buckets = n_partitions * (n_bytes // (n_partitions * TEXT_BYTES_PER_BUCKET) + 1)
    hot_cells = _find_hot_seed_cells(texts, windows, n_bytes / n_buckets)

    stage = _ShuffleStage(windows, n_buckets, span=1)
    while stage.span * FAN_OUT < n_buckets:
        stage = replace(stage, span=stage.span * FAN_OUT)
    # Sort each partition into a deterministic order so that a retried task produces the same runs.
    runs = shuffle_runs(
        texts.sortWithinPartitions(*KEY_COLUMNS), partial(stage.send_texts, hot_cells)
    )
    while stage.span > 1:
        stage = replace(stage, span=stage.span // FAN_OUT)
        runs = shuffle_runs(runs, stage.send_on)
    span_schema = "id bigint, variant bigint, start int, end int"
    return runs.mapInArrow(partial(_find_spans, windows), span_schema)


def _remove_spans(data: bytes, spans: list[dict]) -> dict:
    """Merge sorted spans and remove them from a text."""
    removed = spans[:1]
    for span in spans:
        if span["start"] > removed[-1]["end"]:
            removed.append(span)
        removed[-1]["end"] = max(removed[-1]["end"], span["end"])
    starts = [0, *(s["end"] for s in removed)]
    ends = [*(s["start"] for s in removed), len(data)]
    return {
        "kept": b"".join(data[start:end] for start, end in zip(starts, ends)),
        "removed": removed,
    }


def dedup_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier.

    "Earlier" means in an earlier document, or at an earlier offset in the same one. Overlapping
    occurrences count, matches never cross document boundaries, and all matches are evaluated on
    the original input. Adds `n_bytes` (the original size), the maximal `removed` spans (`start`,
    `end`) as UTF-8 byte offsets, and the `kept` bytes. `text` is replaced by those bytes, with
    U+FFFD wherever a span splits a character.

    A null text is treated as empty and stays null; a text shorter than `min_bytes` is unchanged.
    Long texts are sorted in overlapping chunks. Duplicate rows are the same document, so they do
    not count as earlier occurrences of each other. See `rows` for the handling of null ids, ties,
    other columns and empty tables.
    """
    removed_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: int, end: int>>>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            _remove_spans(t.as_py(), s.as_py()) if s.is_valid else {}
            for t, s in zip(texts, spans)
        )
        return pa.array(
            results, pa.struct({"kept": pa.binary(), "removed": removed_type})
        )

    with unless_set(docs.sparkSession, _RELEASE_SHUFFLES):
        spans = materialize(
            find_duplicate_spans(docs, min_bytes)
            .repartition(*KEY_COLUMNS)
            .groupBy(*KEY_COLUMNS)
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        )
    affected_text = F.when(F.col("spans").isNotNull(), utf8_bytes("text"))
    rows = (
        to_keyed_rows(docs)
        .join(spans, KEY_COLUMNS, "left")
        .withColumn("cut", remove_spans_udf(affected_text, "spans"))
    )
    kept_bytes = F.coalesce("cut.kept", utf8_bytes("text"))
    deduplicated = rows.select(
        "rest",
        F.when(
            F.col("text").isNotNull(), F.make_valid_utf8(kept_bytes.cast("string"))
        ).alias("text"),
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        F.coalesce("cut.removed", F.array()).alias("removed"),
        kept_bytes.alias("kept"),
    )
    return from_keyed_rows(deduplicated, docs.columns, ["n_bytes", "removed", "kept"])
