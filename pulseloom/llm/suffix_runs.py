"""Sparse suffix records and front-coded sorted runs.

A *window* is any `length`-byte substring of a text. Its *anchor* (minimizer position) is the
position of the *seed*, a short substring, with the lowest hash. The anchor depends only on the
window's bytes, so identical windows have the same anchor offset and adjacent windows usually share
an anchor. It is therefore enough to sort the suffixes that start at anchors. Each suffix is
truncated at the end of its last window and stores, in `before`, the preceding bytes back to the
start of its first window. Every window belongs to exactly one such record, and identical windows
belong to records whose suffixes start with the same seed. Each suffix is prefixed with its bucket
ID so that a single sort order works for both partitioning and merging.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from pulseloom.llm.batches import combine_hashes, concat_ranges, mix64
from pulseloom.llm.loser_tree import Entry, merge_runs

MAX_SEED_BYTES = 24
BUCKET_BYTES = 4
SEED_CELLS = 2**22
LOCATION_DTYPE = np.dtype([("id", "<i8"), ("variant", "<i8"), ("start", "<i4")])
RUN_PARTS = ("sizes", "places", "tails", "befores")

# The document's `rows.KEY_COLUMNS`, the chunk's start offset in the text, and the chunk's bytes.
TextChunk = tuple[int, int, int, bytes]
# The first window's location (`LOCATION_DTYPE`), the bytes from there to the suffix, and the suffix.
Suffix = tuple[tuple[int, int, int], bytes, bytes]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    rows = sliding_window_view(data, width)[starts]
    rows *= np.arange(width, dtype=np.uint16) < sizes.astype(np.uint16)[:, None]
    return rows


@dataclass(frozen=True)
class WindowSpec:
    """Defines the window `length` and how texts are split into suffix records covering all windows."""

    length: int

    def __post_init__(self):
        if not 8 <= self.length <= 1024:
            raise ValueError("windows must have from 8 to 1024 bytes")

    @property
    def seed(self) -> int:
        """Seed length in bytes. Seeds are hashed in 8-byte words."""
        return min(MAX_SEED_BYTES, max(8, self.length // 32 * 8))

    @property
    def record(self) -> np.dtype:
        """Suffix record dtype. The bytes preceding `place` sort by bucket, then by suffix."""
        return np.dtype(
            [
                ("suffix", "u1", (BUCKET_BYTES + self.length,)),
                ("suffix_size", "u1", (2,)),
                ("before", "u1", (self.length - self.seed,)),
                ("before_size", "<u2"),
                ("place", LOCATION_DTYPE),
                ("cell", "<u4"),
            ]
        )

    def records(
        self, chunks: Sequence[TextChunk], num_buckets: int, hot_cells: np.ndarray
    ) -> np.ndarray:
        """Build the suffix records for text chunks, each of which must hold at least one window.

        Records are bucketed by seed. If the seed's cell is in the sorted `hot_cells`, each window
        becomes its own full-length suffix instead and is bucketed by a hash of all its bytes.
        """
        text = b"".join(chunk[3] for chunk in chunks) + bytes(self.length)
        data = np.frombuffer(text, np.uint8)
        words = np.ndarray(len(text) - 7, "<u8", text, strides=1).copy()
        seed_hashes = mix64(
            combine_hashes(*sliding_window_view(words, self.seed - 7).T[::8])
        )
        rank_keys = seed_hashes >> 32 << 32 | np.arange(
            len(seed_hashes), dtype=np.uint64
        )

        sizes = np.array([len(chunk[3]) for chunk in chunks])
        offsets = np.cumsum(sizes) - sizes
        n_windows = sizes - self.length + 1
        starts = np.repeat(offsets, n_windows) + concat_ranges(n_windows)
        anchors = _sliding_min(rank_keys, self.length - self.seed + 1)[starts].astype(
            np.int32
        )
        is_new_anchor = np.diff(anchors, prepend=-1) != 0
        is_hot = np.isin(seed_hashes[anchors[is_new_anchor]] % SEED_CELLS, hot_cells)
        is_standalone = np.repeat(
            is_hot, np.diff(np.flatnonzero(is_new_anchor), append=len(is_new_anchor))
        )

        first_window = np.flatnonzero(is_new_anchor | is_standalone)
        start, is_standalone = starts[first_window], is_standalone[first_window]
        end = start + np.diff(first_window, append=len(starts)) - 1 + self.length
        anchor = np.where(is_standalone, start, anchors[first_window])
        bucket_keys = seed_hashes[anchor]
        word_offsets = [*range(0, self.length - 8, 8), self.length - 8]
        bucket_keys[is_standalone] = combine_hashes(
            *(words[start[is_standalone] + offset] for offset in word_offsets)
        )

        records = np.empty(len(first_window), self.record)
        records["suffix"][:, :BUCKET_BYTES] = _to_big_endian(
            mix64(bucket_keys) % num_buckets, BUCKET_BYTES
        )
        records["suffix"][:, BUCKET_BYTES:] = _padded_rows(
            data, anchor, end - anchor, self.length
        )
        records["suffix_size"] = _to_big_endian(BUCKET_BYTES + end - anchor, 2)
        records["before"] = _padded_rows(
            data, start, anchor - start, self.length - self.seed
        )
        records["before_size"] = anchor - start
        records["cell"] = seed_hashes[anchors[first_window]] % SEED_CELLS
        chunk_idx = np.searchsorted(offsets, start, side="right") - 1
        records["place"] = np.array([chunk[:3] for chunk in chunks], LOCATION_DTYPE)[
            chunk_idx
        ]
        records["place"]["start"] += start - offsets[chunk_idx]
        return records

    def pack(self, suffixes: Sequence[Suffix]) -> np.ndarray:
        """Pack decoded suffixes back into a record array."""
        locations, left_contexts, suffix_bytes = zip(*suffixes)
        records = np.zeros(len(suffixes), self.record)
        for name, values in (("suffix", suffix_bytes), ("before", left_contexts)):
            if width := records[name].shape[1]:
                records[name] = np.array(values, f"S{width}")[:, None].view(np.uint8)
        records["suffix_size"] = _to_big_endian(
            np.fromiter(map(len, suffix_bytes), int), 2
        )
        records["before_size"] = np.fromiter(map(len, left_contexts), int)
        records["place"] = np.array(list(locations), LOCATION_DTYPE)
        return records


def _to_big_endian(numbers: np.ndarray, width: int) -> np.ndarray:
    return numbers.astype(f">u{width}")[:, None].view(np.uint8)


def _from_big_endian(big_endian: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(big_endian)
        .view(f">u{big_endian.shape[1]}")
        .ravel()
        .astype(int)
    )


def content_keys(records: np.ndarray) -> np.ndarray:
    """Return each record's bytes preceding `place` as a key for sorting and comparison."""
    width = records.dtype.fields["place"][1]
    return np.ndarray(len(records), f"S{width}", records, strides=records.itemsize)


def sort_run(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate records; return the first occurrences and the later duplicates."""
    locations = records["place"]
    records = records.take(
        np.lexsort([locations[name] for name in reversed(LOCATION_DTYPE.names)])
    )
    records = records.take(np.argsort(content_keys(records), kind="stable"))
    keys, locations = content_keys(records), records["place"]
    is_first = np.append(True, keys[1:] != keys[:-1])
    is_duplicate = locations != locations[is_first][np.cumsum(is_first) - 1]
    return records.compress(is_first), records.compress(is_duplicate)


def covered_bytes(records: np.ndarray) -> np.ndarray:
    """Return the number of bytes covered by each record's windows."""
    return (
        _from_big_endian(records["suffix_size"]) - BUCKET_BYTES + records["before_size"]
    )


def bucket_ids(records: np.ndarray) -> np.ndarray:
    """Return the bucket ID of each record."""
    return _from_big_endian(records["suffix"][:, :BUCKET_BYTES])


def front_encode(
    run: np.ndarray, buckets_per_range: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Split a sorted run into bucket ranges; yield each range's first bucket ID and `RUN_PARTS`.

    Each suffix is stored without the prefix it shares with the previous suffix.
    """
    suffixes = run["suffix"]
    sizes = _from_big_endian(run["suffix_size"])
    range_ids = bucket_ids(run) // buckets_per_range * buckets_per_range
    mismatches = np.ones((len(run), suffixes.shape[1] + 1), bool)
    mismatches[1:, :-1] = suffixes[1:] != suffixes[:-1]
    prefix_sizes = np.minimum(
        mismatches.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1))
    )
    range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    prefix_sizes[range_starts] = 0

    all_sizes = np.array([prefix_sizes, sizes, run["before_size"]], np.uint16)
    positions = np.arange(suffixes.shape[1], dtype=np.uint16)
    compress = zstandard.ZstdCompressor().compress
    for rows in map(slice, range_starts, [*range_starts[1:], len(run)]):
        prefix_size, size, before_size = all_sizes[:, rows, None]
        left_contexts = run["before"][rows]
        arrays = (
            all_sizes[:, rows],
            run["place"][rows],
            suffixes[rows][(prefix_size <= positions) & (positions < size)],
            left_contexts[positions[: left_contexts.shape[1]] < before_size],
        )
        yield int(range_ids[rows.start]), [
            compress(array.tobytes()) for array in arrays
        ]


class FrontCodedRun:
    """A run produced by `front_encode`, whose suffixes are decoded lazily during a merge."""

    def __init__(self, parts: Iterable[bytes]):
        sizes, locations, self._tails, self._befores = map(zstandard.decompress, parts)
        self._shared, self._sizes, before_sizes = np.frombuffer(
            sizes, np.uint16
        ).reshape(3, -1)
        self._before_at = np.append(0, np.cumsum(before_sizes, dtype=int))
        self._places = np.frombuffer(locations, LOCATION_DTYPE)

    def entries(self, first_id: int, step: int) -> Iterator[Entry]:
        """Yield the suffixes in order, with IDs that start at `first_id` and increase by `step`."""
        suffix = b""
        tails = self._tails
        offset = 0
        entry_id = first_id
        for prefix_size, size in zip(self._shared.tolist(), self._sizes.tolist()):
            end = offset + size - prefix_size
            suffix = suffix[:prefix_size] + tails[offset:end]
            yield prefix_size, suffix, entry_id
            offset, entry_id = end, entry_id + step

    def context(self, index: int) -> tuple[tuple[int, int, int], bytes]:
        """Return the location of a suffix's first window and the bytes from there to the suffix."""
        start, end = self._before_at[index : index + 2].tolist()
        return self._places.item(index), self._befores[start:end]


class MergedRuns:
    """A k-way merge of front-coded runs into one sorted sequence."""

    def __init__(self, runs: Sequence[FrontCodedRun]):
        self._runs = runs

    def __iter__(self) -> Iterator[Entry]:
        return merge_runs(
            [run.entries(i, len(self._runs)) for i, run in enumerate(self._runs)]
        )

    def complete(self, entry: Entry) -> Suffix:
        """Resolve an entry to its full `Suffix`. Done on demand, as most entries never need it."""
        index, run_idx = divmod(entry[2], len(self._runs))
        return *self._runs[run_idx].context(index), entry[1]
