"""NumPy helpers for tasks that process texts in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

PIECE_BYTES = 2**20
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight exceeds `limit` by at most one element."""
    groups = (np.cumsum(weights) - weights) // limit
    starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def chunk_texts(texts: pa.Array) -> Iterator[list]:
    """Yield non-null texts in Python lists of about `PIECE_BYTES`; a longer text is never split."""
    for chunk in slice_by_weight(np.asarray(pc.binary_length(texts)), PIECE_BYTES):
        yield texts[chunk].to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    mixed = values.view(np.uint64) * _GOLDEN
    mixed ^= mixed >> 32
    mixed *= _GOLDEN
    mixed ^= mixed >> 29
    return mixed


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine arrays of hashes element-wise. The result depends on the argument order."""
    combined = hashes[0].view(np.uint64)
    for other in hashes[1:]:
        combined = mix64(combined) + other.view(np.uint64)
    return combined


def hash_words(texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word in the tokenized texts, and the index of its text."""
    counts = [len(words) for words in texts]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64, sum(counts)
    )
    return hashes, np.repeat(np.arange(len(texts)), counts)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def coalesce_arrays(arrays: Iterable[np.ndarray], limit: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until they reach `limit` rows. Never yields an empty array."""
    buffer, n_rows = [], 0
    for array in arrays:
        buffer.append(array)
        n_rows += len(array)
        if n_rows >= limit:
            merged = np.concatenate(buffer)
            buffer = []
            n_rows = 0
            yield merged
    if n_rows:
        yield np.concatenate(buffer)
