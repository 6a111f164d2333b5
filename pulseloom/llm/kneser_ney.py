"""Word n-gram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998), per language.

Every word that occurs at least `min_count` times in a language gets its own token, with no cap on
vocabulary size. Rarer words map to their word shape, a bitmask of the character classes they
contain. N-grams are never pruned.

Per-word statistics are stored in a sorted hash array that is sent to the tasks processing the
texts. N-grams are stored in sorted shards, whose number grows with the corpus, and the texts'
n-grams are shuffled to those shards. The shard key is the second-to-last token, so all counts
needed to back off from an n-gram are in the same shard.

Texts are scored in chunks, identified by the `lot` column. A chunk sends one packed request to each
shard and receives one packed response, both of which refer to texts by their index in the chunk.
Per-text rows are only produced once the responses have been summed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pulseloom.llm.batches import mix64, chunk_texts
from pulseloom.llm.hash_arrays import (
    HashArray,
    split_by_language,
    map_with_arrays,
    to_hash_arrays,
    xxhash64,
)
from pulseloom.llm.text import WHITE_SPACE
from pulseloom.operators.joins import get_shuffle_partitions
from pulseloom.sources.scratch import materialize

# Token IDs between these two values are reserved for word shapes.
BOUNDARY, FIRST_WORD = 0, 256
MAX_ORDER = 3
COUNTS_PER_TASK = 3_000_000
GRAMS_PER_TASK = 1_000_000
TOKENS_PER_SHARD = 2_000_000
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Key offsets of the positive counts in a language's hash array. Word counts are stored negated.
_N_SHARDS, _UNIGRAM, _HAVING, _COPIES = (kind << 40 for kind in range(4))
_COUNTS = "language bigint, key bigint, count bigint"
_BLOCKS = "language bigint, shard bigint, block binary"
_QUESTIONS = f"{_BLOCKS}, copy bigint, lot bigint, unigrams binary, smoothing binary, texts binary"
_ANSWERS = "language bigint, lot bigint, texts binary, block binary"
_TOTALS = "language bigint, content bigint, surprise bigint, n_tokens bigint"
# Surprisal is summed as fixed-point integers so the result does not depend on summation order.
_STEPS_PER_NAT = 2**24
_BYTE_KINDS = (ascii_lowercase, ascii_uppercase, digits, ".", ",;:", "!?")
_NOT_ASCII, _OTHER = 64, 128


def _build_shape_table() -> bytes:
    """Build a lookup table mapping each byte to its character class bit, or 0 for whitespace."""
    bits = np.where(np.arange(256) < 128, _OTHER, _NOT_ASCII).astype(np.uint8)
    for bit_index, chars in enumerate(_BYTE_KINDS):
        bits[list(chars.encode())] = 1 << bit_index
    bits[list(WHITE_SPACE.encode())] = 0
    return bits.tobytes()


_SHAPE_BITS = _build_shape_table()


class TokenizedTexts:
    """Texts split into words, with per-word `hashes`, `shapes` and text indices (`text_no`).

    Words are dictionary-encoded, so hashes and shapes are computed once per distinct word. `which`
    holds each word's dictionary index.
    """

    def __init__(self, texts: list[bytes]):
        self.n_texts = len(texts)
        joined = b" ".join([b"", *texts, b""])
        data = np.frombuffer(joined, np.uint8)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        offsets = np.flatnonzero(in_word[:-1] != in_word[1:]) + 1
        text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._n_words = np.diff(np.searchsorted(offsets, text_ends, "right")) // 2
        self.text_no = np.repeat(np.arange(self.n_texts), self._n_words)
        # The offsets delimit alternating segments: a word, then its trailing whitespace.
        buffers = [
            None,
            pa.py_buffer(np.append(offsets, len(data))),
            pa.py_buffer(joined),
        ]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets), buffers)
        encoded = segments.take(np.arange(0, len(offsets), 2)).dictionary_encode()
        self._distinct = encoded.dictionary
        self.which = encoded.indices.to_numpy().astype(np.intp)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """The hash of each distinct word."""
        words = self._distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    @cached_property
    def distinct_shapes(self) -> np.ndarray:
        """The shape of each distinct word."""
        lengths = pc.binary_length(self._distinct).to_numpy()
        word_bytes = self._distinct.buffers()[-1].to_pybytes()[: lengths.sum()]
        bits = np.frombuffer(word_bytes.translate(_SHAPE_BITS), np.uint8)
        return np.bitwise_or.reduceat(bits, np.cumsum(lengths) - lengths).astype(
            np.int64
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.distinct_hashes[self.which]

    @cached_property
    def shapes(self) -> np.ndarray:
        """The shape of each word."""
        return self.distinct_shapes[self.which]

    def per_text(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, optionally only those selected by `mask`."""
        if mask is None:
            return self._n_words
        return np.bincount(self.text_no[mask], minlength=self.n_texts)

    def in_capitals(self) -> np.ndarray:
        """Return a mask of the words that contain uppercase but no lowercase ASCII letters."""
        return self.shapes & 3 == 2


class Lexicon:
    """Task-local vocabulary and word counts for one language.

    More frequent words get smaller token IDs so that n-grams compress well.
    """

    def __init__(self, table: HashArray, order: int):
        is_word = table.values < 0
        self._table = table
        self._order = order
        self._known = table.hashes[is_word]
        self._ranks = np.empty(len(self._known), np.int64)
        self._ranks[np.argsort(table.values[is_word], kind="stable")] = np.arange(
            len(self._known)
        )
        self.n_tokens = FIRST_WORD + len(self._known)
        self.n_shards = max(1, int(self._counts(_N_SHARDS, 1)[0]))

    def _counts(self, first_key: int, n_keys: int) -> np.ndarray:
        return self._table.get(first_key + np.arange(n_keys), 0.0).astype(np.int64)

    def _tokens(self, words: TokenizedTexts) -> np.ndarray:
        if not len(self._known):
            return words.shapes
        hashes, inverse = np.unique(
            xxhash64(words.distinct_hashes), return_inverse=True
        )
        positions = np.searchsorted(self._known, hashes).clip(max=len(self._known) - 1)
        is_known = self._known[positions] == hashes
        tokens = FIRST_WORD + self._ranks[positions]
        return np.where(is_known[inverse], tokens[inverse], words.distinct_shapes)[
            words.which
        ]

    def ngrams(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams ending at each word and each end of text, with their text indices."""
        order, n_words = self._order, len(words.which)
        tokens = np.full(n_words + words.n_texts * order, BOUNDARY)
        positions = np.arange(n_words) + words.text_no * order + order - 1
        tokens[positions] = self._tokens(words)
        ends = np.cumsum(words.per_text() + order) - 1
        text_idx = np.append(words.text_no, np.arange(words.n_texts))
        starts = np.append(positions, ends) - (order - 1)
        return np.column_stack([tokens[n:][starts] for n in range(order)]), text_idx

    @cached_property
    def unigrams(self) -> np.ndarray:
        """Each token's count, or its continuation count (distinct predecessors) if order > 1."""
        return self._counts(_UNIGRAM, self.n_tokens)

    @cached_property
    def copies(self) -> np.ndarray:
        """The number of replicas of each shard, across which its requests are distributed."""
        return self._counts(_COPIES, self.n_shards).clip(min=1)

    @cached_property
    def smoothing(self) -> np.ndarray:
        """The unigram total and probability floor, then each order's discounts for counts 0-3."""
        histograms = [np.bincount(self.unigrams.clip(max=5), minlength=6)]
        histograms += [
            self._counts(_HAVING + 8 * n, 6) for n in range(2, self._order + 1)
        ]
        discounts = np.array(list(map(_discounts, histograms)))
        total = self.unigrams.sum()
        backoff_mass = (
            discounts[0][self.unigrams.clip(max=3)].sum() / total if total else 1.0
        )
        return np.append([max(total, 1), backoff_mass / self.n_tokens], discounts)


def _discounts(having: np.ndarray) -> list[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts in `having`."""
    discounts = [0.0, *FALLBACK_DISCOUNTS]
    for k in (1, 2, 3):
        if having[1] and having[k]:
            scale = having[1] / (having[1] + 2 * having[2])
            estimate = k - (k + 1) * scale * having[k + 1] / having[k]
            discounts[k] = estimate if 0 < estimate < k else discounts[k]
    return discounts


def _keys(ngrams: np.ndarray, token_bits: int = 32) -> np.ndarray:
    """Return a 64-bit key per n-gram: up to two bit-packed tokens plus a hash of any prefix."""
    keys = (
        ngrams[:, -1]
        if ngrams.shape[1] == 1
        else ngrams[:, -2] << token_bits | ngrams[:, -1]
    )
    return (
        keys + mix64(_keys(ngrams[:, :-2])).view(np.int64)
        if ngrams.shape[1] > 2
        else keys
    )


def _argsort_by_key(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort n-grams by key.

    Sorting integers directly is several times faster than `argsort`, so the row index is packed
    into the key's unused bits whenever it fits.
    """
    n_rows, n = ngrams.shape
    token_bits = int(ngrams.max(initial=0)).bit_length()
    index_bits = n_rows.bit_length()
    if n > 2 or n * token_bits + index_bits > 63:
        return np.argsort(_keys(ngrams), kind="stable")
    indexed_keys = _keys(ngrams, token_bits) << index_bits | np.arange(n_rows)
    indexed_keys.sort()
    return indexed_keys & (2**index_bits - 1)


def _distinct(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams sorted by key, with their frequencies or summed `counts`."""
    sort_idx = _argsort_by_key(ngrams)
    keys = _keys(ngrams)[sort_idx]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    distinct_ngrams = ngrams.take(sort_idx[group_starts], axis=0)
    if counts is None:
        return distinct_ngrams, np.diff(group_starts, append=len(keys))
    return distinct_ngrams, np.add.reduceat(counts[sort_idx], group_starts)


def _pack_rows(rows: np.ndarray) -> bytes:
    """Compress integer rows one byte plane at a time. Sorted rows compress best.

    Each row is delta-encoded against the previous row, up to and including the first column in
    which they differ.
    """
    compressor = zstandard.ZstdCompressor(1).compressobj()
    widths = []
    parts = []
    same_prefix = np.ones(len(rows), bool)[1:]
    for column in rows.T:
        deltas = column.astype("<i8")
        deltas[1:] -= deltas[:-1] * same_prefix
        same_prefix &= deltas[1:] == 0
        widths.append((int(deltas.view("<u8").max(initial=1)).bit_length() + 7) // 8)
        for byte in range(widths[-1]):
            parts.append(compressor.compress(deltas.view(np.uint8)[byte::8].copy()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([bytes(widths), *parts, compressor.flush()])


def _unpack_rows(block: bytes, n_columns: int) -> np.ndarray:
    widths = block[:n_columns]
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    data = np.frombuffer(decompressor.decompress(block[n_columns:]), np.uint8)
    n_rows = len(data) // sum(widths)
    planes = iter(data.reshape(sum(widths), n_rows))
    prefix_changed = np.arange(n_rows) == 0
    columns = np.zeros((n_columns, n_rows), "<i8")
    for deltas, width in zip(columns, widths):
        for byte in range(width):
            deltas.view(np.uint8)[byte::8] = next(planes)
        starts = np.flatnonzero(prefix_changed)
        prefix_changed |= deltas != 0
        deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
        np.cumsum(deltas, out=deltas)
    return columns.T


def _ngram_counts_by_order(
    block: bytes, order: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return a shard's n-grams and counts by order, using continuation counts below `order`."""
    rows = _unpack_rows(block, order + 1)
    by_order = {order: (rows[:, :-1], rows[:, -1])}
    for n in range(order - 1, 0, -1):
        by_order[n] = _distinct(by_order[n + 1][0][:, 1:])
    return by_order


def _lookup_ngrams(
    keys: np.ndarray, values: np.ndarray, ngrams: np.ndarray, default: float
) -> np.ndarray:
    query_keys = _keys(ngrams)
    positions = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], default)


class ShardScorer:
    """Task-local scorer for one shard of a language's model. `block` is None for an empty shard."""

    def __init__(self, block: bytes | None, smoothing: np.ndarray):
        (self._total, self._least), self._discounts = smoothing[:2], smoothing[
            2:
        ].reshape(-1, 4)
        self.order = len(self._discounts)
        by_order = _ngram_counts_by_order(block, self.order) if block else {}
        self._weights = {
            n: self._weighed(*by_order[n]) for n in sorted(by_order) if n > 1
        }

    def _weighed(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[tuple, tuple]:
        """Compute each n-gram's discounted probability and each context's backoff weight."""
        discount = self._discounts[ngrams.shape[1] - 1][counts.clip(max=3)]
        contexts, context_idx = np.unique(_keys(ngrams[:, :-1]), return_inverse=True)
        totals = np.bincount(context_idx, counts)
        probs = (counts - discount) / totals[context_idx]
        return (_keys(ngrams), probs), (
            contexts,
            np.bincount(context_idx, discount) / totals,
        )

    def probabilities(self, ngrams: np.ndarray, unigrams: np.ndarray) -> np.ndarray:
        """Return the interpolated probability of each n-gram's last token.

        `unigrams` holds the unigram count of each of those tokens.
        """
        probs = (
            unigrams - self._discounts[0][unigrams.clip(max=3)]
        ) / self._total + self._least
        for n, (discounted_probs, backoff_weights) in self._weights.items():
            probs *= _lookup_ngrams(*backoff_weights, ngrams[:, -n:-1], 1.0)
            probs += _lookup_ngrams(*discounted_probs, ngrams[:, -n:], 0.0)
        return probs


def _summed(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[group_starts], np.add.reduceat(counts[sort_idx], group_starts)


def _aggregate_counts(
    entries: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (language, keys, counts) in a task, buffering up to `COUNTS_PER_TASK` keys."""

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            language, parts = buffer.popitem()
            keys, counts = _summed(parts)
            yield pa.record_batch(
                {"language": np.full(len(keys), language), "key": keys, "count": counts}
            )

    buffer, size = defaultdict(list), 0
    for language, keys, counts in entries:
        buffer[language].append((keys, counts))
        size += len(keys)
        if size > COUNTS_PER_TASK:
            buffer.update({lang: [_summed(parts)] for lang, parts in buffer.items()})
            size = sum(len(parts[0][0]) for parts in buffer.values())
            if 2 * size > COUNTS_PER_TASK:
                yield from flush()
                size = 0
    yield from flush()


def _total(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("language", "key").agg(F.sum("count").alias("value"))


def _build_vocabulary(texts: DataFrame, min_count: int) -> DataFrame:
    """Build each language's hash array entries: one per vocabulary word, plus its shard count."""

    def get_word_counts(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        keys = np.append(words.distinct_hashes.view(np.int64), _N_SHARDS)
        return keys, np.append(np.bincount(words.which), len(words.which))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aggregate_counts(
            (language, *get_word_counts(TokenizedTexts(text_chunk)))
            for language, batch in split_by_language(batches)
            for text_chunk in chunk_texts(batch["data"])
        )

    is_total = F.col("key") == _N_SHARDS
    count = F.col("value")
    n_shards = F.ceil(count / TOKENS_PER_SHARD)
    return (
        _total(texts.mapInArrow(count_words, _COUNTS))
        .filter(is_total | (count >= min_count))
        .withColumn("value", F.when(is_total, n_shards).otherwise(-count))
    )


def _chunk_ngrams(batches: Iterator[tuple], limit: int) -> Iterator[tuple]:
    """Group whole texts into single-language chunks of up to roughly `limit` n-grams.

    Each chunk is (language, lexicon, n-grams, text index per n-gram, content hash per text).
    """

    def flush() -> Iterator[tuple]:
        while buffer:
            language, (lexicon, parts) = buffer.popitem()
            ngrams, text_idx, content_hashes = map(np.concatenate, zip(*parts))
            parts.clear()
            yield language, lexicon, ngrams, text_idx, content_hashes

    buffer, size = {}, 0
    for language, lexicon, batch in batches:
        content_hashes, start = batch["content"].to_numpy(), 0
        for text_chunk in chunk_texts(batch["data"]):
            ngrams, text_idx = lexicon.ngrams(TokenizedTexts(text_chunk))
            _, parts = buffer.setdefault(language, (lexicon, []))
            offset = sum(len(part[-1]) for part in parts)
            parts.append(
                (
                    ngrams,
                    offset + text_idx,
                    content_hashes[start : start + len(text_chunk)],
                )
            )
            start = start + len(text_chunk)
            size = size + len(ngrams)
            if size > limit:
                yield from flush()
                size = 0
    yield from flush()


def _split_by_shard(
    ngrams: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition n-grams, yielding (shard ID, row indices) for each non-empty shard."""
    shards = (mix64(ngrams[:, -2:][:, 0]) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    sort_idx = np.argsort(shards, kind="stable")
    for row_idx in np.split(sort_idx, np.flatnonzero(np.diff(shards[sort_idx])) + 1):
        yield int(shards[row_idx[0]]), row_idx


def _single_row_batch(**values: int | bytes) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with an explicit partition count so Spark does not coalesce partitions.

    Packed rows take more work to process than their size suggests.
    """
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def _build_shards(texts: DataFrame, vocabulary: DataFrame, order: int) -> DataFrame:
    """Build each shard's packed `block` of n-gram counts.

    Shards skewed by a very frequent word are assigned multiple replicas in the `copies` column.
    """
    limit = GRAMS_PER_TASK
    tokens_per_replica = 2 * TOKENS_PER_SHARD

    def count_ngrams(batches: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for language, lexicon, ngrams, _, _ in _chunk_ngrams(batches, limit):
            for shard, row_idx in _split_by_shard(ngrams, lexicon.n_shards):
                block = _pack_rows(
                    np.column_stack(_distinct(ngrams.take(row_idx, axis=0)))
                )
                yield _single_row_batch(language=language, shard=shard, block=block)

    def merge_counts(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts)
        return np.column_stack(_distinct(rows[:, :-1], rows[:, -1]))

    def merge_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for block in (block for batch in batches for block in batch["block"]):
            if size > limit:
                buffer, size = [merge_counts(buffer)], 0
            buffer.append(_unpack_rows(block.as_py(), order + 1))
            size += len(buffer[-1])
        rows, (language, shard) = merge_counts(buffer), (part.as_py() for part in key)
        n_replicas = int(rows[:, -1].sum()) // tokens_per_replica + 1
        yield _single_row_batch(
            language=language, shard=shard, block=_pack_rows(rows), copies=n_replicas
        )

    blocks = map_with_arrays(
        texts, vocabulary, partial(Lexicon, order=order), count_ngrams, _BLOCKS
    )
    return _group_without_coalescing(blocks, "language", "shard").applyInArrow(
        merge_blocks, f"{_BLOCKS}, copies bigint"
    )


def _summarize_shards(shards: DataFrame, order: int) -> DataFrame:
    """Aggregate shards into hash array entries: unigrams, counts of counts and replica counts."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            by_order = _ngram_counts_by_order(row["block"], order)
            tokens, counts = by_order.pop(1)
            parts = [
                (_UNIGRAM + tokens[:, 0], counts),
                ([_COPIES + row["shard"]], [row["copies"]]),
            ]
            for n, (_, counts) in by_order.items():
                parts.append(
                    np.unique(_HAVING + 8 * n + counts.clip(max=5), return_counts=True)
                )
            keys, counts = map(np.concatenate, zip(*parts))
            yield pa.record_batch(
                {
                    "language": np.full(len(keys), row["language"]),
                    "key": keys,
                    "count": counts,
                }
            )

    return _total(shards.mapInArrow(summarize, _COUNTS))


def _build_shard_requests(
    batches: Iterator[tuple], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield one request per chunk and shard, with a `block` of n-grams and their text indices.

    `unigrams` holds the index and count of each distinct last token, in sorted order. Only a
    chunk's first request populates `texts`, with each text's content hash and token count.
    """
    for language, lexicon, ngrams, text_idx, content_hashes in _chunk_ngrams(
        batches, limit
    ):
        chunk_id = xxh3_64_intdigest(content_hashes.tobytes()) >> 1
        text_metadata = _pack_rows(
            np.column_stack([content_hashes, np.bincount(text_idx)])
        )
        for shard, row_idx in _split_by_shard(ngrams, lexicon.n_shards):
            row_idx = row_idx[_argsort_by_key(ngrams.take(row_idx, axis=0))]
            shard_ngrams = ngrams.take(row_idx, axis=0)
            tokens, _ = np.unique(shard_ngrams[:, -1], return_counts=True)
            unigrams = np.column_stack(
                [np.arange(len(tokens)), lexicon.unigrams[tokens]]
            )
            yield _single_row_batch(
                language=language,
                shard=shard,
                block=_pack_rows(np.vstack([shard_ngrams.T, text_idx[row_idx]]).T),
                copy=chunk_id % int(lexicon.copies[shard]),
                lot=chunk_id,
                unigrams=_pack_rows(unigrams),
                smoothing=lexicon.smoothing.tobytes(),
                texts=text_metadata,
            )
            text_metadata = b""


def _answer(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Score one shard's requests, returning a `block` of (text index, total surprisal) for each."""
    if not len(questions):
        return pa.table({})
    block = shard["block"][0].as_py() if len(shard) else None
    scorer = ShardScorer(block, np.frombuffer(questions["smoothing"][0].as_py()))
    responses = []
    for request_block, unigrams in zip(questions["block"], questions["unigrams"]):
        rows = _unpack_rows(request_block.as_py(), scorer.order + 1)
        ngrams, text_idx = rows[:, :-1], rows[:, -1]
        _, token_idx = np.unique(ngrams[:, -1], return_inverse=True)
        counts = _unpack_rows(unigrams.as_py(), 2)[token_idx, 1]
        ngram_surprisal = np.rint(
            -np.log(scorer.probabilities(ngrams, counts)) * _STEPS_PER_NAT
        )
        text_surprisal = np.bincount(text_idx, ngram_surprisal).astype(np.int64)
        nonzero_idx = np.flatnonzero(text_surprisal)
        responses.append(
            _pack_rows(np.column_stack([nonzero_idx, text_surprisal[nonzero_idx]]))
        )
    return questions.select(["language", "lot", "texts"]).append_column(
        "block", pa.array(responses)
    )


def _sum_shard_responses(answers: pa.Table) -> pa.Table:
    """Sum a chunk's shard responses into `surprise` and `n_tokens` totals per text.

    Duplicate chunks share an ID and contribute to both totals.
    """
    text_metadata = [texts for texts in answers["texts"].to_pylist() if texts]
    content_hashes, n_tokens = _unpack_rows(text_metadata[0], 2).T
    text_surprisal = np.zeros(len(content_hashes), np.int64)
    for block in answers["block"]:
        text_idx, partial_surprisal = _unpack_rows(block.as_py(), 2).T
        text_surprisal[text_idx] += partial_surprisal
    return pa.table(
        {
            "language": np.full(len(content_hashes), answers["language"][0].as_py()),
            "content": content_hashes,
            "surprise": text_surprisal,
            "n_tokens": n_tokens * len(text_metadata),
        }
    )


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram models. The `arrays` and `shards` DataFrames can be saved and reloaded.

    Input texts have the columns `id`, `language` (bigint), `data` (UTF-8 bytes) and `content`
    (bigint hash of `data`).
    """

    arrays: DataFrame
    shards: DataFrame
    order: int

    @classmethod
    def fit(
        cls, texts: DataFrame, order: int = 2, min_count: int = 5
    ) -> "LanguageModels":
        """Fit on all of `texts`. The vocabulary contains words seen at least `min_count` times."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
        texts = texts.select("id", "language", "content", "data")
        vocabulary = materialize(_build_vocabulary(texts, min_count))
        shards = materialize(_build_shards(texts, to_hash_arrays(vocabulary), order))
        return cls(
            to_hash_arrays(_summarize_shards(shards, order).unionByName(vocabulary)),
            shards,
            order,
        )

    def score(self, texts: DataFrame) -> DataFrame:
        """Return the `log_perplexity` of each (`language`, `content`) pair.

        Scores are in nats per token, counting the end of the text as a token.
        """
        make_lexicon = partial(Lexicon, order=self.order)
        build_requests = partial(_build_shard_requests, limit=GRAMS_PER_TASK)
        requests = map_with_arrays(
            texts, self.arrays, make_lexicon, build_requests, _QUESTIONS
        )
        replicas = self.shards.withColumn(
            "copy", F.expr("explode(sequence(0L, copies - 1))")
        )
        keys = ("language", "shard", "copy")
        cogrouped = _group_without_coalescing(requests, *keys).cogroup(
            _group_without_coalescing(replicas, *keys)
        )
        mean_surprisal = F.sum("surprise") / F.sum("n_tokens") / _STEPS_PER_NAT
        return (
            _group_without_coalescing(
                cogrouped.applyInArrow(_answer, _ANSWERS), "language", "lot"
            )
            .applyInArrow(_sum_shard_responses, _TOTALS)
            .groupBy("language", "content")
            .agg(mean_surprisal.alias("log_perplexity"))
        )
