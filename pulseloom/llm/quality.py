"""Filter documents using surface heuristics and perplexity under a per-language model.

The model (`kneser_ney`) is fitted on every distinct text that the heuristics classify as prose.
High perplexity then flags menus, all-caps text and symbol-heavy noise; low perplexity flags text
that is far more predictable than prose. Each language's bounds are derived from its own prose.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.batches import combine_hashes, mix64, chunk_texts
from pulseloom.llm.kneser_ney import LanguageModels, TokenizedTexts
from pulseloom.llm.rows import KEY_COLUMNS, to_keyed_rows, from_keyed_rows
from pulseloom.llm.text import WHITE_SPACE, utf8_bytes
from pulseloom.operators.joins import (
    join_lookup,
    salted_join,
    bloom_filter_matches,
    bloom_filter_non_matches,
)
from pulseloom.session import unless_set
from pulseloom.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_VERDICT_COLUMNS = [
    "base_failed",
    "kept",
    "reason",
    "perplexity",
    "min_perplexity",
    "max_perplexity",
]
# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per word character.
_NON_WORD_CHAR_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
_QUARTILE_Z_SCORE = 0.6745
_TEXT_KEY = ["language", "content"]
# Odd multipliers for 16 MinHash signatures (LSH bands) of 5 minima each. Texts share a signature
# with probability 99% at a Jaccard similarity of 0.75, and 0.5% at a similarity of 0.2.
_MINHASH_PERMUTATIONS = (mix64(np.arange(1, 81)).astype(np.uint32) | 1).reshape(16, 5)
# Each fitting and scoring step ends in a checkpoint, after which its shuffle files are no longer
# needed. By default, Spark retains them until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated trigrams. It counts as prose if it passes and has
    at most `max_symbols_per_word`, with at most `max_capitals_share` of its words in uppercase.

    A language's perplexity bounds lie `sigmas` robust standard deviations (in log space) on either
    side of its median prose perplexity, and at least a factor of `factor_below` below and
    `factor_above` above that median.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_capitals_share: float = 0.5
    order: int = 2
    sigmas: float = 6.0
    factor_below: float = 2.0
    factor_above: float = 4.0


def _hash_trigrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each word trigram that lies within a single text."""
    hashes, text_no = words.hashes, words.text_no
    starts = np.flatnonzero(text_no[2:] == text_no[:-2])
    return starts, mix64(combine_hashes(hashes[:-2], hashes[1:-1], hashes[2:])[starts])


def _repeated_trigram_mask(
    words: TokenizedTexts, starts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in its text."""
    keys = hashes + words.text_no[starts].view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    mask = np.zeros(len(words.text_no), bool)
    mask[
        starts[order[np.append(duplicate_indices, duplicate_indices + 1)], None]
        + np.arange(3)
    ] = True
    return mask


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_surface_stats(
    texts: list[bytes], words: TokenizedTexts, rules: QualityRules
) -> dict[str, np.ndarray]:
    """Compute `COUNT_COLUMNS`, `base_failed`, `is_prose` and `signatures` for each text."""
    n_words = words.per_text()
    trigrams = _hash_trigrams(words)
    n_repeat_words = words.per_text(_repeated_trigram_mask(words, *trigrams))
    n_symbols = np.array(
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
    )
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    too_many_capitals = (
        words.per_text(words.in_capitals()) > rules.max_capitals_share * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": np.array(
            [len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in texts]
        ),
        "n_symbols": n_symbols,
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "is_prose": ~(
            base_failed
            | too_many_capitals
            | (n_symbols > rules.max_symbols_per_word * n_words)
        ),
        "signatures": _minhash_signatures(words, *trigrams),
    }


def _minhash_signatures(
    words: TokenizedTexts, starts: np.ndarray, hashes: np.ndarray
) -> pa.Array:
    """Return each text's MinHash signatures over its trigrams, or null if it has no trigrams."""
    hashes32 = hashes.astype(np.uint32)
    text_indices = np.flatnonzero(words.per_text() >= 3)
    offsets = np.searchsorted(words.text_no[starts], text_indices)
    signatures = [
        combine_hashes(
            *(
                np.minimum.reduceat(hashes32 * multiplier, offsets).astype(np.uint64)
                for multiplier in band
            )
        )
        for band in _MINHASH_PERMUTATIONS
    ]
    signatures_by_text = dict(
        zip(text_indices.tolist(), np.column_stack(signatures).view(np.int64))
    )
    return pa.array(
        [signatures_by_text.get(index) for index in range(words.n_texts)],
        pa.list_(pa.int64()),
    )


def _with_language(docs: DataFrame) -> DataFrame:
    return to_keyed_rows(docs).withColumn(
        "language", F.xxhash64(F.col("rest.lang").cast("string"))
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = _with_language(docs).select(
        *KEY_COLUMNS, "language", utf8_bytes("text").alias("data")
    )
    return texts.withColumn("content", F.xxhash64("data"))


def _materialize_surface_stats(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in chunk_texts(batch["data"]):
                words, rows = TokenizedTexts(texts), batch.slice(offset, len(texts))
                offset += len(texts)
                yield pa.record_batch(
                    {name: rows[name] for name in (*KEY_COLUMNS, *_TEXT_KEY)}
                    | _compute_surface_stats(texts, words, rules)
                )

    bigint_fields = ", ".join(
        f"{name} bigint" for name in (*KEY_COLUMNS, *_TEXT_KEY, *COUNT_COLUMNS)
    )
    schema = f"{bigint_fields}, base_failed boolean, is_prose boolean, signatures array<bigint>"
    return materialize(_prepare_texts(docs).mapInArrow(compute_stats, schema))


def _find_near_duplicates(surface_stats: DataFrame) -> DataFrame:
    """Return prose texts that share a signature with a prose text whose `content` hash is lower."""
    join_keys = ["language", "signature"]
    signature = F.explode("signatures").alias("signature")
    signatures = surface_stats.filter("is_prose").select("id", *_TEXT_KEY, signature)
    hash_ranges = signatures.groupBy(*join_keys).agg(
        F.min("content").alias("least"), F.max("content").alias("most")
    )
    shared_signatures = materialize(hash_ranges.filter("least < most").drop("most"))
    return (
        join_lookup(signatures, shared_signatures, join_keys, "id")
        .filter("content > least")
        .select(*_TEXT_KEY)
    )


def _fit_on_deduplicated_prose(
    docs: DataFrame, surface_stats: DataFrame, rules: QualityRules
) -> LanguageModels:
    """Fit the models on prose after removing exact and near duplicates.

    Duplicates would make a good text look too predictable. Only texts that may be duplicates or
    non-prose are shuffled.
    """
    flags = surface_stats.select(
        *_TEXT_KEY, F.col("is_prose").alias("counted")
    ).unionByName(
        _find_near_duplicates(surface_stats).withColumn("counted", F.lit(False))
    )
    flags_by_text = flags.groupBy(*_TEXT_KEY).agg(
        F.count("*").alias("n"), F.every("counted").alias("counted")
    )
    texts = _prepare_texts(docs)
    flagged = materialize(flags_by_text.filter("n > 1 OR NOT counted"))
    candidates = (
        bloom_filter_matches(texts, flagged, *_TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
        .join(flagged, _TEXT_KEY, "left")
    )
    retained = materialize(
        candidates.filter("counted IS NOT FALSE").select(texts.columns)
    )
    return LanguageModels.fit(
        bloom_filter_non_matches(texts, flagged, *_TEXT_KEY).unionByName(retained),
        rules.order,
    )


def fit_models(docs: DataFrame, rules: QualityRules = QualityRules()) -> LanguageModels:
    """Fit one model per `lang` on all of that language's deduplicated prose."""
    with unless_set(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _fit_on_deduplicated_prose(
            docs, _materialize_surface_stats(docs, rules), rules
        )


def _score_texts(
    docs: DataFrame, models: LanguageModels | None, rules: QualityRules
) -> DataFrame:
    surface_stats = _materialize_surface_stats(docs, rules)
    perplexities = (
        models or _fit_on_deduplicated_prose(docs, surface_stats, rules)
    ).score(_prepare_texts(docs))
    distinct_stats = surface_stats.drop("signatures").dropDuplicates(
        [*KEY_COLUMNS, "language"]
    )
    return salted_join(distinct_stats, perplexities, _TEXT_KEY, "id")


def _perplexity_bounds(scores: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's perplexity bounds from its distinct prose texts.

    The spread uses the quartile closer to the median, since many near-duplicates can skew the
    other. Rounding limits the number of distinct values the exact percentile must hold in memory.
    """
    quartiles = F.percentile(F.round("log_perplexity", 2), [0.25, 0.5, 0.75])
    q1, median, q3 = (quartiles[index] for index in range(3))
    margin = rules.sigmas * F.least(q3 - median, median - q1) / _QUARTILE_Z_SCORE
    lower_margin = F.greatest(margin, F.lit(math.log(rules.factor_below)))
    upper_margin = F.greatest(margin, F.lit(math.log(rules.factor_above)))
    return (
        scores.filter("is_prose")
        .dropDuplicates(["language", "variant"])
        .groupBy("language")
        .agg(
            F.exp(median - lower_margin).alias("min_perplexity"),
            F.exp(median + upper_margin).alias("max_perplexity"),
        )
    )


def _join_verdicts(
    docs: DataFrame, rules: QualityRules, models: LanguageModels | None
) -> DataFrame:
    with unless_set(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        scores = materialize(_score_texts(docs, models, rules))
    scores_with_bounds = join_lookup(
        scores,
        materialize(_perplexity_bounds(scores, rules)),
        ["language"],
        "id",
        "left",
    )
    perplexity = F.exp("log_perplexity")
    reason = (
        F.when(F.col("n_words") < rules.min_words, "too_short")
        .when(F.col("base_failed"), "repetitive")
        .when(F.col("max_perplexity").isNull(), "no_prose_in_language")
        .when(perplexity > F.col("max_perplexity"), "high_perplexity")
        .when(perplexity < F.col("min_perplexity"), "low_perplexity")
    )
    verdicts = scores_with_bounds.withColumns(
        {"perplexity": perplexity, "reason": reason, "kept": reason.isNull()}
    )
    return _with_language(docs).join(verdicts, [*KEY_COLUMNS, "language"])


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    models: LanguageModels | None = None,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `base_failed`, `kept`, a rejection `reason` and perplexities to `docs`.

    `word_chars` counts code points in words, `n_symbols` counts `SYMBOLS`, `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in trigrams
    that occur more than once in the text. If `models` is omitted, they are fitted on `docs`.

    A null `lang` is treated as a separate language. A language with no prose has no perplexity
    bounds, so all of its documents are rejected. Null and empty texts have no words and are
    rejected as too short. Long texts are scored without truncation. Duplicates count once in the
    model. See `rows` for the handling of null ids, ties, other columns and empty tables.
    """
    return from_keyed_rows(
        _join_verdicts(docs, rules, models),
        docs.columns,
        [*COUNT_COLUMNS, *_VERDICT_COLUMNS],
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    models: LanguageModels | None = None,
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` marks as `kept`."""
    return from_keyed_rows(
        _join_verdicts(docs, rules, models).filter("kept"), docs.columns, []
    )
