"""Remove lines that occur in many documents, such as menus, footers and notices.

Only line hashes are compared. They are range-partitioned and sorted by document and position, so
one streaming pass finds each line's first occurrence and document frequency. The result is one
small keep bitmap per document, which can be stored, audited and applied later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.columns import evaluate_once
from pulseloom.llm.rows import KEY_COLUMNS, to_keyed_rows, from_keyed_rows
from pulseloom.llm.text import WHITE_SPACE, ascii_lower, split_lines
from pulseloom.operators.joins import SkewProfile
from pulseloom.sources.scratch import materialize

WORD_BITS = 64
_HASH_COLUMNS = ["hash_high", "hash_low"]
_SALTED_HASH_COLUMNS = [*_HASH_COLUMNS, "_salt"]
_POSITION_COLUMNS = [*KEY_COLUMNS, "position"]


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit hash and position of each line whose key has at least `min_chars`."""
    lines = to_keyed_rows(docs).select(
        *KEY_COLUMNS, F.posexplode(split_lines("text")).alias("position", "line")
    )
    stripped = lines.select(
        *_POSITION_COLUMNS, F.btrim("line", F.lit(WHITE_SPACE)).alias("line")
    )
    keys = stripped.filter(F.length("line") >= min_chars).select(
        *_POSITION_COLUMNS, ascii_lower(F.col("line")).alias("key")
    )
    hash_columns = (
        F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS
    )
    return keys.select(*hash_columns, *_POSITION_COLUMNS)


def _mark_salted_groups(occurrences: DataFrame) -> DataFrame:
    """Compute `is_first` and `n_docs` per (hash, salt) group. Only hot hashes have several salts.

    All occurrences of a line within one document get the same salt. The windows reuse the sorted
    range partitions, so they need no extra shuffle.
    """
    salted = SkewProfile(occurrences, _HASH_COLUMNS).deal(occurrences, *KEY_COLUMNS)
    ordered = salted.repartitionByRange(*_SALTED_HASH_COLUMNS).sortWithinPartitions(
        *_SALTED_HASH_COLUMNS, *_POSITION_COLUMNS
    )
    salted_window = Window.partitionBy(*_SALTED_HASH_COLUMNS)
    doc_key = F.struct(*KEY_COLUMNS)
    prev_doc_key = F.lag(doc_key).over(salted_window.orderBy(*_POSITION_COLUMNS))
    marked = ordered.withColumns(
        {
            "is_first": prev_doc_key.isNull(),
            "opens_doc": ~prev_doc_key.eqNullSafe(doc_key),
        }
    )
    return marked.withColumn(
        "n_docs", F.count_if("opens_doc").over(salted_window)
    ).drop("opens_doc")


def _merge_salted_groups(marked: DataFrame) -> DataFrame:
    """Merge per-salt `is_first` and `n_docs` into per-hash values, using one row per group."""
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    group_stats = marked.filter("is_first").select(
        *_SALTED_HASH_COLUMNS,
        F.sum("n_docs").over(hash_window).alias("n_docs"),
        (F.row_number().over(hash_window.orderBy(*_POSITION_COLUMNS)) == 1).alias(
            "leads"
        ),
    )
    joined = marked.drop("n_docs").join(group_stats, _SALTED_HASH_COLUMNS)
    return joined.withColumn("is_first", F.col("is_first") & F.col("leads")).drop(
        "leads"
    )


def build_keep_bitmaps(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Return `rows.KEY_COLUMNS` and a keep `bitmap` for each document with lines to remove.

    Bit `i` is set if line `i` is kept. The bitmap is stored as a sorted array of (`word_no`,
    `bits`) that omits 64-bit words with all bits set. See `dedup_lines` for the parameters.
    """
    is_frequent = F.col("n_docs") >= min_docs
    is_salted = F.col("_shares") > 1
    occurrences = materialize(_line_occurrences(docs, min_chars))
    marked = materialize(
        _mark_salted_groups(occurrences).filter(is_frequent | is_salted)
    )
    frequent_lines = (
        marked.filter(~is_salted)
        .unionByName(_merge_salted_groups(marked.filter(is_salted)))
        .filter(is_frequent)
    )

    # A duplicate row yields the first occurrence twice, but only one copy is marked `is_first`.
    line_mask = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    keep_mask = F.when(F.col("is_first") & F.lit(keep_first), line_mask).otherwise(0)
    word_no = F.expr(f"int(position div {WORD_BITS})").alias("word_no")
    grouped_by_word = frequent_lines.repartition(*KEY_COLUMNS).groupBy(
        *KEY_COLUMNS, word_no
    )
    bits = F.bitwise_not(F.bit_or(line_mask)).bitwiseOR(F.bit_or(keep_mask))
    return (
        grouped_by_word.agg(bits.alias("bits"))
        .filter("bits != -1")
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("word_no", "bits"))).alias("bitmap"))
    )


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    """Filter `lines` by a keep bitmap in one pass, copying the ranges between its stored words."""

    def word_end_offset(index: Column) -> Column:
        return F.coalesce((F.get(bitmap, index)["word_no"] + 1) * WORD_BITS, F.lit(0))

    def filter_segment(word: Column, index: Column) -> Column:
        prev_end = word_end_offset(index - 1)
        start = word["word_no"] * WORD_BITS
        word_lines = F.slice(lines, start + 1, WORD_BITS)
        kept_lines = F.filter(
            word_lines, lambda _, bit: F.getbit(word["bits"], bit) == 1
        )
        return F.concat(F.slice(lines, prev_end + 1, start - prev_end), kept_lines)

    tail = F.slice(lines, word_end_offset(F.size(bitmap) - 1) + 1, F.size(lines))
    return F.concat(F.flatten(F.transform(bitmap, filter_segment)), tail)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = True
) -> DataFrame:
    """Apply the output of `build_keep_bitmaps` to `text`; `counts` adds `n_lines`, `n_dropped`."""
    lines, bitmap = F.col("lines"), F.col("bitmap")
    rows = to_keyed_rows(docs).join(bitmaps, KEY_COLUMNS, "left")
    rows = rows.withColumn("lines", evaluate_once(split_lines("text")))
    rows = rows.withColumn(
        "kept",
        F.when(bitmap.isNull(), lines).otherwise(
            _filter_lines_by_bitmap(lines, bitmap)
        ),
    )
    rewritten = rows.select(
        "rest",
        F.when(F.col("text").isNotNull(), F.array_join("kept", "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size("kept")).cast("long").alias("n_dropped"),
    )
    return from_keyed_rows(
        rewritten, docs.columns, ["n_lines", "n_dropped"] if counts else []
    )


def dedup_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Remove frequent lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. A
    line is removed if its key has at least `min_chars` code points and occurs in at least
    `min_docs` documents. With `keep_first`, the first occurrence by document and position is kept.

    A null or empty text counts as one empty line, and nulls are preserved. A document whose lines
    are all removed is kept with an empty text. Duplicate rows count as one document. Processing
    time is linear in text length. See `rows` for the handling of null IDs, ties, other columns and
    empty tables.
    """
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_docs, min_chars, keep_first)
    )


def drop_duplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove frequent lines like `dedup_lines`, with the same options, without adding columns."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, **options), counts=False)
