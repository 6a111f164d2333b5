"""Skew-tolerant equi-joins using broadcasts, key salting and Bloom filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 32 * 2**20
MIN_ROWS_PER_SALT = 500
CELLS_PER_PARTITION = 64
FILTER_WORDS = 2**21


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(kind, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return 24 + 9 * F.coalesce(F.array_size(value), F.lit(0))
    if isinstance(kind, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return 24 + F.coalesce(element_bytes, F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, AtomicType):
        return F.lit(16)
    raise TypeError(f"cannot measure a column of type {kind.simpleString()}")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast, using a scan rather than plan statistics."""
    row_bytes = sum(
        _estimate_size_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= BROADCAST_BYTES


def _with_bloom_match(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add `_likely`, which is true for rows whose key is in `other` and for some false positives.

    The keys of `other` are broadcast as a Bloom filter of at most `FILTER_WORDS` 64-bit words.
    Additional keys only raise the false positive rate.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    word_no = F.pmod(key_hash, FILTER_WORDS).alias("_word_no")

    def bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    key_mask = bit_mask(40).bitwiseOR(bit_mask(48)).bitwiseOR(bit_mask(56))
    bloom_filter = other.groupBy(word_no).agg(F.bit_or(key_mask).alias("_bits"))
    joined = df.select("*", word_no).join(F.broadcast(bloom_filter), "_word_no", "left")
    might_contain = F.col("_bits").bitwiseAND(key_mask) == key_mask
    return joined.withColumn("_likely", might_contain).drop("_word_no", "_bits")


def bloom_filter_matches(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return rows whose key may be in `other`, without shuffling `df`.

    The result can include false positives, which a subsequent join must remove.
    """
    return _with_bloom_match(df, other, on).filter("_likely").drop("_likely")


def bloom_filter_non_matches(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the complement of `bloom_filter_matches`, without shuffling `df`.

    No returned row has a key in `other`.
    """
    return (
        _with_bloom_match(df, other, on).filter("_likely IS NOT TRUE").drop("_likely")
    )


def bloom_anti_join(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Perform an exact anti-join, shuffling only the rows that match the Bloom filter.

    Intended for cases where `other` has few keys and `df` has large rows. Both sides are read
    twice, so they should be tables or materialized.
    """
    probed = _with_bloom_match(df, other, on)
    # Use a left join: Catalyst would push an anti-join below the filter and shuffle every row.
    excluded_keys = other.select(*on, F.lit(True).alias("_goes"))
    candidates = probed.filter("_likely").join(excluded_keys, list(on), "left")
    false_positives = candidates.filter("_goes IS NULL").select(probed.columns)
    return (
        probed.filter("_likely IS NOT TRUE")
        .unionByName(false_positives)
        .drop("_likely")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class SkewProfile:
    """The number of salts each key of `df` needs so that each salted group fits one partition.

    Keys are counted in hash buckets, `CELLS_PER_PARTITION` per shuffle partition. The size of the
    counts table is therefore bounded by the session config regardless of key cardinality, and
    every hot key is detected. Cold keys that hash to a hot bucket are salted as well.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        num_partitions = get_shuffle_partitions(df)
        self._cell = F.pmod(F.xxhash64(*on), num_partitions * CELLS_PER_PARTITION)
        rows_per_partition = F.sum("count").over(Window.partitionBy()) / num_partitions
        num_salts = F.ceil(
            F.col("count") / F.greatest(rows_per_partition, F.lit(MIN_ROWS_PER_SALT))
        )
        bucket_counts = df.groupBy(self._cell.alias("_cell")).count()
        self._hot = bucket_counts.select("_cell", num_salts.alias("_shares")).filter(
            "_shares > 1"
        )

    def _with_shares(self, df: DataFrame) -> DataFrame:
        joined = df.withColumn("_cell", self._cell).join(
            F.broadcast(self._hot), "_cell", "left"
        )
        return joined.withColumn("_shares", F.coalesce("_shares", F.lit(1))).drop(
            "_cell"
        )

    def deal(self, df: DataFrame, *spread_by: str) -> DataFrame:
        """Add the key's salt count (`_shares`) and a hashed `_salt` that is stable on task retry."""
        salt = F.pmod(F.xxhash64(*spread_by), F.col("_shares"))
        return self._with_shares(df).withColumn("_salt", salt)

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every `_salt` of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
        return self._with_shares(df).withColumn("_salt", salts).drop("_shares")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table, broadcasting it if small enough and using `salted_join` otherwise.

    The lookup is read twice, so it should be a table or materialized.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, spread_by, how)


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a shuffle join, salting every hot key in `df`.

    A hot key's rows are salted by a hash of the `spread_by` column, and its rows in `other` are
    replicated for each salt. Join keys must have the same types on both sides. `how` may be any
    join type that does not keep unmatched rows of `other`.
    """
    skew_profile = SkewProfile(df, on)
    salted = skew_profile.deal(df, spread_by).drop("_shares")
    return salted.join(
        skew_profile.repeat(other).hint("merge"), [*on, "_salt"], how
    ).drop("_salt")
