"""Running aggregates and gap detection over ordered groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.sources.scratch import materialize

RunningAggregate = tuple[Callable[[Column], Column], Column]

_BUCKETS_PER_TIER_BITS = 16


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    tiers: int = 1,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group; they are null for its first row.

    Pass each aggregate as `name=(agg_fn, value)`, where `agg_fn` is `F.max`, `F.min` or `F.sum`.
    The result is equivalent to a window partitioned by `keys`, which must not be null. To limit
    task size, windows run only within each `bucket` and over one summary row per bucket. `bucket`
    must be an integer that is non-decreasing along `order`. With `tiers` > 1, the summary rows
    are bucketed recursively.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    bucket_totals = bucketed.groupBy(*keys, F.col("_bucket").alias("_summed")).agg(
        *(
            agg_fn(value).alias(f"_of_{name}")
            for name, (agg_fn, value) in aggregates.items()
        )
    )
    prefix_aggs = {
        f"_into_{name}": (agg_fn, F.col(f"_of_{name}"))
        for name, (agg_fn, _) in aggregates.items()
    }
    if tiers > 1:
        parent_bucket = F.shiftright("_summed", _BUCKETS_PER_TIER_BITS)
        prefix_totals = with_running_aggregates(
            bucket_totals, keys, ["_summed"], parent_bucket, tiers - 1, **prefix_aggs
        )
    else:
        prefix_totals = _aggregate_preceding_rows(
            bucket_totals, keys, ["_summed"], prefix_aggs
        )

    def merge_with_prefix(name: str, agg_fn: Callable) -> Column:
        within_bucket = F.col(name)
        prefix = F.col(f"_into_{name}")
        if agg_fn is F.sum:
            return F.coalesce(within_bucket + prefix, within_bucket, prefix)
        return {F.max: F.greatest, F.min: F.least}[agg_fn](within_bucket, prefix)

    return (
        _aggregate_preceding_rows(bucketed, bucket_keys, order, aggregates)
        .join(
            prefix_totals.select(
                *keys, F.col("_summed").alias("_bucket"), *prefix_aggs
            ),
            bucket_keys,
        )
        .withColumns(
            {
                name: merge_with_prefix(name, agg_fn)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .drop("_bucket", *prefix_aggs)
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )


def with_range_bucket(df: DataFrame, bucket_col: str, *order: str) -> DataFrame:
    """Add a range-partitioned bucket column for `with_running_aggregates`.

    Use this when the sort order has no natural bucket; it tolerates skewed values. Range bounds
    are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(bucket_col, F.spark_partition_id())
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str, length: str
) -> DataFrame:
    """Return the ranges `gap_start` to `gap_end` missing from an integer column, per `keys`.

    Values are packed into 64-bit masks before the shuffle, and only masks at a gap are unpacked.
    """
    # Filter nulls up front. Otherwise the join in `with_running_aggregates` would add this filter
    # to only one branch, causing the input to be scanned twice.
    non_null = df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, sequence_col))
    )
    bitmasks = non_null.groupBy(*keys, F.shiftright(sequence_col, 6).alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({sequence_col} & 63))) AS mask"),
        F.expr(f"min({sequence_col}) AS lowest"),
        F.expr(f"max({sequence_col}) AS highest"),
    )
    bucket = F.shiftright("word", _BUCKETS_PER_TIER_BITS)
    unpack_mask_sql = (
        "filter(sequence(lowest, highest), each -> getbit(mask, int(each & 63)) = 1)"
    )
    return (
        with_running_aggregates(
            bitmasks, keys, ["word"], bucket, previous=(F.max, F.col("highest"))
        )
        .filter("lowest - 1 > previous OR bit_count(mask) <= highest - lowest")
        .withColumn("present", F.expr(unpack_mask_sql))
        .selectExpr(
            *keys,
            "inline(arrays_zip(array_prepend(present, previous), present)) AS (below, above)",
        )
        .filter("above - 1 > below")
        .selectExpr(
            *keys,
            "below + 1 AS gap_start",
            "above - 1 AS gap_end",
            f"above - 1 - below AS {length}",
        )
    )
