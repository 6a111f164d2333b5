"""Exact medians and quantiles for groups of any size.

Each group is given as *tallies* (value counts): rows with an array of finite `values` and an array
of `weights` holding their frequencies. Weights may be null throughout, meaning each value occurs
once. A small group is sorted in a single task. A larger group is first bracketed: its quantile
lies between the minimum and maximum of its per-row quantiles. Histograms, partially aggregated in
each task, then narrow the bracket until it contains few values. Clamping a group to its bracket
preserves the quantile, so only values inside a bracket are exploded into rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.batches import list_udf
from pulseloom.functions.columns import evaluate_once
from pulseloom.operators.joins import join_lookup
from pulseloom.sources.scratch import materialize

MAX_VALUES_PER_GROUP = 250_000
HISTOGRAM_CELLS = 1_024


def tally(array_col: Column) -> Column:
    """Return a struct of an array's distinct finite `values` and their counts as `weights`."""

    def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(values[np.isfinite(values)], return_counts=True)

    return list_udf(count_values, "values array<double>, weights array<bigint>")(
        array_col
    )


def entries(value_counts: DataFrame) -> DataFrame:
    """Explode value counts into one row per `value` and its `weight`."""
    pairs_sql = "inline(arrays_zip(values, weights)) AS (value, weight)"
    return value_counts.selectExpr("*", pairs_sql).drop("values", "weights")


def exact_medians(
    value_counts: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_VALUES_PER_GROUP,
    min_values: int = 1,
) -> DataFrame:
    """Compute the `median` of each `keys` group that has at least `min_values` values.

    For an even count, the median is the mean of the two middle values.
    """
    middle_values = exact_quantiles(value_counts, keys, [50], limit).filter(
        f"value_count >= {min_values}"
    )
    return middle_values.selectExpr(
        *keys, "if(lower = upper, lower, (lower + upper) / 2) AS median"
    )


def exact_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    limit: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Compute `value_count` and the lower and upper quantile per `keys` and `percent` (1 to 99).

    `lower` is the smallest value with at least that percentage of its group at or below it, and
    `upper` is the smallest with more than that percentage. No task holds more than about `limit`
    values of a group. The keys must not be null, and the input is scanned more than once.
    """
    percent_col = F.explode(F.lit([*percents]))
    quantile_keys = [*keys, "percent"]
    parts_agg = F.expr("collect_list(struct(values, weights)) AS parts")

    def collect_small_groups(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(parts_agg).withColumn("percent", percent_col)

    non_empty = value_counts.filter("size(values) > 0").select(
        *keys, "values", "weights"
    )
    per_percent = non_empty.withColumn("percent", percent_col).withColumn(
        "task", F.spark_partition_id()
    )
    if (brackets := _initial_brackets(per_percent, quantile_keys, limit)) is None:
        groups = collect_small_groups(non_empty)
    else:
        bracketed = join_lookup(
            per_percent, brackets, quantile_keys, spread_by="task", how="left"
        )
        small_groups = collect_small_groups(
            bracketed.filter(f"low IS NULL AND percent = {percents[0]}")
        )
        large_groups = (
            _clamp_to_brackets(bracketed.filter("low IS NOT NULL"), quantile_keys)
            .groupBy(*quantile_keys)
            .agg(parts_agg)
        )
        groups = small_groups.unionByName(large_groups)

    quantile_col = _quantile(F.flatten("parts.values"), F.flatten("parts.weights"))
    return groups.select(
        *quantile_keys, evaluate_once(quantile_col).alias("found")
    ).select(*quantile_keys, "found.*")


def _weights_or_ones(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    return weights if len(weights) else np.ones(len(values), np.int64)


def _values_around_rank(
    values: np.ndarray, weights: np.ndarray, percent: np.ndarray
) -> tuple:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(_weights_or_ones(weights, values)[order])
    scaled_rank = int(cumulative_weights[-1]) * percent.item()
    ranks = [(scaled_rank + 99) // 100, scaled_rank // 100 + 1]
    return (
        cumulative_weights[-1],
        *values[order[np.searchsorted(cumulative_weights, ranks)]],
    )


def _quantile(values: Column, weights: Column) -> Column:
    quantile_udf = list_udf(
        _values_around_rank, "value_count bigint, lower double, upper double"
    )
    return quantile_udf(values, weights, F.array("percent"))


def _clamp(values: np.ndarray, weights: np.ndarray, bracket: np.ndarray) -> tuple:
    weights = _weights_or_ones(weights, values)
    is_below = values <= bracket[0]
    is_inside = ~is_below & (values < bracket[1])
    boundary_weights = [weights[is_below].sum(), weights[~is_below & ~is_inside].sum()]
    values = np.append(values[is_inside], bracket)
    weights = np.append(weights[is_inside], boundary_weights)
    return values[weights > 0], weights[weights > 0]


def _clamp_entries(bracketed: DataFrame) -> DataFrame:
    """Return the `entries` between `low` and `high`, merging the rest into one entry per bound."""
    clamp_udf = list_udf(_clamp, "values array<double>, weights array<bigint>")
    clamped = bracketed.withColumn(
        "kept", clamp_udf("values", "weights", F.array("low", "high"))
    )
    return entries(clamped.drop("values", "weights").select("*", "kept.*").drop("kept"))


def _initial_brackets(
    value_counts: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return `low` and `high` for each group with over `limit` values, or None if no group has."""
    size_agg = F.expr("sum(size(values)) AS inside")
    if value_counts.groupBy(*keys).agg(size_agg).filter(f"inside > {limit}").isEmpty():
        return None
    row_quantiles = value_counts.withColumn(
        "own", _quantile(F.col("values"), F.col("weights"))
    )
    bound_aggs = F.min("own.lower").alias("low"), F.max("own.upper").alias("high")
    brackets = materialize(
        row_quantiles.groupBy(*keys)
        .agg(*bound_aggs, size_agg)
        .filter(f"inside > {limit}")
    )
    needs_narrowing = F.expr(f"inside > {limit} AND low < high")
    while not brackets.filter(needs_narrowing).isEmpty():
        bracketed = join_lookup(
            value_counts, brackets.filter(needs_narrowing), keys, spread_by="task"
        )
        narrowed = _narrow_brackets(_clamp_entries(bracketed), keys)
        brackets = materialize(brackets.filter(~needs_narrowing).union(narrowed))
    return brackets


def _narrow_brackets(bracketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each bracket to the histogram bin that contains the target ranks."""
    # Halve the values to avoid overflow when a bracket spans nearly the whole double range.
    scale_sql = "if(high - low < double('inf'), 1D, 0.5D)"
    fraction_sql = f"(value * {scale_sql} - low * {scale_sql}) / (high * {scale_sql} - low * {scale_sql})"
    bin_sql = f"floor({fraction_sql} * {HISTOGRAM_CELLS})"
    group_window = Window.partitionBy(*keys)
    return (
        bracketed.groupBy(*keys, F.expr(bin_sql).alias("cell"))
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("count(*) AS members"),
            F.expr("min(value) AS least"),
            F.expr("max(value) AS most"),
        )
        .withColumn("total", F.sum("weight").over(group_window))
        .withColumn("last_rank", F.sum("weight").over(group_window.orderBy("cell")))
        .selectExpr(
            "*",
            "last_rank - weight + 1 AS first_rank",
            "(total * percent + 99) div 100 AS lower_rank",
            "(total * percent) div 100 + 1 AS upper_rank",
        )
        .filter("first_rank <= upper_rank AND last_rank >= lower_rank")
        .groupBy(*keys)
        .agg(
            F.expr("min(if(last_rank = lower_rank, most, least)) AS low"),
            F.expr("max(if(first_rank = upper_rank, least, most)) AS high"),
            F.expr("if(count(*) = 1, max(members), 0) AS inside"),
        )
    )


def _clamp_to_brackets(bracketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clamp each group's values to its bracket and sum the weights of equal values."""
    return (
        _clamp_entries(bracketed)
        .groupBy(*keys, "value")
        .agg(F.expr("array(sum(weight)) AS weights"))
        .selectExpr(*keys, "array(value) AS values", "weights")
    )
