"""Resample the sources of a corpus to target weights, with a cap on epochs per source.

Targets are computed by capped water-filling. Each source contributes a whole number of full epochs
plus a seeded sample for the remainder. Its few large documents are sampled first, and the rest of
the target is filled with small documents in seeded hash order. Only the cutoff in that order is
computed, so no text has to be shuffled.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.llm.rows import KEY_COLUMNS, to_keyed_rows, from_keyed_rows
from pulseloom.llm.text import word_count
from pulseloom.operators.joins import join_lookup
from pulseloom.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# A document is large if it exceeds 1/N of its source's size, so a source has fewer than N of them.
LARGE_DOC_DIVISOR = 100
_DRAW_BITS = 63
_RESULT_COLUMNS = ["size", "source_size", "target", "taken", "repeats"]


def _source_key(source: Column) -> Column:
    """Return a non-null join key for the source that sorts by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _rank_sources(sources: DataFrame) -> DataFrame:
    """Add a zero-based `rank`. The global window only processes one row per range partition."""
    partitioned = materialize(
        sources.repartitionByRange("source").withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    offsets = (
        partitioned.groupBy("range_no")
        .count()
        .select("range_no", offset.alias("earlier"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("range_no").orderBy("source")) - 1
    )
    return partitioned.join(offsets, "range_no").withColumn(
        "rank", F.col("earlier") + local_rank
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = sources.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()],
            "source string, weight double",
        ).withColumn("source", _source_key(F.col("source")))
        return sources.join(weights_df, "source", "left").fillna({"weight": 0.0})
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return _rank_sources(sources).withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column to `sources`, which must have `source_size` and `weight` columns.

    The budget is allocated in proportion to weight. Sources that would exceed `max_epochs` are
    capped, and the excess is redistributed until none exceeds its cap. Any budget that no source
    can absorb is left unallocated.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_total, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_total or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _is_large_doc() -> Column:
    return F.col("size") * LARGE_DOC_DIVISOR > F.col("source_size")


def _sample_large_docs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Sample each source's large documents and reduce its `quota` accordingly.

    Adds the `draw` values of all large documents as `large`, and of the sampled ones as `chosen`.
    Documents are processed in descending size order and selected with probability remaining quota /
    remaining words. If either outcome would make the quota unreachable, the one with the smaller
    error is used.
    """

    def make_state(quota: Column, remaining_words: Column, selected: Column) -> Column:
        return F.struct(
            quota.alias("quota"),
            remaining_words.alias("undecided"),
            selected.alias("chosen"),
        )

    def update_state(acc: Column, doc: Column) -> Column:
        quota = acc["quota"]
        remaining_words = acc["undecided"] - doc["words"]
        selected = acc["chosen"]
        excess = doc["words"] - quota
        shortfall = quota - remaining_words
        is_sampled = doc["draw"] / 2.0**_DRAW_BITS * acc["undecided"] < quota
        should_select = F.when(
            F.greatest(excess, shortfall) > 0, excess < shortfall
        ).otherwise(is_sampled)
        selected_state = make_state(
            quota - doc["words"], remaining_words, F.array_append(selected, doc["draw"])
        )
        return F.when(should_select, selected_state).otherwise(
            make_state(quota, remaining_words, selected)
        )

    large_docs_by_source = (
        join_lookup(doc_sizes, quotas, ["source"], "draw")
        .filter(_is_large_doc())
        .repartition("source")
        .groupBy("source", "draw")
        .agg(F.sum("size").alias("words"))
        .groupBy("source")
        .agg(
            F.sort_array(F.collect_list(F.struct("words", "draw")), asc=False).alias(
                "large"
            )
        )
    )
    large_docs = F.coalesce("large", F.array())
    initial_state = make_state(
        F.col("quota"), F.col("source_size"), F.array().cast("array<bigint>")
    )
    final_state = F.aggregate(large_docs, initial_state, update_state)
    sampled = quotas.join(large_docs_by_source, "source", "left").withColumn(
        "end", final_state
    )
    remaining_quota = F.least("end.quota", "end.undecided")
    return sampled.withColumns(
        {
            "large": large_docs["draw"],
            "chosen": F.col("end.chosen"),
            "quota": remaining_quota,
        }
    ).drop("end")


def _find_quota_crossing(doc_sizes: DataFrame, order_column: str) -> DataFrame:
    """Find, per source, the `order_column` value at which the running word count reaches `quota`.

    Only small documents are counted. The returned `quota` is the amount remaining before that value.
    """
    small_docs = doc_sizes.filter(~_is_large_doc())
    word_counts = small_docs.groupBy(
        "source", "source_size", "quota", order_column
    ).agg(F.sum("size").alias("words"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy(order_column)
    ) - F.col("words")
    remaining_quotas = word_counts.withColumn("quota", F.col("quota") - preceding_words)
    return remaining_quotas.filter("quota > 0 AND quota <= words")


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, n_docs: int
) -> DataFrame:
    """Find, per source, the inclusive cutoff `last_draw` whose sample comes closest to `quota`.

    The search runs in two stages: across buckets, then within one bucket. Using about sqrt(`n_docs`)
    buckets limits the window partitions of both stages to about that many rows.
    """
    bucket_bits = max(1, math.isqrt(n_docs).bit_length())
    doc_sizes = doc_sizes.withColumn(
        "bucket", F.shiftright("draw", _DRAW_BITS - bucket_bits)
    )
    cutoff_buckets = _find_quota_crossing(
        join_lookup(doc_sizes, quotas, ["source"], "draw"), "bucket"
    )
    bucket_docs = join_lookup(
        doc_sizes,
        materialize(cutoff_buckets.drop("words")),
        ["source", "bucket"],
        "draw",
    )
    exclude_boundary = (2 * F.col("quota") < F.col("words")).cast("long")
    return _find_quota_crossing(bucket_docs, "draw").select(
        "source", (F.col("draw") - exclude_boundary).alias("last_draw")
    )


def _compute_repeats(
    docs: DataFrame, weights: Weights, budget_share: float, max_epochs: float, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget_share, max_epochs) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, share or epochs"
        )

    rows = to_keyed_rows(docs).withColumns(
        {
            "source": _source_key(F.col("rest.source")),
            "size": word_count("text"),
            "draw": F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), *KEY_COLUMNS), 64 - _DRAW_BITS
            ),
        }
    )
    doc_sizes = materialize(rows.select("source", "size", "draw"))
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = materialize(_assign_weights(sources, weights))
    n_words, n_docs = sources.agg(F.sum("source_size"), F.sum("n_docs")).first()

    targets = water_fill(sources, budget_share * (n_words or 0), max_epochs).withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    quota = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast(
        "long"
    )
    quotas = targets.select(
        "source", "source_size", "target", "epochs", quota.alias("quota")
    )
    large_doc_samples = materialize(_sample_large_docs(doc_sizes, quotas))
    cutoffs = _find_sampling_cutoffs(
        doc_sizes,
        large_doc_samples.select("source", "source_size", "quota"),
        n_docs or 0,
    )
    sampling_plan = large_doc_samples.join(cutoffs, "source", "left")

    draw = F.col("draw")
    within_cutoff = F.coalesce(draw <= F.col("last_draw"), F.lit(False))
    is_sampled = F.array_contains("chosen", draw) | (
        within_cutoff & ~F.array_contains("large", draw)
    )
    repeats = F.col("epochs") + is_sampled.cast("long")
    return join_lookup(
        rows, materialize(sampling_plan), ["source"], "draw"
    ).withColumns({"repeats": repeats, "taken": repeats * F.col("size")})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add `repeats`, the number of times each document appears in a mix weighted by `source`.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence that
    is assigned round-robin to the sources in code-point order. The word budget is `budget_share`
    times the corpus's word count, and each source's target is capped at `max_epochs` times its
    size. Also adds the document's `size` in words, its source's `source_size` and `target`, and
    `taken` (`repeats` times `size`). Documents are never split. A source deviates from its target by
    at most half a document, and by at most 0.5% of its size whenever its small documents can
    compensate for the large ones.

    Null is treated as a separate source and sorts last. A null or empty text has size 0. Duplicate
    rows are all counted and get the same `repeats`. The result depends on `seed`, but not on row
    order or partitioning. See `rows` for the handling of null IDs, ties, other columns and empty
    tables.
    """
    return from_keyed_rows(
        _compute_repeats(docs, weights, budget_share, max_epochs, seed),
        docs.columns,
        _RESULT_COLUMNS,
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row `repeats` times (see `mix_sources`), with a zero-based `epoch` column."""
    selected = _compute_repeats(docs, weights, budget_share, max_epochs, seed).filter(
        "repeats > 0"
    )
    epochs = F.explode(F.sequence(F.lit(0), F.col("repeats").cast("int") - 1))
    return from_keyed_rows(
        selected.withColumn("epoch", epochs), docs.columns, ["epoch"]
    )
