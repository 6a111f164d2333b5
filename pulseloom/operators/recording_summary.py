"""Per-recording summaries: statistics, quantiles and a consistency audit across three tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.columns import is_finite
from pulseloom.functions.dsp import RATE_HZ
from pulseloom.operators.joins import join_lookup
from pulseloom.operators.ordered import find_gaps
from pulseloom.operators.quantiles import entries, exact_medians, exact_quantiles, tally
from pulseloom.operators.runs import LEAD, TILE_SAMPLES, filter_finite_samples, tiles
from pulseloom.schemas import STATISTICS
from pulseloom.sources.scratch import materialize

LEADS = ("lead1_mv", "lead2_mv")


def _count_lead_values(samples: DataFrame, leads: Sequence[str]) -> DataFrame:
    """Count the occurrences of each finite value per `record_id`, `lead_no` and `tile_no`.

    ADC output has low cardinality, so later passes read far less data than the raw samples.
    """
    stack_args = ", ".join(
        f"{lead_no}, {lead}" for lead_no, lead in enumerate(leads, 1)
    )
    return materialize(
        tiles(samples, TILE_SAMPLES, leads=leads)
        .selectExpr("*", f"stack({len(leads)}, {stack_args}) AS (lead_no, lead)")
        .withColumn("tally", tally(F.col("lead")))
        .select("record_id", "lead_no", "tile_no", "tally.*")
    )


def compute_lead_statistics(samples: DataFrame) -> DataFrame:
    """Compute the nine summary statistics over the finite values of each recording and lead."""
    keys = ["record_id", "lead_no"]
    value_counts = _count_lead_values(samples, LEADS)
    totals = materialize(
        entries(value_counts)
        .groupBy(*keys)
        .agg(
            F.expr("sum(weight * value) / sum(weight) AS mean"),
            F.expr("sum(weight * abs(value)) AS mass"),
        )
    )
    distribution_stats = (
        entries(join_lookup(value_counts, totals, keys, spread_by="tile_no"))
        .selectExpr("*", "value - mean AS off", "try_divide(abs(value), mass) AS share")
        .groupBy(*keys)
        .agg(
            F.expr("sum(weight) AS sample_count"),
            F.expr("max(mean) AS mean"),
            F.expr("max(value) AS maximum"),
            F.expr("min(value) AS minimum"),
            F.expr("sum(weight * value * value) AS energy"),
            F.expr("sum(-weight * share * ln(share)) AS entropy"),
            F.expr("sum(weight * off * off) / sum(weight) AS m2"),
            F.expr("sum(weight * off * off * off) / sum(weight) AS m3"),
            F.expr("sum(weight * off * off * off * off) / sum(weight) AS m4"),
        )
        .withColumn("m2", F.expr("if(minimum = maximum, 0D, m2)"))
        .selectExpr(
            "*",
            "sqrt(m2) AS std",
            "try_divide(m3, pow(m2, 1.5)) AS skewness",
            "try_divide(m4, m2 * m2) - 3 AS kurtosis",
        )
    )
    medians = exact_medians(value_counts, keys)
    return distribution_stats.join(medians, keys).select(
        *keys, "sample_count", *STATISTICS
    )


def compute_amplitude_quantiles(
    samples: DataFrame, percents: Sequence[int] = (1, 50, 99)
) -> DataFrame:
    """Compute quantiles of the finite values of each recording's first lead, as `estimate`."""
    quantiles = exact_quantiles(
        _count_lead_values(samples, [LEAD]), ["record_id"], percents
    )
    return quantiles.selectExpr(
        "record_id", "percent", "value_count", "lower AS estimate"
    )


def find_dropouts(samples: DataFrame) -> DataFrame:
    """Find the gaps between finite samples where the first lead is missing or non-finite."""
    return find_gaps(
        filter_finite_samples(samples),
        ["record_id"],
        "sample_no",
        length="lost_samples",
    )


def audit_recordings(
    headers: DataFrame, samples: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Check each recording's header, samples and annotations for consistency.

    Positions are packed into 64-bit masks before the shuffle, which also deduplicates them.
    """
    position_bit = F.expr("shiftleft(1L, int(sample_no & 63))")
    sample_masks = samples.groupBy(
        "record_id", F.shiftright("sample_no", 6).alias("word")
    ).agg(
        F.bit_or(position_bit).alias("present"),
        F.bit_or(F.when(is_finite(F.col(LEAD)), position_bit).otherwise(0)).alias(
            "finite"
        ),
        F.count("*").alias("stored"),
        F.min("sample_no").alias("lowest"),
        F.max("sample_no").alias("highest"),
    )
    annotation_counts = (
        annotations.groupBy("record_id", "peak_no")
        .agg(F.count_distinct("annotation_id").alias("marks"))
        .groupBy("record_id", F.shiftright("peak_no", 6).alias("word"))
        .agg(
            F.sum("marks").alias("marks"),
            F.expr("collect_list(struct(peak_no, marks)) AS peaks"),
        )
    )
    has_sample_sql = "getbit(coalesce(present, 0L), int(peak.peak_no & 63))"
    metrics = {
        "sample_count": "sum(bit_count(present))",
        "repeated_rows": "sum(stored - bit_count(present))",
        "missing_samples": "max(highest) - min(lowest) + 1 - sum(bit_count(present))",
        "invalid_samples": "sum(bit_count(present ^ finite))",
        "annotations": "sum(marks)",
        "stray_annotations": f"sum(aggregate(peaks, marks, (n, peak) -> n - peak.marks * {has_sample_sql}))",
    }
    return (
        sample_masks.join(annotation_counts, ["record_id", "word"], "full")
        .groupBy("record_id")
        .agg(*(F.expr(metric_sql).alias(name) for name, metric_sql in metrics.items()))
        .join(headers.withColumn("has_header", F.lit(True)), "record_id", "full")
        .selectExpr(
            "record_id",
            "has_header IS NOT NULL AS has_header",
            f"rate_hz <=> {RATE_HZ} AS rate_ok",
            "declared_samples",
            *(f"coalesce({name}, 0) AS {name}" for name in metrics),
        )
    )
