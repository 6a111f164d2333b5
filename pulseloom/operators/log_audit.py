"""Audits of the message log. No step requires a whole log partition to fit in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.clock import MINUTE_US, minute_start, parse_sent_at, utc_date
from pulseloom.functions.payload import payload_fields
from pulseloom.functions.signal import fingerprint
from pulseloom.operators.messages import decode_messages, decode_headers
from pulseloom.operators.ordered import find_gaps, with_running_aggregates
from pulseloom.operators.segments import usable
from pulseloom.sources.scratch import materialize

# Expected JSON type of each declared field.
DECLARED_TYPES = {"timestamp": "string", "label": "string", "ecg_signal": "array"}

_BUCKET_BITS = 16
_SKETCH_BITS = 15


def _bucket(col_name: str) -> Column:
    return F.shiftright(col_name, _BUCKET_BITS)


def compute_partition_bounds(log: DataFrame) -> DataFrame:
    """Compute the first offset, exclusive end offset and message volume of each partition."""
    return log.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.count("*").alias("messages"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("payload_bytes"),
        F.max_by("logged_at", "msg_offset").alias("last_logged_at"),
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each partition."""
    return find_gaps(
        log, ["topic", "partition_id"], "msg_offset", length="missing_offsets"
    )


def compute_run_offset_ranges(log: DataFrame) -> DataFrame:
    """Compute the offset range each once-a-minute run consumes per partition of a single topic.

    Runs start on the minute and read up to the highest offset logged so far, so a message is
    consumed by the first run that sees either it or a higher offset.
    """
    next_run_at = minute_start(F.col("logged_at")) + F.expr("INTERVAL 1 MINUTE")
    scheduled = with_running_aggregates(
        log.select("partition_id", "msg_offset", next_run_at.alias("due")),
        ["partition_id"],
        [F.desc("msg_offset")],
        -_bucket("msg_offset"),
        overtaken=(F.min, F.col("due")),
    )
    runs = scheduled.groupBy(
        F.least("due", "overtaken").alias("run_at"), "partition_id"
    ).agg((F.max("msg_offset") + 1).alias("end_offset"), F.count("*").alias("messages"))
    offset_ranges = with_running_aggregates(
        runs,
        ["partition_id"],
        ["run_at"],
        F.unix_date(utc_date(F.col("run_at"))),
        start_offset=(F.max, F.col("end_offset")),
    )
    return offset_ranges.fillna(0, ["start_offset"]).select(
        "run_at", "partition_id", "start_offset", "end_offset", "messages"
    )


def late_messages(log: DataFrame, max_delay_us: int = MINUTE_US) -> DataFrame:
    """Return a single topic's messages logged more than `max_delay_us` after they were sent.

    `behind_us` is how far a message lags the latest send time at earlier offsets in its partition.
    """
    sent_us = F.unix_micros(parse_sent_at(F.col("sent_at")))
    delays = materialize(
        decode_headers(log)
        .withColumn("sent_us", sent_us)
        .selectExpr(
            "partition_id",
            "msg_offset",
            "sent_us",
            "unix_micros(logged_at) - sent_us AS delay_us",
        )
    )
    with_running_max = with_running_aggregates(
        delays.filter(F.col("sent_us").isNotNull()),
        ["partition_id"],
        ["msg_offset"],
        _bucket("msg_offset"),
        newest_us=(F.max, F.col("sent_us")),
    )
    return with_running_max.filter(F.col("delay_us") > max_delay_us).selectExpr(
        "partition_id",
        "msg_offset",
        "delay_us",
        "greatest(newest_us - sent_us, 0) AS behind_us",
    )


def count_field_usage(log: DataFrame) -> DataFrame:
    """Count messages by day, top-level payload field and JSON type."""
    declared_types = F.create_map(
        *(F.lit(text) for pair in DECLARED_TYPES.items() for text in pair)
    )
    return (
        log.select(
            utc_date(F.col("logged_at")).alias("log_day"),
            F.inline(payload_fields(F.col("payload"))),
        )
        .groupBy("log_day", "field_name", "json_type")
        .agg(F.count("*").alias("messages"))
        .withColumn(
            "declared",
            F.try_element_at(declared_types, "field_name").eqNullSafe(
                F.col("json_type")
            ),
        )
    )


def _fingerprint_signals(log: DataFrame, *keep_cols: str | Column) -> DataFrame:
    return usable(decode_messages(log)).select(
        *keep_cols, *fingerprint(F.col("ecg_signal"))
    )


def replayed_signals(log: DataFrame) -> DataFrame:
    """Return one row per duplicated usable signal, identified by its earliest message.

    Each message is counted once by timestamp and once by label. This allows partial aggregation
    before the shuffle and avoids skew when a signal is replayed with many distinct timestamps.
    """
    arrival = F.struct("logged_at", "partition_id", "msg_offset").alias("arrival")
    unpivoted_headers = F.expr(
        "stack(2, 'time', sent_at, 'label', label) AS (kind, text)"
    )
    header_counts = (
        _fingerprint_signals(log, arrival, "sent_at", "label")
        .select("print_a", "print_b", "arrival", unpivoted_headers)
        .groupBy("print_a", "print_b", "kind", "text")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrival").alias("arrival"),
            F.max("arrival.logged_at").alias("last_logged_at"),
        )
    )
    return (
        header_counts.groupBy("print_a", "print_b")
        .agg(
            F.min("arrival")["partition_id"].alias("partition_id"),
            F.min("arrival")["msg_offset"].alias("msg_offset"),
            F.expr("sum(messages) FILTER (WHERE kind = 'time') AS messages"),
            F.expr("count(text) FILTER (WHERE kind = 'time') AS distinct_times"),
            F.expr("count(text) FILTER (WHERE kind = 'label') AS distinct_labels"),
            F.max("last_logged_at").alias("last_logged_at"),
        )
        .filter("messages > 1")
        .drop("print_a", "print_b")
    )


def estimate_distinct_signals(log: DataFrame) -> DataFrame:
    """Count usable messages and estimate distinct signals, per day and overall (`all`).

    The HyperLogLog estimate has a relative error of about 0.6%.
    """
    day = utc_date(F.col("logged_at")).cast("string").alias("day")
    daily_sketches = (
        _fingerprint_signals(log, day)
        .groupBy("day")
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("print_a", _SKETCH_BITS).alias("sketch"),
        )
    )
    default_total = log.sparkSession.sql("SELECT 'all' AS time_span, 0L AS messages")
    return (
        daily_sketches.selectExpr(
            "explode(array(day, 'all')) AS time_span", "messages", "sketch"
        )
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("time_span")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_signals"
            ),
        )
    )
