"""Progress documents, `{"<topic>": {"<partition>": <next offset to read>}}`, and their history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.joins import join_lookup
from pulseloom.operators.ordered import with_running_aggregates, with_range_bucket
from pulseloom.sources.scratch import materialize

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def _object_pattern(key_pattern: str, value_pattern: str) -> str:
    member = f"{_WHITESPACE_PATTERN}{key_pattern}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{value_pattern}{_WHITESPACE_PATTERN}"
    return rf"\{{(?:{member}(?:,{member})*+|{_WHITESPACE_PATTERN})\}}"


# The JSON parser accepts quoted numbers and trailing text, so validate the structure with a regex.
_OFFSETS_PATTERN = _object_pattern('"[0-9]++"', "(?:-?0|[1-9][0-9]*+)")
_DOCUMENT_PATTERN = (
    r"\A"
    + _WHITESPACE_PATTERN
    + _object_pattern(r'"(?:[^"\\]++|\\.)*+"', _OFFSETS_PATTERN)
    + _WHITESPACE_PATTERN
    + r"\z"
)

_ENTRIES_SQL = """
    flatten(transform(map_entries(document), topic -> transform(map_entries(topic.value), entry ->
        struct(topic.key AS topic, try_cast(entry.key AS int) AS partition_id,
               try_cast(entry.value AS bigint) AS next_offset))))
"""


def parse_progress(versions: DataFrame) -> DataFrame:
    """Replace `file_text` with an array of `saved` entries, or null if any part is malformed."""
    text = F.col("file_text")
    document = F.when(
        text.rlike(_DOCUMENT_PATTERN),
        F.from_json(text, "map<string, map<string, string>>"),
    )
    in_range_sql = (
        "forall(saved, entry -> entry.partition_id >= 0 AND entry.next_offset >= 0)"
    )
    return (
        versions.withColumn("document", document)
        .withColumn("saved", F.expr(_ENTRIES_SQL))
        .withColumn("saved", F.when(F.expr(in_range_sql), F.col("saved")))
        .drop("file_text", "document")
    )


def entries(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode readable versions into one `topic`, `partition_id`, `next_offset` row per entry."""
    return (
        parse_progress(versions)
        .select(*extra_cols, F.inline_outer("saved"))
        .filter(F.col("partition_id").isNotNull())
    )


def positions(versions: DataFrame, topic: str, jobs: Sequence[str]) -> DataFrame:
    """Return each job's `saved_offset` per partition: the maximum over its readable versions.

    The latest version alone is not enough: it may be corrupt, rewound, or missing a partition.
    """
    return (
        entries(versions.filter(F.col("job").isin(*jobs)), "job")
        .filter(F.col("topic") == topic)
        .groupBy("job", "partition_id")
        .agg(F.max("next_offset").alias("saved_offset"))
    )


def with_positions(
    messages: DataFrame, saved_offsets: DataFrame, jobs: Sequence[str]
) -> DataFrame:
    """Add a `positions` array to one topic's messages: each job's saved offset, defaulting to 0."""
    job_offsets = [
        F.max(F.when(F.col("job") == job, F.col("saved_offset"))) for job in jobs
    ]
    lookup = materialize(
        saved_offsets.groupBy("partition_id").agg(
            F.array(*job_offsets).alias("positions")
        )
    )
    filled_offsets = [
        F.coalesce(F.col("positions")[index], F.lit(0)) for index in range(len(jobs))
    ]
    joined = join_lookup(
        messages, lookup, ["partition_id"], spread_by="msg_offset", how="left"
    )
    return joined.withColumn("positions", F.array(*filled_offsets))


def filter_consumed(
    messages: DataFrame, saved_offsets: DataFrame, job: str
) -> DataFrame:
    """Keep the messages of one topic whose offset is below the job's saved offset."""
    joined = with_positions(messages, saved_offsets, [job])
    return joined.filter(F.col("msg_offset") < F.col("positions")[0]).drop("positions")


def compute_lag(
    messages: DataFrame, saved_offsets: DataFrame, jobs: Sequence[str]
) -> DataFrame:
    """Compute each job's backlog and offsets that expired unread, in a single scan of one topic."""

    def build_backlog_struct(index: int, job: str) -> Column:
        position = F.col("positions")[index]
        is_pending = F.col("msg_offset") >= position
        return F.struct(
            F.lit(job).alias("job"),
            F.col("partition_id"),
            F.max(position).alias("saved_offset"),
            F.count_if(is_pending).alias("pending_messages"),
            F.sum(F.when(is_pending, F.col("bytes")).otherwise(0)).alias(
                "pending_bytes"
            ),
            F.min(F.when(is_pending, F.col("logged_at"))).alias("oldest_pending_at"),
            F.greatest(F.min("msg_offset") - F.max(position), F.lit(0)).alias(
                "expired_offsets"
            ),
        )

    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).alias("bytes")
    return (
        with_positions(
            messages.select("partition_id", "msg_offset", "logged_at", payload_bytes),
            saved_offsets,
            jobs,
        )
        .groupBy("partition_id")
        .agg(
            F.array(
                *(build_backlog_struct(index, job) for index, job in enumerate(jobs))
            ).alias("backlogs")
        )
        .select(F.inline("backlogs"))
    )


def faults(versions: DataFrame) -> DataFrame:
    """Report whether each version is readable, and count rewound offsets and dropped partitions."""
    order_cols = ["saved_at", "version_id"]
    history = with_range_bucket(parse_progress(versions), "era", "job", *order_cols)
    saved_offsets = history.select("job", *order_cols, "era", F.inline("saved"))
    with_previous_max = with_running_aggregates(
        saved_offsets,
        ["job", "topic", "partition_id"],
        order_cols,
        F.col("era"),
        reached=(F.max, F.col("next_offset")),
    )
    version_counts = with_previous_max.groupBy("version_id").agg(
        F.count_if(F.col("next_offset") < F.col("reached")).alias("rewound"),
        F.count("reached").alias("named_again"),
        F.count_if(F.col("reached").isNull()).alias("named_first"),
    )
    history_with_counts = (
        history.select(
            "job",
            *order_cols,
            "era",
            F.array_size("saved").cast("long").alias("entries"),
        )
        .join(version_counts, "version_id", "left")
        .fillna(0, ["rewound", "named_again", "named_first"])
    )
    with_known_partitions = with_running_aggregates(
        history_with_counts,
        ["job"],
        order_cols,
        F.col("era"),
        known=(F.sum, F.col("named_first")),
    )
    is_readable = F.col("entries").isNotNull()
    return with_known_partitions.select(
        "version_id",
        "job",
        is_readable.alias("readable"),
        "entries",
        F.when(is_readable, F.col("rewound")).alias("rewound"),
        F.when(is_readable, F.coalesce("known", F.lit(0)) - F.col("named_again")).alias(
            "forgotten"
        ),
    )
