"""Decode, encode and validate log messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.payload import decode_header, decode_record, encode_record
from pulseloom.functions.signal import reject_reason
from pulseloom.operators.segments import extract_scorable_vectors

MESSAGE_KEY = ("topic", "partition_id", "msg_offset")


def repartition_if_underutilized(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by a unique key if at least half of the cores would otherwise be idle.

    The key defaults to the message's partition and offset. Parsing JSON costs far more than
    reading it, so a few compressed files can leave a lot of work on too few tasks.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, *(key_cols or ("partition_id", "msg_offset")))


def decode_messages(log: DataFrame) -> DataFrame:
    """Add `sent_at`, `label` and `ecg_signal` from `payload`."""
    return log.select("*", decode_record(F.col("payload")))


def decode_headers(log: DataFrame) -> DataFrame:
    """Add only `sent_at` and `label` from `payload`."""
    return log.select("*", decode_header(F.col("payload")))


def encode_messages(segments: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and a `payload` serialized from `sent_at`, `label` and `ecg_signal`."""
    payload = encode_record(F.col("sent_at"), F.col("label"), F.col("ecg_signal"))
    return segments.select(*keep_cols, payload.alias("payload"))


def validate_messages(log: DataFrame) -> DataFrame:
    """Decode messages and add `sample_count` and a rejection `reason`, which is null if usable."""
    signal = F.col("ecg_signal")
    reason = F.when(F.col("payload").isNull(), "no_payload").otherwise(
        reject_reason(signal)
    )
    return decode_messages(log).withColumns(
        {"reason": reason, "sample_count": F.array_size(signal)}
    )


def extract_feature_vectors(log: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and the feature `vector` of scorable (usable, non-constant) messages."""
    return extract_scorable_vectors(decode_messages(log), *keep_cols)
