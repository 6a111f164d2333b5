"""Assemble streamed sample rows into 200-sample windows, emitting each when it is complete.

State is keyed by *page*, a group of 64 windows. It holds a flag for each emitted window, so that
late duplicates are ignored, and buffers samples only for incomplete windows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from pulseloom.functions.columns import floor_div
from pulseloom.functions.signal import null_indexes
from pulseloom.operators.runs import LEAD, pack_runs
from pulseloom.schemas import SEGMENT_SAMPLES
from pulseloom.session import unless_set
from pulseloom.streaming.runner import STATE_ON_DISK, create_stream_writer

WINDOWS_SCHEMA = "record_id bigint, window_no bigint, ecg_signal array<double>"

_PAGE_WINDOWS = 64
_PAGE_SAMPLES = _PAGE_WINDOWS * SEGMENT_SAMPLES
# pandas represents both null and NaN as NaN, so each sample carries an explicit null flag.
_SAMPLE_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f8"), ("is_null", "?")])
_STATE_SCHEMA = "sent binary, waiting binary"
_ASSEMBLED_SCHEMA = (
    "record_id bigint, window_no bigint, "
    "values array<double>, holes array<bigint>, nulls array<bigint>"
)


def _assemble_page(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a batch's runs into one page's state and yield the newly completed windows."""
    emitted_bytes, buffered_bytes = (
        state.get if state.exists else (bytes(_PAGE_WINDOWS), b"")
    )
    emitted = np.frombuffer(emitted_bytes, bool)
    buffered = np.frombuffer(buffered_bytes, _SAMPLE_DTYPE)
    page = np.zeros(_PAGE_SAMPLES, _SAMPLE_DTYPE)
    received = np.zeros(_PAGE_SAMPLES, bool)
    page["slot"] = np.arange(_PAGE_SAMPLES)
    page[buffered["slot"]], received[buffered["slot"]] = buffered, True

    for runs in parts:
        starts = runs["slot"].to_numpy()
        sizes = runs["size"].to_numpy()
        slots = np.arange(sizes.sum()) + np.repeat(
            starts - (np.cumsum(sizes) - sizes), sizes
        )
        page["value"][slots], received[slots] = (
            np.concatenate(runs[LEAD].to_numpy()),
            True,
        )
        page["is_null"][np.concatenate(runs["null_slots"].to_numpy())] = True

    windows, filled = (array.reshape(_PAGE_WINDOWS, -1) for array in (page, received))
    complete = emitted | filled.all(axis=1)
    state.update((complete.tobytes(), windows[filled & ~complete[:, None]].tobytes()))

    newly_completed = np.flatnonzero(complete & ~emitted)
    if len(newly_completed):
        nan_mask = np.isnan(windows["value"][newly_completed])
        yield pd.DataFrame(
            {
                "record_id": key[0],
                "window_no": key[1] * _PAGE_WINDOWS + newly_completed,
                "values": list(
                    np.where(nan_mask, 0, windows["value"][newly_completed])
                ),
                "holes": list(map(np.flatnonzero, nan_mask)),
                "nulls": list(map(np.flatnonzero, windows["is_null"][newly_completed])),
            }
        )


def assemble_windows(samples_df: DataFrame) -> DataFrame:
    """Group streamed samples into windows, emitting each once, in the batch that completes it."""
    signal_sql = """if(size(holes) = 0, values, transform(values, (value, i) -> CASE
        WHEN array_contains(nulls, i) THEN NULL
        WHEN array_contains(holes, i) THEN double('nan') ELSE value END))"""
    slot = F.col("slot")
    return (
        pack_runs(samples_df, _PAGE_SAMPLES)
        .select(
            "record_id",
            floor_div(F.col("start"), _PAGE_SAMPLES).alias("page_no"),
            F.pmod("start", _PAGE_SAMPLES).alias("slot"),
            LEAD,
            F.size(LEAD).alias("size"),
        )
        .withColumn(
            "null_slots",
            F.transform(null_indexes(F.col(LEAD)), lambda index: index + slot),
        )
        .groupBy("record_id", "page_no")
        .applyInPandasWithState(
            _assemble_page, _ASSEMBLED_SCHEMA, _STATE_SCHEMA, "append", "NoTimeout"
        )
        .select("record_id", "window_no", F.expr(signal_sql).alias("ecg_signal"))
    )


class WindowAssembler:
    """Runs `assemble_windows` as a job, storing its checkpoint and result under one directory."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._uri = uri

    def start(self, samples_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query; incomplete windows persist across restarts."""
        writer = create_stream_writer(
            assemble_windows(samples_df), f"{self._uri}/checkpoint", every
        )
        with unless_set(self._spark, STATE_ON_DISK):
            return writer.start(f"{self._uri}/result", "parquet")

    def result(self) -> DataFrame:
        """Return the windows completed so far."""
        return self._spark.read.schema(WINDOWS_SCHEMA).parquet(f"{self._uri}/result")
