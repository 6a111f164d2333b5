"""Exactly-once ingestion of new log messages into the archive and feature table.

A run has three steps: `plan` selects and persists the offset ranges, `write` appends their
messages to the sinks, and `commit` saves progress. If a run is interrupted at any point, the next
run resumes from the persisted plan; writes are idempotent, so sinks skip a batch they already
contain. Concurrent runs share a single plan in the same way.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.transforms import features
from pulseloom.operators import messages, progress
from pulseloom.sources.feature_table import FeatureTable
from pulseloom.sources.log import (
    MessageLog,
    Offsets,
    OffsetRanges,
    collect_partition_rows,
)
from pulseloom.sources.progress_store import Batch, OffsetFault, ProgressStore
from pulseloom.sources.scratch import cached
from pulseloom.sources.sinks import AppendOnlyFolder, compact_partitions

logger = logging.getLogger(__name__)


class LostOffsetsError(RuntimeError):
    """Raised when committed offsets are out of range and the job does not allow data loss."""

    def __init__(self, job: str, faults: list[OffsetFault]):
        super().__init__(
            f"job {job} would lose messages: {', '.join(map(str, faults))}"
        )
        self.faults = faults


@dataclass(frozen=True)
class Sinks:
    """Ingest outputs: each message goes to the archive and to the feature table or quarantine."""

    archive: AppendOnlyFolder | None = None
    table: FeatureTable | None = None
    quarantine: AppendOnlyFolder | None = None

    def __post_init__(self) -> None:
        if bool(self.table) != bool(self.quarantine) or not (
            self.archive or self.table
        ):
            raise ValueError(
                "give an archive, a feature table with a quarantine, or both"
            )

    def append(self, batch_name: str, log_df: DataFrame) -> None:
        """Write a batch to every sink, fetching, decoding and extracting features only once."""
        records = messages.validate_messages(
            messages.repartition_if_underutilized(log_df)
        )
        records = records.withColumn("timestamp", F.col("sent_at"))
        if not self.table:
            self.archive.append(batch_name, records)
            return

        is_rejected = F.col("reason").isNotNull()
        features_df = records.withColumns(
            {
                "features": features(F.col("ecg_signal")),
                "payload": F.when(is_rejected, F.col("payload")),
            }
        )
        with cached(
            features_df if self.archive else features_df.drop("ecg_signal")
        ) as cached_df:
            if self.archive:
                self.archive.append(batch_name, cached_df)
            self.table.append(
                batch_name, cached_df.filter(~is_rejected).select("*", "features.*")
            )
            self.quarantine.append(
                batch_name, compact_partitions(cached_df.filter(is_rejected))
            )


def _faults(positions: Offsets, log_ranges: OffsetRanges) -> list[OffsetFault]:
    faults = []
    for partition, (earliest, end) in sorted(log_ranges.items()):
        committed = positions.get(partition, 0)
        if committed < earliest:
            faults.append(
                OffsetFault(partition, committed, "expired", earliest - committed)
            )
        elif committed > end:
            faults.append(OffsetFault(partition, committed, "ahead", committed - end))
    return faults


@dataclass(frozen=True)
class IngestJob:
    """A log consumer that tracks its own offsets.

    If a committed offset is out of range, the job fails unless `accepts_losses` is set. In that
    case it records the faults first, then reads whatever is available from each position onward.
    """

    name: str
    log: MessageLog
    sinks: Sinks
    store: ProgressStore
    accepts_losses: bool = False

    def adopt(self, progress_files: DataFrame) -> None:
        """Initialize offsets from existing progress files (`job`, `file_text`) on the first run."""
        if self.store.is_empty() and not self.store.planned(0):
            positions_df = progress.positions(
                progress_files, self.log.topic, [self.name]
            )
            self.store.advance(dict(collect_partition_rows(positions_df.drop("job"))))

    def plan(self, max_offsets: int | None = None) -> Batch | None:
        """Return the next batch, limited to `max_offsets` per partition, or None if caught up."""
        batch_number = self.store.next_number()
        if pending_batch := self.store.planned(batch_number):
            logger.warning(
                "job %s finishes the open batch %s", self.name, pending_batch.name
            )
            return pending_batch
        positions = self.store.positions(before=batch_number)
        log_ranges = self._held_around(positions)
        self._settle(_faults(positions, log_ranges))
        if max_offsets:
            unread = self.log.bounds(positions).items()
            ranges = {
                partition: (start, min(end, start + max_offsets))
                for partition, (start, end) in unread
            }
        else:
            ranges = {
                partition: (max(earliest, positions.get(partition, 0)), end)
                for partition, (earliest, end) in log_ranges.items()
                if positions.get(partition, 0) < end
            }
        return self.store.begin(batch_number, ranges) if ranges else None

    def _held_around(self, positions: Offsets) -> OffsetRanges:
        """Return enough of each partition's offset range to check that its position is in range.

        The last consumed message is usually still retained, so older offsets are not scanned.
        """
        last_read = {partition: offset - 1 for partition, offset in positions.items()}
        log_ranges = self.log.bounds(last_read)
        in_range = {
            p: offset
            for p, offset in last_read.items()
            if p in log_ranges and log_ranges[p][0] <= positions[p]
        }
        return log_ranges if in_range == last_read else self.log.bounds(in_range)

    def _settle(self, faults: list[OffsetFault]) -> None:
        if faults and not self.accepts_losses:
            raise LostOffsetsError(self.name, faults)
        if faults:
            self.store.record(faults)
            logger.warning(
                "job %s goes on past faults in %d partitions", self.name, len(faults)
            )

    def write(self, batch: Batch) -> None:
        """Append a batch to all sinks."""
        self.sinks.append(batch.name, self.log.read(batch.ranges))

    def commit(self, batch: Batch) -> None:
        """Mark a batch as complete in the progress store."""
        self.store.finish(batch)
        num_offsets = sum(end - start for start, end in batch.ranges.values())
        logger.info(
            "job %s took %d offsets as batch %s", self.name, num_offsets, batch.name
        )

    def run(self, max_offsets: int | None = None) -> Batch | None:
        """Plan, write and commit one batch, and return it."""
        if batch := self.plan(max_offsets):
            self.write(batch)
            self.commit(batch)
        return batch
