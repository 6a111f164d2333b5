"""Per-job storage for committed offsets, planned batches and out-of-range offset faults."""

import json
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from pulseloom.sources.files import Journal
from pulseloom.sources.log import Offsets, OffsetRanges

OFFSET_FAULTS_SCHEMA = (
    "partition_id int, saved_offset bigint, fault string, fault_offsets bigint"
)


class OffsetFault(NamedTuple):
    """A committed offset that has `expired` from its partition or is `ahead` of the end offset."""

    partition_id: int
    saved_offset: int
    fault: str
    fault_offsets: int

    def __str__(self) -> str:
        return f"partition {self.partition_id} is {self.fault} by {self.fault_offsets} offsets"


@dataclass(frozen=True)
class Batch:
    """The offset ranges planned for progress version `number`. Sinks deduplicate on `name`."""

    number: int
    name: str
    ranges: OffsetRanges


class ProgressStore:
    """Versioned committed offsets for a job, stored with the batch plan for each version.

    A plan and its commit share a version number, and each is written once. Concurrent runs
    therefore follow the same plan, and a run that finishes late cannot overwrite a newer commit.
    """

    def __init__(self, spark: SparkSession, uri: str, job: str, topic: str):
        self._job = job
        self._topic = topic
        self._saved = Journal(spark, f"{uri}/{job}")
        self._plans = Journal(spark, f"{uri}/{job}/_plans")
        self._faults = Journal(spark, f"{uri}/{job}-faults")

    def is_empty(self) -> bool:
        """Return whether the job has no committed offsets in this store."""
        return not self._saved

    def next_number(self) -> int:
        """Return the version number of the next commit."""
        return len(self._saved)

    def positions(self, before: int | None = None) -> Offsets:
        """Return the next offset to read per partition; missing partitions start at 0.

        Uses the latest version, or the one preceding version `before` if given.
        """
        text = self._saved.latest() if before is None else self._saved.get(before - 1)
        offsets = json.loads(text or "{}").get(self._topic, {})
        return {int(partition): offset for partition, offset in offsets.items()}

    def latest_path(self) -> str:
        """Return the file path of the latest version."""
        return self._saved.path(len(self._saved) - 1)

    def advance(self, offsets: Offsets) -> None:
        """Commit a new version. Offsets never decrease, and omitted partitions are unchanged."""
        self._save(self.next_number(), offsets)

    def _save(self, version: int, offsets: Offsets) -> None:
        merged = self.positions(before=version)
        for partition, offset in offsets.items():
            merged[partition] = max(offset, merged.get(partition, 0))
        self._saved.put(version, json.dumps({self._topic: merged}, sort_keys=True))

    def planned(self, version: int) -> Batch | None:
        """Return the batch planned for this version, or None if no run has started one."""
        text = self._plans.get(version)
        return _parse_batch(version, text) if text else None

    def begin(self, version: int, ranges: OffsetRanges) -> Batch:
        """Save a batch plan unless this version already has one, and return the stored batch."""
        plan = {
            "name": f"{self._job}-{version}-{uuid.uuid4().hex[:12]}",
            "ranges": ranges,
        }
        return _parse_batch(version, self._plans.offer(version, json.dumps(plan)))

    def finish(self, batch: Batch) -> None:
        """Commit the end offsets of a batch."""
        self._save(batch.number, {p: end for p, (_, end) in batch.ranges.items()})

    def latest_faults(self) -> list[OffsetFault]:
        """Return the most recently recorded faults."""
        return [
            OffsetFault(**fields)
            for fields in json.loads(self._faults.latest() or "[]")
        ]

    def record(self, faults: list[OffsetFault]) -> None:
        """Record faults unless they are identical to the most recently recorded ones."""
        if faults != self.latest_faults():
            self._faults.append(json.dumps([fault._asdict() for fault in faults]))


def _parse_batch(version: int, text: str) -> Batch:
    plan = json.loads(text)
    return Batch(
        version,
        plan["name"],
        {int(p): tuple(bounds) for p, bounds in plan["ranges"].items()},
    )
