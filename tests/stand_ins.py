"""In-process test doubles for the Kafka connector, Kafka client and an Iceberg-enabled session."""

import json
import uuid
from collections import namedtuple
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from pulseloom.schemas import FEATURE_TABLE_SCHEMA
from tests.support import make_df


def fake_kafka_connector(folder: Path) -> type[DataSource]:
    """Return a data source that mimics the Kafka connector's options and schema for topic `beats`.

    Partition 0 holds the messages written to `folder`, one file per message. Reading any other
    offset returns a synthetic message labeled with its bootstrap servers, partition and offset.
    """

    def make_row(partition, offset, value):
        return None, value, "beats", partition, offset, datetime(2025, 3, 10)

    def read_stored_rows():
        return [
            make_row(0, n, file.read_bytes())
            for n, file in enumerate(sorted(folder.iterdir()))
        ]

    class BatchReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def read(self, _):
            option_names = ("assign", "startingOffsets", "endingOffsets")
            assigned, starts, ends = (
                json.loads(self.options[name])["beats"] for name in option_names
            )
            stored_rows = {row[3:5]: row for row in read_stored_rows()}
            for partition in assigned:
                for offset in range(starts[str(partition)], ends[str(partition)]):
                    label = f"{self.options['kafka.bootstrap.servers']}/{partition}/{offset}"
                    synthetic_row = make_row(
                        partition, offset, json.dumps({"label": label}).encode()
                    )
                    yield stored_rows.get((partition, offset), synthetic_row)

        def write(self, rows):
            assert self.options["topic"] == "beats"
            for (value,) in rows:
                (folder / uuid.uuid4().hex).write_bytes(value)
            return WriterCommitMessage()

    class StreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(read_stored_rows()[start["next"] :]), {
                "next": len(read_stored_rows())
            }

        def readBetweenOffsets(self, start, end):
            return iter(read_stored_rows()[start["next"] : end["next"]])

    class KafkaStandIn(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp"
            )

        def reader(self, schema):
            return BatchReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return BatchReaderWriter(self.options)

        def simpleStreamReader(self, schema):
            assert self.options["subscribe"] == "beats"
            assert self.options["startingOffsets"] == "earliest"
            return StreamReader()

    return KafkaStandIn


def mock_kafka_client_package(offset_ranges: dict[int, tuple[int, int]]) -> MagicMock:
    """Mock the Java `KafkaConsumer` and `TopicPartition` with the given per-partition offsets."""

    class TopicPartition(namedtuple("TopicPartition", "topic number")):
        def partition(self):
            return self.number

    consumer = MagicMock()
    consumer.partitionsFor = lambda topic: [
        TopicPartition(topic, number) for number in offset_ranges
    ]
    consumer.beginningOffsets = lambda partitions: {
        tp: offset_ranges[tp.number][0] for tp in partitions
    }
    consumer.endOffsets = lambda partitions: {
        tp: offset_ranges[tp.number][1] for tp in partitions
    }
    package = MagicMock(consumer=consumer)
    package.common.TopicPartition = TopicPartition
    package.clients.consumer.KafkaConsumer.return_value = consumer
    return package


class FakeIcebergSession:
    """Fake session that parses and records SQL statements and reports one snapshot per batch ID."""

    def __init__(self, spark, batch_ids):
        self.statements, self.arguments = [], {}
        self._spark, self._batches = spark, batch_ids

    def sql(self, query, **dataframes):
        statement = query.format(**{name: name for name in dataframes})
        self._spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        self.statements.append(statement)
        self.arguments |= dataframes

    def table(self, name):
        if not name.endswith(".snapshots"):
            return make_df(self._spark, [], FEATURE_TABLE_SCHEMA)
        summaries = [([("pulseloom-batch", batch_id)],) for batch_id in self._batches]
        return make_df(self._spark, summaries, "summary map<string, string>")
