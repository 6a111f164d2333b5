"""Message log backed by a single Apache Kafka topic. Requires Spark's Kafka connector."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pulseloom.schemas import LOG_SCHEMA, TOPIC
from pulseloom.sources.log import Offsets, OffsetRanges

CONNECTOR = "kafka"

_AS_LOG = (
    "topic",
    "partition AS partition_id",
    "offset AS msg_offset",
    "timestamp AS logged_at",
    "value AS payload",
)
_BYTES = "org.apache.kafka.common.serialization.ByteArrayDeserializer"


def _client_package(spark: SparkSession):
    """Return the JVM package of the Kafka client, which is a dependency of the connector."""
    return spark._jvm.org.apache.kafka


class KafkaLog:
    """`client` holds Kafka's own settings, such as `bootstrap.servers` and `sasl.jaas.config`."""

    def __init__(
        self, spark: SparkSession, client: Mapping[str, str], topic: str = TOPIC
    ):
        self.topic = topic
        self._spark = spark
        self._client = dict(client)
        self._connection = {f"kafka.{name}": value for name, value in client.items()}

    def bounds(self, start_offsets: Offsets | None = None) -> OffsetRanges:
        unread_ranges = {}
        for partition, (earliest, end) in self.held_offsets().items():
            start = max(earliest, (start_offsets or {}).get(partition, 0))
            if start < end:
                unread_ranges[partition] = (start, end)
        return unread_ranges

    def held_offsets(self) -> OffsetRanges:
        """Return the beginning and end offsets of each partition.

        Queries the brokers directly, since a Spark scan would fetch every payload.
        """
        kafka = _client_package(self._spark)
        config = {
            **self._client,
            "key.deserializer": _BYTES,
            "value.deserializer": _BYTES,
        }
        consumer = kafka.clients.consumer.KafkaConsumer(config)
        try:
            partitions = [
                kafka.common.TopicPartition(self.topic, info.partition())
                for info in consumer.partitionsFor(self.topic)
            ]
            starts = consumer.beginningOffsets(partitions)
            ends = consumer.endOffsets(partitions)
            return {tp.partition(): (starts.get(tp), ends.get(tp)) for tp in partitions}
        finally:
            consumer.close()

    def _source_options(self) -> dict[str, str]:
        """Return reader options; `minPartitions` lets Spark split a hot partition across tasks."""
        parallelism = self._spark.sparkContext.defaultParallelism
        return {**self._connection, "minPartitions": str(parallelism)}

    def read(self, ranges: OffsetRanges) -> DataFrame:
        def to_topic_json(value: object) -> str:
            return json.dumps({self.topic: value})

        if not ranges:
            return self._spark.createDataFrame([], LOG_SCHEMA)
        reader = self._spark.read.format(CONNECTOR).options(
            **self._source_options(),
            assign=to_topic_json(list(ranges)),
            startingOffsets=to_topic_json(
                {p: start for p, (start, _) in ranges.items()}
            ),
            endingOffsets=to_topic_json({p: end for p, (_, end) in ranges.items()}),
        )
        return reader.load().selectExpr(*_AS_LOG)

    def stream(self, **options: str) -> DataFrame:
        reader = self._spark.readStream.format(CONNECTOR).options(
            **self._source_options(), subscribe=self.topic, startingOffsets="earliest"
        )
        return reader.options(**options).load().selectExpr(*_AS_LOG)

    def append(self, batch: str, messages: DataFrame) -> None:
        """Publish messages. Spark's Kafka sink is at-least-once, so retries may add duplicates."""
        writer = (
            messages.selectExpr("payload AS value")
            .write.format(CONNECTOR)
            .mode("append")
        )
        writer.options(**self._connection, topic=self.topic).save()
