"""Source and sink for a single topic on a Kafka-compatible broker.

Reading and writing require Spark's `spark-sql-kafka-0-10` package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_PLAIN_LOGIN = "org.apache.kafka.common.security.plain.PlainLoginModule"

# Split offset ranges at this size so that a skewed partition is read by multiple tasks.
MAX_MESSAGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic accessed over TLS with SASL/PLAIN. The password is excluded from `repr`.

    `connector` is the Spark data source name. If `messages_per_batch` is unset, each micro-batch
    reads all new messages.
    """

    spark: SparkSession = field(repr=False)
    servers: str
    topic: str
    user: str
    password: str = field(repr=False)
    messages_per_batch: int | None = None
    connector: str = "kafka"

    def __post_init__(self) -> None:
        for name in ("servers", "topic", "user", "password"):
            if not getattr(self, name):
                raise ValueError(f"The broker's {name} is required")
        if "," in self.topic:
            raise ValueError(
                "Partition and offset identify a message only within one topic"
            )

    def read(self) -> DataFrame:
        """Read the message envelopes currently retained in the topic as a batch."""
        return (
            self.spark.read.format(self.connector)
            .options(**self._consumer_options())
            .load()
        )

    def stream(self) -> DataFrame:
        """Stream the message envelopes. A new checkpoint starts at the earliest retained offset.

        Offsets that have expired since the last run do not fail the query.
        """
        reader = self.spark.readStream.format(self.connector).options(
            **self._consumer_options()
        )
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return reader.load()

    def send(self, messages_df: DataFrame) -> None:
        """Publish a batch of `value`s at least once: task retries may produce duplicates."""
        options = {
            **self._connection_options(),
            "topic": self.topic,
            "kafka.acks": "all",
        }
        messages_df.write.format(self.connector).options(**options).mode(
            "append"
        ).save()

    def _connection_options(self) -> dict[str, object]:
        credentials = f"username={_quote_jaas_value(self.user)} password={_quote_jaas_value(self.password)}"
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{_PLAIN_LOGIN} required {credentials};",
        }

    def _consumer_options(self) -> dict[str, object]:
        return {
            **self._connection_options(),
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": False,
            "minPartitions": self.spark.sparkContext.defaultParallelism,
            "maxRecordsPerPartition": MAX_MESSAGES_PER_TASK,
        }


def _quote_jaas_value(text: str) -> str:
    escapes = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
    return '"' + text.translate(str.maketrans(escapes)) + '"'
