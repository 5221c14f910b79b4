"""Tests for the options and messages passed to the broker connector, using a fake Spark data source."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from gustlake import cli, upkeep
from gustlake.sources.broker import BrokerTopic
from gustlake.storage.namespace import Namespace
from gustlake.streaming.message_ingest import MESSAGE_TABLE, ingest_messages
from gustlake.telemetry import MESSAGE_KEY
from tests.comparing import assert_rows
from tests.samples import make_df, make_healthy_envelopes

# Dummy broker address and credentials, for tests only.
BROKER_CONFIG = {
    "servers": "broker.invalid:9093",
    "topic": "telemetry",
    "user": "u",
    "password": 'p"w\\',
}

KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9093",
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "PLAIN",
    "kafka.sasl.jaas.config": (
        "org.apache.kafka.common.security.plain.PlainLoginModule required "
        'username="u" password="p\\"w\\\\";'
    ),
}


def make_recording_data_source(
    output_dir: Path, retained_messages: list[tuple]
) -> type[DataSource]:
    """Build a source that streams `retained_messages` and records its options and writes in `output_dir`."""

    class Reader(DataSourceStreamReader):
        def initialOffset(self):
            return {"at": 0}

        def latestOffset(self):
            return {"at": len(retained_messages)}

        def partitions(self, start, end):
            return [InputPartition(retained_messages[start["at"] : end["at"]])]

        def read(self, partition):
            return iter(partition.value)

    class Writer(DataSourceWriter):
        def write(self, messages):
            (output_dir / "sent").write_bytes(
                b"\n".join(message.value for message in messages)
            )
            return WriterCommitMessage()

    class RecordingConnector(DataSource):
        def __init__(self, options):
            super().__init__(options)
            (output_dir / "options").write_text(json.dumps(dict(options)))

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def streamReader(self, schema):
            return Reader()

        def writer(self, schema, overwrite):
            return Writer()

    return RecordingConnector


@pytest.fixture
def topic(spark, tmp_path) -> BrokerTopic:
    connector = make_recording_data_source(
        tmp_path, make_healthy_envelopes([5, 6], partition=2)
    )
    spark.dataSource.register(connector)
    return BrokerTopic(
        spark, **BROKER_CONFIG, messages_per_batch=50, connector=connector.name()
    )


def test_consumer_authenticates_starts_at_earliest_and_tolerates_data_loss(
    namespace, topic, tmp_path
):
    ingest_messages(namespace, topic.stream())

    expected_options = KAFKA_OPTIONS | {
        "subscribe": "telemetry",
        "startingoffsets": "earliest",
        "failondataloss": "false",
        "maxoffsetspertrigger": "50",
    }
    assert (
        expected_options.items()
        <= json.loads((tmp_path / "options").read_text()).items()
    )
    bronze_df = namespace.table(MESSAGE_TABLE).read().select(*MESSAGE_KEY, "status")
    assert_rows(bronze_df, [(2, 5, "OK"), (2, 6, "OK")])


def test_publisher_authenticates_and_sends_each_row_once(
    spark, topic, tmp_path, monkeypatch
):
    def publish(*rows):
        if rows:
            outbox.append(
                make_df(spark, "device_id string, rotor_rpm double", rows).coalesce(1)
            )
        (tmp_path / "sent").write_text("")
        namespace_args = [
            "--catalog",
            "spark_catalog",
            "--schema",
            "sender",
            "--root",
            str(tmp_path),
        ]
        broker_args = [
            f"--{name}={BROKER_CONFIG[name]}" for name in ("servers", "topic", "user")
        ]
        cli.main([*namespace_args, "publish", "outbox", *broker_args], spark)
        return (tmp_path / "sent").read_text("utf-8").splitlines()

    monkeypatch.setenv(cli.PASSWORD_VARIABLE, BROKER_CONFIG["password"])
    monkeypatch.setattr(
        cli, "BrokerTopic", partial(BrokerTopic, connector=topic.connector)
    )
    outbox = Namespace(spark, "spark_catalog", "sender", str(tmp_path)).table("outbox")
    assert publish(("Süd", 1.5), (None, None)) == [
        '{"device_id":"Süd","rotor_rpm":1.5}',
        "{}",
    ]
    expected_options = KAFKA_OPTIONS | {"topic": "telemetry", "kafka.acks": "all"}
    assert (
        expected_options.items()
        <= json.loads((tmp_path / "options").read_text()).items()
    )
    assert publish() == []
    assert publish(("Nord", None)) == ['{"device_id":"Nord"}']

    upkeep.compact(outbox)
    with pytest.raises(RuntimeError, match="was rewritten"):
        publish()


def test_repr_omits_password(spark):
    assert "password" not in repr(BrokerTopic(spark, **BROKER_CONFIG))


@pytest.mark.parametrize(
    "change", [{"password": ""}, {"servers": None}, {"topic": "one,two"}]
)
def test_rejects_incomplete_config_or_multiple_topics(spark, change):
    with pytest.raises(ValueError):
        BrokerTopic(spark, **BROKER_CONFIG | change)
