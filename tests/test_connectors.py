"""Tests for the Kafka and MongoDB integrations, using fake Spark connectors.

All addresses are placeholders, and no connections are made to them.
"""

import json
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.jobs.publishing import publish_history_messages
from ledgerhawk.sources import topics
from ledgerhawk.sources.topics import KafkaTopic
from ledgerhawk.streaming.alerting import stream_fraud_alerts
from ledgerhawk.streaming.consuming import archive_messages
from ledgerhawk.streaming.runner import StreamOptions
from tests.support import (
    BASE_TIME,
    append_table_file,
    collect_by_key,
    copy_models,
    make_message,
    payment,
    collect_sorted_rows,
    theft,
)

KAFKA_URL = "kafka://one.invalid:9092,two.invalid:9092/payments"


@pytest.fixture
def stand_in(spark, tmp_path):
    """Return a factory for fake sources that record writes and stream their options as one message."""
    sink_dir = tmp_path / "received"
    sink_dir.mkdir()

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            for row in rows:
                record = json.dumps(row.asDict() | self.options, default=str)
                (sink_dir / uuid.uuid4().hex).write_text(record)
            return WriterCommitMessage()

    class OptionsEchoReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.records = [(3, 2**40, BASE_TIME, json.dumps(options).encode())]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, None), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return iter(self.records[start["next"] :])

    def register(format_name: str):
        class FakeDataSource(DataSource):
            @classmethod
            def name(cls):
                return format_name

            def schema(self):
                return "partition int, offset bigint, timestamp timestamp, value binary"

            def writer(self, schema, overwrite):
                return RecordingWriter(dict(self.options))

            def simpleStreamReader(self, schema):
                return OptionsEchoReader(dict(self.options))

        spark.dataSource.register(FakeDataSource)
        return lambda: [json.loads(file.read_text()) for file in sink_dir.iterdir()]

    return register


@pytest.fixture
def kafka(stand_in, monkeypatch):
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "kafka_stand_in")
    return stand_in("kafka_stand_in")


def test_streaming_job_consumes_kafka_topic(spark, kafka, tmp_path):
    options = StreamOptions(
        source=KAFKA_URL, starting_offsets="latest", max_per_batch=5_000
    )
    (archived,) = collect_sorted_rows(
        archive_messages(spark, str(tmp_path), options=options)
    )
    assert [archived[name] for name in ("partition_id", "msg_offset")] == [3, 2**40]
    assert archived["broker_time"] == BASE_TIME
    assert json.loads(archived["payload"]) == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "payments",
        "startingoffsets": "latest",
        "failondataloss": "true",
        "maxoffsetspertrigger": "5000",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
    }


def test_skip_lost_offsets_disables_fail_on_data_loss(spark, kafka, tmp_path):
    options = StreamOptions(source=KAFKA_URL, skip_lost_offsets=True)
    (archived,) = collect_sorted_rows(
        archive_messages(spark, str(tmp_path), options=options)
    )
    assert json.loads(archived["payload"])["failondataloss"] == "false"


def test_kafka_offset_bounds_are_read_from_query_progress():
    source_progress = {
        "endOffset": {"payments": {"2": 10}},
        "latestOffset": {"payments": {"2": 25}},
    }
    query = SimpleNamespace(
        lastProgress=SimpleNamespace(json=json.dumps({"sources": [source_progress]}))
    )
    assert KafkaTopic.parse(KAFKA_URL).offset_bounds(query) == {2: (10, 25)}
    assert KafkaTopic.parse(KAFKA_URL).offset_bounds(None) == {}


def test_publishes_transaction_history_to_kafka_topic(spark, kafka, tmp_path):
    data_dir = append_table_file(tmp_path, "txn_history", [payment(1), payment(2)])
    published = collect_by_key(
        publish_history_messages(spark, data_dir, topic=KAFKA_URL), "payload"
    )
    topic_by_payload = {record["value"]: record["topic"] for record in kafka()}
    assert topic_by_payload == dict.fromkeys(published, "payments")


def test_kafka_url_requires_topic():
    with pytest.raises(ConfigurationError):
        KafkaTopic.parse("kafka://one.invalid:9092")


def test_alerts_are_upserted_to_mongodb_with_deterministic_ids(
    spark, stand_in, small_tables, tmp_path
):
    read_documents = stand_in("mongodb")
    copy_models(small_tables, tmp_path)
    payloads = [
        theft(transaction_id="a"),
        theft(transaction_id="a"),
        theft(),
        payment(),
    ]
    data_dir = append_table_file(
        tmp_path,
        "txn_messages",
        [make_message(*entry) for entry in enumerate(payloads)],
    )
    stream_fraud_alerts(
        spark, data_dir, mirror_uri="mongodb://alerts.invalid/fraud.alerts"
    )
    written = sorted(
        (document["_id"], document["operationtype"]) for document in read_documents()
    )
    assert written == [("0@2", "replace"), ("a", "replace")]
