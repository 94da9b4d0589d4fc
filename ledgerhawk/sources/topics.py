"""Payment topics backed by Kafka or by an append-only Parquet table of messages.

Both are read as a stream of ``partition_id``, ``msg_offset``, ``broker_time`` and ``payload``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import pin
from ledgerhawk.plans.parallelism import repartition_if_small
from ledgerhawk.sources.tables import stream_table

KAFKA_FORMAT = "kafka"
KAFKA_SCHEME = "kafka://"

# Producer settings: wait for all replicas, and send compressed 64 KB batches every 20 ms.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.batch.size": "65536",
    "kafka.linger.ms": "20",
    "kafka.compression.type": "snappy",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Reading fails if retention has removed unread messages, unless ``skip_lost_offsets`` is set.
    """

    servers: str
    name: str
    skip_lost_offsets: bool = False

    @classmethod
    def parse(cls, uri: str, skip_lost_offsets: bool = False) -> KafkaTopic:
        """Parse a URI of the form ``kafka://host:port[,host:port]/topic``."""
        servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
        if not (uri.startswith(KAFKA_SCHEME) and servers and name):
            raise ConfigurationError(
                f"expected {KAFKA_SCHEME}host:port/topic, not {uri}"
            )
        return cls(servers, name, skip_lost_offsets)

    def reader_options(
        self, starting_offsets: str, max_messages: int | None
    ) -> dict[str, str]:
        rate_limit = {"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(not self.skip_lost_offsets).lower(),
            **rate_limit,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
        }

    def follow(
        self,
        spark: SparkSession,
        starting_offsets: str,
        max_messages: int | None = None,
    ) -> DataFrame:
        """Stream the topic, splitting large partitions into offset ranges to use all cores."""
        reader = spark.readStream.format(KAFKA_FORMAT).options(
            minPartitions=spark.sparkContext.defaultParallelism,
            **self.reader_options(starting_offsets, max_messages),
        )
        return as_messages(reader.load())

    def offset_bounds(self, query: StreamingQuery | None) -> dict[int, tuple[int, int]]:
        """Return the query's current offset and the last reported log end offset per partition."""
        if not (progress := query and query.lastProgress):
            return {}
        source = json.loads(progress.json)["sources"][0]
        current = (source.get("endOffset") or {}).get(self.name, {})
        latest = (source.get("latestOffset") or {}).get(self.name, {})
        return {
            int(partition): (current.get(partition, 0), end)
            for partition, end in latest.items()
        }

    def send(self, messages: DataFrame) -> None:
        """Publish each ``payload``. Messages have no key, so they spread evenly across partitions."""
        records = messages.select(col("payload").alias("value"))
        records.write.format(KAFKA_FORMAT).options(**self.writer_options()).mode(
            "append"
        ).save()


def as_messages(kafka_records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match the message schema."""
    return kafka_records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_time"),
        col("value").cast("string").alias("payload"),
    )


class StoredTopic:
    """A topic backed by a Parquet table."""

    def __init__(self, location: Location):
        self.location = location
        self._measured_files: set[str] = set()
        self._bounds: dict[int, tuple[int, int]] = {}

    def offset_bounds(self) -> dict[int, tuple[int, int]]:
        """Return the start and exclusive end offset per partition, scanning each file only once."""
        reader = self.location.spark.read.schema(
            "partition_id bigint, msg_offset bigint"
        )
        files = set(reader.parquet(str(self.location)).inputFiles())
        if new_files := files - self._measured_files:
            by_partition = reader.parquet(*map(unquote, new_files)).groupBy(
                "partition_id"
            )
            by_partition = by_partition.agg(
                F.min("msg_offset"), F.max("msg_offset") + 1
            )
            for partition, *new_bounds in by_partition.collect():
                offsets = [*new_bounds, *self._bounds.get(partition, ())]
                self._bounds[partition] = min(offsets), max(offsets)
        self._measured_files = files
        return dict(self._bounds)

    def follow(self, max_files: int | None = None) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        messages = stream_table(
            self.location.require("topic"), "txn_messages", max_files
        )
        return repartition_if_small(messages, self.location)

    def follow_from_latest(
        self, offsets_dir: Location, max_files: int | None = None
    ) -> DataFrame:
        """Stream from the latest offsets as of the first run, persisting them in ``offsets_dir``."""
        spark = self.location.spark
        messages = self.follow(max_files)
        if not offsets_dir.exists():
            existing = spark.read.schema(messages.schema).parquet(str(self.location))
            latest_offsets = existing.groupBy("partition_id").agg(
                F.max("msg_offset").alias("skip_to")
            )
            with offsets_dir.publishing() as staging_dir:
                latest_offsets.write.parquet(str(staging_dir))
        is_new = col("skip_to").isNull() | (col("msg_offset") > col("skip_to"))
        joined = messages.join(
            pin(spark.read.parquet(str(offsets_dir))), "partition_id", "left"
        )
        return joined.filter(is_new).drop("skip_to")


def write_json_lines(messages: DataFrame, output_dir: Location) -> None:
    """Write the messages to text files in ``output_dir``, one ``payload`` per line."""
    with output_dir.publishing() as staging_dir:
        messages.select("payload").write.text(str(staging_dir))
