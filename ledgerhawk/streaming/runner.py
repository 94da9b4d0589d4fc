"""Shared source, checkpoint, trigger, sink and progress handling for streaming jobs."""

import threading
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.location import Location
from ledgerhawk.plans.parallelism import fixed_task_count
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.stores import AppendOnlyTable
from ledgerhawk.sources.tables import table_location
from ledgerhawk.sources.topics import KAFKA_SCHEME, KafkaTopic, StoredTopic
from ledgerhawk.streaming.progress import ProgressLog, make_batch_key

_settings_lock = threading.Lock()

_POLL_SECONDS = 0.02
_MILLISECOND = timedelta(milliseconds=1)
_STATE_PARTITIONS = "spark.sql.shuffle.partitions"

# For state that grows with input volume: store it in RocksDB with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For state with one counter per period. Few rows reach the state store after partial aggregation,
# and each extra partition would only add a commit to every micro-batch.
SMALL_STATE_CONF = {_STATE_PARTITIONS: "4"}


@dataclass(frozen=True)
class StreamOptions:
    """Source, checkpoint and trigger options for a streaming job.

    ``source`` is ``kafka://host:port/topic`` or a Parquet table, and defaults to the job's table
    in the data directory. ``max_per_batch`` limits the number of Kafka messages or table files
    per micro-batch. A ``live`` job triggers every ``trigger_seconds`` until it is stopped;
    otherwise the job ends once it has caught up. It fails if Kafka has deleted unread messages,
    unless ``skip_lost_offsets`` is set.
    """

    source: str | None = None
    checkpoint_dir: str | None = None
    starting_offsets: str = "earliest"
    max_per_batch: int | None = None
    live: bool = False
    trigger_seconds: float = 5.0
    skip_lost_offsets: bool = False

    def __post_init__(self) -> None:
        if self.starting_offsets not in ("earliest", "latest"):
            raise ConfigurationError("starting_offsets must be 'earliest' or 'latest'")


class StreamJob:
    """A streaming query with its output directory, checkpoint and progress log."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        options: StreamOptions,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.options = options
        self.output = JobOutput(spark, output_dir)
        self.checkpoint = Location(
            spark, options.checkpoint_dir or self.output / "checkpoint"
        )
        self.progress = ProgressLog(self.output / "progress")
        self._query: StreamingQuery | None = None

    def source_table(self, name: str) -> Location:
        """Return the configured source location, defaulting to ``name`` in the data directory."""
        if self.options.source:
            return Location(self.spark, self.options.source).require("source")
        return table_location(self.spark, self.data_dir, name)

    @cached_property
    def _topic(self) -> KafkaTopic | StoredTopic:
        if (self.options.source or "").startswith(KAFKA_SCHEME):
            return KafkaTopic.parse(self.options.source, self.options.skip_lost_offsets)
        return StoredTopic(self.source_table("txn_messages"))

    def offset_bounds(self) -> dict[int, tuple[int, int]]:
        """Return an offset the reader has reached and the current end offset, per topic partition."""
        if isinstance(self._topic, KafkaTopic):
            return self._topic.offset_bounds(self._query)
        return self._topic.offset_bounds()

    def messages(self) -> DataFrame:
        """Read the payment topic's raw messages as a streaming DataFrame."""
        topic = self._topic
        limit = self.options.max_per_batch
        if isinstance(topic, KafkaTopic):
            return topic.follow(self.spark, self.options.starting_offsets, limit)
        if self.options.starting_offsets == "latest":
            return topic.follow_from_latest(self.checkpoint / "first_offsets", limit)
        return topic.follow(limit)

    def append(
        self,
        table: str,
        stream_df: DataFrame,
        state_conf: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write the stream to a Parquet table with exactly-once semantics and return the table."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", str(self.output / table)
        )
        self._run(writer, state_conf)
        return self.output.read(table, like=stream_df)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], Mapping[str, int] | None],
        state_conf: Mapping[str, str] | None = None,
        publish: Callable[[], None] | None = None,
    ) -> None:
        """Run the stream, calling ``process_batch`` with each micro-batch and its batch key.

        A batch replayed after a crash has the same key. The key includes the checkpoint's query
        id, so a job started from a new checkpoint is not mistaken for a replay.

        ``process_batch`` may return counters, which must include ``received``. They are logged before
        the batch is committed, so a crash neither loses nor double-counts them. ``publish`` is called
        at startup, after each batch that returns counters, and again if a stop interrupted it.
        """
        is_published = True

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal is_published
            started_at, query_id = (
                datetime.now(UTC),
                (self.checkpoint / "metadata").read_json()["id"],
            )
            counters = process_batch(batch_df, make_batch_key(query_id, batch_id))
            if counters is None:
                return
            planned_at = (self.checkpoint / f"offsets/{batch_id}").modified_at()
            triggered_at, now = min(
                max(planned_at, self.progress.started_at), started_at
            ), datetime.now(UTC)
            is_published = False
            self.progress.record(
                query_id,
                batch_id,
                counters,
                input_rows=counters["received"],
                process_ms=(now - started_at) / _MILLISECOND,
                trigger_ms=(now - triggered_at) / _MILLISECOND,
            )
            if publish:
                publish()
            is_published = True

        if publish:
            publish()
        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(on_batch),
            state_conf,
        )
        if publish and not is_published:
            publish()

    def delivery_log(self, table: str, schema: StructType) -> AppendOnlyTable:
        """Return an append-only output table whose failed writes count as job errors."""
        output_table = AppendOnlyTable(self.output / table, schema)
        output_table.on_failure = self.progress.count_failed_attempt
        return output_table

    def counts_report(self, *counters: str) -> Callable[[], None]:
        """Return a ``publish`` callback that writes the counter totals to the ``counts`` report."""
        return lambda: self.output.report("counts", self.progress.totals(*counters))

    def _run(
        self, writer: DataStreamWriter, state_conf: Mapping[str, str] | None
    ) -> None:
        interval = self.options.trigger_seconds
        if self.options.live:
            writer = writer.trigger(processingTime=f"{interval} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        writer = writer.option("checkpointLocation", str(self.checkpoint))
        self._query = query = _start_query(self.spark, writer, state_conf or {})
        try:
            while _is_active_after(query, interval):
                self.progress.record_finished(query)
            query.awaitTermination()
        except StreamingQueryException as error:
            self.progress.record_finished(query)
            self.progress.record_failure(error)
            raise
        finally:
            query.stop()
            self.progress.record_finished(query)


def _is_active_after(query: StreamingQuery, timeout_seconds: float) -> bool:
    """Wait up to ``timeout_seconds`` for the query to end and return whether it is still active.

    Polling in Python instead of blocking in the JVM lets an interrupt stop the query cleanly.
    """
    deadline = time.monotonic() + timeout_seconds
    while query.isActive and time.monotonic() < deadline:
        time.sleep(_POLL_SECONDS)
    return query.isActive


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, state_conf: Mapping[str, str]
) -> StreamingQuery:
    """Start a query with config overrides. It copies them, so the session is restored immediately."""
    with _settings_lock:
        query_conf = {_STATE_PARTITIONS: str(fixed_task_count(spark)), **state_conf}
        previous_conf = {name: spark.conf.get(name, None) for name in query_conf}
        try:
            _apply_conf(spark, query_conf)
            return writer.start()
        finally:
            _apply_conf(spark, previous_conf)


def _apply_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for name, value in conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
