"""Per-partition offset and consumer lag tracking for a running stream."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhawk.plans.materialize import create_local_dataframe
from ledgerhawk.schema import to_ddl
from ledgerhawk.sources.tables import TABLE_SCHEMAS
from ledgerhawk.streaming.runner import StreamJob

_POLL_SCHEMA = to_ddl(
    {**TABLE_SCHEMAS["consumer_offsets"], "poll_no": "bigint", "consumed": "bigint"}
)


class OffsetLog:
    """Polls the offsets of all partitions before a job's first batch and after each batch.

    Polls are written to ``consumer_offsets`` in the job's output directory, where ``consumer_lag``
    can read them. Each poll is stored under its batch key, so replays are idempotent. The ``lag``
    report always has the latest totals. Only a few numbers per partition are held in memory.
    """

    def __init__(self, job: StreamJob, group_id: str):
        self.job, self.group_id = job, group_id
        self.polls = job.delivery_log(
            "consumer_offsets.parquet", StructType.fromDDL(_POLL_SCHEMA)
        )
        latest = self.polls.read().groupBy("partition_id")
        latest = latest.agg(
            F.max("poll_no"), F.max("next_offset"), F.max("consumed")
        ).collect()
        self._n_polls = max((poll_no + 1 for _, poll_no, _, _ in latest), default=0)
        self._positions = {partition: offset for partition, _, offset, _ in latest}
        self._consumed = Counter(
            {partition: count for partition, _, _, count in latest}
        )
        self._consumed_before = self._consumed.total()
        if not latest:
            self.poll("start", [])

    def poll(self, batch_key: str, partition_stats: Iterable[Row]) -> None:
        """Update and log all offsets from a batch's (partition_id, received, next_offset) rows."""
        if self.polls.has(batch_key):
            return
        bounds = self.job.offset_bounds()
        for partition, (start, _) in bounds.items():
            self._positions.setdefault(partition, start)
        for row in partition_stats:
            current_offset = self._positions.get(row.partition_id, row.next_offset)
            self._positions[row.partition_id] = max(current_offset, row.next_offset)
            self._consumed[row.partition_id] += row.received
        if self._positions:
            self._store(
                batch_key, {partition: end for partition, (_, end) in bounds.items()}
            )

    def _store(self, batch_key: str, end_offsets: Mapping[int, int]) -> None:
        now = datetime.now(UTC)
        poll_rows = [
            {
                "group_id": self.group_id,
                "polled_at": now,
                "partition_id": partition,
                "end_offset": max(end_offsets.get(partition, offset), offset),
                "next_offset": offset,
                "poll_no": self._n_polls,
                "consumed": self._consumed[partition],
            }
            for partition, offset in self._positions.items()
        ]
        self.polls.append(
            create_local_dataframe(self.job.spark, poll_rows, _POLL_SCHEMA).coalesce(1),
            batch_key,
        )
        self._n_polls += 1

        elapsed_minutes = (now - self.job.progress.started_at).total_seconds() / 60
        metrics = {
            "total_lag": sum(
                row["end_offset"] - row["next_offset"] for row in poll_rows
            ),
            "total_consumed": self._consumed.total(),
            "messages_per_minute": (self._consumed.total() - self._consumed_before)
            / elapsed_minutes,
        }
        self.job.output.report("lag", metrics)
