"""Persistent progress log for a streaming job's micro-batches."""

import logging
import uuid
from collections import Counter
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerhawk.functions.numbers import zero_if_null
from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import create_local_dataframe

logger = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "run_id string, batch_id bigint, run_started_at timestamp, finished_at timestamp, "
    "input_rows bigint, process_ms double, trigger_ms double, counters map<string, bigint>, "
    "error string"
)


def make_batch_key(query_id: str, batch_id: int) -> str:
    """Return a micro-batch key that is stable across replays but differs for a new checkpoint."""
    return f"{query_id}-{batch_id:010d}"


class ProgressLog:
    """A table with one small JSON report per micro-batch, partitioned by day.

    An instance represents one job run. ``counters`` holds job-specific counts, and ``error`` the
    reason a batch failed. Each report also includes running totals since its checkpoint was created,
    so neither writing a report nor fetching the totals starts a Spark job or reads older reports.
    """

    def __init__(self, location: Location):
        self.location = location
        self.run_id = str(uuid.uuid4())
        self.started_at = datetime.now(UTC)
        self.run_totals: Counter[str] = Counter()
        self._last_batch = -1
        self._failed_attempts = 0

    def record(
        self,
        query_id: str,
        batch_id: int,
        counters: Mapping[str, int],
        **report_fields: Any,
    ) -> None:
        """Record a batch, unless an earlier run recorded it and crashed before committing it."""
        batch_key = make_batch_key(query_id, batch_id)
        previous_key = self._latest["last_delivery"]
        if previous_key and not previous_key.startswith(query_id):
            self._latest["totals"] = {}
        if batch_key != previous_key:
            self._write(
                batch_id,
                {**counters, "batches": 1},
                last_delivery=batch_key,
                **report_fields,
            )
        self._last_batch = batch_id

    def record_finished(self, query: StreamingQuery) -> None:
        """Backfill reports from Spark's query progress for finished batches not yet recorded.

        These reports lag their batches by a few seconds, so killing the job may lose the last ones.
        """
        last_progress = query.lastProgress
        no_missed_batches = (
            last_progress is not None and last_progress.batchId <= self._last_batch + 1
        )
        for progress in [last_progress] if no_missed_batches else query.recentProgress:
            durations = progress.durationMs
            if "addBatch" not in durations or progress.batchId <= self._last_batch:
                continue
            triggered_at = datetime.fromisoformat(progress.timestamp)
            counters = {
                name: count
                for observed in progress.observedMetrics.values()
                for name, count in observed.asDict().items()
            }
            self.record(
                query.id,
                progress.batchId,
                counters,
                finished_at=triggered_at
                + timedelta(milliseconds=durations["triggerExecution"]),
                input_rows=progress.numInputRows,
                process_ms=durations["addBatch"],
                trigger_ms=durations["triggerExecution"],
            )

    def count_failed_attempt(self) -> None:
        """Count a failed write attempt towards the next report's ``errors``."""
        self._failed_attempts += 1

    def record_failure(self, error: Exception) -> None:
        """Record the error that ended the run in a final report after its last finished batch."""
        self._failed_attempts = max(self._failed_attempts, 1)
        self._write(self._last_batch + 1, {}, input_rows=0, error=str(error))

    def read(self) -> DataFrame:
        """Read the reports from all runs."""
        if not self.location.exists():
            return create_local_dataframe(self.location.spark, [], REPORT_SCHEMA)
        return self.location.spark.read.json(
            str(self.location), REPORT_SCHEMA, multiLine=True
        )

    def read_batch_metrics(self) -> DataFrame:
        """Read the reports with columns for rejected rows, inference time, stored alerts and errors."""
        counters = col("counters")
        return self.read().withColumns(
            {
                "rejected_rows": zero_if_null(counters["rejected"]),
                "predict_ms": counters["predict_micros"] / 1_000,
                "alerts_written": zero_if_null(counters["written"]),
                "error_count": zero_if_null(counters["errors"]).cast("int"),
            }
        )

    def totals(self, *counters: str) -> dict[str, int]:
        """Return the totals of the given counters across all runs using the latest checkpoint."""
        return {name: self._latest["totals"].get(name, 0) for name in counters}

    @cached_property
    def _latest(self) -> dict[str, Any]:
        for day in reversed(self.location.child_names("day=*")):
            if file_names := (self.location / day).child_names("*.json"):
                return (self.location / day / file_names[-1]).read_json()
        return {"report_no": 0, "last_delivery": None, "totals": {}}

    def _write(
        self, batch_id: int, counters: Mapping[str, int], **report_fields: Any
    ) -> None:
        now = datetime.now(UTC)
        counters = {**counters, "errors": self._failed_attempts}
        logger.info("batch %d: %s", batch_id, counters)
        report = {
            "report_no": self._latest["report_no"] + 1,
            "last_delivery": self._latest["last_delivery"],
            "run_id": self.run_id,
            "batch_id": batch_id,
            "run_started_at": self.started_at,
            "finished_at": now,
            "counters": counters,
            "totals": Counter(self._latest["totals"]) + Counter(counters),
            **report_fields,
        }
        (
            self.location / f"day={now:%Y-%m-%d}/{report['report_no']:012d}.json"
        ).write_json(report)
        self._latest, self._failed_attempts = report, 0
        self.run_totals.update(counters)
