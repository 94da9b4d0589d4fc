"""Executor-side functions for streaming detection: scoring and stateful alert deduplication."""

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.streaming.state import GroupState

ARRIVAL_COLUMNS = ("arrived", "partition_id", "msg_offset")
COUNTER_COLUMNS = ("received", "scored", "alerts", "predict_micros")


def score_and_sift(
    raw_score: Callable[..., pa.Array],
    offset: float,
    n_shown: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each message's ``features`` and emit only the rows needed downstream.

    Rows are tagged by ``kind``: ``alert`` for every alert, ``shown`` for the earliest scored
    payments, and ``tally`` for per-partition counters, whose ``msg_offset`` is the last one read.
    """
    for batch in batches:
        start_ns = time.perf_counter_ns()
        scores = pc.subtract(raw_score(*batch["features"].flatten()), offset)
        predict_micros = (time.perf_counter_ns() - start_ns) // 1_000 + 1

        table = pa.table(batch.drop_columns("features")).append_column(
            "anomaly_score", scores
        )
        scored = table.filter(scores.is_valid())
        earliest = pc.sort_indices(
            scored, [(name, "ascending") for name in ARRIVAL_COLUMNS]
        )[:n_shown]
        outputs = {
            "alert": table.filter(pc.less(scores, 0)),
            "shown": scored.take(earliest),
            "tally": _aggregate_counters(table, predict_micros),
        }
        combined = pa.concat_tables(outputs.values(), promote_options="default")
        kinds = np.repeat(list(outputs), [len(output) for output in outputs.values()])
        yield from combined.append_column(
            "kind", pa.array(kinds)
        ).combine_chunks().to_batches()


def _aggregate_counters(table: pa.Table, predict_micros: int) -> pa.Table:
    flagged = table.append_column(
        "is_alert", pc.less(table["anomaly_score"], 0).fill_null(False)
    )
    count_aggs = [
        ("msg_offset", "count"),
        ("anomaly_score", "count"),
        ("is_alert", "sum"),
    ]
    totals = flagged.group_by("partition_id").aggregate(
        [("msg_offset", "max"), *count_aggs]
    )
    return pa.table(
        {
            "partition_id": totals["partition_id"],
            "msg_offset": totals["msg_offset_max"],
            "received": totals["msg_offset_count"],
            "scored": totals["anomaly_score_count"],
            "alerts": totals["is_alert_sum"].cast(pa.int64()),
            "predict_micros": predict_micros * (np.arange(len(totals)) == 0),
        }
    )


def pass_first_arrival(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a transaction's earliest row, unless it or an earlier row was already emitted.

    State holds only that row's arrival key. Rows with a null transaction ID are all emitted
    without storing state.
    """
    if key[0] is None:
        yield from frames
        return
    arrival, earliest_row = min(
        map(_get_earliest_row, frames), key=lambda candidate: candidate[0]
    )
    if not state.exists or arrival < state.get:
        yield earliest_row.assign(is_new=False) if state.exists else earliest_row
        state.update(arrival)


def _get_earliest_row(frame: pd.DataFrame) -> tuple[tuple[int, ...], pd.DataFrame]:
    arrivals = list(
        zip(*(frame[name].tolist() for name in ARRIVAL_COLUMNS), strict=True)
    )
    idx = arrivals.index(min(arrivals))
    return arrivals[idx], frame[idx : idx + 1]
