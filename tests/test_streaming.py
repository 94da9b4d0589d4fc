"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import json
import logging
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from ledgerhawk.jobs.monitoring import consumer_lag
from ledgerhawk.jobs.preparation import fit_scaler
from ledgerhawk.jobs.shared_sql import MESSAGES, VALID_MESSAGES
from ledgerhawk.schema import ARRIVAL_ORDER, MESSAGE_KEY
from ledgerhawk.sources.stores import AppendOnlyTable
from ledgerhawk.streaming import (
    alerting,
    consuming,
    counting,
    counting_sql,
    enriching,
    patterns,
)
from ledgerhawk.streaming.progress import ProgressLog
from ledgerhawk.streaming.runner import StreamOptions
from tests.specifications import JOBS, SPECIFICATIONS
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_by_key,
    compute_pairwise_auc,
    copy_models,
    f1_score,
    read_json,
    make_message,
    payment,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
    theft,
)

ONE_FILE_PER_BATCH = StreamOptions(max_per_batch=1)
STREAMING_JOBS = [
    name for name in SPECIFICATIONS if ".streaming." in JOBS[name].__module__
]


class FileBackedTopic:
    """Simulate a topic with a data directory that is appended to during or between job runs."""

    def __init__(self, spark, folder, out):
        self.spark = spark
        self.folder = folder
        self.out = out

    def receive(self, *messages: dict) -> None:
        append_table_file(self.folder, "txn_messages", list(messages))

    def run(self, job, options: StreamOptions = ONE_FILE_PER_BATCH, **kwargs):
        return job(
            self.spark, str(self.folder), str(self.out), options=options, **kwargs
        )


@pytest.fixture
def topic(spark, small_tables, tmp_path, out) -> FileBackedTopic:
    copy_models(small_tables, tmp_path)
    return FileBackedTopic(spark, tmp_path, out)


def sent(offset: int, second: float, arrives: float | None = None, **fields) -> dict:
    payload = payment(timestamp=at(second).isoformat(), **fields)
    return make_message(offset, payload, second if arrives is None else arrives)


def split_into_thirds(data_dir: str, table: str, sort_columns) -> list[list[dict]]:
    rows = sorted(
        read_table_rows(data_dir, table),
        key=lambda row: [row[name] for name in sort_columns],
    )
    chunk_size = len(rows) // 3
    return [
        rows[:chunk_size],
        rows[chunk_size : 2 * chunk_size],
        rows[2 * chunk_size :],
    ]


def with_message_labels(result_df, data_dir: str) -> list[dict]:
    decoded = run_sql(data_dir, f"FROM {MESSAGES}").to_pylist()
    labels = {
        (row["partition_id"], row["msg_offset"]): row["isFraud"] for row in decoded
    }
    rows = collect_sorted_rows(result_df, *MESSAGE_KEY)
    return [
        row | {"isFraud": labels[row["partition_id"], row["msg_offset"]]}
        for row in rows
    ]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_matches_sql_across_batches_and_restart(topic, small_tables, name):
    append_table_file(
        topic.folder,
        "consumer_offsets",
        read_table_rows(small_tables, "consumer_offsets"),
    )
    message_chunks = split_into_thirds(small_tables, "txn_messages", ARRIVAL_ORDER)
    alert_chunks = split_into_thirds(small_tables, "fraud_alerts", ["alert_id"])
    for chunk_indices in ([0], [1, 2]):
        for index in chunk_indices:
            topic.receive(*message_chunks[index])
            append_table_file(topic.folder, "fraud_alerts", alert_chunks[index])
        result_df = topic.run(JOBS[name])
    reference_sql, excluded_columns = SPECIFICATIONS[name]
    assert_matches_sql(result_df.drop(*excluded_columns), small_tables, reference_sql)


@pytest.mark.parametrize(
    "job",
    [
        counting.stream_watermark_counts,
        enriching.stream_batch_preview,
        consuming.archive_messages,
    ],
)
def test_empty_topic_returns_no_rows(topic, job):
    (topic.folder / "txn_messages.parquet").mkdir()
    assert topic.run(job).isEmpty()
    topic.receive()
    assert topic.run(job).isEmpty()


def test_crash_between_write_and_commit_does_not_duplicate_alerts(
    topic, out, monkeypatch
):
    topic.receive(
        make_message(0, theft(transaction_id="a")),
        make_message(1, theft()),
        make_message(2, None),
    )
    original_append = AppendOnlyTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendOnlyTable, "append", append_and_crash)
        topic.run(alerting.stream_fraud_alerts)

    topic.receive(
        make_message(3, theft(transaction_id="a"), 5), make_message(4, theft(), 5)
    )
    alerts_df = topic.run(alerting.stream_fraud_alerts)
    assert collect_by_key(alerts_df, "msg_offset", "transaction_id") == {
        0: "a",
        1: "unknown",
        4: "unknown",
    }
    assert topic.spark.read.parquet(str(out / "alerts")).count() == 3
    assert read_json(out / "counts.json") == {
        "received": 5,
        "rejected": 1,
        "written": 3,
    }

    failed, replayed, last = collect_sorted_rows(
        topic.run(alerting.stream_progress_log), "finished_at"
    )
    assert failed["error_count"] == 1 and "made-up crash" in failed["error"]
    assert failed["run_id"] != replayed["run_id"] == last["run_id"]
    metric_columns = (
        "batch_id",
        "input_rows",
        "cumulative_rows",
        "alerts_written",
        "error_count",
    )
    assert [replayed[name] for name in metric_columns] == [0, 3, 3, 2, 0]
    assert [last[name] for name in metric_columns] == [1, 2, 5, 1, 0]
    assert 0 < last["process_ms"] <= last["trigger_ms"] and last["rows_per_second"] > 0


def test_batch_fails_when_write_retries_are_exhausted(topic, monkeypatch, waits):
    def fail_write(*_):
        raise OSError("made-up outage")

    monkeypatch.setattr(AppendOnlyTable, "_write", fail_write)
    topic.receive(make_message(0, theft()))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        topic.run(alerting.stream_fraud_alerts)
    assert waits == [1, 2]


def test_dedup_keeps_earliest_record_from_lagging_partition(topic):
    topic.receive(make_message(7, payment(transaction_id="a", amount=2.0), second=9))
    topic.receive(
        make_message(0, payment(transaction_id="a", amount=1.0), second=1, partition=1)
    )
    topic.receive(
        make_message(8, payment(transaction_id="a", amount=3.0), second=9_000_000)
    )
    assert collect_by_key(
        topic.run(consuming.stream_dedup_ids), "transaction_id", "amount"
    ) == {"a": 1.0}


@pytest.mark.parametrize(
    "job", [consuming.stream_dedup_ids, alerting.stream_fraud_alerts]
)
def test_state_store_holds_only_known_ids_and_arrival_order(spark, topic, out, job):
    topic.receive(
        make_message(0, theft(transaction_id="a")),
        make_message(1, theft()),
        make_message(2, theft()),
    )
    assert topic.run(job).count() == 3
    state_df = spark.read.load(str(out / "checkpoint"), "statestore")
    assert [row.key[0] for row in state_df.collect()] == ["a"]
    assert re.findall(
        r"\w+:(?!struct)", state_df.schema["value"].dataType.simpleString()
    )[1:] == [
        "partition_id:",
        "msg_offset:",
    ]


def test_crafted_payload_cannot_suppress_alert(topic):
    crafted_payload = (
        json.dumps(theft())[:-1] + ', "isFraud": {"x": {"k": 1, "k": 2}, "amount": -1}}'
    )
    topic.receive(make_message(0, crafted_payload))
    assert collect_by_key(
        topic.run(alerting.stream_fraud_alerts), "msg_offset", "amount"
    ) == {0: 9e6}


def test_live_detection_matches_standalone_jobs_across_restarts(
    spark, topic, small_tables, out
):
    for chunk in split_into_thirds(small_tables, "txn_messages", ARRIVAL_ORDER)[::-1]:
        topic.receive(*chunk)
        live_df = topic.run(alerting.stream_live_detection, group_id="live")

    reference_sql, _ = SPECIFICATIONS["stream_fraud_alerts"]
    shared_columns = live_df.columns[:5]
    alerts_sql = f"SELECT {', '.join(shared_columns)} FROM ({reference_sql})"
    n_alerts = assert_matches_sql(
        live_df.select(*shared_columns), small_tables, alerts_sql
    )
    (kpis,) = run_sql(small_tables, counting_sql.STREAM_KPIS).to_pylist()
    totals = live_df.first()
    count_columns = ("received", "scored", "rejected", "alerts", "normal")
    assert [totals[name] for name in count_columns] == [
        kpis[name] for name in count_columns
    ]
    assert (totals.alerts_written, totals.batches, totals.errors) == (n_alerts, 3, 0)
    assert totals.mean_predict_ms > 0

    previews_df = spark.read.parquet(str(out / "previews")).drop("batch", "part")
    standalone_df = enriching.stream_batch_preview(
        spark, str(topic.folder), options=ONE_FILE_PER_BATCH
    )
    assert_same_rows(
        collect_sorted_rows(previews_df),
        collect_sorted_rows(standalone_df.drop("batch")),
    )
    lags = [
        row["total_lag"]
        for row in collect_sorted_rows(consumer_lag(spark, str(out)), "polled_at")
    ]
    assert lags[0] > 0 and lags[1:] == [0, 0, 0]


def test_crash_after_recording_progress_does_not_double_count(topic, out, monkeypatch):
    topic.receive(make_message(0, theft(transaction_id="a")), make_message(1, None))
    original_record = ProgressLog.record

    def record_and_crash(*args, **kwargs):
        original_record(*args, **kwargs)
        raise OSError("made-up crash")

    # Recovery must not rely on fetching query progress afterwards: a killed process cannot do so.
    monkeypatch.setattr(ProgressLog, "record_finished", lambda *_: None)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ProgressLog, "record", record_and_crash)
        topic.run(alerting.stream_live_detection)
    topic.receive(
        make_message(2, theft(transaction_id="a"), 5), make_message(3, payment(), 5)
    )
    (alert,) = collect_sorted_rows(topic.run(alerting.stream_live_detection))
    expected = dict(
        received=4, scored=3, alerts=2, alerts_written=1, batches=2, errors=1
    )
    assert alert.items() >= expected.items()
    assert read_json(out / "totals.json")["fraud_pct"] == 66.67

    new_checkpoint_options = StreamOptions(checkpoint_dir=str(out / "new-checkpoint"))
    (replayed_alert,) = collect_sorted_rows(
        topic.run(alerting.stream_live_detection, new_checkpoint_options)
    )
    assert replayed_alert.items() >= (expected | dict(batches=1, errors=0)).items()


def test_source_lag_is_logged_once_per_batch_across_restarts(topic, out):
    topic.receive(make_message(10, None), make_message(14, None))
    topic.receive(make_message(19, None), make_message(3, None, partition=1))
    topic.run(consuming.stream_source_lag)
    topic.receive(make_message(5, None, partition=1))
    lags = sorted(topic.run(consuming.stream_source_lag).collect())
    assert lags == [(0, 3, 20, 20, 10, 5, 0, 4), (1, 2, 6, 6, 1, 1, 0, 4)]
    assert (
        read_json(out / "lag.json").items()
        >= {"total_lag": 0, "total_consumed": 5}.items()
    )


def test_resume_scales_to_many_consumer_groups(topic):
    polls = [
        dict(group_id=f"g{n}", polled_at=at(0), partition_id=0, next_offset=n % 2)
        for n in range(12_000)
    ]
    append_table_file(topic.folder, "consumer_offsets", polls)
    topic.receive(make_message(0, None), make_message(0, None, partition=1))
    delivery_counts_df = (
        topic.run(consuming.consumer_group_resume).groupBy("partition_id").count()
    )
    assert collect_by_key(delivery_counts_df, "partition_id", "count") == {
        0: 6_000,
        1: 12_000,
    }


def test_messages_are_archived_exactly_once_across_restarts(topic):
    messages = [
        make_message(0, None),
        make_message(1, ""),
        make_message(5, "same"),
        make_message(6, "same"),
    ]
    topic.receive(*messages[:3])
    topic.run(consuming.archive_messages)
    topic.receive(messages[3])
    topic.run(consuming.archive_messages)
    archived_rows = collect_sorted_rows(
        topic.run(consuming.archive_messages), "msg_offset"
    )
    assert [row.pop("run_no") for row in archived_rows] == [1, 1, 1, 2]
    assert archived_rows == messages


def test_latest_starting_offsets_apply_only_to_first_run(topic):
    latest_options = StreamOptions(starting_offsets="latest")
    topic.receive(make_message(5, "old"))
    assert topic.run(consuming.archive_messages, latest_options).isEmpty()
    topic.receive(make_message(6, "new"), make_message(0, "elsewhere", partition=1))
    archive_df = topic.run(consuming.archive_messages, latest_options)
    assert collect_by_key(archive_df, "payload").keys() == {"new", "elsewhere"}


def test_live_job_runs_until_stopped(spark, topic, out):
    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 60
        while len(list(out.glob("progress/day=*/*.json"))) < count:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    topic.receive(make_message(0, payment()), make_message(1, "not JSON"))
    with ThreadPoolExecutor(1) as pool:
        live_options = StreamOptions(live=True, trigger_seconds=0.2)
        future = pool.submit(topic.run, consuming.consume_message_lines, live_options)
        try:
            wait_for_batches(1)
            topic.receive(make_message(2, payment()))
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().count() == 2
    assert read_json(out / "counts.json") == {"consumed": 2, "skipped": 1}


def test_kpis_are_published_per_batch_rounded_to_two_decimals(topic, out):
    topic.receive(make_message(0, payment()), make_message(1, payment(), second=3))
    topic.receive(make_message(2, theft(), second=7))
    assert topic.run(counting.stream_kpis).first().fraud_rate_pct == 100 / 3
    kpi_rows = collect_sorted_rows(
        topic.spark.read.parquet(str(out / "kpis")), "updated_at"
    )
    assert [list(row["display"].values()) for row in kpi_rows] == [
        [0, 0.67],
        [33.33, 0.43],
    ]


def test_stream_applies_scaler_fitted_on_transaction_history(spark, topic, tmp_path):
    data_dir = append_table_file(
        topic.folder, "txn_history", [payment(1, amount=1.0), payment(2, amount=5.0)]
    )
    fit_scaler(spark, data_dir, str(tmp_path / "fitted"))
    topic.receive(make_message(0, payment(amount=7.0, step=None)))
    features = topic.run(
        enriching.stream_feature_table, model_dir=str(tmp_path / "fitted")
    ).first()
    assert (features.scaled_amount, features.scaled_step) == (2, None)


def test_pretty_option_formats_payload_as_indented_json(topic):
    payload = payment(transaction_id="a", timestamp=None)
    topic.receive(make_message(0, payload))
    (line,) = collect_by_key(
        topic.run(consuming.consume_message_lines, pretty=True), "line"
    )
    assert json.loads(line) == payload and line.count("\n") == len(payload) + 1


def test_committed_offsets_survive_checkpoint_reset(topic, tmp_path):
    poll = dict(group_id="g", polled_at=at(0), partition_id=0, next_offset=3)
    append_table_file(topic.folder, "consumer_offsets", [poll])
    topic.receive(make_message(2, None), make_message(4, None))
    topic.run(consuming.consumer_group_resume)
    topic.receive(make_message(5, None))
    new_checkpoint_options = StreamOptions(
        checkpoint_dir=str(tmp_path / "new-checkpoint")
    )
    assert collect_by_key(
        topic.run(consuming.consumer_group_resume, new_checkpoint_options), "msg_offset"
    ).keys() == {4, 5}


def test_closed_window_is_written_once_and_ignores_late_data(topic, out):
    topic.receive(sent(0, 1), sent(1, 69))
    topic.receive(sent(2, 59.5), sent(3, 130))
    topic.run(counting.stream_watermark_counts)
    topic.receive(sent(4, 2), sent(5, 125))
    counts = collect_by_key(
        topic.run(counting.stream_watermark_counts), "minute_start", "messages"
    )
    assert counts == {at(0): 2, at(60): 1, at(120): 2}
    closed_windows_df = topic.spark.read.parquet(str(out / "closed_minutes"))
    assert collect_by_key(closed_windows_df, "minute_start", "messages") == {
        at(0): 2,
        at(60): 1,
    }


def test_watermarked_counts_drop_only_late_messages(topic, small_tables):
    for chunk in split_into_thirds(small_tables, "txn_messages", ARRIVAL_ORDER):
        topic.receive(*chunk)
    counts = collect_by_key(
        topic.run(counting.stream_watermark_counts), "minute_start", "messages"
    )
    for bounds in run_sql(
        small_tables, counting_sql.MESSAGE_BOUNDS_PER_MINUTE
    ).to_pylist():
        assert (
            bounds["punctual"]
            <= counts.pop(bounds["minute_start"], 0)
            <= bounds["messages"]
        )
    assert not counts


def test_transfers_and_cashouts_join_across_restarts_in_either_order(spark, topic, out):
    def transfer(offset, account, second, arrives=None):
        return sent(offset, second, arrives, type="TRANSFER", nameDest=account)

    def cashout(offset, account, second, arrives=None):
        return sent(offset, second, arrives, type="CASH_OUT", nameOrig=account)

    topic.receive(transfer(0, "A", 30), cashout(1, "B", 70, arrives=60))
    topic.run(patterns.stream_transfer_cashout)
    topic.receive(
        transfer(2, "B", 51, arrives=61),
        cashout(3, "A", 90),
        cashout(4, "A", 90.000001),
    )
    topic.receive(
        cashout(5, "A", 80, arrives=90.1), transfer(6, "C", 999), cashout(7, "D", 999)
    )
    topic.receive(cashout(8, "E", 1_000))
    pairs_df = topic.run(patterns.stream_transfer_cashout)
    actual_pairs = sorted(
        pairs_df.select("transfer_offset", "cashout_offset", "gap_micros").collect()
    )
    assert actual_pairs == [(0, 3, 60_000_000), (2, 1, 19_000_000)]

    three_days_in_seconds = 3 * 86_400
    topic.receive(transfer(9, "F", three_days_in_seconds))
    topic.receive(transfer(10, "G", three_days_in_seconds))
    topic.run(patterns.stream_transfer_cashout)
    assert collect_by_key(
        spark.read.parquet(str(out / "waiting")), "account"
    ).keys() == {"F", "G"}
    topic.receive(cashout(0, "A", 31) | {"partition_id": 1})
    assert topic.run(patterns.stream_transfer_cashout).count() == 2
    assert read_json(out / "counts.json") == {"received": 12, "too_late": 1}


def test_pairs_match_sql_when_partitions_are_read_sequentially(topic, small_tables):
    messages = read_table_rows(small_tables, "txn_messages")
    for partition in {row["partition_id"] for row in messages}:
        topic.receive(*(row for row in messages if row["partition_id"] == partition))
    reference_sql, _ = SPECIFICATIONS["stream_transfer_cashout"]
    assert assert_matches_sql(
        topic.run(patterns.stream_transfer_cashout), small_tables, reference_sql
    )


def test_previews_show_first_payments_of_each_batch(topic, caplog):
    topic.receive(
        *[
            make_message(n, payment(transaction_id=f"id{n}"), second=-n)
            for n in range(20)
        ]
    )
    topic.receive(make_message(20, theft()), make_message(21, None))
    with caplog.at_level(logging.INFO, "ledgerhawk"):
        preview_rows = collect_sorted_rows(
            topic.run(enriching.stream_batch_preview), "batch", "place"
        )
    assert [row["msg_offset"] for row in preview_rows] == [*range(19, 4, -1), 20]
    assert [row["rows_not_shown"] for row in preview_rows] == [5] * 15 + [0]
    assert [row["prediction"] for row in preview_rows] == [0] * 15 + [1]
    assert "5 more not shown" in caplog.text and "id19" in caplog.text


def test_streamed_payments_are_classified_or_quarantined(spark, medium_tables, out):
    for _ in range(2):
        classified_df = enriching.stream_classify_confidence(
            spark, medium_tables, str(out)
        )
    rows = with_message_labels(classified_df, medium_tables)
    n_quarantined = spark.read.parquet(str(out / "unusable")).count()
    assert len(rows) + n_quarantined == len(
        read_table_rows(medium_tables, "txn_messages")
    )
    assert all(0.5 <= row["confidence"] <= 1 for row in rows)
    assert (
        f1_score([row | {"prediction": int(row["label"] == "Fraud")} for row in rows])
        >= 0.6
    )


def test_retrained_model_emits_alerts_and_is_reused_on_restart(
    spark, medium_tables, out
):
    def run_job() -> tuple[list[dict], dict]:
        scored_df = alerting.retrain_and_alert(spark, medium_tables, str(out))
        metadata = read_json(out / "models" / "version-1" / "metadata.json")
        return with_message_labels(scored_df, medium_tables), metadata

    rows, metadata = run_job()
    assert len(rows) == run_sql(medium_tables, f"FROM {VALID_MESSAGES}").num_rows
    assert compute_pairwise_auc(rows) >= 0.7
    assert all((row["severity"] is None) == (row["anomaly_score"] >= 0) for row in rows)
    assert run_job() == (rows, metadata)
    assert spark.read.parquet(str(out / "alerts")).count() == sum(
        row["prediction"] for row in rows
    )
