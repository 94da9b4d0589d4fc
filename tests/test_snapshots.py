"""Test dashboard jobs against snapshots of live job output."""

import json

from ledgerhawk.jobs import alerts, monitoring, snapshots
from ledgerhawk.jobs.requests import classify_and_log_requests
from ledgerhawk.streaming.alerting import stream_fraud_alerts
from ledgerhawk.streaming.runner import StreamOptions
from tests.support import (
    append_table_file,
    at,
    collect_by_key,
    copy_models,
    make_message,
    payment,
    collect_sorted_rows,
    theft,
)


def test_dashboards_count_live_alerts_and_batches(spark, small_tables, tmp_path, out):
    copy_models(small_tables, tmp_path)
    duplicate_txn = theft(transaction_id="a")
    append_table_file(
        tmp_path,
        "txn_messages",
        [make_message(0, duplicate_txn, second=9), make_message(1, theft())],
    )
    append_table_file(
        tmp_path,
        "txn_messages",
        [make_message(0, duplicate_txn, partition=1), make_message(2, payment())],
    )
    live_dir = str(tmp_path / "live")
    stream_fraud_alerts(
        spark, str(tmp_path), live_dir, options=StreamOptions(max_per_batch=1)
    )

    snapshots.snapshot_alerts(spark, live_dir, str(out))
    snapshots.snapshot_progress(spark, live_dir, str(out))
    assert collect_by_key(alerts.alerts_by_type(spark, str(out)), "type", "alerts") == {
        "TRANSFER": 2
    }
    (run,) = collect_sorted_rows(monitoring.batch_report(spark, str(out)))
    assert (run["total_batches"], run["total_rows"], run["error_count"]) == (2, 4, 0)


def test_dashboards_read_request_log(spark, tmp_path, out):
    transactions = [
        (theft if n % 2 else payment)(n, step=2 ** (n // 2)) for n in range(40)
    ]
    requests = [
        dict(
            request_id=n, received_at=at(n / 4), route="predict", body=json.dumps(body)
        )
        for n, body in enumerate([payment(), payment(), theft()])
    ]
    append_table_file(tmp_path, "txn_history", transactions)
    service_dir = str(tmp_path / "service")
    classify_and_log_requests(
        spark, append_table_file(tmp_path, "score_requests", requests), service_dir
    )

    snapshots.snapshot_predictions(spark, service_dir, str(out))
    assert monitoring.prediction_dashboard(spark, str(out)).first()[:3] == (3, 1, 2)
    trend = collect_by_key(monitoring.prediction_trend(spark, str(out)), "logged_time")
    assert trend.keys() == {request["received_at"] for request in requests}
