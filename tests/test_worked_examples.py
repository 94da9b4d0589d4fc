"""Test reports on small synthetic datasets against hand-calculated results."""

import pytest

from ledgerhawk.jobs import investigation, monitoring, profiling
from tests.support import (
    append_table_file,
    at,
    collect_by_key,
    copy_models,
    payment,
    theft,
)


def test_balance_discrepancies(spark, tmp_path):
    to_customer = dict(nameDest="C9", oldbalanceDest=500.0)
    transactions = [
        payment(1),
        payment(2, newbalanceOrig=900.01),
        payment(3, newbalanceOrig=900.004, **to_customer, newbalanceDest=600.0),
        payment(4, nameDest=None),
        payment(5, amount=-1.0),
        payment(
            6,
            type="CASH_IN",
            newbalanceOrig=1100.0,
            **to_customer,
            newbalanceDest=400.0,
        ),
    ]
    result_df = investigation.balance_discrepancies(
        spark, append_table_file(tmp_path, "txn_history", transactions)
    )
    assert sorted(result_df.collect()) == [
        ("CASH_IN", 0, 1, 0, 0, 0),
        ("PAYMENT", 0, 4, 1, 1, 1),
    ]


def test_legacy_flag_audit(spark, tmp_path):
    transactions = [
        theft(1, amount=200_000.0),
        theft(2, amount=200_001.0),
        theft(3, amount=300_000.0),
        theft(4, amount=400_000.0, isFlaggedFraud=1),
        payment(5, amount=900_000.0, isFlaggedFraud=1),
    ]
    audit_df = investigation.legacy_flag_audit(
        spark, append_table_file(tmp_path, "txn_history", transactions)
    )
    assert sorted(audit_df.collect()) == [
        (0, 0, 1, 1, 200_000, True),
        (0, 1, 0, 1, 900_000, False),
        (1, 0, 1, 2, 500_001, False),
        (1, 1, 1, 1, 400_000, True),
    ]


def test_receiver_risk_profile(spark, small_tables, tmp_path):
    copy_models(small_tables, tmp_path)
    transactions = [
        theft(1),
        payment(2, nameDest="C2"),
        payment(3, nameDest="C2", nameOrig="C7"),
    ]
    transactions += [payment(4), payment(5, nameDest=None), payment(6, step=None)]
    data_dir = append_table_file(tmp_path, "txn_history", transactions)
    mule, merchant = sorted(
        investigation.receiver_risk_profile(spark, data_dir).collect()
    )
    assert mule[:-1] == ("C2", 3, 2, 9_000_200, 1, 1) and mule.lowest_score < 0
    assert merchant[:-1] == ("M1", 1, 1, 100, 0, 0) and merchant.lowest_score > 0


def test_feature_contribution(spark, tmp_path):
    # The amounts have a mean of 5 and a population standard deviation of 2.
    amounts = [2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0]
    transactions = [
        payment(n, amount=amount, isFraud=int(n > 5))
        for n, amount in enumerate(amounts)
    ]
    ranked_df = profiling.feature_contribution(
        spark, append_table_file(tmp_path, "txn_history", transactions)
    )
    assert list(collect_by_key(ranked_df, "place")[1].values()) == [
        "amount",
        1.5,
        -0.5,
        2,
        0.7071,
        1,
    ]


def test_consumer_lag(spark, tmp_path):
    offsets = [(0, 100, 60), (0, 100, 60), (1, 50, 70), (2, 30, None), (3, 8, 5)]
    polls = [
        dict(
            group_id="g",
            polled_at=at(0),
            partition_id=partition_id,
            end_offset=end_offset,
            next_offset=next_offset,
        )
        for partition_id, end_offset, next_offset in offsets
    ]
    lag = monitoring.consumer_lag(
        spark, append_table_file(tmp_path, "consumer_offsets", polls)
    ).first()
    assert (lag.n_partitions, lag.lagging_partitions, lag.total_lag) == (4, 2, 43)


def test_executive_kpis(spark, tmp_path):
    timestamps = [
        "2025-03-06 00:00:00",
        "2025-03-06 23:59:59.5",
        "2025-03-07 00:00:00",
        "never",
    ]
    labels = ["Fraud", "Legitimate", "fraud", "Fraud"]
    predictions = [
        dict(logged_at=timestamp, prediction=label)
        for timestamp, label in zip(timestamps, labels)
    ]
    batch = dict(
        run_id=1, batch_id=0, finished_at=at(0), input_rows=100, trigger_ms=500.0
    )
    timed_batch = batch | dict(
        batch_id=1, input_rows=500, trigger_ms=1_500.0, predict_ms=30.0
    )
    append_table_file(tmp_path, "batch_metrics", [batch, timed_batch, timed_batch])
    kpis_df = monitoring.executive_kpis(
        spark, append_table_file(tmp_path, "prediction_log", predictions)
    )
    assert sorted(kpis_df.collect()) == [
        ("2025-03-06", 2, 1, 50, 30, pytest.approx(300)),
        ("2025-03-07", 1, 0, 0, None, 0),
        ("all", 4, 2, 50, 30, pytest.approx(300)),
    ]
