"""Tests for batch analysis edge cases not covered by the sample tables."""

import numpy as np
import pytest
from pyspark.sql.functions import col, cos, lit, sin

from ledgerhawk.functions.shaping import alias_columns
from ledgerhawk.jobs.auditing import audit_topic_delivery
from ledgerhawk.jobs.error_analysis import top_suspicious
from ledgerhawk.jobs.preparation import prepare_anomaly_data
from ledgerhawk.jobs.profiling import feature_contribution
from ledgerhawk.operators import statistics
from ledgerhawk.operators.correlation import compute_correlations
from ledgerhawk.operators.drift import stability_index
from ledgerhawk.operators.scaling import Scaler
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.support import (
    append_table_file,
    at,
    collect_by_key,
    make_message,
    payment,
    collect_sorted_rows,
)


@pytest.mark.parametrize("limit", ["1000", "2"])
def test_top_suspicious_skips_orphaned_scores(spark, tmp_path, setting, limit):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", limit)
    sign_by_model = {"orphaned": 1, "matched": -1}
    scores = [
        dict(row_id=row_id, model_id=model_id, anomaly_score=sign * row_id / 100)
        for model_id, sign in sign_by_model.items()
        for row_id in range(50)
    ]
    append_table_file(tmp_path, "holdout_scores", scores)
    data_dir = append_table_file(
        tmp_path, "txn_history", [payment(n) for n in (1, *range(40, 50))]
    )
    top_rows = collect_sorted_rows(
        top_suspicious(spark, data_dir, n_rows=3), "model_id", "place"
    )
    assert [row["row_id"] for row in top_rows] == [49, 48, 47, 1, 40, 41]


def test_correlation_is_numerically_stable_with_large_offset_and_outliers(spark):
    a, noise = np.random.default_rng(0).normal(size=(2, 500))
    a, b = a + 1e9, a + noise
    records = [dict(a=x, b=y, c=0.1) for x, y in zip(a, b, strict=True)] + [
        dict(a=1e18, c=5.0)
    ]
    correlations_df = compute_correlations(
        create_local_dataframe(spark, records, "a double, b double, c double"), "abc"
    )
    b_correlations = collect_by_key(
        correlations_df.filter("column_a = 'b'"), "column_b", "correlation"
    )
    assert b_correlations == {
        "a": pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-9),
        "b": 1,
        "c": None,
    }


def test_constant_column_has_one_populated_bin_and_no_density_curve(spark):
    df = spark.range(5).select(lit(3.0).alias("x"))
    bins = collect_sorted_rows(statistics.histogram(df, "x", 4), "bin")
    assert [row["n_rows"] for row in bins] == [0, 0, 5, 0]
    assert (bins[0]["lower_edge"], bins[-1]["upper_edge"]) == (2.5, 3.5)
    assert statistics.density_curve(df, "x", 10).isEmpty()


def test_drift_is_detected_only_for_shifted_feature(spark):
    baseline_df = spark.range(5_000).select(
        sin("id").alias("steady"), cos("id").alias("moved")
    )
    live_df = baseline_df.withColumn("moved", col("moved") + 0.5)
    drift = collect_by_key(
        stability_index(baseline_df, live_df, baseline_df.columns), "feature", "verdict"
    )
    assert drift == {"steady": "stable", "moved": "drifted"}


def test_constant_features_are_detected_without_rounding_error(spark, tmp_path):
    constants = {f"x{n}": 83_757.8 + n / 7 for n in range(36)}
    df = spark.range(0, 1_003, numPartitions=7).select(*alias_columns(constants))
    scaler = Scaler.fit(df, list(constants))
    assert scaler.means == tuple(constants.values()) and set(scaler.scales) == {1}

    transactions = [
        payment(n, amount=n, oldbalanceDest=83_757.8, isFraud=int(n % 9 == 0))
        for n in range(1_003)
    ]
    for file_index in range(7):
        data_dir = append_table_file(
            tmp_path, "txn_history", transactions[file_index::7]
        )
    abs_differences = collect_by_key(
        feature_contribution(spark, data_dir), "feature", "abs_difference"
    )
    assert abs_differences["oldbalanceDest"] == 0
    scaled_df = prepare_anomaly_data(spark, data_dir).select("scaled_oldbalanceDest")
    assert scaled_df.distinct().collect() == [(0,)]


def test_audit_counts_offset_gaps_duplicates_and_out_of_order_messages(spark, tmp_path):
    def make_payload(transaction_id: str | None, second: int) -> dict:
        return payment(transaction_id=transaction_id, timestamp=at(second).isoformat())

    messages = [
        make_message(10, make_payload("a", 50), second=2),
        make_message(11, "cut off", second=3),
        make_message(14, make_payload(None, 20), second=4),
        make_message(15, make_payload(None, 30), second=5),
        make_message(17, make_payload("b", 50), second=6),
        make_message(0, make_payload("a", 1), second=1, partition=1),
    ]
    audit_df = audit_topic_delivery(
        spark, append_table_file(tmp_path, "txn_messages", messages)
    )
    assert sorted(audit_df.collect()) == [
        (0, 5, 10, 17, 3, 2, 1, 1, 2),
        (1, 1, 0, 0, 0, 0, 0, 0, 0),
    ]
