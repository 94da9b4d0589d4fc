"""Tests for training, tuning and refitting the anomaly model, evaluated on held-out rows."""

from collections import Counter

import pytest

from ledgerhawk.errors import MissingInputError
from ledgerhawk.jobs.anomaly_training import (
    model_stability,
    train_anomaly_model,
    tune_anomaly_model,
)
from ledgerhawk.jobs.evaluation import evaluate_predictions
from ledgerhawk.jobs.preparation_sql import STANDARDISED_FEATURES
from ledgerhawk.jobs.scoring import score_history
from ledgerhawk.models import anomaly
from ledgerhawk.schema import MODEL_FEATURES
from tests.support import (
    append_table_file,
    collect_by_key,
    compute_pairwise_auc,
    read_csv_rows,
    read_json,
    payment,
    collect_sorted_rows,
    run_sql,
)


def test_trained_model_matches_contamination_rate_and_detects_fraud(
    spark, medium_tables, out
):
    rows = collect_sorted_rows(
        train_anomaly_model(spark, medium_tables, str(out)), "row_id"
    )
    expected = run_sql(medium_tables, STANDARDISED_FEATURES).sort_by("row_id")
    assert [row["row_id"] for row in rows] == expected["row_id"].to_pylist()

    train, test = (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )
    class_counts, test_counts = (
        Counter(row["isFraud"] for row in subset) for subset in (rows, test)
    )
    assert test_counts == {
        label: round(count / 5) for label, count in class_counts.items()
    }
    assert sum(row["prediction"] for row in train) == pytest.approx(
        0.001 * len(train), abs=1
    )
    assert compute_pairwise_auc(rows) >= 0.75

    metadata = read_json(out / "model" / "metadata.json")
    assert (metadata["training_rows"], metadata["test_rows"]) == (len(train), len(test))
    assert metadata["actual_classes"] == {
        "normal": test_counts[0],
        "fraud": test_counts[1],
    }
    assert metadata["feature_names"] == list(MODEL_FEATURES)
    assert len(read_csv_rows(out / "test_results")) == len(test)
    (metrics,) = collect_sorted_rows(
        evaluate_predictions(spark, f"{out},{medium_tables}")
    )
    assert metadata["metrics"].items() <= metrics.items()

    rescored_by_id = collect_by_key(
        score_history(spark, medium_tables, model_dir=str(out / "model")), "row_id"
    )
    assert all(
        rescored_by_id[row["row_id"]]["anomaly_score"] == row["anomaly_score"]
        for row in rows
    )


def test_training_requires_valid_rows(spark, tmp_path):
    with pytest.raises(MissingInputError):
        train_anomaly_model(
            spark, append_table_file(tmp_path, "txn_history", [payment(1, amount=None)])
        )


def test_model_trained_on_single_row_flags_no_anomalies(spark, tmp_path):
    scored_df = train_anomaly_model(
        spark, append_table_file(tmp_path, "txn_history", [payment(1)])
    )
    assert scored_df.collect() == [(1, 0, "train", 0.0, 0)]


def test_production_model_is_deterministic_for_fixed_seed(spark, medium_tables):
    runs = collect_sorted_rows(model_stability(spark, medium_tables), "run_no")
    assert [run.pop("run_no") for run in runs] == [1, 2, 3]
    assert runs[0] == runs[1] == runs[2]
    run = runs[0]
    assert run["is_stable"] and run["precision_std"] == run["f1_std"] == 0
    assert (
        0.001
        <= (run["true_positives"] + run["false_positives"]) / run["test_rows"]
        <= 0.015
    )
