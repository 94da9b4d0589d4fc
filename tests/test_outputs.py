"""Tests for batch job side outputs and error handling."""

import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerhawk.errors import ConfigurationError, MissingInputError, SchemaError
from ledgerhawk.jobs import (
    alerts,
    error_analysis,
    evaluation,
    exploration,
    ingestion,
    monitoring,
    preparation,
    profiling,
    requests,
)
from ledgerhawk.location import Location
from ledgerhawk.operators.scaling import Scaler
from ledgerhawk.plans import scratch
from ledgerhawk.plans.materialize import stage
from ledgerhawk.plans.scratch import release_scratch, get_checkpoint_folder
from ledgerhawk.schema import MODEL_FEATURES, PAYMENT_FIELDS
from ledgerhawk.sources.output import JobOutput
from tests.support import (
    BASE_TIME,
    append_table_file,
    collect_by_key,
    read_csv_rows,
    read_json,
    payment,
    collect_sorted_rows,
    theft,
)


@pytest.fixture
def ledger_dir(tmp_path) -> str:
    """Write ten distinct valid payments, a duplicate of the first, and one with two missing values."""
    valid_rows = [
        payment(n, amount=float(n), isFraud=n % 2, nameOrig=' a,"b" ')
        for n in range(10)
    ]
    dirty_rows = [
        valid_rows[0] | {"row_id": 20},
        payment(21, amount=math.nan, type=None),
    ]
    return append_table_file(tmp_path, "txn_history", valid_rows + dirty_rows)


@pytest.mark.parametrize(
    "job",
    [
        profiling.validate_dataset,
        evaluation.evaluate_predictions,
        monitoring.prediction_dashboard,
    ],
)
def test_missing_input_error_includes_table_name(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="table .* not found"):
        job(spark, str(tmp_path))


def test_schema_error_lists_missing_columns(spark, tmp_path):
    spark.range(1).toDF("row_id").write.parquet(str(tmp_path / "txn_history.parquet"))
    with pytest.raises(SchemaError, match="step, type, amount"):
        profiling.validate_dataset(spark, str(tmp_path))


def test_rerun_overwrites_output_only_on_success(spark, out):
    output = JobOutput(spark, str(out))
    output.table("numbers", spark.range(3))
    assert output.table("numbers", spark.range(5)).count() == 5
    with pytest.raises(Exception, match="made-up failure"):
        output.table(
            "numbers",
            spark.range(7).selectExpr("int(raise_error('made-up failure')) id"),
        )
    assert spark.read.parquet(str(out / "numbers")).count() == 5
    assert sorted(entry.name for entry in out.iterdir()) == ["_replaced", "numbers"]
    (backup_dir,) = (out / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_splits_are_exported_separately_and_overwritten_only_on_success(spark, out):
    output = JobOutput(spark, str(out))
    splits = ["even", "odd"]
    df = spark.range(6, numPartitions=1).selectExpr(
        "id", "if(id % 2 = 0, 'even', 'odd') split"
    )
    output.csv("numbers", df.filter("id < 2"), splits=splits)
    output.csv("numbers", df, splits=splits)
    failing_df = df.selectExpr("int(raise_error('made-up failure')) id", "split")
    with pytest.raises(Exception, match="made-up failure"):
        output.csv("numbers", failing_df, splits=splits)

    assert {entry.name for entry in out.iterdir()} == {
        "_replaced",
        "even_numbers",
        "odd_numbers",
    }
    assert len(list((out / "_replaced").iterdir())) == 2
    for split, numbers in zip(splits, ("024", "135"), strict=True):
        assert read_csv_rows(out / f"{split}_numbers") == [
            {"id": number} for number in numbers
        ]
        assert (out / f"{split}_numbers" / "_SUCCESS").exists()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_staged_tables_remain_in_checkpoint_dir_until_released(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "other-application").mkdir()
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in stage(spark.range(3)).inputFiles()
    )
    release_scratch(spark)
    assert (
        not list(checkpoint_dir.rglob("*.parquet"))
        and (checkpoint_dir / "other-application").exists()
    )
    assert stage(spark.range(3)).count() == 3


def test_local_mode_creates_checkpoint_dir_when_not_configured(spark, monkeypatch):
    checkpoint_dirs = []
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    folder = get_checkpoint_folder(spark)
    assert folder.exists() and checkpoint_dirs == [str(folder)]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_every_row_is_either_clean_or_quarantined(spark, ledger_dir, out):
    ingestion.quarantine_invalid_rows(spark, ledger_dir, str(out))
    assert read_json(out / "counts.json") == {"received": 12, "kept": 11, "rejected": 1}
    assert sorted(collect_by_key(spark.read.parquet(str(out / "clean")), "row_id")) == [
        *range(10),
        20,
    ]
    (rejected,) = collect_sorted_rows(spark.read.parquet(str(out / "quarantine")))
    assert math.isnan(rejected["amount"]) and rejected["reasons"] == [
        "bad_type",
        "missing_amount",
    ]


def test_feature_export_preserves_strings_and_accepts_fixed_threshold(
    spark, ledger_dir, out
):
    preparation.export_engineered_features(spark, ledger_dir, str(out))
    preparation.export_engineered_features(
        spark, ledger_dir, str(out), high_value_threshold=0.0
    )
    exported = read_csv_rows(out / "engineered_features")
    assert list(exported[0])[:11] == list(PAYMENT_FIELDS) and len(exported) == 12
    assert {row["nameOrig"] for row in exported} == {' a,"b" ', "C1"}
    assert sum(int(row["high_value_txn"]) for row in exported) == 9


def test_feature_split_exports_label_as_last_column(spark, ledger_dir, out):
    preparation.build_feature_split(spark, ledger_dir, str(out))
    train = read_csv_rows(out / "train")
    test = read_csv_rows(out / "test")
    assert (len(train), len(test), list(test[0])[-1]) == (9, 3, "isFraud")


def test_supervised_preparation_reports_cleaning_stats(spark, ledger_dir, out):
    preparation.prepare_supervised_data(spark, ledger_dir, str(out))
    report = read_json(out / "preparation.json")
    assert (report["input_rows"], report["rows_removed"], report["values_filled"]) == (
        12,
        1,
        2,
    )
    assert (
        report["missing_values"]["amount"] == 1
        and report["column_types"] == PAYMENT_FIELDS
    )
    assert len(read_csv_rows(out / "processed")) == 11


def test_anomaly_preparation_writes_matching_features_and_labels_per_split(
    spark, ledger_dir, out
):
    scaler_dir = str(out / "models")
    prepared_df = preparation.prepare_anomaly_data(
        spark, ledger_dir, str(out), scaler_dir=scaler_dir
    )
    splits = collect_by_key(prepared_df, "row_id", "split")
    for split in ("train", "test"):
        expected_ids = sorted(row_id for row_id in splits if splits[row_id] == split)
        for dataset in ("features", "labels"):
            exported = read_csv_rows(out / f"{split}_{dataset}")
            assert sorted(int(row["row_id"]) for row in exported) == expected_ids
    assert read_json(out / "preparation.json")["fraud_rate_pct"] == 50
    scaler = Scaler.load(Location(spark, out / "models" / "scaler.json"))
    assert scaler.features == MODEL_FEATURES
    assert scaler.scales[:2] == pytest.approx((1, math.sqrt(8.25)))


def test_exploration_report_uses_deduplicated_rows(spark, ledger_dir, out):
    exploration.explore_history_report(spark, ledger_dir, str(out))
    for table in ("amount_histogram", "amount_box_stats"):
        assert sum(int(row["n_rows"]) for row in read_csv_rows(out / table)) == 10
    assert [row["n_values"] for row in read_csv_rows(out / "balance_statistics")] == [
        "11"
    ] * 4
    assert {row["n_rows"] for row in read_csv_rows(out / "correlation_matrix")} == {
        "10",
        "11",
    }
    assert len(read_csv_rows(out / "amount_density")) == 200


def test_evaluation_exports_three_reports(spark, small_tables, out):
    n_models = evaluation.evaluate_predictions(spark, small_tables, str(out)).count()
    for name, rows_per_model in {
        "metrics": 1,
        "confusion_matrix": 4,
        "class_report": 5,
    }.items():
        assert len(read_csv_rows(out / name)) == rows_per_model * n_models


def test_misclassified_rows_are_exported_by_outcome(spark, small_tables, out):
    misclassified_df = error_analysis.export_misclassified_rows(
        spark, small_tables, str(out)
    )
    for outcome, count in misclassified_df.groupBy("outcome").count().collect():
        assert [row["outcome"] for row in read_csv_rows(out / f"{outcome}s")] == [
            outcome
        ] * count


def test_alert_backfill_accepts_detection_time_and_severity_threshold(
    spark, small_tables
):
    backfilled_df = alerts.alert_records(
        spark, small_tables, detection_time=BASE_TIME, high_below=0.0
    )
    actual = {
        (row["detection_time"], row["severity"])
        for row in collect_sorted_rows(backfilled_df)
    }
    assert actual == {(BASE_TIME, "HIGH")}


def test_run_report_export_rounds_to_two_decimal_places(spark, small_tables, out):
    report = collect_by_key(
        monitoring.batch_report(spark, small_tables, str(out)),
        "run_id",
        "avg_process_ms",
    )
    exported = {
        int(row["run_id"]): row["avg_process_ms"]
        for row in read_csv_rows(out / "run_report")
    }
    assert exported.keys() == report.keys()
    for run_id, text in exported.items():
        assert len(text.partition(".")[2]) <= 2
        assert float(text) == pytest.approx(report[run_id], abs=0.0051)


def test_exports_scored_set_and_false_negative_score_stats(spark, small_tables, out):
    scored_df = evaluation.attach_labels(spark, small_tables, str(out))
    exported = read_csv_rows(out / "scored_set")
    assert (len(exported), list(exported[0])) == (scored_df.count(), scored_df.columns)

    error_analysis.missed_fraud_profile(spark, small_tables, str(out))
    false_negative_counts_df = (
        scored_df.filter("actual = 1 AND prediction = 0").groupBy("model_id").count()
    )
    box_plot_counts = {
        row["model_id"]: int(row["n_rows"])
        for row in read_csv_rows(out / "score_box_stats")
    }
    assert box_plot_counts == collect_by_key(
        false_negative_counts_df, "model_id", "count"
    )


def test_dashboard_reports_percentage_for_every_logged_label(spark, tmp_path, out):
    labels = [{"prediction": label} for label in ("Fraud", "Fraud", "fraud", None)]
    monitoring.prediction_dashboard(
        spark, append_table_file(tmp_path, "prediction_log", labels), str(out)
    )
    shares = {
        row["prediction"]: float(row["share_pct"])
        for row in read_csv_rows(out / "label_shares")
    }
    assert shares == {"Fraud": 50, "fraud": 25, "": 25}


def test_request_scoring_writes_response_counts_and_rejected_requests(
    spark, small_tables, tmp_path, out
):
    features = dict.fromkeys(MODEL_FEATURES, 0)
    bodies = [
        payment(),
        theft(),
        payment(step=None),
        features,
        features | {"amount": "1"},
    ]
    request_rows = [
        dict(
            request_id=n,
            route="predict" if "type" in body else "features",
            body=json.dumps(body),
        )
        for n, body in enumerate(bodies)
    ]
    data_dir = append_table_file(tmp_path, "score_requests", request_rows)

    requests.score_api_requests(spark, data_dir, str(out), model_dir=small_tables)
    assert read_json(out / "counts.json") == dict(
        requests=3, fraud_answers=1, normal_answers=1
    )

    responses_df = requests.score_feature_requests(
        spark, data_dir, str(out), model_dir=small_tables
    )
    (rejected,) = collect_sorted_rows(spark.read.parquet(str(out / "rejected")))
    assert collect_by_key(responses_df, "request_id").keys() == {3}
    assert (rejected["failed_fields"], rejected["body"]) == (
        ["amount"],
        request_rows[4]["body"],
    )
