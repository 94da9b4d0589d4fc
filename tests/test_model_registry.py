"""Tests for saving, loading and promoting models."""

import shutil

import pytest

from ledgerhawk.errors import MissingInputError, SchemaError
from ledgerhawk.jobs.deployment import (
    calibrate_score_offsets,
    compare_and_promote,
    package_model_versions,
)
from ledgerhawk.jobs.scoring import score_from_sql, score_history
from ledgerhawk.location import Location
from ledgerhawk.models import registry
from tests.support import (
    append_table_file,
    collect_by_key,
    copy_models,
    read_csv_rows,
    read_json,
    payment,
    read_table_rows,
    theft,
)


@pytest.fixture
def package(spark, small_tables, out):
    registry.save_package(
        registry.load_model(spark, small_tables, "legacy"), Location(spark, out)
    )
    return out


def test_package_round_trip_preserves_metadata_and_scaler(spark, small_tables, package):
    stored = next(
        m
        for m in read_table_rows(small_tables, "stored_models")
        if m["model_id"] == "legacy"
    )
    loaded = registry.load_model(spark, str(package))
    assert (loaded.version, loaded.trained_at) == (
        stored["model_version"],
        stored["trained_at"],
    )
    assert list(loaded.scaler.scales) == stored["feature_scales"]
    assert registry.load_scaler(spark, str(package)) == loaded.scaler


@pytest.mark.parametrize(
    "piece", ["trees", "scaler.json", "features.json", "metadata.json"]
)
def test_load_package_raises_on_missing_artifact(spark, package, tmp_path, piece):
    incomplete_package = tmp_path / "partial"
    shutil.copytree(package, incomplete_package, ignore=shutil.ignore_patterns(piece))
    with pytest.raises(MissingInputError):
        registry.load_package(Location(spark, incomplete_package))


def test_load_package_raises_on_feature_order_mismatch(spark, package):
    features_file = Location(spark, package / "features.json")
    features_file.write_json(features_file.read_json()[::-1])
    with pytest.raises(SchemaError):
        registry.load_package(Location(spark, package))


def test_load_model_raises_on_missing_model_row_or_trees(spark, small_tables, tmp_path):
    with pytest.raises(MissingInputError, match="no stored model named absent"):
        registry.load_model(spark, small_tables, "absent")
    append_table_file(
        tmp_path, "stored_models", read_table_rows(small_tables, "stored_models")
    )
    with pytest.raises(MissingInputError, match="no trees"):
        registry.load_model(spark, append_table_file(tmp_path, "stored_trees", []))


def test_scoring_error_lists_missing_features(spark, small_tables):
    with pytest.raises(SchemaError, match="amount, oldbalanceOrg"):
        registry.load_model(spark, small_tables).score(spark.range(1).toDF("step"))


def test_sql_scoring_function_remains_registered(spark, small_tables):
    score_from_sql(spark, small_tables)
    result_df = spark.sql(
        "SELECT fraud_score(1, 9e6, 1.8e7, 9000000.0, 3e7, 3.9e7, 0, 0, 0, 1)"
    )
    assert result_df.first()[0].label == "FRAUD"


def test_recalibrated_package_flags_rows_at_contamination_rate(
    spark, small_tables, out
):
    report = calibrate_score_offsets(
        spark, small_tables, str(out), model_ids=["legacy"]
    ).first()
    (package,) = (out / "packages").iterdir()
    flagged_df = score_history(spark, small_tables, model_dir=str(package)).filter(
        "prediction = 1"
    )
    assert flagged_df.count() == pytest.approx(
        report.contamination * report.n_rows, abs=1
    )


def test_package_model_versions_is_idempotent(spark, small_tables, out):
    for _ in range(2):
        model_cards = collect_by_key(
            package_model_versions(spark, small_tables, str(out)), "model_id"
        )
    assert (
        collect_by_key(spark.read.parquet(str(out / "versions")), "model_id").keys()
        == model_cards.keys()
    )
    assert len(list((out / "packages").glob("model-*"))) == len(model_cards) == 3


def test_tie_promotes_challenger_and_replaces_production_model(
    spark, small_tables, tmp_path, out
):
    data_dir = append_table_file(tmp_path, "txn_history", [payment(1), theft(2)])
    copy_models(small_tables, tmp_path)
    for challenger in ("optimized", "legacy"):
        comparison_df = compare_and_promote(
            spark, data_dir, str(out), challenger_id=challenger
        )
        assert collect_by_key(comparison_df, "model_id", "promoted") == {
            "baseline": False,
            challenger: True,
        }
        assert (
            registry.load_model(spark, str(out / "production")).model_id == challenger
        )
    assert read_json(out / "tradeoffs.json")["recall_change"] == 0
    assert read_json(out / "production" / "metadata.json")["metrics"]["recall"] == 1
    assert len(read_csv_rows(out / "comparison")) == 2


def test_challenger_with_lower_recall_is_not_promoted(spark, medium_tables):
    comparison_df = compare_and_promote(
        spark, medium_tables, baseline_id="optimized", challenger_id="baseline"
    )
    assert collect_by_key(comparison_df, "model_id", "promoted") == {
        "optimized": True,
        "baseline": False,
    }
