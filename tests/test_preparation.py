"""Tests that preparation jobs limit ledger scans and report statistics for all input rows."""

import math

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from ledgerhawk.jobs.preparation import prepare_anomaly_data, prepare_supervised_data
from ledgerhawk.schema import MODEL_FEATURES, PAYMENT_FIELDS
from tests.support import (
    append_table_file,
    collect_by_key,
    read_csv_rows,
    read_json,
    payment,
    collect_sorted_rows,
)

N_ROWS = 500
ZERO_MISSING_COUNTS = dict.fromkeys(PAYMENT_FIELDS, 0)
EXPORTED_COLUMNS = {
    "features": ["row_id", *(f"scaled_{name}" for name in MODEL_FEATURES)],
    "labels": ["row_id", "isFraud"],
}


@pytest.fixture
def plain_ledger(tmp_path) -> str:
    rows = [payment(n, amount=float(n), isFraud=n % 2) for n in range(N_ROWS)]
    return append_table_file(tmp_path, "txn_history", rows)


@pytest.fixture
def odd_ledger(tmp_path) -> str:
    """Write synthetic payments with nulls, duplicate rows, a duplicate ID and invalid values."""
    rows = [
        payment(1, step=None, nameOrig=None),
        payment(2, step=None, nameOrig=None),
        payment(3, step=3, nameDest=None),
        payment(4, step=4, isFraud=1),
        payment(4, step=4, isFraud=1),
        payment(5, step=None, type=None, amount=math.inf, isFraud=None),
        payment(6, step=6, type=""),
        payment(7, step=7, isFraud=2),
        payment(8, step=3),
        payment(9, step=9),
    ]
    return append_table_file(tmp_path, "txn_history", rows)


DIRTY_DATA_PROFILE = {
    "input_rows": 10,
    "duplicate_rows": 2,
    "column_types": PAYMENT_FIELDS,
    "missing_values": ZERO_MISSING_COUNTS
    | dict(step=3, type=1, amount=1, nameOrig=2, nameDest=1, isFraud=1),
}
EMPTY_PROFILE = DIRTY_DATA_PROFILE | dict(
    input_rows=0, duplicate_rows=0, missing_values=ZERO_MISSING_COUNTS
)


def test_supervised_preparation_avoids_extra_scans_for_counts(
    spark, plain_ledger, rows_read
):
    assert (
        len(collect_sorted_rows(prepare_supervised_data(spark, plain_ledger))) == N_ROWS
    )
    assert 1 <= rows_read.value // N_ROWS <= 7


def test_supervised_preparation_forward_fills_and_reports_dirty_rows(
    spark, odd_ledger, out
):
    prepared = collect_by_key(
        prepare_supervised_data(spark, odd_ledger, str(out)), "row_id"
    )
    assert sorted(prepared) == [1, 3, 4, 5, 6, 7, 8, 9]
    assert prepared[1]["step"] is None and prepared[5] == prepared[4] | {"row_id": 5}
    assert (prepared[6]["type_code"], prepared[7]["type_code"]) == (0, 1)
    cleaning_stats = {"rows_removed": 2, "values_filled": 4}
    assert read_json(out / "preparation.json") == DIRTY_DATA_PROFILE | cleaning_stats


def test_supervised_preparation_reports_empty_ledger(spark, tmp_path, out):
    assert prepare_supervised_data(
        spark, append_table_file(tmp_path, "txn_history", []), str(out)
    ).isEmpty()
    cleaning_stats = {"rows_removed": 0, "values_filled": 0}
    assert read_json(out / "preparation.json") == EMPTY_PROFILE | cleaning_stats
    assert not read_csv_rows(out / "processed")


def test_anomaly_preparation_avoids_extra_scans_for_counts_and_splits(
    spark, plain_ledger, rows_read
):
    assert len(collect_sorted_rows(prepare_anomaly_data(spark, plain_ledger))) == N_ROWS
    assert 1 <= rows_read.value // N_ROWS <= 7


def test_anomaly_preparation_reports_dirty_rows_and_exports_valid_rows(
    spark, odd_ledger, out
):
    prepared = collect_sorted_rows(
        prepare_anomaly_data(spark, odd_ledger, str(out)), "row_id"
    )
    assert [row["row_id"] for row in prepared] == [3, 4, 8, 9]
    class_stats = {"normal_rows": 3, "fraud_rows": 1, "fraud_rate_pct": 25.0}
    assert read_json(out / "preparation.json") == DIRTY_DATA_PROFILE | class_stats
    for split, size in (("train", 3), ("test", 1)):
        split_rows = [row for row in prepared if row["split"] == split]
        for dataset, columns in EXPORTED_COLUMNS.items():
            exported = read_csv_rows(out / f"{split}_{dataset}")
            assert [list(row) for row in exported] == [columns] * size
            values = sorted([*map(float, row.values())] for row in exported)
            assert values == [[row[name] for name in columns] for row in split_rows]


@pytest.mark.parametrize("rows", [[], [payment(1, amount=-1.0)]])
def test_anomaly_preparation_without_valid_rows_exports_only_headers(
    spark, tmp_path, out, rows
):
    assert prepare_anomaly_data(
        spark, append_table_file(tmp_path, "txn_history", rows), str(out)
    ).isEmpty()
    expected_stats = dict(
        input_rows=len(rows), normal_rows=0, fraud_rows=0, fraud_rate_pct=None
    )
    assert read_json(out / "preparation.json") == EMPTY_PROFILE | expected_stats
    for split in ("train", "test"):
        for dataset, columns in EXPORTED_COLUMNS.items():
            (file,) = (out / f"{split}_{dataset}").glob("*.csv")
            assert file.read_text().splitlines() == [",".join(columns)]


def test_prepared_data_supports_spark_ml_in_caller_session(spark, plain_ledger):
    prepared_df = prepare_supervised_data(spark, plain_ledger)
    assert prepared_df.sparkSession is spark
    train_df = VectorAssembler(inputCols=["amount"], outputCol="features").transform(
        prepared_df
    )
    model = LogisticRegression(labelCol="isFraud", maxIter=1).fit(train_df)
    assert len(model.transform(train_df).select("prediction").collect()) == N_ROWS
