"""Tests for the supervised models, using held-out rows and a reference Newton solver."""

import json
import re
import sys

import numpy as np
import pytest

from ledgerhawk.jobs import supervised_training
from ledgerhawk.jobs.preparation_sql import PREPARE_SUPERVISED_DATA
from ledgerhawk.jobs.requests import classify_and_log_requests
from ledgerhawk.schema import MONETARY_FIELDS, PAYMENT_TYPES, REQUEST_FIELDS
from ledgerhawk.sources.tables import read_training_examples
from tests.support import (
    append_table_file,
    at,
    collect_by_key,
    f1_score,
    payment,
    get_physical_plan,
)


def test_classifiers_are_evaluated_on_same_split(spark, medium_tables, out):
    metrics_by_model = collect_by_key(
        supervised_training.compare_classifiers(spark, medium_tables, str(out)), "model"
    )
    lr_metrics = metrics_by_model["logistic_regression"]
    rf_metrics = metrics_by_model["random_forest"]
    assert all(
        lr_metrics[name] == rf_metrics[name]
        for name in ("train_rows", "test_rows", "actual_frauds")
    )
    n_examples = read_training_examples(spark, medium_tables).count()
    assert rf_metrics["train_rows"] + rf_metrics["test_rows"] == n_examples
    assert lr_metrics["f1_score"] >= 0.1 and rf_metrics["f1_score"] >= 0.5
    type_codes_df = spark.read.parquet(str(out / "classifier" / "type_codes"))
    assert collect_by_key(type_codes_df, "code", "type") == dict(
        enumerate(PAYMENT_TYPES)
    )


def test_random_forest_learns_threshold_between_close_amounts(spark, tmp_path):
    amounts = np.linspace(165_000, 210_000, 4_000).tolist()
    transfers = [
        payment(n, type="TRANSFER", amount=amount, isFraud=int(amount > 200_000))
        for n, amount in enumerate(amounts)
    ]
    data_dir = append_table_file(tmp_path, "txn_history", transfers)
    rows = collect_by_key(
        supervised_training.train_random_forest(spark, data_dir), "row_id"
    ).values()
    assert f1_score([row for row in rows if row["split"] == "test"]) >= 0.95


def test_logistic_regression_converges_to_reference_minimum(spark, medium_tables):
    examples = read_training_examples(spark, medium_tables).toArrow().to_pandas()
    examples["type"] = examples["type"].map(PAYMENT_TYPES.index)
    x = examples[list(REQUEST_FIELDS)].assign(intercept=1).to_numpy(float)
    y = examples["isFraud"].to_numpy()
    l2_mask = np.array([1.0] * 8 + [0.0])

    def objective(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
            + l2_mask @ weights**2 / 2
        )

    best_weights = np.zeros(9)
    for _ in range(50):
        p = np.exp(-np.logaddexp(0, -x @ best_weights))
        hessian = (x.T * (p * (1 - p))) @ x + np.diag(l2_mask)
        step = np.linalg.solve(hessian, x.T @ (p - y) + l2_mask * best_weights)
        best_weights = min(
            (best_weights - step / 2**halvings for halvings in range(8)), key=objective
        )

    terms = collect_by_key(
        supervised_training.fit_logistic_regression(spark, medium_tables), "term"
    )
    fitted_weights = np.array(
        [terms[name]["coefficient"] for name in (*REQUEST_FIELDS, "intercept")]
    )
    assert terms["intercept"]["n_rows"] == len(y)
    assert terms["intercept"]["objective"] == pytest.approx(
        objective(fitted_weights), rel=1e-9
    )
    assert objective(fitted_weights) == pytest.approx(objective(best_weights), rel=1e-4)


def test_finite_value_filter_does_not_push_infinity_bounds_to_parquet(
    spark, tmp_path, setting
):
    setting("spark.sql.maxMetadataStringLength", "5000")
    finite_values = [0.0, -0.0, -1.0, sys.float_info.max, -sys.float_info.max]
    amounts = [*finite_values, None, np.nan, np.inf, -np.inf]
    overrides = [{name: value} for value in amounts for name in MONETARY_FIELDS]
    transactions = [payment(n, **override) for n, override in enumerate(overrides)]
    examples_df = read_training_examples(
        spark, append_table_file(tmp_path, "txn_history", transactions)
    )
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema", get_physical_plan(examples_df)
    )[1]
    assert sorted(collect_by_key(examples_df, "row_id")) == list(
        range(len(finite_values) * len(MONETARY_FIELDS))
    )
    assert "In(type," in pushed_filters and "Infinity" not in pushed_filters
