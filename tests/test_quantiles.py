"""Test exact and approximate quantiles against a sort-based reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhawk.jobs.profiling import approx_feature_quantiles
from ledgerhawk.jobs.thresholds import approx_score_cutoffs
from ledgerhawk.operators import quantiles
from ledgerhawk.plans import materialize
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.support import (
    append_table_file,
    collect_by_key,
    collect_sorted_rows,
    read_table_rows,
)

PROBABILITIES = [0.0, 0.001, 0.25, 0.5, 0.95, 1.0]


def assert_exact_quantiles(spark, groups: dict) -> None:
    records = [
        {"name": name, "x": x} for name, values in groups.items() for x in values
    ]
    df = create_local_dataframe(spark, records, "name string, x double")
    actual = collect_by_key(
        quantiles.exact_quantiles(df, ["name"], "x", PROBABILITIES), "name"
    )
    finite_groups = {name: finite_values(values) for name, values in groups.items()}
    assert actual.keys() == {
        name for name, values in finite_groups.items() if len(values)
    }
    for name, row in actual.items():
        expected = np.quantile(finite_groups[name], PROBABILITIES)
        tolerance = 1e-15 * np.abs(finite_groups[name]).max()
        assert row["n_values"] == len(finite_groups[name])
        assert row["quantiles"] == pytest.approx(expected, abs=tolerance)


def finite_values(values) -> np.ndarray:
    return np.array([x for x in values if x is not None and math.isfinite(x)])


def make_edge_case_groups() -> dict:
    rng = np.random.default_rng(1)
    return {
        "heavy tail": rng.lognormal(10, 3, 3_000).tolist(),
        "mostly one value": [0.0] * 2_000 + rng.normal(0, 1, 900).tolist(),
        "nearly equal": (1 + rng.integers(0, 500, 2_000) * 2.0**-52).tolist() + [1.01],
        "both zeros": [-0.0, 0.0, -5e-324, 5e-324],
        "single": [7.0],
        "unusable": [None, math.nan, math.inf],
        None: [3.0, None, -math.inf, 1.0],
    }


def test_exact_quantiles_match_numpy(spark):
    assert_exact_quantiles(spark, make_edge_case_groups())


def test_exact_quantiles_refine_large_ranges_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", 5)
    monkeypatch.setattr(quantiles, "CELLS_PER_RANGE", 16)
    assert_exact_quantiles(spark, make_edge_case_groups())


def test_exact_quantiles_when_groups_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(materialize, "MAX_BROADCAST_ROWS", 3)
    assert_exact_quantiles(spark, make_edge_case_groups())


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.floats(-1e300, 1e300) | st.none()), min_size=12, max_size=12)
)
def test_exact_quantiles_match_numpy_for_arbitrary_values(spark, groups):
    assert_exact_quantiles(
        spark, {str(index): values for index, values in enumerate(groups)}
    )


def test_values_at_ranks_preserves_large_integer_precision(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", 5)
    df = spark.range(2**62, 2**62 + 100)
    result_df = quantiles.values_at_ranks(
        df, [], "id", lambda size: [size - 2, size - 101]
    )
    assert collect_by_key(result_df, "rank", "value") == {98: 2**62 + 98}


def assert_within_rank_error(
    values: np.ndarray, estimate: float, probability: float, error: float
):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - error) * len(values) - 1


def test_approx_feature_quantiles_are_within_error_bound(spark, medium_tables):
    transactions = read_table_rows(medium_tables, "txn_history")
    estimates = collect_sorted_rows(approx_feature_quantiles(spark, medium_tables))
    assert len(estimates) == 20
    for row in estimates:
        values = finite_values(txn[row["column_name"]] for txn in transactions)
        assert row["n_values"] == len(values)
        assert_within_rank_error(values, row["estimate"], row["probability"], 0.001)


def test_approx_feature_quantiles_are_null_for_empty_input(spark, tmp_path):
    estimates = collect_sorted_rows(
        approx_feature_quantiles(spark, append_table_file(tmp_path, "txn_history", []))
    )
    assert [(row["n_values"], row["estimate"]) for row in estimates] == [(0, None)] * 20


def test_approx_score_cutoffs_are_within_error_bound(spark, medium_tables):
    holdout_rows = read_table_rows(medium_tables, "holdout_scores")
    cutoffs = collect_sorted_rows(approx_score_cutoffs(spark, medium_tables))
    assert len(cutoffs) == 4 * len({row["model_id"] for row in holdout_rows})
    for row in cutoffs:
        model_rows = (
            entry for entry in holdout_rows if entry["model_id"] == row["model_id"]
        )
        scores = finite_values(entry["anomaly_score"] for entry in model_rows)
        expected = (
            len(scores),
            (scores < row["cutoff"]).sum(),
            (scores <= row["cutoff"]).sum(),
        )
        assert (row["n_scores"], row["below"], row["at_or_below"]) == expected
        assert_within_rank_error(scores, row["cutoff"], row["contamination"], 0.0001)


@pytest.mark.parametrize("probability", [0.0, 0.013, 0.5])
def test_tail_quantile_matches_numpy_on_both_code_paths(
    spark, monkeypatch, probability
):
    monkeypatch.setattr(quantiles, "MAX_TAIL_VALUES", 20)
    df = spark.range(500).selectExpr("sqrt(id * 7 % 100) + id / 1000 AS x")
    expected = np.quantile([x for (x,) in df.collect()], probability)
    assert quantiles.tail_quantile(df, "x", probability, 500) == pytest.approx(expected)
