"""Tests for isolation forest training and scoring."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ledgerhawk.errors import TooLargeError
from ledgerhawk.jobs.anomaly_training import train_isolation_forest
from ledgerhawk.models import forest
from ledgerhawk.models.forest import Forest
from ledgerhawk.operators.scaling import Scaler
from ledgerhawk.plans.materialize import create_local_dataframe
from ledgerhawk.schema import TREE_NODES_TYPE
from tests.support import (
    append_table_file,
    collect_by_key,
    payment,
    collect_sorted_rows,
)

EXTREME_FLOATS = st.sampled_from(
    [0.0, 1.0, np.nextafter(1, 2), 5e-324, -1.7e308, 1.7e308]
)
SAMPLES = arrays(
    float, st.tuples(st.integers(1, 4), st.integers(1, 70)), elements=EXTREME_FLOATS
)


def path_length(nodes: list[dict], features) -> float:
    node, depth = nodes[0], 0
    while node["feature"] >= 0:
        child_key = (
            "left_child"
            if features[node["feature"]] <= node["threshold"]
            else "right_child"
        )
        node, depth = nodes[node[child_key]], depth + 1
    m = node["n_rows"]
    return depth + (
        m - 1 if m <= 2 else 2 * (math.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m
    )


def make_leaf(n_rows: int) -> dict:
    return dict(feature=-1, threshold=0.0, left_child=-1, right_child=-1, n_rows=n_rows)


@pytest.fixture
def stump(spark):
    root = dict(feature=1, threshold=0.5, left_child=2, right_child=1, n_rows=4)
    trees = [{"tree_no": 1, "nodes": [root, make_leaf(1), make_leaf(3)]}]
    return create_local_dataframe(spark, trees, f"tree_no int, nodes {TREE_NODES_TYPE}")


def test_single_tree_scores_match_hand_computed_values(spark, stump):
    scaler = Scaler(("a", "b"), means=(0.0, 10.0), scales=(1.0, 0.0))
    inputs = [(10.5, 0.0), (10.6, 0.0), (None, 0.0), (10.5, math.inf)]
    df = create_local_dataframe(
        spark, [dict(b=b, a=a) for b, a in inputs], "b double, a double"
    )
    scores = [
        score for (score,) in df.select(Forest(stump, 4, scaler).raw_score()).collect()
    ]
    assert scores[:2] == pytest.approx(
        [-(2 ** (-2.207392 / 1.851656)), -(2 ** (-1 / 1.851656))]
    )
    assert scores[2:] == [None, None]


def test_rejects_forest_too_large_to_broadcast(stump, monkeypatch):
    monkeypatch.setattr(forest, "MAX_NODES", 2)
    with pytest.raises(TooLargeError):
        Forest(stump, 4, Scaler(("a", "b"), (0.0, 0.0), (1.0, 1.0)))


def test_training_writes_trees_with_size_statistics(spark, small_tables, out):
    trees = collect_by_key(
        train_isolation_forest(spark, small_tables, str(out)), "tree_no"
    )
    assert trees == collect_by_key(spark.read.parquet(str(out / "trees")), "tree_no")
    assert sorted(trees) == list(range(1, 101))
    for tree in trees.values():
        leaf_sizes = [node["n_rows"] for node in tree["nodes"] if node["feature"] < 0]
        assert (tree["sample_rows"], tree["n_leaves"], tree["depth"]) == (
            256,
            len(leaf_sizes),
            8,
        )
        assert sum(leaf_sizes) == 256


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_identical_rows_produce_single_leaf_trees(spark, tmp_path, n_rows):
    data_dir = append_table_file(
        tmp_path, "txn_history", [payment(n) for n in range(n_rows)]
    )
    trees = [
        tree["nodes"]
        for tree in collect_sorted_rows(train_isolation_forest(spark, data_dir))
    ]
    assert trees == [[make_leaf(n_rows)]] * (100 if n_rows else 0)
