"""Tests for classification metrics against values hand-computed from known confusion counts."""

import pytest

from ledgerhawk.operators import metrics
from ledgerhawk.plans.materialize import create_local_dataframe
from ledgerhawk.schema import to_ddl
from tests.support import collect_by_key

CONFUSION_COUNTS = {
    "baseline": (1, 25, 15, 19_959),
    "tuned": (3, 23, 99, 19_875),
    "noisy": (1, 25, 215, 19_759),
    "silent": (0, 26, 0, 19_974),
}


@pytest.fixture
def evaluated(spark):
    columns = {"model_id": "string"} | dict.fromkeys(metrics.OUTCOMES, "bigint")
    records = [
        dict(zip(columns, (name, *counts), strict=True))
        for name, counts in CONFUSION_COUNTS.items()
    ]
    return metrics.with_metrics(create_local_dataframe(spark, records, to_ddl(columns)))


@pytest.mark.parametrize(
    ("model_id", "figures"),
    [
        ("baseline", [0.998, 0.0625, 0.038462, 0.047619]),
        ("tuned", [0.9939, 0.029412, 0.115385, 0.046875]),
        ("silent", [0.9987, 0, 0, 0]),
    ],
)
def test_accuracy_precision_recall_and_f1(evaluated, model_id, figures):
    row = collect_by_key(evaluated, "model_id")[model_id]
    assert [row[name] for name in metrics.METRICS] == pytest.approx(figures, abs=1e-6)


def test_macro_average_weights_classes_equally(evaluated):
    report_df = metrics.class_report(evaluated.filter("model_id = 'baseline'"))
    macro_avg = collect_by_key(report_df, "entry")["macro avg"]
    actual = [
        macro_avg[name] for name in ("precision", "recall", "f1_score", "support")
    ]
    assert actual == pytest.approx([0.53, 0.52, 0.52, 20_000], abs=0.005)


def test_tradeoff_is_marginal_at_200_extra_false_positives(evaluated):
    tradeoffs = collect_by_key(metrics.tradeoffs(evaluated, "baseline"), "model_id")
    tuned = tradeoffs["tuned"]
    noisy = tradeoffs["noisy"]
    assert tuned["recall_change"] == pytest.approx(0.076923, abs=1e-6)
    assert (tuned["false_positive_change"], tuned["verdict"]) == (84, "acceptable")
    assert (noisy["false_positive_change"], noisy["verdict"]) == (200, "marginal")
    assert tuned["recall_improved"] and not noisy["recall_improved"]
