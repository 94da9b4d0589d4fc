"""Compute classification metrics, with fraud as the positive class.

All metrics are derived from each model's confusion matrix counts, so the scored rows are scanned
once. A metric is 0 when its denominator is zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count_if, desc, when

from ledgerhawk.functions.numbers import zero_if_null, safe_divide
from ledgerhawk.functions.payments import is_fraud, is_labelled
from ledgerhawk.functions.shaping import explode_records, alias_columns
from ledgerhawk.plans.joins import join_group_summary

OUTCOMES = ("true_positives", "false_negatives", "false_positives", "true_negatives")
METRICS = ("accuracy", "precision", "recall", "f1_score")

# Decimal places of the metrics in exported comparisons.
METRIC_PLACES = 6

# Exclusive upper bound on a challenger's additional false positives over the baseline.
MAX_EXTRA_FALSE_POSITIVES = 200


def outcome_counts(flagged: Column) -> dict[str, Column]:
    """Return aggregate expressions for the four confusion matrix counts over labelled rows."""
    fraud = is_fraud()
    conditions = (
        fraud & flagged,
        fraud & ~flagged,
        ~fraud & flagged,
        ~fraud & ~flagged,
    )
    return {
        name: count_if(condition)
        for name, condition in zip(OUTCOMES, conditions, strict=True)
    }


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add row totals, accuracy, precision, recall and F1 to the confusion matrix counts."""
    tp, fn, fp, tn = map(col, OUTCOMES)
    n_rows = tp + fn + fp + tn
    return counts.withColumns(
        {
            "n_rows": n_rows,
            "actual_frauds": tp + fn,
            "predicted_frauds": tp + fp,
            "accuracy": safe_divide(tp + tn, n_rows),
            **class_metrics(tp, fn, fp),
        }
    )


def evaluate(scored: DataFrame, flagged: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Compute outcome counts and metrics on labelled rows, per group or overall if no keys."""
    groups = scored.filter(is_labelled()).groupBy(*keys)
    return with_metrics(groups.agg(*alias_columns(outcome_counts(flagged))))


def class_metrics(tp: Column, fn: Column, fp: Column) -> dict[str, Column]:
    """Return precision, recall and F1 expressions for one class."""
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(2 * tp, 2 * tp + fn + fp),
    }


def confusion_matrix(evaluated: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the output of ``evaluate`` into one row per (actual, predicted) class pair."""
    label_pairs = ((1, 1), (1, 0), (0, 1), (0, 0))
    cells = explode_records(
        {"actual": actual, "predicted": predicted, "n_rows": col(outcome)}
        for outcome, (actual, predicted) in zip(OUTCOMES, label_pairs, strict=True)
    )
    return evaluated.select(*keys, cells)


def class_report(evaluated: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report per-class metrics, macro and weighted averages, and accuracy from ``evaluate``."""
    tp, fn, fp, tn = map(col, OUTCOMES)
    normal = class_metrics(tn, fp, fn)
    n_normal = tn + fp
    fraud = class_metrics(tp, fn, fp)
    n_fraud = tp + fn
    n_rows = col("n_rows")
    macro = {name: (normal[name] + fraud[name]) / 2 for name in fraud}
    weighted = {
        name: safe_divide(normal[name] * n_normal + fraud[name] * n_fraud, n_rows)
        for name in fraud
    }
    accuracy = dict.fromkeys(fraud) | {"f1_score": col("accuracy")}
    entries = [
        {"entry": "0", **normal, "support": n_normal},
        {"entry": "1", **fraud, "support": n_fraud},
        {"entry": "accuracy", **accuracy, "support": n_rows},
        {"entry": "macro avg", **macro, "support": n_rows},
        {"entry": "weighted avg", **weighted, "support": n_rows},
    ]
    return evaluated.select(*keys, explode_records(entries))


def tradeoffs(
    evaluated: DataFrame, baseline_id: str, tolerance: int = MAX_EXTRA_FALSE_POSITIVES
) -> DataFrame:
    """Compute metric deltas against the baseline for every other ``model_id``.

    ``evaluated`` is read twice and should be pinned. A missing baseline is treated as all zeros.
    """
    delta_names = {
        "recall": "recall_change",
        "precision": "precision_change",
        "false_positives": "false_positive_change",
        "false_negatives": "false_negative_change",
    }
    is_baseline = col("model_id") == baseline_id
    baseline = evaluated.filter(is_baseline).select(
        *[col(name).alias(f"baseline_{name}") for name in delta_names]
    )
    deltas = {
        alias: col(name) - zero_if_null(f"baseline_{name}")
        for name, alias in delta_names.items()
    }
    is_acceptable = col("false_positive_change") < tolerance
    return (
        join_group_summary(evaluated.filter(~is_baseline), baseline, [])
        .select("model_id", *alias_columns(deltas))
        .withColumns(
            {
                "recall_improved": col("recall_change") > 0,
                "precision_decreased": col("precision_change") < 0,
                "verdict": when(is_acceptable, "acceptable").otherwise("marginal"),
            }
        )
    )


def model_ranking_order() -> list[Column]:
    """Return model sort keys, recall first: false negatives cost more than false positives."""
    return [desc("recall"), desc("f1_score"), asc("model_id")]
