"""Evaluate models across score thresholds. Lower scores are more anomalous.

The operators take labelled rows with ``model_id`` and a finite ``anomaly_score``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct, try_divide, when

from ledgerhawk.functions.numbers import total
from ledgerhawk.functions.payments import is_fraud, is_predicted_fraud
from ledgerhawk.functions.shaping import alias_columns
from ledgerhawk.operators.metrics import class_metrics, evaluate
from ledgerhawk.operators.quantiles import exact_quantiles, explode_quantiles
from ledgerhawk.operators.running import RunningAggregate, with_running
from ledgerhawk.plans.materialize import pin, stage

# Candidate contamination rates (fraction of rows to flag) for model tuning.
CONTAMINATIONS = (0.001, 0.002, 0.005, 0.01)


def roc_curve(scored: DataFrame) -> DataFrame:
    """Return one ROC point per model and distinct score, along with the model's AUC.

    AUC is the fraction of (fraud, normal) pairs in which the fraud scores lower, with ties
    counting as half. It is computed from cumulative counts, which avoids a cross join.
    """
    points = stage(_with_cumulative_counts(_class_counts(scored)))
    concordant_pairs = col("normals") * (col("true_positives") - col("frauds") / 2)
    totals = points.groupBy("model_id").agg(
        F.sum("frauds").alias("all_frauds"),
        F.sum("normals").alias("all_normals"),
        try_divide(
            F.sum(concordant_pairs), F.sum("frauds") * 1.0 * F.sum("normals")
        ).alias("area"),
    )
    return points.join(pin(totals), "model_id").select(
        "model_id",
        "threshold",
        "true_positives",
        "false_positives",
        try_divide("true_positives", "all_frauds").alias("true_positive_rate"),
        try_divide("false_positives", "all_normals").alias("false_positive_rate"),
        "area",
    )


def find_best_threshold(scored: DataFrame) -> DataFrame:
    """Find the inclusive threshold that maximises F1 per model, choosing the lowest on ties."""
    counts = _class_counts(scored)
    default_tp, default_fp = (
        total(when(is_predicted_fraud("threshold"), col(name)))
        for name in ("frauds", "normals")
    )
    default_f1 = class_metrics(default_tp, F.sum("frauds") - default_tp, default_fp)[
        "f1_score"
    ]
    totals = counts.groupBy("model_id").agg(
        F.sum("frauds").alias("all_frauds"), default_f1.alias("default_f1")
    )

    tp = col("true_positives")
    fp = col("false_positives")
    metrics = class_metrics(tp, col("all_frauds") - tp, fp)
    flagged = (tp + fp).alias("flagged")
    candidate = struct("threshold", flagged, tp, *alias_columns(metrics), "default_f1")
    return (
        _with_cumulative_counts(counts)
        .join(pin(totals), "model_id")
        .groupBy("model_id")
        .agg(
            max_by(candidate, struct(metrics["f1_score"], -col("threshold"))).alias(
                "best"
            )
        )
        .select("model_id", "best.*")
    )


def contamination_cutoffs(
    scored: DataFrame, contaminations: Sequence[float]
) -> DataFrame:
    """Compute each model's ``cutoff`` as the exact score quantile at each ``contamination``."""
    quantiles = exact_quantiles(scored, ["model_id"], "anomaly_score", contaminations)
    return explode_quantiles(quantiles, contaminations, "contamination", "cutoff").drop(
        "n_values"
    )


def evaluate_cutoffs(scored: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Compute metrics per model and contamination, flagging scores strictly below the cutoff."""
    return evaluate(
        scored.join(pin(cutoffs), "model_id"),
        flagged=col("anomaly_score") < col("cutoff"),
        keys=["model_id", "contamination", "cutoff"],
    )


def _class_counts(scored: DataFrame) -> DataFrame:
    """Count fraudulent and normal payments per model and distinct score."""
    return stage(
        scored.groupBy("model_id", col("anomaly_score").alias("threshold")).agg(
            count_if(is_fraud()).alias("frauds"), count_if(~is_fraud()).alias("normals")
        )
    )


def _with_cumulative_counts(counts: DataFrame) -> DataFrame:
    sums = {
        "true_positives": RunningAggregate.sum("frauds"),
        "false_positives": RunningAggregate.sum("normals"),
    }
    return with_running(counts, ["model_id"], "threshold", sums)
