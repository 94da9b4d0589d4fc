"""Evaluation jobs that compare the trial models' logged scores with the ledger's labels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from ledgerhawk.functions.numbers import zero_if_null, percent
from ledgerhawk.functions.payments import is_predicted_fraud, prediction
from ledgerhawk.functions.shaping import explode_records
from ledgerhawk.operators import metrics
from ledgerhawk.operators.metrics import METRIC_PLACES, METRICS, OUTCOMES
from ledgerhawk.plans.materialize import pin, stage
from ledgerhawk.schema import LABEL, MONETARY_FIELDS
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import (
    read_labelled_scores,
    read_ledger,
    read_table,
    read_trial_scores,
)

BASELINE_TRIAL = "exp01"
CHALLENGER_TRIAL = "exp02"


def attach_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join logged scores to their payments to build one table of predictions and labels.

    The join key is ``row_id``; a missing score gives a null prediction. The result is also exported
    as ``scored_set``.
    """
    joined_df = read_trial_scores(spark, data_dir).join(
        read_ledger(spark, data_dir), "row_id"
    )
    scored_df = joined_df.select(
        "model_id",
        "row_id",
        "step",
        "type",
        *MONETARY_FIELDS,
        col(LABEL).alias("actual"),
        prediction().alias("prediction"),
        "anomaly_score",
    )
    scored_df = stage(scored_df)
    JobOutput(spark, output_dir).csv("scored_set", scored_df)
    return scored_df


def evaluate_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each trial model on the labelled payments that it scored.

    Returns its outcome counts, the four metrics and the percentage of rows it flagged. Exports
    ``metrics``, ``confusion_matrix`` and ``class_report``.
    """
    metrics_df = pin(_evaluate_trials(spark, data_dir))
    exports = {
        "metrics": metrics_df.select("model_id", *METRICS),
        "confusion_matrix": metrics.confusion_matrix(metrics_df, ["model_id"]),
        "class_report": metrics.class_report(metrics_df, ["model_id"]),
    }
    JobOutput(spark, output_dir).csvs(exports, METRIC_PLACES)
    return metrics_df.select(
        "model_id",
        col("n_rows").alias("total_transactions"),
        "actual_frauds",
        "predicted_frauds",
        *OUTCOMES,
        *METRICS,
        percent("predicted_frauds", "n_rows").alias("anomaly_rate_pct"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's confusion matrix in long format, suitable for a heat map.

    All four cells are always present; empty cells have a count of 0.
    """
    return metrics.confusion_matrix(_evaluate_trials(spark, data_dir), ["model_id"])


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics for each trial, since accuracy is misleading on imbalanced data.

    Returns one row per class, plus the macro average, weighted average and accuracy.
    """
    return metrics.class_report(_evaluate_trials(spark, data_dir), ["model_id"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every experiment with its settings, ranked by descending recall.

    Ties are broken by higher F1, then by model ID. A trial without scores appears with zeros.
    """
    experiments_df = read_table(spark, data_dir, "experiments")
    metric_names = ("precision", "recall", "f1_score")
    return (
        experiments_df.join(_evaluate_trials(spark, data_dir), "model_id", "left")
        .select(
            *experiments_df.columns,
            zero_if_null("n_rows").alias("scored_rows"),
            *[zero_if_null(name).alias(name) for name in metric_names],
        )
        .withColumn(
            "place", row_number().over(Window.orderBy(*metrics.model_ranking_order()))
        )
    )


def compare_trial_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_id: str = BASELINE_TRIAL,
    challenger_id: str = CHALLENGER_TRIAL,
) -> DataFrame:
    """Pivot the metrics and counts of two trials into one column per trial.

    A trial without labelled scores shows zeros.
    """
    model_col = col("model_id")
    metrics_df = _evaluate_trials(spark, data_dir).filter(
        model_col.isin(baseline_id, challenger_id)
    )

    def get_metric(name: str, model_id: str) -> Column:
        return zero_if_null(F.max(when(model_col == model_id, col(name)))).cast(
            "double"
        )

    metric_rows = explode_records(
        {
            "metric": name,
            "baseline": get_metric(name, baseline_id),
            "challenger": get_metric(name, challenger_id),
        }
        for name in (*METRICS, *OUTCOMES, "predicted_frauds")
    )
    return metrics_df.agg(metric_rows)


def model_tradeoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_id: str = BASELINE_TRIAL,
    tolerated_false_alarms: int = metrics.MAX_EXTRA_FALSE_POSITIVES,
) -> DataFrame:
    """Compare each trial's change in recall with its change in false positives.

    Changes are relative to the baseline trial. The verdict is 'marginal' if false positives
    increase by ``tolerated_false_alarms`` or more.
    """
    metrics_df = pin(_evaluate_trials(spark, data_dir))
    return metrics.tradeoffs(metrics_df, baseline_id, tolerated_false_alarms)


def _evaluate_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate(
        read_labelled_scores(spark, data_dir), is_predicted_fraud(), ["model_id"]
    )
