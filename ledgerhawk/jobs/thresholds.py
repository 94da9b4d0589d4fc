"""Tune the decision thresholds of trial models without retraining them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from ledgerhawk.operators import curves
from ledgerhawk.operators.quantiles import (
    approx_quantiles,
    limit_sketch_partitions,
    explode_quantiles,
)
from ledgerhawk.plans.materialize import pin, stage
from ledgerhawk.sources.tables import (
    read_labelled_scores,
    read_table,
    read_trial_scores,
)


def roc_curve_and_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's ROC curve and AUC for a threshold-independent comparison.

    The curve has one point per distinct score. ``area`` is the probability that a fraudulent
    payment scores below a normal one.
    """
    return curves.roc_curve(read_labelled_scores(spark, data_dir))


def best_score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest F1 for each trial and compare it with the default of 0.

    Every distinct score is tried as the threshold, and the best is returned with its counts.
    """
    return curves.find_best_threshold(read_labelled_scores(spark, data_dir))


def recall_by_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    contaminations: Sequence[float] = curves.CONTAMINATIONS,
) -> DataFrame:
    """Compute each trial's recall at each contamination rate.

    For each rate, the cutoff is that exact quantile of the trial's labelled scores, and scores
    strictly below it are flagged.
    """
    scores_df = stage(read_labelled_scores(spark, data_dir))
    cutoffs_df = curves.contamination_cutoffs(scores_df, contaminations)
    metrics_df = curves.evaluate_cutoffs(scores_df, cutoffs_df)
    experiments_df = read_table(spark, data_dir, "experiments").select(
        "model_id", "n_estimators"
    )
    return metrics_df.join(experiments_df, "model_id", "left").select(
        "model_id",
        "contamination",
        "n_estimators",
        "cutoff",
        col("predicted_frauds").alias("flagged"),
        "true_positives",
        "recall",
    )


def approx_score_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    contaminations: Sequence[float] = curves.CONTAMINATIONS,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate each trial's score cutoff at each contamination rate, without using labels.

    Cutoffs come from a quantile sketch with a relative rank error of at most ``rank_error``. The
    counts at and below each cutoff are exact.
    """
    score = col("anomaly_score")
    scores_df = read_trial_scores(spark, data_dir).filter(score.isNotNull())
    scores_by_model = limit_sketch_partitions(scores_df).groupBy("model_id")
    quantiles_df = scores_by_model.agg(
        count("*").alias("n_scores"),
        approx_quantiles(score, contaminations, rank_error).alias("quantiles"),
    )
    cutoffs_df = explode_quantiles(
        quantiles_df, contaminations, "contamination", "cutoff"
    )
    return (
        scores_df.join(pin(cutoffs_df), "model_id")
        .groupBy("model_id", "contamination", "n_scores", "cutoff")
        .agg(
            count_if(score < col("cutoff")).alias("below"),
            count_if(score <= col("cutoff")).alias("at_or_below"),
        )
    )
