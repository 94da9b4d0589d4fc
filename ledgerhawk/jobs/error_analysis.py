"""Error analysis jobs for the payments that trial models misclassified or ranked most anomalous."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, pmod, row_number, when, xxhash64

from ledgerhawk.functions.payments import is_fraud, is_labelled, is_predicted_fraud
from ledgerhawk.operators import statistics
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import pin, stage
from ledgerhawk.plans.parallelism import fixed_task_count
from ledgerhawk.schema import ACCOUNT_FIELDS, LABEL, MONETARY_FIELDS, NUMERIC_FEATURES
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import (
    read_ledger,
    read_scored_payments,
    read_trial_scores,
)


def export_misclassified_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the payments that trial models misclassified, for manual review.

    Missed frauds are exported as ``false_negatives`` and false alarms as ``false_positives``.
    ``outcome_rows`` is the row count per model and outcome.
    """
    outcome = (
        when(is_fraud(), "false_negative").otherwise("false_positive").alias("outcome")
    )
    is_misclassified = is_labelled() & (is_fraud() != is_predicted_fraud())
    errors_df = stage(
        read_scored_payments(spark, data_dir)
        .filter(is_misclassified)
        .select(
            "model_id",
            "row_id",
            outcome,
            "anomaly_score",
            "step",
            "type",
            *MONETARY_FIELDS,
        )
    )
    JobOutput(spark, output_dir).csvs(
        {
            f"{error_type}s": errors_df.filter(col("outcome") == error_type)
            for error_type in ("false_negative", "false_positive")
        }
    )
    group_keys = ["model_id", "outcome"]
    counts_df = errors_df.groupBy(*group_keys).agg(count("*").alias("outcome_rows"))
    return errors_df.join(pin(counts_df), group_keys).select(
        *errors_df.columns, "outcome_rows"
    )


def missed_fraud_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each trial's false negatives to help identify the model's weaknesses.

    Returns summary statistics of their step, amount, balances and score. Box plot statistics for
    the scores are exported as ``score_box_stats``.
    """
    output = JobOutput(spark, output_dir)
    missed_df = _read_missed_frauds(spark, data_dir, *NUMERIC_FEATURES)
    profile_df, _ = run_concurrently(
        spark,
        lambda: statistics.describe(
            missed_df, (*NUMERIC_FEATURES, "anomaly_score"), ["model_id"]
        ),
        lambda: output.csv(
            "score_box_stats",
            statistics.box_stats(missed_df, "anomaly_score", ["model_id"]),
        ),
    )
    return profile_df


def missed_fraud_score_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute a histogram of each trial's false negative scores, for threshold tuning.

    Bins have equal width and span each model's own range of false negative scores.
    """
    missed_df = _read_missed_frauds(spark, data_dir)
    return statistics.histogram(missed_df, "anomaly_score", bins, ["model_id"])


def _read_missed_frauds(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    missed_df = read_scored_payments(spark, data_dir).filter(
        is_fraud() & ~is_predicted_fraud()
    )
    return stage(missed_df.select("model_id", "anomaly_score", *columns))


def top_suspicious(
    spark: SparkSession, data_dir: str, *, n_rows: int = 100
) -> DataFrame:
    """Return each trial's ``n_rows`` lowest-scoring payments for investigation.

    Nearly every score has a matching payment, so scores are ranked first and only the top
    candidates are joined to the ledger. A model left with too few matches falls back to ranking
    all its scores that have a matching payment. Ties are broken by the lowest ``row_id``.
    """
    ledger_df = read_ledger(spark, data_dir).select(
        "row_id", "type", "amount", *ACCOUNT_FIELDS, LABEL
    )
    scores_df = read_trial_scores(spark, data_dir).dropna(subset="anomaly_score")
    candidates_df = pin(_lowest_scores(scores_df, 2 * n_rows))
    matched_df = pin(ledger_df.join(candidates_df.drop("place"), "row_id"))

    complete_models_df = (
        matched_df.groupBy("model_id").count().filter(col("count") >= n_rows)
    )
    truncated_models_df = candidates_df.filter(col("place") == 2 * n_rows).select(
        "model_id"
    )
    fallback_models_df = pin(
        truncated_models_df.join(complete_models_df, "model_id", "left_anti")
    )
    fallback_df = ledger_df.join(
        scores_df.join(fallback_models_df, "model_id"), "row_id"
    )
    fast_path_df = matched_df.join(fallback_models_df, "model_id", "left_anti")
    top_df = _lowest_scores(fast_path_df.unionByName(fallback_df), n_rows)
    return top_df.select(
        "model_id", "place", "row_id", "anomaly_score", *ledger_df.columns[1:]
    )


def _lowest_scores(scores_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` lowest-scoring rows per model, with their rank in ``place``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit within each partition before the
    shuffle. For larger limits, rows are pre-filtered in salted groups to get the same effect.
    """

    def take_top_n(df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy("anomaly_score", "row_id")
        )
        return df.withColumn("place", rank).filter(col("place") <= n_rows)

    spark = scores_df.sparkSession
    if n_rows > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        scores_df = take_top_n(
            scores_df, "model_id", pmod(xxhash64("row_id"), fixed_task_count(spark))
        )
    return take_top_n(scores_df, "model_id")
