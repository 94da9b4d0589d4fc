"""Dashboard metrics computed from the prediction log and service telemetry."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    trim,
    try_divide,
    when,
)

from ledgerhawk.functions.numbers import (
    finite,
    parse_decimal,
    percent,
    safe_divide,
    total,
)
from ledgerhawk.functions.payments import is_valid, type_flags
from ledgerhawk.functions.shaping import explode_records
from ledgerhawk.functions.times import (
    PERIOD_SECONDS,
    parse_log_time,
    period_start,
    utc_day,
)
from ledgerhawk.operators import statistics, telemetry
from ledgerhawk.operators.drift import stability_index
from ledgerhawk.operators.messages import decode
from ledgerhawk.schema import MODEL_FEATURES, NUMERIC_FEATURES
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_table, read_valid_payments

# Class labels used in the prediction log.
FRAUD = "Fraud"
LEGITIMATE = "Legitimate"

# Upper bounds, in seconds, of the default Prometheus histogram buckets.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)


def prediction_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a single-row summary of prediction counts, fraud rate and mean confidence.

    Labels are matched exactly, and unparseable confidence values are ignored. The distribution of
    all labels, including unexpected ones, is exported as ``label_shares``.
    """
    log = _read_prediction_log(spark, data_dir)
    JobOutput(spark, output_dir).csv(
        "label_shares", statistics.category_distribution(log, "prediction", "n_rows")
    )
    fraud_count = count_if(col("prediction") == FRAUD)
    return log.agg(
        count("*").alias("total_predictions"),
        fraud_count.alias("fraud_predictions"),
        count_if(col("prediction") == LEGITIMATE).alias("legitimate_predictions"),
        avg("confidence").alias("mean_confidence"),
        percent(fraud_count, count("*")).alias("fraud_rate_pct"),
    )


def prediction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per timestamp to plot service load and traffic spikes.

    Entries with an unparseable timestamp are excluded.
    """
    log = _read_prediction_log(spark, data_dir)
    # Count non-null timestamps instead of filtering on them, so each string is parsed only once.
    counts = log.groupBy("logged_time").agg(count("logged_time").alias("predictions"))
    return counts.filter(col("predictions") > 0)


def confidence_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute a histogram of confidence scores to show how often the classifier is uncertain.

    Bins have equal width and span the range of the parseable values.
    """
    counts = statistics.histogram(
        _read_prediction_log(spark, data_dir), "confidence", bins
    )
    return counts.withColumnRenamed("n_rows", "predictions")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log, parsing ``logged_time`` and ``confidence`` (null if malformed)."""
    return read_table(spark, data_dir, "prediction_log").withColumns(
        {
            "logged_time": parse_log_time(col("logged_at")),
            "confidence": parse_decimal(trim("confidence")),
        }
    )


def request_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Prometheus-style histogram of request latencies.

    Buckets are cumulative, and every row includes the count and sum of all finite latencies.
    """
    latency = finite("latency_seconds")
    bounds = {str(bound): bound for bound in LATENCY_BOUNDS} | {"+Inf": math.inf}
    totals = {"total_requests": count(latency), "total_seconds": total(latency)}
    buckets = explode_records(
        {"upper_bound": name, "requests": count_if(latency <= bound), **totals}
        for name, bound in bounds.items()
    )
    return read_table(spark, data_dir, "score_requests").agg(buckets)


def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum batch duration and inference latency per minute.

    Batch reports are deduplicated, then aggregated across all runs.
    """
    reports = read_table(spark, data_dir, "batch_metrics")
    batches = telemetry.deduplicate_reports(
        reports, "finished_at", "trigger_ms", "predict_ms"
    )
    minute = period_start("finished_at", PERIOD_SECONDS["minute"]).alias("minute_start")
    return batches.groupBy(minute).agg(
        count("*").alias("batches"),
        count_distinct("run_id").alias("active_runs"),
        avg(finite("trigger_ms")).alias("mean_batch_ms"),
        F.max(finite("trigger_ms")).alias("max_batch_ms"),
        avg(finite("predict_ms")).alias("mean_predict_ms"),
        F.max(finite("predict_ms")).alias("max_predict_ms"),
    )


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch progress for each streaming run, to help locate stalls.

    Row counts accumulate in ``batch_id`` order. Throughput is measured from the start of the run.
    """
    duration_cols = ("process_ms", "trigger_ms")
    progress = telemetry.with_run_progress(
        read_table(spark, data_dir, "batch_metrics"), *duration_cols
    )
    cumulative_cols = ("cumulative_rows", "rows_per_second")
    return progress.select(
        "run_id", "batch_id", "batch_no", "input_rows", *duration_cols, *cumulative_cols
    )


def batch_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise throughput, alerts and errors for each streaming run.

    Batch reports are deduplicated. The result is exported as ``run_report``, to two decimal places.
    """
    report = telemetry.summarize_runs(read_table(spark, data_dir, "batch_metrics"))
    JobOutput(spark, output_dir).csv("run_report", report, places=2)
    return report


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group at every poll.

    Lag is the number of unconsumed messages, summed over partitions. A partition with negative or
    unknown lag contributes 0.
    """
    return telemetry.lag_per_poll(read_table(spark, data_dir, "consumer_offsets"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the ledger and live messages, to signal when to retrain."""
    messages = read_table(spark, data_dir, "txn_messages", spread=True)
    live_df = (
        decode(messages, ["type", *NUMERIC_FEATURES])
        .filter(is_valid())
        .withColumns(type_flags())
    )
    return stability_index(
        read_valid_payments(spark, data_dir), live_df, MODEL_FEATURES
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, fraud detection and performance KPIs per UTC day and overall ('all').

    Volume comes from the prediction log, and latency and throughput from the batch telemetry. Log
    rows without a parseable timestamp count only towards 'all'.
    """
    daily_predictions = (
        _read_prediction_log(spark, data_dir)
        .groupBy(utc_day("logged_time").alias("day"))
        .agg(
            count("*").alias("logged"),
            count_if(col("prediction") == FRAUD).alias("frauds"),
        )
    )
    reports = read_table(spark, data_dir, "batch_metrics")
    predict_ms = finite("predict_ms")
    trigger_ms = finite("trigger_ms")
    daily_batches = (
        telemetry.deduplicate_reports(
            reports, "finished_at", "input_rows", "trigger_ms", "predict_ms"
        )
        .groupBy(utc_day("finished_at").alias("day"))
        .agg(
            F.sum(predict_ms).alias("predict_ms"),
            count(predict_ms).alias("predicting_batches"),
            F.sum(trigger_ms).alias("trigger_ms"),
            F.sum(when(trigger_ms.isNotNull(), col("input_rows"))).alias("timed_rows"),
        )
    )
    kpis = [
        total("logged").alias("transactions"),
        total("frauds").alias("frauds_detected"),
        percent(F.sum("frauds"), F.sum("logged")).alias("detection_rate_pct"),
        try_divide(F.sum("predict_ms"), F.sum("predicting_batches")).alias(
            "mean_predict_ms"
        ),
        safe_divide(1000.0 * F.sum("timed_rows"), F.sum("trigger_ms")).alias(
            "rows_per_second"
        ),
    ]
    daily_totals = daily_predictions.unionByName(
        daily_batches, allowMissingColumns=True
    )
    daily_kpis = daily_totals.groupBy(col("day").cast("string").alias("period")).agg(
        *kpis
    )
    return daily_kpis.dropna(subset="period").unionByName(
        daily_totals.agg(lit("all").alias("period"), *kpis)
    )
