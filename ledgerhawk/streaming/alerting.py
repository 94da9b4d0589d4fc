"""Streaming jobs that score payments with the anomaly model and raise alerts."""

from dataclasses import asdict, replace
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from ledgerhawk.functions import payments
from ledgerhawk.models.anomaly import fit_anomaly_model
from ledgerhawk.models.forest_training import PRODUCTION, ForestSettings
from ledgerhawk.models.registry import (
    PRODUCTION_MODEL,
    load_model,
    load_package,
    save_package,
)
from ledgerhawk.operators.alerts import UNKNOWN_ID
from ledgerhawk.operators.datasets import build_anomaly_dataset
from ledgerhawk.operators.messages import decode
from ledgerhawk.operators.telemetry import with_run_progress
from ledgerhawk.schema import MESSAGE_KEY
from ledgerhawk.sources.documents import DocumentCollection
from ledgerhawk.sources.tables import read_table
from ledgerhawk.streaming.detection import PREVIEW_ROWS, DetectionPipeline, PreviewLog
from ledgerhawk.streaming.positions import OffsetLog
from ledgerhawk.streaming.progress import ProgressLog
from ledgerhawk.streaming.runner import StreamJob, StreamOptions

# The only payment types in which fraud has been observed.
RISKY_TYPES = ("TRANSFER", "CASH_OUT")


def decode_valid_payments(messages: DataFrame) -> DataFrame:
    """Decode a message stream, keep the payments that are valid for scoring, and add type flags.

    The observed metrics ``received`` and ``rejected`` are recorded in the job's progress log.
    """
    decoded = decode(messages).drop("payload")
    observed = decoded.observe(
        "validation",
        count("*").alias("received"),
        (count("*") - count_if(payments.is_valid())).alias("rejected"),
    )
    return observed.filter(payments.is_valid()).withColumns(payments.type_flags())


def stream_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
    mirror_uri: str | None = None,
    group_id: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score the payment stream and raise an alert, with a severity, for each flagged transaction.

    The ``alerts`` table is deduplicated by transaction, keeping the first flagged message, even
    across restarts and replays. ``counts`` reports received and rejected messages after each batch.
    If ``mirror_uri`` is set, alerts are also written to that MongoDB collection. If ``group_id`` is
    set, the job logs its consumer lag like ``stream_source_lag``.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    mirror = DocumentCollection(mirror_uri) if mirror_uri else None
    model = load_model(spark, model_dir or data_dir, model_id)
    offset_log = OffsetLog(job, group_id) if group_id else None
    pipeline = DetectionPipeline(job, model, mirror, positions=offset_log)
    alerts = pipeline.run(job.counts_report("received", "rejected", "written"))
    return alerts.drop("broker_time").fillna({"transaction_id": UNKNOWN_ID})


def stream_progress_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Run ``stream_fraud_alerts`` and return its metrics, one row per micro-batch of each run."""
    job = StreamJob(spark, data_dir, output_dir, options)
    DetectionPipeline(job, load_model(spark, model_dir or data_dir, model_id)).run()
    duration_cols = ("process_ms", "trigger_ms", "predict_ms")
    count_cols = ("rejected_rows", "alerts_written", "error_count")
    return with_run_progress(
        job.progress.read_batch_metrics(), *duration_cols, *count_cols, "error"
    )


def stream_live_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
    mirror_uri: str | None = None,
    group_id: str | None = None,
    n_rows: int = PREVIEW_ROWS,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Produce alerts, previews and running totals in a single job that scores each message once.

    Writes ``alerts`` like ``stream_fraud_alerts`` and ``previews`` like ``stream_batch_preview``,
    and publishes the ``totals`` report after each batch. If ``group_id`` is set, the job also logs
    its consumer lag like ``stream_source_lag``. Returns the stored alerts with the final totals
    added to each row.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    pipeline = DetectionPipeline(
        job,
        load_model(spark, model_dir or data_dir, model_id),
        mirror=DocumentCollection(mirror_uri) if mirror_uri else None,
        previews=PreviewLog(job, n_rows),
        positions=OffsetLog(job, group_id) if group_id else None,
    )
    alerts = pipeline.run(
        lambda: job.output.report("totals", _live_totals(job.progress))
    )
    totals = (job.output / "totals.json").read_json()
    count_cols = (
        "received scored rejected alerts normal alerts_written batches errors".split()
    )
    return alerts.fillna({"transaction_id": UNKNOWN_ID}).select(
        *MESSAGE_KEY,
        "transaction_id",
        "anomaly_score",
        "severity",
        *(lit(totals[name]).cast("bigint").alias(name) for name in count_cols),
        lit(totals["mean_predict_ms"]).alias("mean_predict_ms"),
    )


def _live_totals(progress: ProgressLog) -> dict[str, float]:
    """Return cumulative metrics across all runs, plus uptime and throughput for the current run."""
    totals = progress.totals(
        "received", "scored", "rejected", "alerts", "batches", "errors"
    )
    internal_totals = progress.totals("written", "predict_micros", "scoring_batches")
    uptime = (datetime.now(UTC) - progress.started_at).total_seconds()
    return {
        **totals,
        "normal": totals["scored"] - totals["alerts"],
        "alerts_written": internal_totals["written"],
        "mean_predict_ms": internal_totals["predict_micros"]
        / 1_000
        / max(internal_totals["scoring_batches"], 1),
        "fraud_pct": round(100 * totals["alerts"] / max(totals["scored"], 1), 2),
        "uptime_seconds": round(uptime, 2),
        "rows_per_second": round(progress.run_totals["scored"] / uptime, 2),
    }


def rule_and_model_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
    amount_limit: float = payments.HIGH_VALUE_AMOUNT,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Alert on payments above ``amount_limit`` and on payments of a risky type that the model flags.

    Only ``RISKY_TYPES`` are scored, which cuts the scoring volume by more than half.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    model = load_model(spark, model_dir or data_dir, model_id)
    is_risky = col("type").isin(*RISKY_TYPES)
    rule_flagged = payments.is_high_value(amount_limit)
    candidates = decode_valid_payments(job.messages()).filter(is_risky | rule_flagged)
    model_flagged = payments.is_predicted_fraud()
    reason = (
        when(rule_flagged & model_flagged, "both")
        .when(rule_flagged, "rule")
        .otherwise("model")
    )
    alerts = (
        model.score(candidates, only_if=is_risky)
        .filter(rule_flagged | model_flagged)
        .select(*MESSAGE_KEY, "transaction_id", "type", "amount", "anomaly_score")
        .withColumn("reason", reason)
    )
    return job.append("alerts", alerts)


def retrain_and_alert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = PRODUCTION,
    version: str = "1",
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Retrain the production model on the ledger, then use it to score the stream.

    The model is saved to ``models/version-<version>``. A restart reuses the saved model and resumes
    the stream; a new ``version`` triggers retraining. All scores are written to ``scores``, and
    negative scores are also written to ``alerts``.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    package_dir = job.output / "models" / quote(f"version-{version}", safe="")
    if not package_dir.exists():
        training_df = build_anomaly_dataset(read_table(spark, data_dir, "txn_history"))
        model, _ = fit_anomaly_model(training_df, settings, "retrained")
        metadata = {
            "parameters": asdict(settings),
            "training_rows": model.scaler.n_rows,
        }
        save_package(replace(model, version=version), package_dir, metadata)

    scored = load_package(package_dir).score(decode_valid_payments(job.messages()))
    predictions = scored.select(
        *MESSAGE_KEY, "transaction_id", "anomaly_score", "prediction"
    )
    predictions = predictions.withColumn("severity", payments.severity())
    score_log = job.delivery_log("scores", predictions.schema)
    alert_log = job.delivery_log("alerts", predictions.schema)

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        score_log.append(batch_df, delivery_id)
        alert_log.append(
            score_log.read_delivery(delivery_id).filter(payments.is_predicted_fraud()),
            delivery_id,
        )

    job.for_each_batch(predictions, process_batch)
    return score_log.read()
