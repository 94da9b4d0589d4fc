"""Jobs that backfill alerts, upsert them into the alert store, and summarise the store."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from ledgerhawk.functions.payments import HIGH_SEVERITY_BELOW, MEDIUM_SEVERITY_BELOW
from ledgerhawk.functions.times import MICROS_PER_SECOND, micros_between
from ledgerhawk.operators.alerts import latest_alert_store, build_alerts
from ledgerhawk.operators.quantiles import exact_quantiles
from ledgerhawk.operators.statistics import grand_total, category_distribution
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_scored_payments, read_table


def alert_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    detection_time: datetime | None = None,
    high_below: float = HIGH_SEVERITY_BELOW,
    medium_below: float = MEDIUM_SEVERITY_BELOW,
) -> DataFrame:
    """Backfill alerts from logged anomaly scores.

    Each negative score with a matching payment in the ledger is assigned a severity and written
    to the ``alerts`` table.
    """
    scored = read_scored_payments(spark, data_dir)
    alerts = build_alerts(
        scored, ["model_id", "row_id"], detection_time, high_below, medium_below
    )
    return JobOutput(spark, output_dir).table("alerts", alerts)


def merge_alert_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert ``fraud_alerts`` into ``alert_store`` and return the full store.

    The store keeps the latest alert per transaction, regardless of delivery order. A ``delivery``
    whose name is already stored is skipped. With ``compact``, the store is then rewritten without
    superseded alerts, for consumers that read it as a plain table.
    """
    store = latest_alert_store(JobOutput(spark, output_dir) / "alert_store")
    store.upsert(
        read_table(spark, data_dir, "fraud_alerts"), delivery or uuid.uuid4().hex
    )
    if compact:
        store.compact()
    return store.read()


def alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts by severity for the dashboard overview.

    Counts every row with a prediction of 1, including duplicates. Each output row also includes
    the total alert count and the HIGH severity count.
    """
    counts = category_distribution(
        _read_raised_alerts(spark, data_dir), "severity", "alerts"
    )
    high_risk = when(col("severity") == "HIGH", col("alerts"))
    return counts.withColumns(
        {
            "total_alerts": grand_total(counts, "alerts"),
            "high_risk_alerts": grand_total(counts, high_risk),
        }
    )


def alerts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts by payment type to show which types the model flags most.

    Counts every row with a prediction of 1, including duplicates.
    """
    return category_distribution(_read_raised_alerts(spark, data_dir), "type", "alerts")


def alert_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment-to-alert latency percentiles in seconds, per severity.

    Stolen money is cashed out within minutes, so tail latency matters more than the mean.
    """
    probabilities = {"median": 0.5, "p95": 0.95, "p99": 0.99, "max": 1.0}
    delay = micros_between("event_time", "detection_time") / MICROS_PER_SECOND
    alerts = _read_raised_alerts(spark, data_dir)
    return exact_quantiles(
        alerts, ["severity"], delay, list(probabilities.values())
    ).select(
        "severity",
        col("n_values").alias("alerts"),
        *[
            get("quantiles", i).alias(f"{name}_seconds")
            for i, name in enumerate(probabilities)
        ],
    )


def _read_raised_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_alerts").filter(col("prediction") == 1)
