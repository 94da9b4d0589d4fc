"""Snapshot the output of the live jobs into the tables that the dashboard jobs read.

For these jobs ``data_dir`` is the output directory of a live job, and their ``output_dir`` can be
used as ``data_dir`` downstream. Each run overwrites the previous snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when, xxhash64

from ledgerhawk.functions.times import format_log_time
from ledgerhawk.jobs.monitoring import FRAUD, LEGITIMATE
from ledgerhawk.location import Location
from ledgerhawk.operators.alerts import UNKNOWN_ID, first_arrival_store
from ledgerhawk.schema import MESSAGE_KEY
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import TABLE_SCHEMAS
from ledgerhawk.streaming.progress import ProgressLog


def snapshot_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the alerts of ``stream_fraud_alerts`` to the table ``fraud_alerts``.

    ``alert_id`` is a hash of the message's partition and offset, so it is stable across snapshots.
    """
    location = (Location(spark, data_dir) / "alerts").require("alert store")
    alerts_df = first_arrival_store(
        location, spark.read.parquet(str(location)).schema
    ).read()
    alerts_df = alerts_df.withColumn("alert_id", xxhash64(*MESSAGE_KEY))
    return _save_snapshot(
        alerts_df.fillna({"transaction_id": UNKNOWN_ID}), "fraud_alerts", output_dir
    )


def snapshot_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the progress log of any streaming job to the table ``batch_metrics``.

    ``run_id`` is the start time in epoch microseconds. Only alerting jobs measure ``predict_ms``.
    """
    log = ProgressLog((Location(spark, data_dir) / "progress").require("progress log"))
    metrics_df = log.read_batch_metrics().withColumn(
        "run_id", unix_micros("run_started_at")
    )
    return _save_snapshot(metrics_df, "batch_metrics", output_dir)


def snapshot_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the log of ``classify_and_log_requests`` to the table ``prediction_log``."""
    location = (Location(spark, data_dir) / "prediction_log").require("prediction log")
    string_columns = {
        "logged_at": format_log_time("logged_at"),
        "prediction": when(col("prediction") == 1, FRAUD).otherwise(LEGITIMATE),
    }
    return _save_snapshot(
        spark.read.parquet(str(location)).withColumns(string_columns),
        "prediction_log",
        output_dir,
    )


def _save_snapshot(df: DataFrame, table: str, output_dir: str | None) -> DataFrame:
    columns = [
        col(name).cast(data_type) for name, data_type in TABLE_SCHEMAS[table].items()
    ]
    return JobOutput(df.sparkSession, output_dir).table(
        f"{table}.parquet", df.select(*columns)
    )
