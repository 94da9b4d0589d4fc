"""Schemas and readers for the input tables.

Each table is stored as ``<name>.parquet``, either a file or a directory. ``data_dir`` accepts a
comma-separated list of directories, so one job's output can be used as the next job's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhawk.errors import MissingInputError
from ledgerhawk.functions.numbers import finite
from ledgerhawk.functions.payments import (
    is_classifiable,
    is_labelled,
    is_valid,
    type_flags,
)
from ledgerhawk.location import Location
from ledgerhawk.plans.parallelism import repartition_if_small
from ledgerhawk.schema import (
    LABEL,
    MONETARY_FIELDS,
    PAYMENT_FIELDS,
    TREE_NODES_TYPE,
    to_ddl,
    require_columns,
)

TABLE_SCHEMAS = {
    "txn_history": {"row_id": "bigint", **PAYMENT_FIELDS},
    "txn_csv_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "txn_messages": {
        "partition_id": "bigint",
        "msg_offset": "bigint",
        "broker_time": "timestamp",
        "payload": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "route": "string",
        "body": "string",
        "latency_seconds": "double",
    },
    "stored_models": {
        "model_id": "string",
        "model_version": "string",
        "trained_at": "timestamp",
        "contamination": "double",
        "sample_size": "int",
        "score_offset": "double",
        "feature_names": "array<string>",
        "feature_means": "array<double>",
        "feature_scales": "array<double>",
    },
    "stored_trees": {
        "tree_id": "bigint",
        "model_id": "string",
        "nodes": TREE_NODES_TYPE,
    },
    "experiments": {
        "model_id": "string",
        "contamination": "double",
        "n_estimators": "int",
        "max_samples": "string",
        "max_features": "double",
    },
    "holdout_scores": {
        "row_id": "bigint",
        "model_id": "string",
        "anomaly_score": "double",
    },
    "fraud_alerts": {
        "alert_id": "bigint",
        "transaction_id": "string",
        "event_time": "timestamp",
        "detection_time": "timestamp",
        "type": "string",
        **dict.fromkeys(MONETARY_FIELDS, "double"),
        "prediction": "int",
        "anomaly_score": "double",
        "severity": "string",
    },
    "prediction_log": {
        "logged_at": "string",
        "step": "int",
        "type": "string",
        "amount": "double",
        "prediction": "string",
        "confidence": "string",
    },
    "batch_metrics": {
        "run_id": "bigint",
        "batch_id": "bigint",
        "run_started_at": "timestamp",
        "finished_at": "timestamp",
        "input_rows": "bigint",
        "process_ms": "double",
        "trigger_ms": "double",
        "predict_ms": "double",
        "alerts_written": "bigint",
        "error_count": "int",
    },
    "consumer_offsets": {
        "group_id": "string",
        "polled_at": "timestamp",
        "partition_id": "bigint",
        "end_offset": "bigint",
        "next_offset": "bigint",
    },
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the table's location in the first data directory containing it; raise if not found."""
    for directory in str(data_dir).split(","):
        location = Location(spark, directory) / f"{name}.parquet"
        if location.exists():
            return location
    raise MissingInputError(f"table {name} not found in {data_dir}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table, raising if the table or a required column is missing.

    Set ``spread`` to repartition small inputs before expensive per-row work like parsing or scoring.
    """
    location = table_location(spark, data_dir, name)
    df = require_columns(
        spark.read.parquet(str(location)), TABLE_SCHEMAS[name], f"table {name}"
    )
    df = df.select(*TABLE_SCHEMAS[name])
    return repartition_if_small(df, location) if spread else df


def stream_table(
    location: Location, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, oldest files first, picking up new files as they arrive."""
    reader = location.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source requires a directory or a glob, so pass a single file as a glob pattern.
    path = (
        f"{location.parent}/{{{location.name}}}"
        if location.is_file()
        else str(location)
    )
    return reader.parquet(path)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled ledger, replacing NaN and infinite monetary values with null."""
    ledger = read_table(spark, data_dir, "txn_history")
    return ledger.withColumns({name: finite(name) for name in MONETARY_FIELDS})


def read_valid_payments(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read the ledger rows that are valid for scoring and add payment type flags."""
    ledger = read_table(spark, data_dir, "txn_history", spread=spread)
    return ledger.filter(is_valid()).withColumns(type_flags())


def read_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled ledger rows that have all the features the classifiers require."""
    return read_table(spark, data_dir, "txn_history").filter(
        is_classifiable() & is_labelled()
    )


def read_trial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trial models' holdout scores, replacing NaN and infinite values with null."""
    scores = read_table(spark, data_dir, "holdout_scores")
    return scores.withColumn("anomaly_score", finite("anomaly_score"))


def read_scored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finite holdout scores and join them to the ledger on ``row_id``."""
    scores = read_trial_scores(spark, data_dir).filter(col("anomaly_score").isNotNull())
    return scores.join(read_ledger(spark, data_dir), "row_id")


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model ID, score and label for each finite holdout score that has a label."""
    scored = read_scored_payments(spark, data_dir).filter(is_labelled())
    return scored.select("model_id", "anomaly_score", LABEL)
