"""Ingestion jobs that load raw files and messages into typed tables and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, when

from ledgerhawk.functions.payments import faults, is_valid
from ledgerhawk.location import Location
from ledgerhawk.operators.csv_lines import parse_payment_lines
from ledgerhawk.operators.messages import decode
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import stage
from ledgerhawk.schema import MESSAGE_KEY
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_table
from ledgerhawk.sources.text_files import read_numbered_lines, with_file_ids

_LINE_KEY = ("file_id", "line_no")

# Supports over 100 million files of up to 68 billion lines each.
_ROW_IDS_PER_FILE = 2**36


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ``txn_csv_lines`` into payments without failing on malformed lines.

    Valid lines go to ``ledger``, and the rest to ``quarantine`` with their text and reason. Both
    are keyed by file and line, so reruns are idempotent. Returns every line with its status.
    """
    lines_df = read_table(spark, data_dir, "txn_csv_lines", spread=True)
    return _load_lines(lines_df, JobOutput(spark, output_dir), "ledger")


def ingest_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pattern: str = "*.csv*"
) -> DataFrame:
    """Load the CSV files in ``data_dir``, parsing them as ``ingest_csv_files`` does.

    Valid rows go to ``txn_history``, with a ``row_id`` in file and line order, so ``output_dir``
    can serve as the ``data_dir`` of other jobs. The ``files`` table records each file's ID. Files
    may be added or appended to between runs, but lines already loaded must not change.
    """
    output = JobOutput(spark, output_dir)
    lines_df = with_file_ids(
        read_numbered_lines(Location(spark, data_dir), pattern), output
    )
    row_id = col("file_id") * _ROW_IDS_PER_FILE + col("line_no")
    return _load_lines(
        lines_df.withColumn("row_id", row_id), output, "txn_history.parquet"
    )


def _load_lines(lines_df: DataFrame, output: JobOutput, target_table: str) -> DataFrame:
    is_valid_line = col("status") == "ok"
    invalid_text = when(~is_valid_line, col("line_text"))
    parsed_df = stage(
        parse_payment_lines(lines_df).withColumn("line_text", invalid_text)
    )
    valid_df = parsed_df.filter(is_valid_line).drop("status", "line_text")
    invalid_df = parsed_df.filter(~is_valid_line).select(
        *_LINE_KEY, col("status").alias("reason"), "line_text"
    )
    run_concurrently(
        output.spark,
        lambda: output.append_new(target_table, valid_df, _LINE_KEY),
        lambda: output.append_new("quarantine", invalid_df, _LINE_KEY),
    )
    return parsed_df.drop("line_text")


def import_json_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pattern: str = "*"
) -> DataFrame:
    """Load the JSON Lines files in ``data_dir`` into a topic that streaming jobs can consume.

    The topic is the ``txn_messages`` table in ``output_dir``. Each file is a partition and each
    line number an offset; ``broker_time`` is the import time. Reruns append only new lines.
    """
    output = JobOutput(spark, output_dir)
    lines_df = with_file_ids(
        read_numbered_lines(Location(spark, data_dir), pattern), output
    )
    messages_df = lines_df.select(
        col("file_id").alias("partition_id"),
        col("line_no").alias("msg_offset"),
        current_timestamp().alias("broker_time"),
        col("line_text").alias("payload"),
    )
    return output.append_new("txn_messages.parquet", messages_df, MESSAGE_KEY)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the stored topic into typed columns for batch analysis.

    No rows are dropped: a malformed payload yields a row with ``is_object`` false and null fields.
    """
    messages_df = read_table(spark, data_dir, "txn_messages", spread=True)
    return decode(messages_df).drop("broker_time", "payload")


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate payments and quarantine those that cannot be scored.

    Valid rows go to ``clean`` and invalid rows to ``quarantine``, with all their validation errors.
    ``counts`` reports both row counts. Returns the validation errors of each rejected row.
    """
    output = JobOutput(spark, output_dir)
    ledger_df = read_table(spark, data_dir, "txn_history")
    invalid_df = ledger_df.filter(~is_valid().eqNullSafe(True)).withColumn(
        "reasons", faults()
    )
    clean_df, quarantine_df = run_concurrently(
        spark,
        lambda: output.table("clean", ledger_df.filter(is_valid())),
        lambda: output.table("quarantine", invalid_df),
    )
    counts = {"kept": clean_df.count(), "rejected": quarantine_df.count()}
    output.report("counts", {"received": sum(counts.values()), **counts})
    return quarantine_df.select("row_id", "reasons")
