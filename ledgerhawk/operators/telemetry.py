"""Streaming run and consumer metrics, computed from progress reports and offset polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, max_by, when

from ledgerhawk.functions.numbers import finite, zero_if_null, total
from ledgerhawk.functions.times import rate_per_second
from ledgerhawk.operators.running import (
    RunningAggregate,
    RangePartitioner,
    with_running,
)


def deduplicate_reports(reports_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``run_id``, ``batch_id`` and the given columns, dropping duplicate reports."""
    return reports_df.select("run_id", "batch_id", *columns).distinct()


def with_run_progress(reports_df: DataFrame, *columns: str) -> DataFrame:
    """Return each batch with its ``batch_no``, ``cumulative_rows`` and run throughput to date."""
    batches_df = deduplicate_reports(
        reports_df, "run_started_at", "finished_at", "input_rows", *columns
    )
    running_aggs = {
        "batch_no": RunningAggregate.sum(lit(1)),
        "cumulative_rows": RunningAggregate.sum("input_rows"),
    }
    progress_df = with_running(
        batches_df,
        ["run_id"],
        "batch_id",
        running_aggs,
        RangePartitioner.fit(reports_df, "batch_id"),
    )
    throughput = rate_per_second(
        col("cumulative_rows"), "run_started_at", "finished_at"
    )
    return progress_df.withColumn("rows_per_second", throughput)


def summarize_runs(reports_df: DataFrame) -> DataFrame:
    """Aggregate batch, row, alert and error counts, mean durations and throughput per run."""
    total_rows = F.sum("input_rows")
    throughput = rate_per_second(
        total_rows, F.min("run_started_at"), F.max("finished_at")
    )
    return (
        reports_df.distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("total_batches"),
            total_rows.alias("total_rows"),
            (total_rows / count("*")).alias("avg_rows_per_batch"),
            zero_if_null(avg(finite("process_ms"))).alias("avg_process_ms"),
            zero_if_null(avg(finite("trigger_ms"))).alias("avg_trigger_ms"),
            throughput.alias("throughput_rows_sec"),
            total("alerts_written").alias("alerts_written"),
            total("error_count").alias("error_count"),
        )
    )


def lag_per_poll(polls_df: DataFrame) -> DataFrame:
    """Compute consumer lag per group and poll. Negative partition lag is clamped to 0."""
    lag = greatest(col("end_offset") - col("next_offset"), lit(0))
    return (
        polls_df.distinct()
        .groupBy("group_id", "polled_at")
        .agg(
            count("*").alias("n_partitions"),
            count_if(lag > 0).alias("lagging_partitions"),
            F.sum(lag).alias("total_lag"),
        )
    )


def get_latest_offsets(polls_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``next_offset`` per group and partition, or null if none."""
    recorded_at = when(col("next_offset").isNotNull(), col("polled_at"))
    return polls_df.groupBy("group_id", "partition_id").agg(
        max_by("next_offset", recorded_at).alias("next_offset")
    )
