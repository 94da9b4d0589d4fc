"""Helpers for choosing task counts when Spark cannot infer them from the data size."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

from ledgerhawk.location import Location

# Spark's minimum file split size.
_LEAST_BYTES_PER_SPLIT = 4 << 20

# Minimum input size that justifies a separate task, even when rows are expensive to process.
_LEAST_BYTES_PER_TASK = 128 << 10


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def fixed_task_count(spark: SparkSession) -> int:
    """Return the task count for work that AQE cannot resize, such as stateful streaming.

    Uses the configured shuffle partition count. It is capped at the core count only in local
    mode, since a cluster may still be scaling up.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, cores) if is_local_mode(spark) else shuffle_partitions
    )


def repartition_if_small(df: DataFrame, source: Location) -> DataFrame:
    """Repartition ``df`` if the files in ``source`` have too few splits to use the cores.

    A row group is always read by one task. A table with enough splits is never shuffled.
    """
    cores = source.spark.sparkContext.defaultParallelism
    total_bytes = n_splits = 0
    for file_size, row_groups in source.parquet_files():
        total_bytes += file_size
        n_splits += min(row_groups, math.ceil(file_size / _LEAST_BYTES_PER_SPLIT))
        if n_splits >= cores:
            return df
    n_partitions = min(cores, total_bytes // _LEAST_BYTES_PER_TASK)
    return df.repartition(n_partitions) if n_partitions > 1.5 * n_splits else df
