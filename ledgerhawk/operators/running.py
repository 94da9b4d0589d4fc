"""Running sums, minima and last values over groups of any size.

A window function processes each group in a single task, or the whole table if there is no key.
To avoid that, the ordering column is split into range buckets of roughly equal size. One window
runs within each bucket, and a second runs over per-bucket aggregates to carry results forward.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
)

from ledgerhawk.functions.numbers import as_column, zero_if_null
from ledgerhawk.plans.materialize import pin, stage

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 30

# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_CORE = 16


@dataclass(frozen=True)
class RangePartitioner:
    """Splits a numeric column into range buckets of roughly equal size.

    The boundaries affect load balancing only, never the results. Empty boundaries disable
    bucketing, which suits input known to fit in a single bucket.
    """

    boundaries: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        order_col: Column | str,
        rows_per_bucket: int | None = None,
        n_rows: int | None = None,
    ) -> RangePartitioner:
        """Estimate bucket boundaries from a sample whose size is bounded by ``MAX_SLICES``.

        Triggers a count unless ``n_rows`` is provided.
        """
        n_rows = df.count() if n_rows is None else n_rows
        cores = df.sparkSession.sparkContext.defaultParallelism
        buckets_by_size = n_rows // (rows_per_bucket or ROWS_PER_SLICE)
        n_buckets = min(max(_SLICES_PER_CORE * cores, buckets_by_size), MAX_SLICES)
        fraction = min(1.0, n_buckets * _SAMPLES_PER_SLICE / max(n_rows, 1))
        sample = (
            df.select(as_column(order_col).cast("double"))
            .sample(fraction, seed=0)
            .toArrow()
        )
        if not sample.num_rows:
            return cls((0.0,))
        quantiles = np.quantile(
            sample.column(0).to_numpy(), np.arange(1, n_buckets + 1) / (n_buckets + 1)
        )
        return cls(tuple(np.unique(quantiles).tolist()))

    def assign(self, df: DataFrame, order_col: str, name: str) -> DataFrame:
        """Add each row's bucket index, found by binary search in the JVM."""
        splits = [-math.inf, *self.boundaries, math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol=order_col, outputCol=name
        ).transform(df)
        return bucketed_df.withColumn(name, col(name).cast("int"))


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed from per-bucket partial results.

    ``accumulate`` is the window function. ``summarize`` aggregates a bucket, given the value and
    ordering columns. ``combine`` merges the carry-over from earlier buckets with the current
    bucket's result.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, carried: Column | None = None) -> Column:
        """Return the running aggregate over ``window``, combined with the ``carried`` value."""
        return self.combine(lit(carried), self.accumulate(self.value).over(window))

    @classmethod
    def sum(cls, value: Column | str) -> RunningAggregate:
        """Create a running sum that treats nulls as 0."""
        return cls(
            as_column(value),
            accumulate=F.sum,
            summarize=lambda value, order_col: F.sum(value),
            combine=lambda carried, current: zero_if_null(carried)
            + zero_if_null(current),
        )

    @classmethod
    def min(cls, value: Column | str) -> RunningAggregate:
        """Create a running minimum that ignores nulls."""
        return cls(
            as_column(value),
            accumulate=F.min,
            summarize=lambda value, order_col: F.min(value),
            combine=least,
        )

    @classmethod
    def max(cls, value: Column | str) -> RunningAggregate:
        """Create a running maximum that ignores nulls."""
        return cls(
            as_column(value),
            accumulate=F.max,
            summarize=lambda value, order_col: F.max(value),
            combine=greatest,
        )

    @classmethod
    def last(cls, value: Column | str) -> RunningAggregate:
        """Create an aggregate that forward-fills the last non-null value."""
        return cls(
            as_column(value),
            accumulate=lambda value: F.last(value, ignorenulls=True),
            summarize=lambda value, order_col: max_by(
                value, when(value.isNotNull(), order_col)
            ),
            combine=lambda carried, current: coalesce(current, carried),
        )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, RunningAggregate],
    slicer: RangePartitioner | None = None,
) -> DataFrame:
    """Add or replace columns with running aggregates per group, including the current row.

    ``order_col`` must be numeric; neither it nor the keys may be null. ``df`` is read more
    than once, so stage it first if it is expensive to compute.
    """
    slicer = slicer or RangePartitioner.fit(df, order_col)
    if not slicer.boundaries:
        group_window = Window.partitionBy(*keys).orderBy(order_col)
        return df.withColumns(
            {name: agg.over(group_window) for name, agg in aggregates.items()}
        )

    bucketed_df = slicer.assign(df, order_col, "_slice")
    bucket_keys = [*keys, "_slice"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(order_col)
    preceding_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    bucket_aggs = []
    carry_exprs = {}
    result_exprs = {}
    for name, agg in aggregates.items():
        carry_col = f"_carried_{name}"
        bucket_aggs.append(agg.summarize(agg.value, col(order_col)).alias(carry_col))
        carry_exprs[carry_col] = agg.accumulate(col(carry_col)).over(
            preceding_buckets_window
        )
        result_exprs[name] = agg.over(bucket_window, carried=col(carry_col))

    # A group's first bucket has no carry-over, so single-bucket groups need no row here.
    carry_df = (
        bucketed_df.groupBy(*bucket_keys).agg(*bucket_aggs).withColumns(carry_exprs)
    )
    carry_df = carry_df.filter(
        reduce(or_, (col(carry_col).isNotNull() for carry_col in carry_exprs))
    )
    new_cols = [name for name in aggregates if name not in df.columns]
    return (
        bucketed_df.join(carry_df, bucket_keys, "left")
        .withColumns(result_exprs)
        .select(*df.columns, *new_cols)
    )


def with_row_index(df: DataFrame, order_col: Column, name: str) -> DataFrame:
    """Add a zero-based row index ordered by a column of any type, avoiding a single-task sort."""
    # The generated ID holds the partition ID in its upper bits and the row offset in the lower 33.
    indexed_df = stage(
        df.orderBy(order_col).withColumn(name, monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_part", shiftright(name, 33))
    preceding_count = F.sum("count").over(Window.orderBy("_part")) - col("count")
    offset = (preceding_count - shiftleft("_part", 33)).alias("_shift")
    offsets_df = pin(indexed_df.groupBy("_part").count().select("_part", offset))
    row_index = (col(name) + col("_shift")).alias(name)
    return indexed_df.join(offsets_df, "_part").select(*df.columns, row_index)
