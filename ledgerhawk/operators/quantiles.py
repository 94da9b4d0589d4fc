"""Compute exact order statistics and quantiles without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value of a group in one task. This module builds
histograms over a few passes instead. The first pass counts values per logarithmic bucket (band)
to locate each target rank. Each later pass subdivides only the ranges that contain a target
rank, until each range holds a single distinct value. Two passes handle about 50 million values
per group, and each additional pass multiplies that by about 4,000.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    map_from_entries,
    percentile_approx,
    signum,
    struct,
    when,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.functions.numbers import as_column, is_finite
from ledgerhawk.functions.shaping import explode_records
from ledgerhawk.plans.joins import null_safe_join
from ledgerhawk.plans.materialize import pin

# Doubles span 2,100 octaves (powers of two) per sign, so a group has at most about 135,000 bands.
BANDS_PER_OCTAVE = 32
CELLS_PER_RANGE = 4_096

# Ranges with at most this many values are grouped by exact value.
MAX_VALUES_PER_TASK = 500_000

MAX_TAIL_VALUES = 5_000
MAX_SKETCHES = 10_000


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    ranks: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Find the values at the given zero-based ranks among each group's sorted finite values.

    ``ranks`` maps a group's size to the target ranks; out-of-range ranks are ignored.
    The result has the keys, ``n_values``, ``rank`` and ``value``, and is already materialised.
    ``df`` is scanned once per pass, so stage it first if it is expensive to compute.
    """
    values = (
        df.select(*keys, as_column(value).alias("value"))
        .filter(is_finite("value"))
        .withColumn("band", _monotonic_bucket(col("value")))
    )
    buckets = (
        values.groupBy(*keys, "band")
        .agg(*_bucket_aggregates())
        .withColumn("n_values", F.sum("size").over(Window.partitionBy(*keys)))
        .withColumns({"ranks": array(*ranks(col("n_values"))), "start": lit(0)})
    )
    ranges = pin(_filter_buckets_by_rank(buckets, keys))
    is_unresolved = col("low") < col("high")
    while not ranges.filter(is_unresolved).isEmpty():
        refined = _refine_ranges(values, ranges.filter(is_unresolved), keys)
        ranges = pin(refined.unionByName(ranges.filter(~is_unresolved)))
    rank = explode(array_distinct("ranks")).alias("rank")
    return ranges.select(*keys, "n_values", rank, col("low").alias("value"))


def _monotonic_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in ``value`` and separates signs."""
    biased_exponent = log2(F.abs(value.cast("double"))) + 1_100
    return coalesce(
        (signum(value) * biased_exponent * BANDS_PER_OCTAVE).cast("int"), lit(0)
    )


def _bucket_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _refine_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split each range into sub-buckets and keep those that contain a target rank."""
    value = col("value")
    low = col("low")
    high = col("high")
    sub_bucket_id = when(col("size") <= MAX_VALUES_PER_TASK, value).otherwise(
        floor((value - low) / (high - low) * CELLS_PER_RANGE)
    )
    # A semi join on the band alone is far cheaper than joining on the keys, and drops most values.
    candidates = values.join(ranges.select("band"), "band", "left_semi")
    sub_buckets = (
        null_safe_join(candidates, ranges, [*keys, "band"])
        .filter(value.between(low, high))
        .groupBy(
            *keys, "band", "n_values", "ranks", "start", sub_bucket_id.alias("cell")
        )
        .agg(*_bucket_aggregates())
    )
    return _filter_buckets_by_rank(sub_buckets.drop("cell"), [*keys, "start"])


def _filter_buckets_by_rank(
    buckets: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Compute each bucket's starting rank and drop buckets that contain no target rank."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*partition_keys).orderBy("low")
    )
    start, size = col("start"), col("size")
    return (
        buckets.withColumn("start", start + cumulative_size - size)
        .withColumn(
            "ranks",
            F.filter("ranks", lambda rank: rank.between(start, start + size - 1)),
        )
        .filter(F.size("ranks") > 0)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    probabilities: Sequence[float | Column],
) -> DataFrame:
    """Compute quantiles of each group's finite values, interpolated at position ``p * (n - 1)``.

    The result has the keys, ``n_values`` and ``quantiles``, an array in the order of
    ``probabilities``. A probability may be an expression over the keys. Groups with no
    finite values are omitted.
    """

    def positions(n_values: Column) -> list[Column]:
        return [(n_values - 1) * probability for probability in probabilities]

    def bounding_ranks(n_values: Column) -> list[Column]:
        return [
            round_fn(position)
            for position in positions(n_values)
            for round_fn in (floor, ceil)
        ]

    def interpolate(position: Column) -> Column:
        lower = col("at")[floor(position)]
        upper = col("at")[ceil(position)]
        return lower + (upper - lower) * (position - floor(position))

    quantiles = array(*map(interpolate, positions(col("n_values"))))
    return (
        values_at_ranks(df, keys, as_column(value).cast("double"), bounding_ranks)
        .groupBy(*keys, "n_values")
        .agg(map_from_entries(collect_list(struct("rank", "value"))).alias("at"))
        .select(*keys, "n_values", quantiles.alias("quantiles"))
    )


def exact_quantile(
    df: DataFrame, value: Column | str, probability: float
) -> float | None:
    """Return one exact quantile of a column, or None if it has no finite values."""
    row = exact_quantiles(df, [], value, [probability]).first()
    return row.quantiles[0] if row else None


def tail_quantile(
    df: DataFrame, value: str, probability: float, n_values: int
) -> float:
    """Compute ``exact_quantile`` for a column known to hold ``n_values`` (>= 1) finite values.

    Uses a single top-k pass when few values lie below the quantile.
    """
    position = probability * (n_values - 1)
    if position >= MAX_TAIL_VALUES:
        return exact_quantile(df, value, probability)
    tail_rows = df.select(value).orderBy(value).limit(math.ceil(position) + 1).collect()
    (lower,), (upper,) = tail_rows[math.floor(position)], tail_rows[-1]
    return lower + (upper - lower) * (position - math.floor(position))


def approx_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Build an aggregate that estimates quantiles in one pass, within ``rank_error * n`` ranks."""
    if not 0 < rank_error < 1:
        raise ConfigurationError("rank_error must lie between 0 and 1")
    # Double the nominal accuracy to allow for the extra error from merging many sketches.
    return percentile_approx(value, list(probabilities), math.ceil(2 / rank_error))


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count of ``df``, since a single task merges every partition's sketch."""
    return df.coalesce(MAX_SKETCHES)


def explode_quantiles(
    summary: DataFrame,
    probabilities: Sequence[float],
    probability_col: str,
    quantile_col: str,
) -> DataFrame:
    """Explode a summary's ``quantiles`` array into one row per (probability, quantile) pair."""
    pairs = explode_records(
        {probability_col: float(probability), quantile_col: get("quantiles", i)}
        for i, probability in enumerate(probabilities)
    )
    return summary.select("*", pairs).drop("quantiles")
