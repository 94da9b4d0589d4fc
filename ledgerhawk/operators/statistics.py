"""Descriptive statistics for summaries, histograms, box plots and heat maps.

Every operator ignores null, NaN and infinite values, and shuffles only aggregates.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from ledgerhawk.functions.numbers import finite, is_finite, zero_if_null
from ledgerhawk.functions.shaping import explode_records, alias_columns
from ledgerhawk.operators.quantiles import exact_quantiles
from ledgerhawk.plans.joins import join_group_summary, null_safe_join
from ledgerhawk.plans.materialize import create_local_dataframe, pin, stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_NEGLIGIBLE_DENSITY = 1e-30


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: the keys, ``column_name`` and ``value``."""
    numeric_df = df.select(*keys, *[col(name).cast("double") for name in columns])
    long_df = numeric_df.unpivot(list(keys), list(columns), "column_name", "value")
    return long_df.withColumn("value", finite("value"))


def quartiles(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``q1``, ``median`` and ``q3`` of each group that has values."""
    quantiles_df = exact_quantiles(df, keys, column, list(QUARTILES.values()))
    quartile_cols = [
        get("quantiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return quantiles_df.select(*keys, *quartile_cols)


def describe(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and column."""
    group_keys = [*keys, "column_name"]
    moments_df = df.groupBy(*keys).agg(explode_records(map(_moments, columns)))
    long_df = unpivot_columns(df, columns, keys)
    stats_df = null_safe_join(
        moments_df, quartiles(long_df, "value", group_keys), group_keys, "left"
    )
    return stats_df.select(
        *group_keys, "n_values", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def _moments(column: str) -> dict[str, Column | str]:
    value = finite(column).cast("double")
    return {
        "column_name": column,
        "n_values": count(value),
        "mean": avg(value),
        "std": stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def box_stats(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and low/high outlier counts."""
    finite_df = df.select(*keys, column).filter(is_finite(column))
    x = col(column)
    q1 = col("q1")
    q3 = col("q3")
    lower_fence = q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    upper_fence = q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    agg_exprs = {
        "lower_whisker": least(F.min(when(x >= lower_fence, x)), q1),
        "upper_whisker": greatest(F.max(when(x <= upper_fence, x)), q3),
        "low_outliers": count_if(x < lower_fence),
        "high_outliers": count_if(x > upper_fence),
    }
    return (
        join_group_summary(finite_df, pin(quartiles(finite_df, column, keys)), keys)
        .groupBy(*keys, *QUARTILES)
        .agg(count("*").alias("n_rows"), *alias_columns(agg_exprs))
        .select(*keys, "n_rows", *QUARTILES, *agg_exprs)
    )


def histogram(
    df: DataFrame, column: str, bins: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Count each group's values in ``bins`` equal-width bins, including empty bins.

    The bins span the group's range, or one unit if all its values are equal.
    """
    finite_df = df.select(*keys, column).filter(is_finite(column))
    min_value = F.min(column)
    max_value = F.max(column)
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    bounds_df = pin(
        finite_df.groupBy(*keys)
        .agg((min_value - padding).alias("low"), (max_value + padding).alias("high"))
        .dropna(subset="low")
    )

    low = col("low")
    width = col("high") - col("low")
    bin_index = least(
        floor(try_divide(bins * (col(column) - low), width)), lit(bins - 1)
    )
    counts_df = (
        join_group_summary(finite_df, bounds_df, keys)
        .groupBy(*keys, bin_index.cast("int").alias("bin"))
        .count()
    )
    all_bins_df = bounds_df.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return (
        all_bins_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy(*keys, "bin")
        .agg(
            F.max(low + col("bin") * width / bins).alias("lower_edge"),
            F.max(low + (col("bin") + 1) * width / bins).alias("upper_edge"),
            zero_if_null(F.max("count")).alias("n_rows"),
        )
    )


def density_curve(df: DataFrame, column: str, n_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid over a column's range.

    The bandwidth follows Scott's rule. Each value contributes only to grid points within the
    kernel cutoff, which is exact and reduces the work per row as the row count grows. Returns
    an empty DataFrame if there are fewer than two distinct values.
    """
    spark = df.sparkSession
    finite_df = df.select(column).filter(is_finite(column))
    n_values, stddev, min_value, max_value = finite_df.agg(
        count("*"), stddev_samp(column), F.min(column), F.max(column)
    ).first()
    if min_value == max_value:
        return create_local_dataframe(
            spark, [], f"point_no int, `{column}` double, density double"
        )

    bandwidth = stddev * n_values**-0.2
    spacing = (max_value - min_value) / (n_points - 1)
    position = min_value + col("point_no") * (max_value - min_value) / (n_points - 1)
    grid_index = (col(column) - min_value) / spacing
    radius = _KERNEL_CUTOFF * bandwidth / spacing
    points_in_radius = sequence(
        greatest(floor(grid_index - radius), lit(0)),
        least(ceil(grid_index + radius), lit(n_points - 1)),
    )
    distance = (position - col(column)) / bandwidth
    weights_df = finite_df.withColumn("point_no", explode(points_in_radius)).select(
        "point_no", exp(-0.5 * distance * distance).alias("weight")
    )
    grid_df = spark.range(0, n_points, numPartitions=1).select("id", lit(0.0))
    density = F.sum("weight") / (n_values * bandwidth * math.sqrt(2 * math.pi))
    return (
        weights_df.union(grid_df)
        .groupBy("point_no")
        .agg(
            when(density < _NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density")
        )
        .select(col("point_no").cast("int"), position.alias(column), "density")
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values and rank them by frequency; ties share a rank.

    Ranking sorts only the distinct counts rather than all values. For ``n`` rows there are at
    most ``sqrt(2 * n)`` distinct counts.
    """
    counts_df = stage(
        df.select(*[col(name).cast("string") for name in columns])
        .unpivot([], list(columns), "column_name", "value_text")
        .dropna(subset="value_text")
        .groupBy("column_name", "value_text")
        .agg(count("*").alias("n_rows"))
    )
    rank_keys = ["column_name", "n_rows"]
    running_count = F.sum("count").over(
        Window.partitionBy("column_name").orderBy(desc("n_rows"))
    )
    rank = (running_count - col("count") + 1).alias("place")
    ranks_df = pin(counts_df.groupBy(*rank_keys).count().select(*rank_keys, rank))
    return counts_df.join(ranks_df, rank_keys).select(*counts_df.columns, "place")


def grand_total(df: DataFrame, column: Column | str) -> Column:
    """Return the sum of a column over the whole DataFrame as a scalar subquery."""
    return df.agg(zero_if_null(F.sum(column))).scalar()


def category_distribution(
    df: DataFrame, category_col: str, count_col: str
) -> DataFrame:
    """Compute the row count and percentage of all rows for each category, including null."""
    counts_df = df.groupBy(category_col).agg(count("*").alias(count_col))
    share_pct = 100.0 * col(count_col) / grand_total(counts_df, count_col)
    return counts_df.withColumn("share_pct", share_pct)
