"""Pairwise Pearson correlation for columns with missing values.

Each correlation uses the rows where both columns are present. To avoid tracking separate means
and variances for every pair, rows are grouped by their missing value pattern. Each group needs
only one centred sum of products per pair, and a pair's correlation is computed by combining the
few groups in which both columns are present.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnull,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.functions.numbers import finite, flag, total
from ledgerhawk.plans.materialize import pin

MAX_COLUMNS = 62


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each column pair over the rows where both values are finite.

    The correlation is null if fewer than two such rows exist or a column is constant across them.
    """
    n_cols = len(columns)
    if n_cols > MAX_COLUMNS:
        raise ConfigurationError(
            f"at most {MAX_COLUMNS} columns can be correlated at once"
        )
    a = (col("cell") / n_cols).cast("int")
    b = (col("cell") % n_cols).cast("int")
    size = col("size")
    cell_window = Window.partitionBy("cell")

    def mean_offset(col_idx: Column) -> Column:
        """Return the group mean minus the pooled mean of all groups that have both columns."""
        mean = col("means")[col_idx]
        return mean - F.sum(size * mean).over(cell_window) / F.sum(size).over(
            cell_window
        )

    def sum_of_products(i: Column, j: Column) -> Column:
        return col("products")[i * n_cols + j] + size * mean_offset(i) * mean_offset(j)

    def has_variance(col_idx: Column) -> Column:
        return F.min(col("lows")[col_idx]) < F.max(col("highs")[col_idx])

    index_pairs = {"ab": (a, b), "aa": (a, a), "bb": (b, b)}
    denominator = sqrt(F.sum("aa")) * sqrt(F.sum("bb"))
    correlation = when(a == b, 1.0).otherwise(try_divide(F.sum("ab"), denominator))
    all_cells_df = df.sparkSession.range(0, n_cols * n_cols, numPartitions=1).toDF(
        "cell"
    )
    return (
        _moments_by_missing_pattern(df, columns)
        .select("*", posexplode("products").alias("cell", "product"))
        .dropna(subset="product")
        .withColumns(
            {name: sum_of_products(*pair) for name, pair in index_pairs.items()}
        )
        .unionByName(all_cells_df, allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            lit(list(columns))[a].alias("column_a"),
            lit(list(columns))[b].alias("column_b"),
            total(size).alias("n_rows"),
            when(has_variance(a) & has_variance(b), correlation).alias("correlation"),
        )
        .drop("cell")
    )


def _moments_by_missing_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, means, min/max and centred product sums per missing value pattern."""
    names = [f"x{i}" for i in range(len(columns))]
    null_mask = sum(
        flag(isnull(name)).cast("bigint") * 2**i for i, name in enumerate(names)
    )
    values_df = df.select(*[finite(name).cast("double") for name in columns]).toDF(
        *names
    )
    values_df = values_df.withColumn("gaps", null_mask)
    stats_df = pin(
        values_df.groupBy("gaps").agg(
            count("*").alias("size"),
            array(*map(avg, names)).alias("means"),
            array(*map(F.min, names)).alias("lows"),
            array(*map(F.max, names)).alias("highs"),
        )
    )
    centred = {name: col(name) - col("means")[i] for i, name in enumerate(names)}
    product_sums = {
        frozenset(pair): F.sum(col(pair[0]) * col(pair[1]))
        for pair in combinations_with_replacement(names, 2)
    }
    matrix = array(
        *[product_sums[frozenset(pair)] for pair in product(names, repeat=2)]
    )
    grouped = values_df.join(stats_df, "gaps").withColumns(centred).groupBy("gaps")
    return grouped.agg(matrix.alias("products")).join(stats_df, "gaps")
