"""Measure feature drift between a model's training data and live data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    floor,
    get,
    lit,
    log,
    when,
)

from ledgerhawk.functions.numbers import flag
from ledgerhawk.operators.quantiles import values_at_ranks
from ledgerhawk.operators.statistics import unpivot_columns
from ledgerhawk.plans.materialize import pin

BINS = 10

# Conventional thresholds for the population stability index (PSI).
DRIFT_WARNING_THRESHOLD = 0.1
DRIFT_THRESHOLD = 0.25


def stability_index(
    training: DataFrame, live: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI), binned by training deciles.

    Both counts in every non-empty bin are smoothed by adding 0.5, so the PSI stays finite
    when a bin has rows from only one dataset. The PSI is null if there are no live rows.
    """
    expected = unpivot_columns(training, features)
    actual = unpivot_columns(live, features)
    deciles = values_at_ranks(
        expected,
        ["column_name"],
        "value",
        lambda n_values: [floor((n_values - 1) * i / BINS) for i in range(1, BINS)],
    )
    edges = pin(
        deciles.groupBy("column_name").agg(collect_list("value").alias("edges"))
    )
    bin_index = sum(flag(col("value") > get("edges", i)) for i in range(BINS - 1))
    is_live = col("is_live")
    counts = (
        expected.withColumn("is_live", lit(False))
        .unionByName(actual.withColumn("is_live", lit(True)))
        .dropna(subset="value")
        .join(edges, "column_name")
        .groupBy(col("column_name").alias("feature"), bin_index.alias("bin"))
        .agg(count_if(~is_live).alias("trained"), count_if(is_live).alias("live"))
    )

    def bin_fraction(count_col: str) -> Column:
        return (col(count_col) + 0.5) / F.sum(col(count_col) + 0.5).over(
            Window.partitionBy("feature")
        )

    psi_term = (bin_fraction("live") - bin_fraction("trained")) * log(
        bin_fraction("live") / bin_fraction("trained")
    )
    psi = when(F.sum("live") > 0, F.sum("term"))
    drift_status = (
        when(psi >= DRIFT_THRESHOLD, "drifted")
        .when(psi >= DRIFT_WARNING_THRESHOLD, "shifting")
        .when(psi.isNotNull(), "stable")
    )
    return (
        counts.withColumn("term", psi_term)
        .groupBy("feature")
        .agg(
            F.sum("trained").alias("trained_rows"),
            F.sum("live").alias("live_rows"),
            psi.alias("stability_index"),
            drift_status.alias("verdict"),
        )
    )
