"""Compute features that need table-wide statistics, and rank features by class separation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    lit,
    posexplode,
    row_number,
    stddev_samp,
    when,
)

from ledgerhawk.functions.payments import is_fraud, risk_features
from ledgerhawk.operators.quantiles import exact_quantile
from ledgerhawk.operators.scaling import mean_and_scale

HIGH_VALUE_PERCENTILE = 0.95
SEPARATION_PLACES = 4


def with_risk_features(
    ledger: DataFrame, high_value_threshold: float | None = None
) -> DataFrame:
    """Add the five risk features and the ``high_value_threshold`` used to compute them.

    The threshold defaults to the 95th percentile of ``amount``.
    """
    if high_value_threshold is None:
        high_value_threshold = exact_quantile(ledger, "amount", HIGH_VALUE_PERCENTILE)
    threshold = lit(high_value_threshold).cast("double")
    return ledger.withColumns(
        {**risk_features(high_value_threshold), "high_value_threshold": threshold}
    )


def class_separation(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by the absolute difference between their standardised fraud and normal means.

    Standardisation is linear, so it is applied after aggregation and the input is scanned once.
    """
    feature_values = array(*[col(name).cast("double") for name in features])
    unpivoted = labelled.select(
        is_fraud().alias("fraud"), posexplode(feature_values).alias("number", "x")
    )
    feature_indices = labelled.sparkSession.range(
        0, len(features), numPartitions=1
    ).toDF("number")

    x, fraud = col("x"), col("fraud")
    mean, scale = mean_and_scale(x)
    fraud_mean, normal_mean = (
        (mean_and_scale(when(in_class, x))[0] - mean) / scale
        for in_class in (fraud, ~fraud)
    )
    stats = {
        "fraud_mean": fraud_mean,
        "normal_mean": normal_mean,
        "abs_difference": F.abs(fraud_mean - normal_mean),
        "fraud_std": stddev_samp(when(fraud, x)) / scale,
    }
    rank_window = Window.orderBy(desc_nulls_last("abs_difference"), "number")
    return (
        unpivoted.unionByName(feature_indices, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            *[
                F.round(stat, SEPARATION_PLACES).alias(name)
                for name, stat in stats.items()
            ]
        )
        .select(
            lit(list(features))[col("number")].alias("feature"),
            *stats,
            row_number().over(rank_window).alias("place"),
        )
    )
