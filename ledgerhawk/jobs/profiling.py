"""Data profiling and exploratory analysis of the ledger before model training."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    isnan,
    lit,
    log10,
    row_number,
    when,
)

from ledgerhawk.functions.payments import (
    RISK_FEATURES,
    fraud_rate_pct,
    is_drained,
    is_fraud,
    is_high_value,
    is_labelled,
)
from ledgerhawk.functions.shaping import explode_records
from ledgerhawk.operators import statistics
from ledgerhawk.operators.cleaning import profile_columns, deduplicate
from ledgerhawk.operators.correlation import compute_correlations
from ledgerhawk.operators.features import class_separation, with_risk_features
from ledgerhawk.operators.quantiles import (
    approx_quantiles,
    limit_sketch_partitions,
    explode_quantiles,
)
from ledgerhawk.plans.materialize import create_local_dataframe
from ledgerhawk.schema import (
    ACCOUNT_FIELDS,
    LABEL,
    MODEL_FEATURES,
    MONETARY_FIELDS,
    NUMERIC_FIELDS,
)
from ledgerhawk.sources.tables import read_ledger, read_table, read_valid_payments

AMOUNT_BINS = 50
DENSITY_POINTS = 200


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the ledger's data quality before training.

    Returns one row per column with its data type and missing value count, plus the total and exact
    duplicate row counts. NaN counts as missing; infinities and empty strings do not.
    """
    ledger = read_table(spark, data_dir, "txn_history")
    nan_to_null = {name: when(~isnan(name), col(name)) for name in MONETARY_FIELDS}
    return profile_columns(deduplicate(ledger.withColumns(nan_to_null)))


def first_fraud_rows(
    spark: SparkSession, data_dir: str, *, n_rows: int = 10
) -> DataFrame:
    """Return the first ``n_rows`` fraudulent payments, for inspecting their balance changes.

    ``place`` is the rank by ``row_id``, and ``total_frauds`` is the full ledger's fraud count.
    """
    frauds = read_ledger(spark, data_dir).filter(is_fraud())
    first_frauds = frauds.orderBy("row_id").limit(n_rows)
    return first_frauds.select(
        "row_id",
        row_number().over(Window.orderBy("row_id")).alias("place"),
        "type",
        *MONETARY_FIELDS,
        frauds.agg(count("*")).scalar().alias("total_frauds"),
    )


def column_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical columns, to expose typos and high-volume accounts.

    ``place`` ranks values within each column by descending frequency. Ties share a rank.
    """
    columns = ("type", *ACCOUNT_FIELDS, LABEL, "isFlaggedFraud")
    return statistics.value_frequencies(read_ledger(spark, data_dir), columns)


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and the fraud rate for each payment type.

    Only labelled rows with a non-null type are included. A misspelt type forms its own group.
    """
    labelled_df = read_ledger(spark, data_dir).filter(
        is_labelled() & col("type").isNotNull()
    )
    return labelled_df.groupBy("type").agg(
        count_if(~is_fraud()).alias("normal_rows"),
        count_if(is_fraud()).alias("fraud_rows"),
        count("*").alias("total_rows"),
        fraud_rate_pct().alias("fraud_rate_pct"),
    )


def fraud_by_amount_band(
    spark: SparkSession, data_dir: str, *, bands_per_decade: int = 4
) -> DataFrame:
    """Count normal and fraudulent payments in log-spaced amount bands.

    Amounts are so skewed that equal-width binning would put nearly all of them in the first bin.
    """
    band = floor(bands_per_decade * log10(col("amount") + 1)).cast("int").alias("band")
    labelled_df = (
        read_valid_payments(spark, data_dir).filter(is_labelled()).select(band, LABEL)
    )
    return labelled_df.groupBy("band").agg(
        (F.pow(10, col("band") / bands_per_decade) - 1).alias("lower_edge"),
        (F.pow(10, (col("band") + 1) / bands_per_decade) - 1).alias("upper_edge"),
        count_if(~is_fraud()).alias("normal_rows"),
        count_if(is_fraud()).alias("fraud_rows"),
        fraud_rate_pct().alias("fraud_rate_pct"),
    )


def risk_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise valid payments by type, including total amount and two basic fraud indicators.

    The indicators are a sender's new balance of zero and an amount above 200,000. The fraud rate
    is computed over labelled rows only.
    """
    by_type = read_valid_payments(spark, data_dir).groupBy("type")
    return by_type.agg(
        count("*").alias("payments"),
        F.sum("amount").alias("total_amount"),
        count_if(is_fraud()).alias("frauds"),
        fraud_rate_pct().alias("fraud_rate_pct"),
        count_if(is_drained()).alias("drained"),
        count_if(is_high_value()).alias("high_value"),
        count_if(is_drained() & is_high_value()).alias("drained_high_value"),
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column, over all rows and over fraud rows.

    Returns the count, mean, sample standard deviation, min, max and exact quartiles of each
    column's finite values.
    """
    subsets = when(is_fraud(), lit(["all", "fraud"])).otherwise(lit(["all"]))
    df = read_ledger(spark, data_dir).withColumn("subset", explode(subsets))
    # One all-null row per subset keeps empty subsets in the result without affecting statistics.
    placeholders = create_local_dataframe(
        spark, [{"subset": "all"}, {"subset": "fraud"}], "subset string"
    )
    df = df.unionByName(placeholders, allowMissingColumns=True)
    return statistics.describe(df, NUMERIC_FIELDS, ["subset"])


def describe_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the five engineered features."""
    return statistics.describe(
        with_risk_features(read_ledger(spark, data_dir)), RISK_FEATURES
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles of amounts and balances in a single pass.

    Returns the quartiles and the 95th percentile, each with a relative rank error of at most
    ``rank_error``.
    """
    probabilities = (0.25, 0.5, 0.75, 0.95)
    column_aggs = explode_records(
        {
            "column_name": name,
            "n_values": count(name),
            "quantiles": approx_quantiles(col(name), probabilities, rank_error),
        }
        for name in MONETARY_FIELDS
    )
    summary = limit_sketch_partitions(read_ledger(spark, data_dir)).agg(column_aggs)
    estimates = explode_quantiles(summary, probabilities, "probability", "estimate")
    return estimates.select("column_name", "probability", "n_values", "estimate")


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label means of the amount and engineered features, to check class separation.

    The high-value threshold is the 95th percentile of all amounts. Each mean ignores nulls.
    """
    features_df = with_risk_features(read_ledger(spark, data_dir)).filter(
        col(LABEL).isNotNull()
    )
    means = [avg(name).alias(f"mean_{name}") for name in ("amount", *RISK_FEATURES)]
    return features_df.groupBy(LABEL).agg(count("*").alias("n_rows"), *means)


def feature_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the anomaly model's features by class separation.

    Each feature is standardised over the valid, labelled payments and ranked by the absolute
    difference between its fraud and normal means.
    """
    labelled_df = read_valid_payments(spark, data_dir).filter(is_labelled())
    return class_separation(labelled_df, MODEL_FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among raw and engineered columns, to find redundant or predictive ones.

    Returns the Pearson coefficient for every ordered column pair, using pairwise-complete rows.
    """
    features_df = with_risk_features(read_ledger(spark, data_dir))
    return compute_correlations(features_df, (*NUMERIC_FIELDS, *RISK_FEATURES))


def amount_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = AMOUNT_BINS
) -> DataFrame:
    """Compute a histogram of amounts, with equal-width bins from the minimum to the maximum.

    Negative amounts, duplicate rows and empty bins are all included.
    """
    return statistics.histogram(read_ledger(spark, data_dir), "amount", bins)


def amount_density(
    spark: SparkSession, data_dir: str, *, points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of finite amounts, to overlay on the histogram.

    It is evaluated at evenly spaced points. The result is empty with fewer than two distinct values.
    """
    return statistics.density_curve(read_ledger(spark, data_dir), "amount", points)


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per label, to compare fraudulent and normal amounts.

    Whiskers extend to the most extreme amounts within 1.5 IQR of the quartiles. Amounts beyond
    them are counted as outliers.
    """
    labelled_df = read_ledger(spark, data_dir).filter(col(LABEL).isNotNull())
    return statistics.box_stats(labelled_df, "amount", [LABEL])
