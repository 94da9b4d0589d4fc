"""Jobs that build training datasets from the ledger and fit their encoders and scalers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from ledgerhawk.functions import payments
from ledgerhawk.location import Location
from ledgerhawk.operators.cleaning import (
    deduplicate,
    profile_report,
    profile_aggregates,
)
from ledgerhawk.operators.datasets import SUPERVISED_FIELDS, build_supervised_dataset
from ledgerhawk.operators.encoding import Vocabulary
from ledgerhawk.operators.features import with_risk_features
from ledgerhawk.operators.running import RangePartitioner
from ledgerhawk.operators.sampling import (
    DEFAULT_SEED,
    TEST_SHARE,
    random_split,
    stratified_split,
)
from ledgerhawk.operators.scaling import Scaler
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import create_local_dataframe, stage_with_totals
from ledgerhawk.schema import LABEL, MONETARY_FIELDS, NUMERIC_FEATURES, PAYMENT_FIELDS
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_ledger, read_valid_payments

_SPLITS = ("train", "test")


def export_engineered_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    high_value_threshold: float | None = None,
) -> DataFrame:
    """Export the full ledger with its five risk features, for modelling in other tools.

    The CSV output is ``engineered_features``. The high-value threshold defaults to the 95th
    percentile of amounts. Returns the features and the threshold for each ``row_id``.
    """
    features_df = with_risk_features(read_ledger(spark, data_dir), high_value_threshold)
    export_df = features_df.select(*PAYMENT_FIELDS, *payments.RISK_FEATURES)
    JobOutput(spark, output_dir).csv("engineered_features", export_df)
    return features_df.select("row_id", *payments.RISK_FEATURES, "high_value_threshold")


def build_feature_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add three balance features to the ledger and export it as ``train`` and ``test`` splits.

    Rows are not cleaned. The split is not stratified, and is deterministic for a given seed.
    """
    features = {
        "balanceOrigDiff": payments.sender_outflow(),
        "balanceDestDiff": payments.receiver_inflow(),
        "amount_to_balance_ratio": payments.amount_balance_ratio(),
    }
    split_df = random_split(read_ledger(spark, data_dir), test_share, seed).withColumns(
        features
    )
    export_cols = [
        *(name for name in PAYMENT_FIELDS if name != LABEL),
        *features,
        LABEL,
    ]
    JobOutput(spark, output_dir).csvs(
        {
            split: split_df.filter(col("split") == split).select(*export_cols)
            for split in _SPLITS
        }
    )
    return split_df.select("row_id", *features, LABEL, "split")


def prepare_supervised_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the imputed, all-numeric dataset used to train classifiers.

    Deduplicates rows, forward-fills nulls, label-encodes the payment type and drops account names.
    The dataset is exported as ``processed``, along with the type vocabulary and a report of the
    changes.
    """
    output = JobOutput(spark, output_dir)
    deduped_df = deduplicate(read_ledger(spark, data_dir))
    non_null_agg = {"values_present": _count_non_null_values()}
    staged_df, totals_before = stage_with_totals(
        deduped_df,
        {"n_rows": count("*"), **non_null_agg, **profile_aggregates()},
        keep=lambda df: df.select("row_id", *SUPERVISED_FIELDS),
    )
    partitioner, vocab, profile = run_concurrently(
        spark,
        partial(
            RangePartitioner.fit, staged_df, "row_id", n_rows=totals_before["n_rows"]
        ),
        partial(Vocabulary.fit, staged_df),
        partial(profile_report, deduped_df, totals_before),
    )
    # Encode the type first: forward-filling strings across partitions would re-sort every row.
    encoded_df = vocab.encode(staged_df).withColumn("type", col(vocab.code_column))
    filled_df, totals_after = stage_with_totals(
        build_supervised_dataset(encoded_df, partitioner), non_null_agg
    )
    processed_df = filled_df.withColumnRenamed("type", vocab.code_column).select(
        "row_id", "step", vocab.code_column, *MONETARY_FIELDS, LABEL, "isFlaggedFraud"
    )
    output.csv("processed", processed_df)
    vocab.save(output / "type_codes")
    changes = {
        "rows_removed": profile["duplicate_rows"],
        "values_filled": totals_after["values_present"]
        - totals_before["values_present"],
    }
    output.report("preparation", profile | changes)
    return processed_df


def _count_non_null_values() -> Column:
    return sum(map(count, SUPERVISED_FIELDS), lit(0))


def prepare_anomaly_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scaler_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the standardised training and test sets for the anomaly model.

    Applies a stratified split to the deduplicated, valid, labelled payments. The features and
    labels of both splits are exported as four CSV outputs keyed by ``row_id``. The scaler is fitted
    on the unsplit data and saved to ``scaler_dir``, which defaults to the output directory.
    """
    output = JobOutput(spark, output_dir)
    deduped_df = deduplicate(read_ledger(spark, data_dir))
    is_usable = payments.is_valid() & payments.is_labelled()
    class_aggs = {
        "normal_rows": count_if(~payments.is_fraud()),
        "fraud_rows": count_if(payments.is_fraud()),
        "fraud_rate_pct": payments.fraud_rate_pct(),
    }
    valid_df, totals = stage_with_totals(
        deduped_df,
        profile_aggregates(),
        keep=lambda df: df.filter(is_usable).select(
            "row_id", "type", *NUMERIC_FEATURES, LABEL
        ),
        kept_totals=class_aggs,
    )
    valid_df = valid_df.withColumns(payments.type_flags())
    scaler, split_df, profile = run_concurrently(
        spark,
        partial(Scaler.fit, valid_df),
        partial(stratified_split, valid_df, LABEL, test_share, seed),
        partial(profile_report, deduped_df, totals),
    )
    scaler.save((Location(spark, scaler_dir) if scaler_dir else output) / "scaler.json")
    output.report("preparation", profile | {name: totals[name] for name in class_aggs})

    prepared_df = scaler.transform(split_df).select(
        "row_id", *scaler.output_columns, LABEL, "split"
    )
    cols_by_output = {"features": scaler.output_columns, "labels": [LABEL]}
    output.csvs(
        {
            name: prepared_df.select("row_id", *columns, "split")
            for name, columns in cols_by_output.items()
        },
        splits=_SPLITS,
    )
    return prepared_df


def fit_type_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the payment type vocabulary on the ledger and return the encoding of each row.

    The vocabulary is saved as ``type_codes`` so downstream tables and streams use the same codes.
    """
    ledger = read_ledger(spark, data_dir)
    vocab = Vocabulary.fit(ledger)
    vocab.save(JobOutput(spark, output_dir) / "type_codes")
    return vocab.encode(ledger).select(
        "row_id",
        vocab.code_column,
        vocab.indicators().alias("indicators"),
        vocab.hot_column().alias("hot_column"),
    )


def fit_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a standard scaler for the ten model features on all valid payments.

    It is saved as ``scaler.json``; pass its directory to ``stream_feature_table`` as the model.
    """
    scaler = Scaler.fit(read_valid_payments(spark, data_dir))
    scaler.save(JobOutput(spark, output_dir) / "scaler.json")
    feature_stats = zip(scaler.features, scaler.means, scaler.scales, strict=True)
    return create_local_dataframe(
        spark,
        [
            dict(
                feature=name,
                feature_no=index,
                n_rows=scaler.n_rows,
                mean=mean,
                scale=scale,
            )
            for index, (name, mean, scale) in enumerate(feature_stats)
        ],
        "feature string, feature_no int, n_rows bigint, mean double, scale double",
    )
