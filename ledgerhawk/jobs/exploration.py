"""Exploratory data analysis of the raw ledger, including the data for each chart."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ledgerhawk.functions.numbers import total
from ledgerhawk.functions.payments import fraud_rate_pct, is_fraud
from ledgerhawk.functions.shaping import explode_records
from ledgerhawk.jobs.profiling import AMOUNT_BINS, DENSITY_POINTS
from ledgerhawk.operators import statistics
from ledgerhawk.operators.cleaning import deduplicate
from ledgerhawk.operators.correlation import compute_correlations
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import pin, stage
from ledgerhawk.schema import ACCOUNT_FIELDS, LABEL, MONETARY_FIELDS, NUMERIC_FIELDS
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_ledger


def explore_history_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile a ledger's duplicates, fraud rate, payment types and amounts.

    Returns one value per section and item. Chart data is exported as CSV. The ledger is
    deduplicated once and reused for every output.
    """
    output = JobOutput(spark, output_dir)
    deduped_df = stage(
        deduplicate(read_ledger(spark, data_dir)).drop("row_id", *ACCOUNT_FIELDS)
    )
    labelled_df = deduped_df.filter(col(LABEL).isNotNull())
    stats_df, *_ = run_concurrently(
        spark,
        lambda: pin(statistics.describe(deduped_df, MONETARY_FIELDS)),
        lambda: output.csv(
            "amount_histogram", statistics.histogram(deduped_df, "amount", AMOUNT_BINS)
        ),
        lambda: output.csv(
            "amount_density",
            statistics.density_curve(deduped_df, "amount", DENSITY_POINTS),
        ),
        lambda: output.csv(
            "amount_box_stats", statistics.box_stats(labelled_df, "amount", [LABEL])
        ),
        lambda: output.csv(
            "correlation_matrix", compute_correlations(deduped_df, NUMERIC_FIELDS)
        ),
    )
    is_amount = col("column_name") == "amount"
    output.csv("balance_statistics", stats_df.filter(~is_amount))
    sections = (
        _summarise_counts(deduped_df),
        _summarise_types(deduped_df),
        _summarise_amounts(stats_df.filter(is_amount)),
    )
    return reduce(DataFrame.unionByName, sections)


def _summarise_counts(deduped_df: DataFrame) -> DataFrame:
    row_counts = {
        "raw": total("copies"),
        "duplicates": total(col("copies") - 1),
        "kept": F.count("*"),
    }
    class_stats = {
        "normal": count_if(col(LABEL) == 0),
        "fraud": count_if(is_fraud()),
        "fraud_pct": fraud_rate_pct(),
    }
    return deduped_df.agg(
        explode_records(
            _build_report_rows("rows", row_counts)
            + _build_report_rows("class", class_stats)
        )
    )


def _summarise_types(deduped_df: DataFrame) -> DataFrame:
    counts = {"type": F.count("*"), "type_fraud": count_if(is_fraud())}
    report_rows = explode_records(
        {"section": section, "figure": count} for section, count in counts.items()
    )
    return (
        deduped_df.dropna(subset="type")
        .groupBy(col("type").alias("item"))
        .agg(report_rows)
    )


def _summarise_amounts(stats_df: DataFrame) -> DataFrame:
    column_by_item = {"count": "n_values", "min": "min_value", "max": "max_value"}
    column_by_item |= {name: name for name in ("mean", "std", *statistics.QUARTILES)}
    stats = {item: col(column) for item, column in column_by_item.items()}
    return stats_df.select(explode_records(_build_report_rows("amount", stats)))


def _build_report_rows(section: str, stats: Mapping[str, Column]) -> list[dict]:
    return [
        {"section": section, "item": item, "figure": value}
        for item, value in stats.items()
    ]
