"""Fraud investigation jobs covering balance discrepancies, mule accounts and fund tracing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from ledgerhawk.functions import payments
from ledgerhawk.functions.numbers import flag, total
from ledgerhawk.models.registry import PRODUCTION_MODEL, load_model
from ledgerhawk.operators.flows import match_first_cashouts, trace_chains
from ledgerhawk.schema import LABEL
from ledgerhawk.sources.tables import read_ledger, read_valid_payments

MERCHANT_PREFIX = "M"

# Balances have cent precision, so differences of up to half a cent count as a match.
BALANCE_TOLERANCE = 0.005


def legacy_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the payment system's flag against the high-value transfer rule and the fraud label.

    Returns the payment count and total amount for each combination of rule result, flag and label.
    """
    rule_flag = flag((col("type") == "TRANSFER") & payments.is_high_value())
    return (
        read_ledger(spark, data_dir)
        .groupBy(rule_flag.alias("rule_flag"), "isFlaggedFraud", LABEL)
        .agg(count("*").alias("payments"), total("amount").alias("total_amount"))
        .withColumn("flag_agrees", col("isFlaggedFraud") == col("rule_flag"))
    )


def balance_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments whose balances do not reconcile, a common indicator of fraud.

    Per type and label, checks that the sender and receiver balances changed by the amount, and
    counts payments with a receiver balance of 0 before and after. Merchants have no balance data,
    so they are excluded from the receiver checks.
    """
    amount = col("amount")
    expected_change = when(col("type") == "CASH_IN", -amount).otherwise(amount)
    has_sender_mismatch = (
        F.abs(payments.sender_outflow() - expected_change) > BALANCE_TOLERANCE
    )
    has_receiver_mismatch = (
        F.abs(payments.receiver_inflow() - expected_change) > BALANCE_TOLERANCE
    )
    is_unsettled = (
        (amount > 0) & (col("oldbalanceDest") == 0) & (col("newbalanceDest") == 0)
    )
    is_to_customer = ~col("nameDest").startswith(MERCHANT_PREFIX).eqNullSafe(True)
    return (
        read_valid_payments(spark, data_dir)
        .groupBy("type", LABEL)
        .agg(
            count("*").alias("payments"),
            count_if(has_sender_mismatch).alias("sender_mismatches"),
            count_if(is_to_customer & has_receiver_mismatch).alias(
                "receiver_mismatches"
            ),
            count_if(is_to_customer & is_unsettled).alias("receiver_unsettled"),
        )
    )


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect potential mule accounts that cash out immediately after receiving a transfer.

    Each transfer is paired with its receiver's first subsequent cash-out in the same or next step,
    regardless of amounts and labels.
    """
    return match_first_cashouts(read_ledger(spark, data_dir))


def trace_forwarded_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace stolen funds so that the accounts they passed through can be frozen.

    From each fraudulent transfer, recursively follows the receiver's transfers and cash-outs in the
    same or next step. Returns each row reached, with its hop count and originating transfer.
    """
    return trace_chains(read_ledger(spark, data_dir))


def receiver_risk_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Build a risk profile per receiver: distinct senders, total amount, alerts and lowest score.

    All valid payments to the account are scored. Counting distinct senders makes Spark group by
    receiver and sender first, which also mitigates skew from high-volume receivers.
    """
    model = load_model(spark, model_dir or data_dir, model_id)
    payments_df = read_valid_payments(spark, data_dir, spread=True).dropna(
        subset="nameDest"
    )
    return (
        model.score(payments_df)
        .groupBy("nameDest")
        .agg(
            count("*").alias("payments"),
            count_distinct("nameOrig").alias("senders"),
            F.sum("amount").alias("total_amount"),
            count_if(payments.is_predicted_fraud()).alias("alerts"),
            count_if(payments.is_fraud()).alias("frauds"),
            F.min("anomaly_score").alias("lowest_score"),
        )
    )
