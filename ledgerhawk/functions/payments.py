"""Business rules for individual payments: validation, risk features, severity and formatting."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    try_divide,
    when,
)

from ledgerhawk.functions.numbers import as_column, finite, flag
from ledgerhawk.functions.shaping import matching_condition_names
from ledgerhawk.functions.text import pad_left
from ledgerhawk.schema import (
    BALANCE_FIELDS,
    LABEL,
    MONETARY_FIELDS,
    PAYMENT_TYPES,
    TYPE_FLAGS,
)

# Payments above this amount are high-value; the payment system flags such transfers.
HIGH_VALUE_AMOUNT = 200_000.0

# Anomaly scores strictly below these thresholds have HIGH and MEDIUM severity, respectively.
HIGH_SEVERITY_BELOW = -0.8
MEDIUM_SEVERITY_BELOW = -0.4

RISK_FEATURES = (
    "origin_balance_diff",
    "dest_balance_diff",
    "amount_balance_ratio",
    "account_drained",
    "high_value_txn",
)


def is_labelled() -> Column:
    """Check whether the payment is labelled as either fraud or normal."""
    return col(LABEL).isin(0, 1)


def is_fraud() -> Column:
    """Check whether the payment is labelled as fraud."""
    return col(LABEL) == 1


def fraud_rate_pct() -> Column:
    """Aggregate the fraud rate as a percentage of labelled rows; null if none are labelled."""
    return try_divide(100.0 * count_if(is_fraud()), count_if(is_labelled()))


def _has_type_and_monetary_fields() -> Column:
    # Use abs() to avoid predicate pushdown. With two plain bounds, Parquet would scan each column's
    # whole dictionary for both, only to skip row groups with no finite values. That costs as much
    # as reading the rows.
    finite_checks = (F.abs(name) < math.inf for name in MONETARY_FIELDS)
    return reduce(operator.and_, finite_checks, col("type").isin(*PAYMENT_TYPES))


def is_well_formed() -> Column:
    """Check for a known type, a non-negative amount and all four balances. ``step`` may be null."""
    return _has_type_and_monetary_fields() & (col("amount") >= 0)


def is_valid() -> Column:
    """Check whether the payment is well formed and has a step, as the anomaly model requires."""
    return is_well_formed() & col("step").isNotNull()


def is_classifiable() -> Column:
    """Check whether all classifier inputs are present. The amount may be negative."""
    return (
        _has_type_and_monetary_fields()
        & col("step").isNotNull()
        & col("isFlaggedFraud").isNotNull()
    )


def faults() -> Column:
    """Return an array of the payment's validation errors; empty if it is valid."""
    amount = finite("amount")
    return matching_condition_names(
        {
            "missing_step": col("step").isNull(),
            "bad_type": col("type").isNull() | ~col("type").isin(*PAYMENT_TYPES),
            "missing_amount": amount.isNull(),
            "negative_amount": amount < 0,
            "missing_balance": reduce(
                operator.or_, (finite(name).isNull() for name in BALANCE_FIELDS)
            ),
        }
    )


def type_flags(payment_type: Column | str = "type") -> dict[str, Column]:
    """One-hot encode the payment type as four flags; all zero for CASH_IN, unknown or null."""
    return {
        name: flag(as_column(payment_type) == value)
        for name, value in TYPE_FLAGS.items()
    }


def sender_outflow() -> Column:
    """Return the decrease in the sender's balance."""
    return col("oldbalanceOrg") - col("newbalanceOrig")


def receiver_inflow() -> Column:
    """Return the increase in the receiver's balance."""
    return col("newbalanceDest") - col("oldbalanceDest")


def amount_balance_ratio() -> Column:
    """Divide the amount by the sender's opening balance, offset by 1 to handle zero balances."""
    return try_divide("amount", col("oldbalanceOrg") + 1)


def is_drained() -> Column:
    """Check whether the sender's closing balance is zero, even if it was already zero."""
    return col("newbalanceOrig") == 0


def is_high_value(threshold: float | None = HIGH_VALUE_AMOUNT) -> Column:
    """Check whether the amount is finite and strictly above the threshold."""
    return finite("amount") > lit(threshold)


def risk_features(
    high_value_threshold: float | None = HIGH_VALUE_AMOUNT,
) -> dict[str, Column]:
    """Return the five engineered features, keyed by name."""
    values = (
        sender_outflow(),
        receiver_inflow(),
        amount_balance_ratio(),
        flag(is_drained()),
        flag(is_high_value(high_value_threshold)),
    )
    return dict(zip(RISK_FEATURES, values, strict=True))


def is_predicted_fraud(score: Column | str = "anomaly_score") -> Column:
    """Check whether an anomaly score predicts fraud. A score of exactly 0 is normal."""
    return as_column(score) < 0


def prediction(score: Column | str = "anomaly_score") -> Column:
    """Return 1 for predicted fraud, 0 for a normal payment, or null if the score is null."""
    return is_predicted_fraud(score).cast("int")


def severity(
    high_below: float = HIGH_SEVERITY_BELOW, medium_below: float = MEDIUM_SEVERITY_BELOW
) -> Column:
    """Map ``anomaly_score`` to a severity level; null for a normal payment."""
    score = col("anomaly_score")
    return (
        when(score < high_below, "HIGH")
        .when(score < medium_below, "MEDIUM")
        .when(is_predicted_fraud(score), "LOW")
    )


def format_log_line() -> Column:
    """Format a payment as a human-readable log line for monitoring the topic."""
    label, sender, receiver = (
        coalesce(col(name).cast("string"), lit("?"))
        for name in (LABEL, "nameOrig", "nameDest")
    )
    payment_type = pad_left(coalesce("type", lit("UNKNOWN")), 10)
    amount = coalesce("amount", lit(0.0))
    # Line format of the consumer log.
    log_format = "[%s] amount=%12.2f  fraud=%s  %s → %s"
    return format_string(log_format, payment_type, amount, label, sender, receiver)
