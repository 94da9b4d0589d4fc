"""Build alerts with severity levels from scored payments and deduplicate them by transaction."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgerhawk.functions.payments import (
    HIGH_SEVERITY_BELOW,
    MEDIUM_SEVERITY_BELOW,
    is_predicted_fraud,
    severity,
)
from ledgerhawk.location import Location
from ledgerhawk.schema import ARRIVAL_ORDER, MESSAGE_KEY, MONETARY_FIELDS, to_ddl
from ledgerhawk.sources.stores import KeyedStore
from ledgerhawk.sources.tables import TABLE_SCHEMAS

# Placeholder for a missing transaction ID.
UNKNOWN_ID = "unknown"


def build_alerts(
    scored_df: DataFrame,
    id_cols: Sequence[Column | str],
    detection_time: datetime | None = None,
    high_threshold: float = HIGH_SEVERITY_BELOW,
    medium_threshold: float = MEDIUM_SEVERITY_BELOW,
) -> DataFrame:
    """Return one alert with a severity level per predicted fraud, with ``id_cols`` first.

    Works on tables and streams. Detection time defaults to the start of the query or micro-batch.
    """
    detected_at = lit(detection_time) if detection_time else current_timestamp()
    return scored_df.filter(is_predicted_fraud()).select(
        *id_cols,
        detected_at.alias("detection_time"),
        "type",
        *MONETARY_FIELDS,
        lit(1).alias("prediction"),
        "anomaly_score",
        severity(high_threshold, medium_threshold).alias("severity"),
    )


def build_message_alerts(scored_df: DataFrame) -> DataFrame:
    """Build alerts from scored messages, using the schema of the streaming alert store."""
    return build_alerts(scored_df, [*ARRIVAL_ORDER, "transaction_id", "event_time"])


def latest_alert_store(location: Location) -> KeyedStore:
    """Return a store that keeps the most recently detected alert for each transaction.

    Alerts with a null or unknown transaction ID are also keyed by ``alert_id``, which keeps them
    distinct and avoids skew on a single key.
    """
    is_missing_id = coalesce("transaction_id", lit(UNKNOWN_ID)) == UNKNOWN_ID
    return KeyedStore(
        location,
        StructType.fromDDL(to_ddl(TABLE_SCHEMAS["fraud_alerts"])),
        key=["transaction_id", when(is_missing_id, col("alert_id"))],
        wins=lambda alert: max_by(alert, struct("detection_time", "alert_id")),
    )


def first_arrival_store(location: Location, schema: StructType) -> KeyedStore:
    """Return a store that keeps the earliest-arriving message record for each transaction."""
    return KeyedStore(
        location,
        schema,
        key=transaction_key(),
        wins=lambda message: min_by(message, struct(*ARRIVAL_ORDER)),
    )


def transaction_key() -> list[Column]:
    """Return the deduplication key, using the message key for null IDs to avoid skew."""
    transaction_id = col("transaction_id")
    fallback_key = (when(transaction_id.isNull(), col(name)) for name in MESSAGE_KEY)
    return [transaction_id, *fallback_key]
