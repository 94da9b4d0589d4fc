"""The payment schema and the column groups used by jobs and models."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ledgerhawk.errors import SchemaError

# The payment types of the mobile-money system, in alphabetical order.
PAYMENT_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Field names match the source payment system, including the missing "i" in "oldbalanceOrg".
PAYMENT_FIELDS = {
    "step": "int",
    "type": "string",
    "amount": "double",
    "nameOrig": "string",
    "oldbalanceOrg": "double",
    "newbalanceOrig": "double",
    "nameDest": "string",
    "oldbalanceDest": "double",
    "newbalanceDest": "double",
    "isFraud": "int",
    "isFlaggedFraud": "int",
}
MESSAGE_FIELDS = {**PAYMENT_FIELDS, "transaction_id": "string", "timestamp": "string"}

LABEL = "isFraud"
ACCOUNT_FIELDS = ("nameOrig", "nameDest")
BALANCE_FIELDS = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
MONETARY_FIELDS = ("amount", *BALANCE_FIELDS)
NUMERIC_FEATURES = ("step", *MONETARY_FIELDS)
NUMERIC_FIELDS = (*NUMERIC_FEATURES, LABEL, "isFlaggedFraud")

# One-hot encoding with the first type dropped; that type is encoded as four zeros.
TYPE_FLAGS = {f"type_{name}": name for name in PAYMENT_TYPES[1:]}

# Input features of the anomaly model, in the order it expects.
MODEL_FEATURES = (*NUMERIC_FEATURES, *TYPE_FLAGS)

# Fields of a scoring request. They are also the inputs of the classifiers.
REQUEST_FIELDS = ("step", "type", *MONETARY_FIELDS, "isFlaggedFraud")

# Isolation tree schema. Node 0 is the root; a leaf has -1 for its feature and children.
TREE_NODES_TYPE = "array<struct<feature:int, threshold:double, left_child:int, right_child:int, n_rows:int>>"

MESSAGE_KEY = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("broker_time", *MESSAGE_KEY)


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing all missing required columns."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(f"{description} lacks the columns: {', '.join(missing_cols)}")
    return df
