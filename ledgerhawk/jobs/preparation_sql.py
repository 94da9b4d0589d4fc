"""DuckDB reference queries for the preparation jobs, excluding random splits."""

from ledgerhawk.functions.payments import RISK_FEATURES
from ledgerhawk.jobs.shared_sql import (
    DISTINCT_LEDGER,
    LEDGER_WITH_FEATURES,
    TYPE_FLAG_COLUMNS,
    IS_VALID,
    MONEY_FIELDS,
    VALID_LEDGER,
    expand_template,
)
from ledgerhawk.schema import MODEL_FEATURES, PAYMENT_FIELDS

_TYPE_CODES = """(
    SELECT type, (row_number() OVER (ORDER BY type) - 1)::INT AS type_code
    FROM (SELECT DISTINCT type FROM txn_history WHERE type IS NOT NULL)
)"""

EXPORT_ENGINEERED_FEATURES = f"""
SELECT row_id, {expand_template("@", RISK_FEATURES)}, high_value_threshold FROM {LEDGER_WITH_FEATURES}
"""

BALANCE_FEATURES = f"""
SELECT row_id, origin_balance_diff AS balanceOrigDiff, dest_balance_diff AS balanceDestDiff,
       amount_balance_ratio AS amount_to_balance_ratio, isFraud
FROM {LEDGER_WITH_FEATURES}
"""

PREPARE_SUPERVISED_DATA = f"""
WITH filled AS (
    SELECT row_id, {expand_template("last_value(@ IGNORE NULLS) OVER (ORDER BY row_id) AS @", PAYMENT_FIELDS)}
    FROM {DISTINCT_LEDGER}
)
SELECT row_id, step, type_code, {MONEY_FIELDS}, isFraud, isFlaggedFraud
FROM filled LEFT JOIN {_TYPE_CODES} USING (type)
"""

_STANDARDISED = (
    "(@ - avg(@) OVER ()) / coalesce(nullif(stddev_pop(@) OVER (), 0), 1) AS scaled_@"
)

STANDARDISED_FEATURES = f"""
SELECT row_id, {expand_template(_STANDARDISED, MODEL_FEATURES)}, isFraud
FROM (SELECT *, {TYPE_FLAG_COLUMNS} FROM {DISTINCT_LEDGER} WHERE {IS_VALID} AND isFraud IN (0, 1))
"""

FIT_TYPE_ENCODING = f"""
SELECT row_id, type_code,
       list_transform(range(1, n_types), lambda code: (code IS NOT DISTINCT FROM type_code)::INT)
           AS indicators,
       CASE WHEN type_code > 0 THEN 'type_' || type END AS hot_column
FROM (SELECT *, (SELECT count(DISTINCT type) FROM txn_history) AS n_types FROM txn_history)
LEFT JOIN {_TYPE_CODES} USING (type)
"""

FIT_SCALER = f"""
SELECT unnest({list(MODEL_FEATURES)}) AS feature, unnest(range(10))::INT AS feature_no,
       count(*) AS n_rows, unnest([{expand_template("avg(@)", MODEL_FEATURES)}]) AS mean,
       unnest([{expand_template("if(min(@) = max(@), 1, stddev_pop(@))", MODEL_FEATURES)}]) AS scale
FROM {VALID_LEDGER}
"""
