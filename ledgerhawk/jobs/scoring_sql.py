"""DuckDB reference queries for the batch scoring jobs."""

from ledgerhawk.jobs.shared_sql import (
    RESPONSE_COLUMNS,
    TYPE_FLAG_COLUMNS,
    LEDGER,
    VALID_LEDGER,
    expand_template,
    scored,
)
from ledgerhawk.schema import NUMERIC_FEATURES

_COMPLETE_PAYMENTS = f"(SELECT *, {TYPE_FLAG_COLUMNS} FROM {LEDGER} WHERE {expand_template('@ IS NOT NULL', NUMERIC_FEATURES, ' AND ')})"

SCORE_HISTORY = f"""
SELECT row_id, anomaly_score, (anomaly_score < 0)::INT AS prediction FROM {scored(VALID_LEDGER)}
"""

SCORE_FROM_SQL = f"""
SELECT row_id, {RESPONSE_COLUMNS} FROM txn_history LEFT JOIN {scored(_COMPLETE_PAYMENTS)} USING (row_id)
"""
