"""DuckDB reference queries for the ingestion jobs."""

from ledgerhawk.jobs.shared_sql import IS_VALID, LEDGER, MESSAGES, expand_template
from ledgerhawk.schema import BALANCE_FIELDS, PAYMENT_TYPES

DECODE_MESSAGES = f"SELECT * EXCLUDE (broker_time) FROM {MESSAGES}"

QUARANTINE_INVALID_ROWS = f"""
SELECT row_id, list_filter([
    CASE WHEN step IS NULL THEN 'missing_step' END,
    CASE WHEN type IS NULL OR type NOT IN {PAYMENT_TYPES} THEN 'bad_type' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END,
    CASE WHEN {expand_template("@ IS NULL", BALANCE_FIELDS, " OR ")} THEN 'missing_balance' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM {LEDGER} WHERE ({IS_VALID}) IS NOT TRUE
"""
