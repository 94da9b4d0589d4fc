"""DuckDB reference queries for the alerting jobs' output after all input has been processed.

The alert detection time is excluded.
"""

from ledgerhawk.jobs.shared_sql import (
    IS_FIRST_ARRIVAL,
    MONEY_FIELDS,
    SEVERITY,
    VALID_MESSAGES,
    scored,
)

FIRST_ALERT_PER_TRANSACTION = f"""
SELECT partition_id, msg_offset, coalesce(transaction_id, 'unknown') AS transaction_id, event_time,
       type, {MONEY_FIELDS}, 1 AS prediction, anomaly_score, {SEVERITY} AS severity
FROM (SELECT * FROM {scored(VALID_MESSAGES)} WHERE anomaly_score < 0 QUALIFY {IS_FIRST_ARRIVAL})
"""

RULE_AND_MODEL_ALERTS = f"""
SELECT partition_id, msg_offset, transaction_id, type, amount, score AS anomaly_score,
       CASE WHEN amount > 200000 AND score < 0 THEN 'both' WHEN score < 0 THEN 'model'
            ELSE 'rule' END AS reason
FROM (SELECT *, if(type IN ('TRANSFER', 'CASH_OUT'), anomaly_score, NULL) AS score
      FROM {scored(VALID_MESSAGES)})
WHERE amount > 200000 OR score < 0
"""
