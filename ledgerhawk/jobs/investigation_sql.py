"""DuckDB reference queries for the investigation jobs."""

from ledgerhawk.jobs.shared_sql import LEDGER, VALID_LEDGER, scored

_FOLLOW_UP_JOIN_CONDITION = """paid.type = 'TRANSFER' AND later.nameOrig = paid.nameDest AND paid.nameDest <> ''
    AND (later.step = paid.step::BIGINT + 1
         OR later.step = paid.step AND later.row_id > paid.row_id)"""

LEGACY_FLAG_AUDIT = f"""
SELECT rule_flag, isFlaggedFraud, isFraud, count(*) AS payments,
       coalesce(sum(amount), 0) AS total_amount, isFlaggedFraud = rule_flag AS flag_agrees
FROM (SELECT *, if(type = 'TRANSFER' AND amount > 200000, 1, 0) AS rule_flag FROM {LEDGER})
GROUP BY rule_flag, isFlaggedFraud, isFraud
"""

BALANCE_DISCREPANCIES = f"""
SELECT type, isFraud, count(*) AS payments,
       count(*) FILTER (abs(oldbalanceOrg - newbalanceOrig - expected) > 0.005)
           AS sender_mismatches,
       count(*) FILTER (checked AND abs(newbalanceDest - oldbalanceDest - expected) > 0.005)
           AS receiver_mismatches,
       count(*) FILTER (checked AND amount > 0 AND oldbalanceDest = 0 AND newbalanceDest = 0)
           AS receiver_unsettled
FROM (SELECT *, if(type = 'CASH_IN', -amount, amount) AS expected,
             coalesce(nameDest, '') NOT LIKE 'M%' AS checked FROM {VALID_LEDGER})
GROUP BY type, isFraud
"""

TRANSFER_CASHOUT_PAIRS = f"""
SELECT paid.row_id AS transfer_row_id, later.row_id AS cashout_row_id, paid.nameDest AS account,
       later.step - paid.step AS step_gap, paid.amount AS transfer_amount,
       later.amount AS cashout_amount,
       (paid.isFraud = 1 AND later.isFraud = 1) IS TRUE AS both_fraud
FROM {LEDGER} AS paid JOIN {LEDGER} AS later ON later.type = 'CASH_OUT' AND {_FOLLOW_UP_JOIN_CONDITION}
QUALIFY row_number() OVER (PARTITION BY paid.row_id ORDER BY later.step, later.row_id) = 1
"""

TRACE_FORWARDED_FUNDS = f"""
WITH RECURSIVE chains AS (
    SELECT row_id, type, step, nameDest, 0 AS hops, row_id AS origin_row_id
    FROM txn_history WHERE type = 'TRANSFER' AND isFraud = 1 AND step IS NOT NULL
    UNION
    SELECT later.row_id, later.type, later.step, later.nameDest, hops + 1, origin_row_id
    FROM chains AS paid JOIN txn_history AS later
        ON later.type IN ('TRANSFER', 'CASH_OUT') AND {_FOLLOW_UP_JOIN_CONDITION}
)
SELECT row_id, type, hops, origin_row_id FROM chains
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY hops, origin_row_id) = 1
"""

RECEIVER_RISK_PROFILE = f"""
SELECT nameDest, count(*) AS payments, count(DISTINCT nameOrig) AS senders,
       sum(amount) AS total_amount, count(*) FILTER (anomaly_score < 0) AS alerts,
       count(*) FILTER (isFraud = 1) AS frauds, min(anomaly_score) AS lowest_score
FROM {scored(VALID_LEDGER)} WHERE nameDest IS NOT NULL GROUP BY nameDest
"""
