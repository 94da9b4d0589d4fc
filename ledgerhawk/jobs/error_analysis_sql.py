"""DuckDB reference queries for the error analysis jobs."""

from ledgerhawk.jobs.shared_sql import (
    LABELLED_SCORES,
    MONEY_FIELDS,
    SCORED_PAYMENTS,
    SUMMARY_STATS,
    unpivot,
    histogram,
)
from ledgerhawk.schema import NUMERIC_FEATURES

_MISSED_FRAUDS = (
    f"(SELECT * FROM {SCORED_PAYMENTS} WHERE isFraud = 1 AND anomaly_score >= 0)"
)

EXPORT_MISCLASSIFIED_ROWS = f"""
SELECT model_id, row_id, if(isFraud = 1, 'false_negative', 'false_positive') AS outcome,
       anomaly_score, step, type, {MONEY_FIELDS},
       count(*) OVER (PARTITION BY model_id, isFraud) AS outcome_rows
FROM {LABELLED_SCORES} WHERE (isFraud = 1) <> (anomaly_score < 0)
"""

MISSED_FRAUD_PROFILE = f"""
SELECT model_id, column_name, {SUMMARY_STATS}
FROM {unpivot(_MISSED_FRAUDS, (*NUMERIC_FEATURES, "anomaly_score"))} GROUP BY ALL
"""

MISSED_FRAUD_SCORE_HISTOGRAM = f"""
SELECT series AS model_id, * EXCLUDE (series)
FROM {histogram(f"(SELECT model_id AS series, anomaly_score AS x FROM {_MISSED_FRAUDS})", 20)}
"""

TOP_SUSPICIOUS = f"""
SELECT model_id,
       (row_number() OVER (PARTITION BY model_id ORDER BY anomaly_score, row_id))::INT AS place,
       row_id, anomaly_score, type, amount, nameOrig, nameDest, isFraud
FROM {SCORED_PAYMENTS} QUALIFY place <= 100
"""
