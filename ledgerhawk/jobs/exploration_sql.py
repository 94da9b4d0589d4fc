"""DuckDB reference query for the exploratory data analysis job."""

from ledgerhawk.jobs.shared_sql import DISTINCT_LEDGER, SUMMARY_STATS

EXPLORE_HISTORY_REPORT = f"""
WITH kept AS {DISTINCT_LEDGER}, counts AS (
    SELECT (SELECT count(*) FROM txn_history) AS n_raw, count(*) AS n_kept,
           count(*) FILTER (isFraud = 0) AS normal, count(*) FILTER (isFraud = 1) AS fraud
    FROM kept
)
SELECT 'rows' AS section, unnest(['raw', 'duplicates', 'kept']) AS item,
       unnest([n_raw, n_raw - n_kept, n_kept])::DOUBLE AS figure
FROM counts
UNION ALL
SELECT 'class', unnest(['normal', 'fraud', 'fraud_pct']),
       unnest([normal, fraud, 100 * fraud / nullif(normal + fraud, 0)])
FROM counts
UNION ALL
SELECT unnest(['type', 'type_fraud']), type, unnest([count(*), count(*) FILTER (isFraud = 1)])
FROM kept WHERE type IS NOT NULL GROUP BY type
UNION ALL
SELECT 'amount', unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']),
       unnest([n_values, mean, std, min_value, q1, median, q3, max_value])
FROM (SELECT {SUMMARY_STATS} FROM (SELECT amount AS x FROM kept))
"""
