"""DuckDB reference queries for the deployment jobs."""

from ledgerhawk.jobs.shared_sql import (
    OUTCOME_COUNTS,
    OUTCOME_METRICS,
    VALID_LEDGER,
    scored,
)

_COMPARED_MODELS_FILTER = "model_id IN ('baseline', 'optimized')"

CALIBRATE_SCORE_OFFSETS = f"""
WITH sorted AS (
    SELECT model_id, contamination, count(raw_score) AS n_rows, score_offset AS old_offset,
           count(*) FILTER (raw_score < score_offset) AS flagged_before,
           list(raw_score ORDER BY raw_score) AS scores, contamination * (n_rows - 1) AS place
    FROM stored_models LEFT JOIN {scored(VALID_LEDGER, "true")} USING (model_id)
    GROUP BY model_id, contamination, score_offset
)
SELECT * EXCLUDE (scores, place),
       scores[1 + floor(place)::BIGINT] * (1 - (place - floor(place)))
           + scores[1 + ceil(place)::BIGINT] * (place - floor(place)) AS new_offset
FROM sorted
"""

COMPARE_AND_PROMOTE = f"""
WITH judged AS (
    SELECT *, true_positives + false_positives AS predicted_frauds, {OUTCOME_METRICS}
    FROM (SELECT model_id, {OUTCOME_COUNTS}
          FROM stored_models LEFT JOIN {scored(VALID_LEDGER, _COMPARED_MODELS_FILTER)} USING (model_id)
          WHERE {_COMPARED_MODELS_FILTER} GROUP BY model_id)
)
SELECT *, row_number() OVER (ORDER BY recall DESC, model_id = 'baseline') = 1 AS promoted
FROM judged
"""

PACKAGE_MODEL_VERSIONS = f"""
WITH sizes AS (
    SELECT model_id, count(*)::INT AS n_trees, sum(len(nodes))::BIGINT AS n_nodes
    FROM stored_trees GROUP BY model_id
)
SELECT model_id, model_version, contamination, sample_size, feature_names, n_trees, n_nodes,
       count(anomaly_score) AS rows_scored, count(*) FILTER (isFraud = 1) AS actual_frauds,
       count(*) FILTER (anomaly_score < 0) AS predicted_frauds,
       count(*) FILTER (anomaly_score < 0 AND isFraud = 1) AS true_positives,
       avg(anomaly_score) AS mean_score, 0::BIGINT AS mismatches
FROM stored_models JOIN sizes USING (model_id)
LEFT JOIN {scored(VALID_LEDGER, "true")} USING (model_id)
GROUP BY ALL
"""
