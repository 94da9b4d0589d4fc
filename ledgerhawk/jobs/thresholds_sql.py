"""DuckDB reference queries for the threshold jobs."""

from ledgerhawk.jobs.shared_sql import LABELLED_SCORES, safe_divide

_ROC_POINTS = f"""(
    SELECT DISTINCT model_id, anomaly_score AS threshold,
           count(*) FILTER (isFraud = 1) OVER up_to AS true_positives,
           count(*) FILTER (isFraud = 0) OVER up_to AS false_positives,
           count(*) FILTER (isFraud = 1) OVER whole AS frauds,
           count(*) FILTER (isFraud = 0) OVER whole AS normals
    FROM {LABELLED_SCORES}
    WINDOW whole AS (PARTITION BY model_id), up_to AS (PARTITION BY model_id ORDER BY anomaly_score)
)"""

ROC_CURVE_AND_AUC = f"""
WITH ranked AS (
    SELECT model_id, isFraud,
           rank() OVER (PARTITION BY model_id ORDER BY anomaly_score)
               + (count(*) OVER (PARTITION BY model_id, anomaly_score) - 1) / 2 AS mid_rank
    FROM {LABELLED_SCORES}
), rank_sums AS (
    SELECT model_id, sum(mid_rank) FILTER (isFraud = 0) AS rank_sum FROM ranked GROUP BY model_id
)
SELECT model_id, threshold, true_positives, false_positives,
       true_positives / nullif(frauds, 0) AS true_positive_rate,
       false_positives / nullif(normals, 0) AS false_positive_rate,
       (rank_sum - normals * (normals + 1) / 2) / nullif(frauds * normals, 0) AS area
FROM {_ROC_POINTS} JOIN rank_sums USING (model_id)
"""

BEST_SCORE_THRESHOLD = f"""
WITH candidates AS (
    SELECT model_id, threshold, true_positives + false_positives AS flagged, true_positives,
           true_positives / flagged AS precision, {safe_divide("true_positives", "frauds")} AS recall,
           2 * true_positives / (flagged + frauds) AS f1_score
    FROM {_ROC_POINTS}
)
SELECT *, coalesce(arg_max(f1_score, threshold) FILTER (threshold < 0)
                   OVER (PARTITION BY model_id), 0) AS default_f1
FROM candidates
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1_score DESC, threshold) = 1
"""

RECALL_BY_CONTAMINATION = f"""
WITH places AS (
    SELECT *, contamination * (len(scores) - 1) AS place
    FROM (SELECT model_id, list(anomaly_score ORDER BY anomaly_score) AS scores,
                 unnest([0.001, 0.002, 0.005, 0.01]::DOUBLE[]) AS contamination
          FROM {LABELLED_SCORES} GROUP BY model_id)
), cutoffs AS (
    SELECT model_id, contamination, scores[1 + floor(place)::BIGINT] AS below,
           below + (scores[1 + ceil(place)::BIGINT] - below) * (place - floor(place)) AS cutoff
    FROM places
)
SELECT model_id, cutoffs.contamination, n_estimators, cutoff,
       count(*) FILTER (anomaly_score < cutoff) AS flagged,
       count(*) FILTER (anomaly_score < cutoff AND isFraud = 1) AS true_positives,
       {safe_divide("true_positives", "sum(isFraud)")} AS recall
FROM {LABELLED_SCORES} JOIN cutoffs USING (model_id) LEFT JOIN experiments USING (model_id)
GROUP BY model_id, cutoffs.contamination, n_estimators, cutoff
"""
