"""DuckDB reference queries for the evaluation jobs."""

from ledgerhawk.jobs.shared_sql import (
    LABELLED_SCORES,
    LEDGER,
    MONEY_FIELDS,
    OUTCOME_COUNTS,
    OUTCOME_METRICS,
    unpivot,
    expand_template,
    safe_divide,
)
from ledgerhawk.operators.metrics import METRICS, OUTCOMES

_PER_CLASS_METRICS = ("precision", "recall", "f1_score")
_COMPARED_METRICS = [*METRICS, *OUTCOMES, "predicted_frauds"]

ATTACH_LABELS = f"""
SELECT model_id, row_id, step, type, {MONEY_FIELDS}, isFraud AS actual,
       (score < 0)::INT AS prediction, score AS anomaly_score
FROM (SELECT *, if(isfinite(anomaly_score), anomaly_score, NULL) AS score FROM holdout_scores)
JOIN {LEDGER} USING (row_id)
"""

EVALUATE_PREDICTIONS = f"""
SELECT *, {OUTCOME_METRICS}, 100 * predicted_frauds / total_transactions AS anomaly_rate_pct
FROM (
    SELECT model_id, count(*) AS total_transactions, count(*) FILTER (isFraud = 1) AS actual_frauds,
           count(*) FILTER (anomaly_score < 0) AS predicted_frauds, {OUTCOME_COUNTS}
    FROM {LABELLED_SCORES} GROUP BY model_id
)
"""

CONFUSION_MATRIX = f"""
SELECT model_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([true_negatives, false_positives, false_negatives, true_positives]) AS n_rows
FROM ({EVALUATE_PREDICTIONS})
"""

PER_CLASS_REPORT = f"""
WITH counts AS (
    SELECT model_id, class, count(*) FILTER (isFraud = class) AS support,
           count(*) FILTER (guess = class) AS guessed,
           count(*) FILTER (isFraud = class AND guess = class) AS hits
    FROM (SELECT *, (anomaly_score < 0)::INT AS guess, unnest([0, 1]) AS class
          FROM {LABELLED_SCORES})
    GROUP BY ALL
), classes AS (
    SELECT model_id, class::VARCHAR AS entry, {safe_divide("hits", "guessed")} AS precision,
           {safe_divide("hits", "support")} AS recall,
           {safe_divide("2 * hits", "guessed + support")} AS f1_score, support
    FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM counts GROUP BY model_id
UNION ALL
SELECT model_id, 'macro avg', {expand_template('avg("@")', _PER_CLASS_METRICS)}, sum(support)::BIGINT
FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', {expand_template('sum("@" * support) / sum(support)', _PER_CLASS_METRICS)},
       sum(support)::BIGINT
FROM classes GROUP BY model_id
"""

MODEL_LEADERBOARD = f"""
SELECT *, (row_number() OVER (ORDER BY recall DESC, f1_score DESC, model_id))::INT AS place
FROM (
    SELECT experiments.*, coalesce(total_transactions, 0) AS scored_rows,
           {expand_template('coalesce("@", 0) AS "@"', _PER_CLASS_METRICS)}
    FROM experiments LEFT JOIN ({EVALUATE_PREDICTIONS}) USING (model_id)
)
"""

COMPARE_TRIAL_METRICS = f"""
SELECT metric, coalesce(max(x) FILTER (model_id = 'exp01'), 0) AS baseline,
       coalesce(max(x) FILTER (model_id = 'exp02'), 0) AS challenger
FROM (SELECT unnest({_COMPARED_METRICS}) AS metric)
LEFT JOIN {unpivot(f"({EVALUATE_PREDICTIONS})", _COMPARED_METRICS)} ON column_name = metric
GROUP BY metric
"""

MODEL_TRADEOFFS = f"""
WITH trials AS ({EVALUATE_PREDICTIONS})
SELECT trial.model_id, trial.recall - coalesce(base.recall, 0) AS recall_change,
       trial.precision - coalesce(base.precision, 0) AS precision_change,
       trial.false_positives - coalesce(base.false_positives, 0) AS false_positive_change,
       trial.false_negatives - coalesce(base.false_negatives, 0) AS false_negative_change,
       recall_change > 0 AS recall_improved, precision_change < 0 AS precision_decreased,
       if(false_positive_change < 200, 'acceptable', 'marginal') AS verdict
FROM trials AS trial LEFT JOIN trials AS base ON base.model_id = 'exp01'
WHERE trial.model_id <> 'exp01'
"""
