"""DuckDB reference queries for the monitoring jobs."""

from ledgerhawk.jobs.monitoring import LATENCY_BOUNDS
from ledgerhawk.jobs.shared_sql import (
    DECIMAL_PATTERN,
    VALID_LEDGER,
    VALID_MESSAGES,
    unpivot,
    expand_template,
    histogram,
    period_start,
    safe_divide,
)
from ledgerhawk.schema import MODEL_FEATURES

_LOG_TIME_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
_DURATION_COLUMNS = ("process_ms", "trigger_ms", "predict_ms")

_PREDICTION_LOG = f"""(
    SELECT prediction,
           CASE WHEN regexp_full_match(logged_at, '{_LOG_TIME_PATTERN}')
                THEN try_cast(logged_at || 'Z' AS TIMESTAMPTZ) END AS logged_time,
           CASE WHEN regexp_full_match(confidence, ' *{DECIMAL_PATTERN} *')
                 AND isfinite(try_cast(confidence AS DOUBLE))
                THEN try_cast(confidence AS DOUBLE) END AS confidence
    FROM prediction_log
)"""

_BATCHES = f"""(
    SELECT DISTINCT * REPLACE ({expand_template("if(isfinite(@), @, NULL) AS @", _DURATION_COLUMNS)})
    FROM batch_metrics
)"""


def _rate_per_second(row_count: str, start: str, end: str) -> str:
    return safe_divide(
        row_count, f"greatest(epoch_us({end}) - epoch_us({start}), 0) / 1e6"
    )


PREDICTION_DASHBOARD = f"""
SELECT count(*) AS total_predictions, count(*) FILTER (prediction = 'Fraud') AS fraud_predictions,
       count(*) FILTER (prediction = 'Legitimate') AS legitimate_predictions,
       avg(confidence) AS mean_confidence,
       {safe_divide("100 * fraud_predictions", "total_predictions")} AS fraud_rate_pct
FROM {_PREDICTION_LOG}
"""

PREDICTION_TREND = f"""
SELECT logged_time, count(*) AS predictions FROM {_PREDICTION_LOG} WHERE logged_time IS NOT NULL GROUP BY ALL
"""

CONFIDENCE_HISTOGRAM = f"""
SELECT bin, lower_edge, upper_edge, n_rows AS predictions
FROM {histogram(f"(SELECT 0 AS series, confidence AS x FROM {_PREDICTION_LOG})", 10)}
"""

REQUEST_LATENCY_HISTOGRAM = f"""
WITH latencies AS (SELECT latency_seconds AS x FROM score_requests WHERE isfinite(latency_seconds))
SELECT upper_bound, (SELECT count(*) FROM latencies WHERE x <= upper_bound::DOUBLE) AS requests,
       (SELECT count(*) FROM latencies) AS total_requests,
       (SELECT coalesce(sum(x), 0) FROM latencies) AS total_seconds
FROM (SELECT unnest([{expand_template("'@'", LATENCY_BOUNDS)}, '+Inf']) AS upper_bound)
"""

LATENCY_SERIES = f"""
SELECT {period_start("finished_at", 60)} AS minute_start, count(*) AS batches,
       count(DISTINCT run_id) AS active_runs,
       avg(trigger_ms) AS mean_batch_ms, max(trigger_ms) AS max_batch_ms,
       avg(predict_ms) AS mean_predict_ms, max(predict_ms) AS max_predict_ms
FROM {_BATCHES} GROUP BY ALL
"""

BATCH_PROGRESS = f"""
SELECT run_id, batch_id, row_number() OVER run AS batch_no, input_rows, process_ms, trigger_ms,
       (sum(input_rows) OVER run)::BIGINT AS cumulative_rows,
       {_rate_per_second("cumulative_rows", "run_started_at", "finished_at")} AS rows_per_second
FROM (SELECT DISTINCT * FROM batch_metrics) WINDOW run AS (PARTITION BY run_id ORDER BY batch_id)
"""

BATCH_REPORT = f"""
SELECT run_id, count(*) AS total_batches, sum(input_rows)::BIGINT AS total_rows,
       avg(input_rows) AS avg_rows_per_batch, coalesce(avg(process_ms), 0) AS avg_process_ms,
       coalesce(avg(trigger_ms), 0) AS avg_trigger_ms,
       {_rate_per_second("total_rows", "min(run_started_at)", "max(finished_at)")}
           AS throughput_rows_sec,
       coalesce(sum(alerts_written), 0)::BIGINT AS alerts_written,
       coalesce(sum(error_count), 0)::BIGINT AS error_count
FROM {_BATCHES} GROUP BY run_id
"""

CONSUMER_LAG = """
SELECT group_id, polled_at, count(*) AS n_partitions,
       count(*) FILTER (end_offset > next_offset) AS lagging_partitions,
       sum(if(end_offset > next_offset, end_offset - next_offset, 0))::BIGINT AS total_lag
FROM (SELECT DISTINCT * FROM consumer_offsets) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH both_sides AS (
    SELECT column_name AS feature, x, false AS is_live FROM {unpivot(VALID_LEDGER, MODEL_FEATURES)}
    UNION ALL
    SELECT column_name, x, true FROM {unpivot(VALID_MESSAGES, MODEL_FEATURES)}
), deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: xs[1 + (len(xs) - 1) * k // 10]) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM both_sides WHERE NOT is_live GROUP BY ALL)
), counts AS (
    SELECT feature, len(list_filter(edges, lambda edge: edge < x)) AS bin,
           count(*) FILTER (NOT is_live) AS trained, count(*) FILTER (is_live) AS live
    FROM both_sides JOIN deciles USING (feature) GROUP BY feature, bin
), shares AS (
    SELECT *, (trained + 0.5) / sum(trained + 0.5) OVER (PARTITION BY feature) AS p,
           (live + 0.5) / sum(live + 0.5) OVER (PARTITION BY feature) AS q
    FROM counts
)
SELECT feature, sum(trained)::BIGINT AS trained_rows, sum(live)::BIGINT AS live_rows,
       if(live_rows > 0, sum((q - p) * ln(q / p)), NULL) AS stability_index,
       CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'shifting'
            WHEN stability_index >= 0.25 THEN 'drifted' END AS verdict
FROM shares GROUP BY feature
"""

EXECUTIVE_KPIS = f"""
WITH facts AS (
    SELECT logged_time AS instant, 1 AS logged, prediction FROM {_PREDICTION_LOG}
    UNION ALL BY NAME
    SELECT finished_at AS instant, input_rows, trigger_ms, predict_ms FROM {_BATCHES}
), dated AS (SELECT *, strftime(make_timestamp(epoch_us(instant)), '%Y-%m-%d') AS day FROM facts)
SELECT if(grouping(day) = 1, 'all', day) AS period, count(logged) AS transactions,
       count(*) FILTER (prediction = 'Fraud') AS frauds_detected,
       {safe_divide("100 * frauds_detected", "transactions")} AS detection_rate_pct,
       avg(predict_ms) AS mean_predict_ms,
       {safe_divide("1000 * sum(input_rows) FILTER (trigger_ms IS NOT NULL)", "sum(trigger_ms)")}
           AS rows_per_second
FROM dated GROUP BY ROLLUP (day) HAVING period IS NOT NULL
"""
