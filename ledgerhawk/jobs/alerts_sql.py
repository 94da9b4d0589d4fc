"""DuckDB reference queries for the alert jobs. Run timestamps are excluded."""

from ledgerhawk.jobs.shared_sql import MONEY_FIELDS, SCORED_PAYMENTS, SEVERITY

GRADED_ALERTS = f"""
SELECT model_id, row_id, type, {MONEY_FIELDS}, 1 AS prediction, anomaly_score,
       {SEVERITY} AS severity
FROM {SCORED_PAYMENTS} WHERE anomaly_score < 0
"""

MERGE_ALERT_DELIVERY = """
SELECT * FROM fraud_alerts
QUALIFY transaction_id IS NULL OR transaction_id = 'unknown' OR row_number() OVER (
    PARTITION BY transaction_id ORDER BY detection_time DESC, alert_id DESC) = 1
"""

ALERTS_BY_SEVERITY = """
SELECT severity, alerts, 100 * alerts / sum(alerts) OVER () AS share_pct,
       (sum(alerts) OVER ())::BIGINT AS total_alerts,
       (sum(if(severity = 'HIGH', alerts, 0)) OVER ())::BIGINT AS high_risk_alerts
FROM (SELECT severity, count(*) AS alerts FROM fraud_alerts WHERE prediction = 1 GROUP BY severity)
"""

ALERTS_BY_TYPE = """
SELECT type, count(*) AS alerts, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM fraud_alerts WHERE prediction = 1 GROUP BY type
"""

ALERT_DETECTION_DELAY = """
SELECT severity, count(*) AS alerts, quantile_cont(delay, 0.5) AS median_seconds,
       quantile_cont(delay, 0.95) AS p95_seconds, quantile_cont(delay, 0.99) AS p99_seconds,
       max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(detection_time) - epoch_us(event_time)) / 1e6 AS delay FROM fraud_alerts)
WHERE prediction = 1 AND delay IS NOT NULL GROUP BY severity
"""
