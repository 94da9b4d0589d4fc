"""DuckDB reference queries for the counting jobs' output after all input has been processed."""

from ledgerhawk.jobs.shared_sql import (
    MESSAGES,
    OUTCOME_COUNTS,
    OUTCOME_METRICS,
    VALID_MESSAGES,
    period_start,
    safe_divide,
    scored,
)

STREAM_KPIS = f"""
WITH totals AS (
    SELECT (SELECT count(*) FROM txn_messages) AS received, count(*) AS scored,
           count(*) FILTER (anomaly_score < 0) AS alerts,
           (SELECT epoch_us(max(broker_time)) - epoch_us(min(broker_time)) FROM txn_messages) / 1e6
               AS elapsed
    FROM {scored(VALID_MESSAGES)}
)
SELECT received, received - scored AS rejected, scored, alerts, scored - alerts AS normal,
       {safe_divide("100 * alerts", "scored")} AS fraud_rate_pct,
       {safe_divide("scored", "elapsed")} AS rows_per_second
FROM totals
"""

STREAM_MODEL_QUALITY = f"""
SELECT *, {OUTCOME_METRICS}
FROM (SELECT {period_start("broker_time", 3600)} AS hour_start, {OUTCOME_COUNTS}
      FROM {scored(VALID_MESSAGES)} WHERE isFraud IN (0, 1) GROUP BY ALL)
"""

STREAM_THROUGHPUT = f"""
SELECT *, (sum(messages) OVER (ORDER BY minute_start))::BIGINT AS total_messages
FROM (SELECT {period_start("broker_time", 60)} AS minute_start, count(*) AS messages
      FROM txn_messages GROUP BY ALL)
"""

STREAM_VELOCITY = f"""
WITH windows AS (
    SELECT window_end, count(*) AS messages, count(*) / 60 AS rows_per_second
    FROM (SELECT {period_start("event_time", 5)} + to_seconds(unnest(range(5, 65, 5))) AS window_end
          FROM {MESSAGES} WHERE event_time IS NOT NULL)
    GROUP BY window_end
)
SELECT *, avg(rows_per_second) OVER () AS mean_rate, max(rows_per_second) OVER () AS max_rate
FROM windows
"""

# A watermarked count includes all on-time messages in its window and may include late ones.
MESSAGE_BOUNDS_PER_MINUTE = f"""
SELECT {period_start("event_time", 60)} AS minute_start,
       count(*) FILTER (newest IS NULL OR event_time > newest - INTERVAL 10 SECONDS) AS punctual,
       count(*) AS messages
FROM (SELECT event_time,
             max(event_time) OVER (ORDER BY broker_time, partition_id, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM {MESSAGES} WHERE event_time IS NOT NULL)
GROUP BY ALL
"""

ALERTS_OVER_TIME = f"""
SELECT grain, {period_start("detection_time", "length")} AS period_start, count(*) AS alerts
FROM (SELECT detection_time, unnest(['minute', 'hour', 'day']) AS grain,
             unnest([60, 3600, 86400]) AS length
      FROM fraud_alerts WHERE prediction = 1)
GROUP BY ALL
"""
