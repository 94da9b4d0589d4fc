"""DuckDB reference queries for the consumer jobs' output after all input has been processed."""

from ledgerhawk.jobs.shared_sql import IS_FIRST_ARRIVAL, MESSAGES

CONSUME_MESSAGE_LINES = f"""
SELECT partition_id, msg_offset,
       '[' || repeat(' ', 10 - length(shown_type)) || shown_type
       || '] amount=' || printf('%12.2f', coalesce(amount, 0))
       || '  fraud=' || coalesce(isFraud::VARCHAR, '?')
       || '  ' || coalesce(nameOrig, '?') || ' → ' || coalesce(nameDest, '?') AS line
FROM (SELECT *, coalesce(type, 'UNKNOWN') AS shown_type FROM {MESSAGES}) WHERE is_object
"""

STREAM_DEDUP_IDS = f"""
SELECT partition_id, msg_offset, broker_time, transaction_id, type, amount
FROM {MESSAGES} WHERE is_object QUALIFY {IS_FIRST_ARRIVAL}
"""

CONSUMER_GROUP_RESUME = f"""
WITH positions AS (
    SELECT group_id, partition_id, arg_max(next_offset, polled_at) AS next_offset
    FROM consumer_offsets WHERE next_offset IS NOT NULL GROUP BY ALL
), offered AS (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM consumer_offsets)) AS group_id
    FROM {MESSAGES}
)
SELECT group_id, partition_id, msg_offset, transaction_id
FROM offered LEFT JOIN positions USING (group_id, partition_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset
"""
