"""DuckDB reference query for the topic delivery audit."""

from ledgerhawk.jobs.shared_sql import IS_FIRST_ARRIVAL, MESSAGES

AUDIT_TOPIC_DELIVERY = f"""
SELECT partition_id, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS gaps, count(*) FILTER (NOT is_object) AS broken,
       count(*) FILTER (NOT is_first) AS resent,
       count(*) FILTER (event_time < latest) AS out_of_order
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order - 1 AS skipped,
           max(event_time) OVER in_order AS latest, {IS_FIRST_ARRIVAL} AS is_first
    FROM {MESSAGES}
    WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
)
GROUP BY partition_id
"""
