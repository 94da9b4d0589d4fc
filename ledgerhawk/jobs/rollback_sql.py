"""DuckDB reference query for a rollback from the production model to the legacy model."""

from ledgerhawk.jobs.shared_sql import (
    IS_FIRST_ARRIVAL,
    SEVERITY,
    VALID_MESSAGES,
    scored,
)


def _model_alerts_query(model_id: str) -> str:
    return f"""(
        SELECT *, {SEVERITY} AS severity,
               coalesce('id ' || transaction_id, partition_id || '@' || msg_offset) AS identity
        FROM {scored(VALID_MESSAGES, f"model_id = '{model_id}'")}
        WHERE anomaly_score < 0 QUALIFY {IS_FIRST_ARRIVAL}
    )"""


ROLLBACK_AND_RESCORE = f"""
SELECT coalesce(later.partition_id, earlier.partition_id) AS partition_id,
       coalesce(later.msg_offset, earlier.msg_offset) AS msg_offset,
       coalesce(later.transaction_id, earlier.transaction_id, 'unknown') AS transaction_id,
       CASE WHEN earlier.severity IS NULL THEN 'raised'
            WHEN later.severity IS NULL THEN 'withdrawn' ELSE 'kept' END AS outcome,
       earlier.anomaly_score AS old_score, later.anomaly_score AS new_score,
       earlier.severity AS old_severity, later.severity AS new_severity
FROM {_model_alerts_query("optimized")} AS earlier FULL JOIN {_model_alerts_query("legacy")} AS later USING (identity)
"""
