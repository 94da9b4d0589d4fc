"""DuckDB SQL for the expected output of the pattern jobs once they have caught up."""

from ledgerhawk.jobs.shared_sql import MESSAGES

STREAM_TRANSFER_CASHOUT = f"""
WITH punctual AS (
    SELECT *, epoch_us(event_time) AS micros FROM {MESSAGES}
    WHERE amount > 0 AND abs(epoch_us(event_time) - epoch_us(broker_time)) <= 10000000
)
SELECT paid.partition_id AS transfer_partition, paid.msg_offset AS transfer_offset,
       cashed.partition_id AS cashout_partition, cashed.msg_offset AS cashout_offset,
       paid.nameDest AS account, paid.amount, cashed.micros - paid.micros AS gap_micros
FROM punctual AS paid JOIN punctual AS cashed
    ON cashed.nameOrig = paid.nameDest AND cashed.amount = paid.amount
WHERE paid.type = 'TRANSFER' AND cashed.type = 'CASH_OUT' AND paid.nameDest <> ''
    AND cashed.micros - paid.micros BETWEEN 0 AND 60000000
"""
