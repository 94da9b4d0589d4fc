"""Audit of the payment topic for missing and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    try_add,
    unix_micros,
)

from ledgerhawk.functions.numbers import zero_if_null
from ledgerhawk.operators.messages import decode
from ledgerhawk.operators.running import RunningAggregate, with_running
from ledgerhawk.plans.materialize import stage
from ledgerhawk.schema import ARRIVAL_ORDER, MESSAGE_KEY
from ledgerhawk.sources.tables import read_table


def audit_topic_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery errors in each partition of the stored topic.

    Reports missing offsets and the ``gaps`` they form, malformed payloads (``broken``), duplicates
    of an id seen earlier in any partition (``resent``), and messages sent before one at a lower
    offset (``out_of_order``). No single task reads an entire topic partition.
    """
    messages = read_table(spark, data_dir, "txn_messages", spread=True)
    decoded = decode(messages, ["transaction_id", "timestamp"])
    sent_micros = unix_micros("event_time").alias("sent")
    staged = stage(
        decoded.select(*ARRIVAL_ORDER, "is_object", "transaction_id", sent_micros)
    )

    next_offsets = staged.select(
        "partition_id", try_add("msg_offset", lit(1)).alias("msg_offset")
    )
    run_starts = staged.select(*MESSAGE_KEY).join(
        next_offsets, list(MESSAGE_KEY), "left_anti"
    )

    by_txn_id = staged.filter(col("transaction_id").isNotNull()).groupBy(
        "transaction_id"
    )
    first_arrivals = by_txn_id.agg(F.min(struct(*ARRIVAL_ORDER)).alias("first")).select(
        "first.*"
    )

    event_times = staged.select(*MESSAGE_KEY, "sent").dropna()
    event_times = with_running(
        event_times,
        ["partition_id"],
        "msg_offset",
        {"latest": RunningAggregate.max("sent")},
    )

    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    totals = staged.groupBy("partition_id").agg(
        count("*").alias("messages"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (max_offset - min_offset + 1 - count("*")).alias("missing_offsets"),
        count_if(~col("is_object")).alias("broken"),
        count("transaction_id").alias("with_id"),
    )
    dfs_by_metric = {
        "runs": run_starts,
        "originals": first_arrivals,
        "late": event_times.filter("sent < latest"),
    }
    for name, df in dfs_by_metric.items():
        counts = df.groupBy("partition_id").agg(count("*").alias(name))
        totals = totals.join(counts, "partition_id", "left")
    return totals.select(
        "partition_id",
        "messages",
        "first_offset",
        "last_offset",
        "missing_offsets",
        (col("runs") - 1).alias("gaps"),
        "broken",
        (col("with_id") - zero_if_null("originals")).alias("resent"),
        zero_if_null("late").alias("out_of_order"),
    )
