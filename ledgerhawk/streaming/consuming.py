"""Streaming jobs that archive, log, deduplicate and redeliver messages without scoring them."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    min_by,
    when,
)
from pyspark.sql.types import StructType

from ledgerhawk.functions.json_text import to_json_object
from ledgerhawk.functions.payments import format_log_line
from ledgerhawk.operators.messages import decode
from ledgerhawk.operators.telemetry import get_latest_offsets
from ledgerhawk.plans.materialize import cached, pin
from ledgerhawk.schema import ACCOUNT_FIELDS, LABEL, MESSAGE_FIELDS, MESSAGE_KEY
from ledgerhawk.sources.stores import KeyedStore
from ledgerhawk.sources.tables import read_table
from ledgerhawk.streaming.positions import OffsetLog
from ledgerhawk.streaming.runner import StreamJob, StreamOptions
from ledgerhawk.streaming.state import write_first_arrivals

_DELIVERY_SCHEMA = (
    "group_id string, partition_id bigint, msg_offset bigint, transaction_id string"
)
_MIN_OFFSET = -(2**63)


def archive_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append each raw message to the ``messages`` table, exactly once across restarts.

    ``run_no`` is the 1-based number of the job run that wrote the row.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    run_no = 1 + len((job.output / "runs").child_names("*.json"))
    job.output.report(f"runs/{run_no}", {"run_no": run_no, **asdict(options)})
    return job.append("messages", job.messages().withColumn("run_no", lit(run_no)))


def consume_message_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pretty: bool = False,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Write a human-readable log of the topic to the ``lines`` table.

    Each JSON object is formatted as one aligned line, or as indented JSON if ``pretty`` is set.
    Other payloads are skipped. ``counts`` reports the number of consumed and skipped messages.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    if pretty:
        fields = MESSAGE_FIELDS
        formatted = to_json_object(*MESSAGE_FIELDS, indented=True)
    else:
        fields = ("type", "amount", LABEL, *ACCOUNT_FIELDS)
        formatted = format_log_line()
    line_col = when(col("is_object"), formatted).alias("line")
    lines = decode(job.messages(), fields).select(*MESSAGE_KEY, line_col)
    line_log = job.delivery_log("lines", lines.schema)

    def process_batch(batch_df: DataFrame, delivery_id: str) -> dict[str, int]:
        with cached(batch_df):
            line_log.append(batch_df.dropna(subset="line"), delivery_id)
            received, consumed = batch_df.agg(count("*"), count("line")).first()
        return {
            "received": received,
            "consumed": consumed,
            "skipped": received - consumed,
        }

    job.for_each_batch(
        lines, process_batch, publish=job.counts_report("consumed", "skipped")
    )
    return line_log.read()


def stream_source_lag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group_id: str = "ledgerhawk",
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Consume the topic and log the consumer lag per partition after each batch.

    Offsets are logged to ``consumer_offsets`` under ``group_id``; ``lag`` reports the latest totals.
    Returns each partition's lag at the start, after the first batch and at the end.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    offset_log = OffsetLog(job, group_id)

    def process_batch(batch_df: DataFrame, delivery_id: str) -> dict[str, int]:
        agg_exprs = count("*").alias("received"), (F.max("msg_offset") + 1).alias(
            "next_offset"
        )
        partition_stats = batch_df.groupBy("partition_id").agg(*agg_exprs).collect()
        offset_log.poll(delivery_id, partition_stats)
        return {"received": sum(row.received for row in partition_stats)}

    job.for_each_batch(job.messages().select(*MESSAGE_KEY), process_batch)
    lag = col("end_offset") - col("next_offset")
    return (
        offset_log.polls.read()
        .groupBy("partition_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("consumed", "end_offset", "next_offset")
            ),
            min_by(lag, "poll_no").alias("start_lag"),
            F.max(when(col("poll_no") == 1, lag)).alias("first_batch_lag"),
            max_by(lag, "poll_no").alias("final_lag"),
            count("*").alias("polls"),
        )
    )


def stream_dedup_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate messages by transaction ID so that downstream jobs do not process resends.

    The ``payments`` table holds the first message received for each ID, no matter how late its
    duplicates arrive. Messages without an ID are not deduplicated.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    fields = ["transaction_id", "type", "amount"]
    decoded = decode(job.messages(), fields).drop("payload")
    return write_first_arrivals(job, "payments", decoded, keep="is_object")


def consumer_group_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Resume message delivery for each consumer group from its last recorded offsets.

    The topic is read once for all groups, and only unread messages are decoded. After each batch
    is written to ``deliveries``, the groups' new offsets are committed to ``positions``, so messages
    are not redelivered even if the job restarts without its checkpoint.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    key_cols = ["group_id", "partition_id"]
    polled_offsets = get_latest_offsets(read_table(spark, data_dir, "consumer_offsets"))
    offset_store = KeyedStore(
        job.output / "positions",
        polled_offsets.schema,
        key=key_cols,
        wins=lambda record: max_by(record, "next_offset"),
    )
    all_offsets = polled_offsets.unionByName(offset_store.read())
    start_offsets = pin(
        all_offsets.groupBy(*key_cols).agg(F.max("next_offset").alias("next_offset"))
    )
    messages = job.messages()
    delivery_log = job.delivery_log("deliveries", StructType.fromDDL(_DELIVERY_SCHEMA))

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        with cached(batch_df):
            delivery_log.append(
                _get_unread_messages(batch_df, start_offsets), delivery_id
            )
        delivered = delivery_log.read_delivery(delivery_id).groupBy(*key_cols)
        offset_store.append(
            delivered.agg((F.max("msg_offset") + 1).alias("next_offset")), delivery_id
        )

    job.for_each_batch(messages, process_batch)
    return delivery_log.read()


def _get_unread_messages(batch_df: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return one row per message for each consumer group that has not yet read it.

    If a group has no offset for a partition, all messages in that partition count as unread.
    """
    partition_ids = batch_df.agg(collect_set("partition_id")).first()[0]
    partition_id_col = explode(lit(partition_ids).cast("array<bigint>"))
    group_offsets = (
        start_offsets.select("group_id")
        .distinct()
        .withColumn("partition_id", partition_id_col)
        .join(start_offsets, ["group_id", "partition_id"], "left")
        .withColumn("next_offset", coalesce("next_offset", lit(_MIN_OFFSET)))
    )
    is_unread = col("msg_offset") >= col("next_offset")
    min_offsets = pin(
        group_offsets.groupBy("partition_id").agg(
            F.min("next_offset").alias("next_offset")
        )
    )
    unread = (
        batch_df.join(min_offsets, "partition_id").filter(is_unread).drop("next_offset")
    )
    decoded = decode(unread, ["transaction_id"]).select(*MESSAGE_KEY, "transaction_id")
    return decoded.join(pin(group_offsets), "partition_id").filter(is_unread)
