"""Jobs that publish ledger rows as JSON messages to Kafka or a JSON Lines directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgerhawk.operators.messages import decode, encode_payload, with_message_metadata
from ledgerhawk.operators.sampling import DEFAULT_SEED, sample_rows
from ledgerhawk.plans.materialize import stage, stage_with_totals
from ledgerhawk.schema import MESSAGE_FIELDS
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_table, table_location
from ledgerhawk.sources.topics import KafkaTopic, write_json_lines


def publish_history_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str | None = None,
    source_name: str | None = None,
) -> DataFrame:
    """Replay the ledger to a topic, for example to test a streaming job on historical data.

    Each row becomes one JSON message with a transaction ID and a send timestamp. Messages are
    written to ``topic`` (``kafka://host:port/name``) if given, otherwise to the ``messages``
    directory. IDs are derived from the row and ``source_name`` (the ledger's URI by default), so
    they are stable across retries, while a modified payment gets a new ID. Returns each published
    payload with its decoded fields.
    """
    ledger = read_table(spark, data_dir, "txn_history", spread=True)
    source_name = source_name or table_location(spark, data_dir, "txn_history").uri
    encoded_df = with_message_metadata(ledger, source_name).select(
        "row_id", encode_payload(MESSAGE_FIELDS)
    )
    messages, totals = stage_with_totals(encoded_df, {"messages": count("*")})
    _publish_messages(messages, totals["messages"], JobOutput(spark, output_dir), topic)
    return decode(messages).select("row_id", "payload", *MESSAGE_FIELDS)


def publish_sample_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str | None = None,
    size: int = 1_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a small, seeded sample of the ledger as a smoke test for consumers.

    Rows are sampled uniformly, including invalid ones. Payloads contain only the payment fields,
    and ``send_no`` numbers the messages in sampling order.
    """
    sample_df = sample_rows(read_table(spark, data_dir, "txn_history"), size, seed)
    messages = stage(
        sample_df.select(col("draw_no").alias("send_no"), "row_id", encode_payload())
    )
    _publish_messages(messages, messages.count(), JobOutput(spark, output_dir), topic)
    return messages


def _publish_messages(
    messages: DataFrame, n_messages: int, output: JobOutput, topic: str | None
) -> None:
    if topic:
        KafkaTopic.parse(topic).send(messages)
    else:
        write_json_lines(messages, output / "messages")
    output.report(
        "sent", {"messages": n_messages, "to": topic or str(output / "messages")}
    )
