"""Stateful streaming writers for first-arrival deduplication and running counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, max_by, struct

from ledgerhawk.operators.alerts import first_arrival_store
from ledgerhawk.plans.materialize import cached
from ledgerhawk.schema import ARRIVAL_ORDER, MESSAGE_KEY
from ledgerhawk.sources.stores import KeyedStore
from ledgerhawk.streaming.runner import LARGE_STATE_CONF, SMALL_STATE_CONF, StreamJob


def write_first_arrivals(
    job: StreamJob, table: str, messages_df: DataFrame, keep: str
) -> DataFrame:
    """Deduplicate a stream by ``transaction_id`` and write each first arrival to a table.

    Only messages whose ``keep`` column is true are considered, and those with a null id are not
    deduplicated. The ``written`` counter is the number of rows each micro-batch stored.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. Instead, the state
    holds only the earliest arrival of each id: full messages bypass the state store and are joined
    to its output to select the rows to write. If a lagging partition later delivers an earlier
    duplicate, it is also written and supersedes the stored row.
    """
    has_id = col("transaction_id").isNotNull()
    first_arrivals_df = (
        messages_df.filter(col(keep) & has_id)
        .groupBy("transaction_id")
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"))
        .select("first.*", lit(True).alias("is_first"))
    )
    store = first_arrival_store(job.output / table, messages_df.drop(keep).schema)

    def process_batch(batch_df: DataFrame, batch_key: str) -> dict[str, int]:
        with cached(batch_df):
            received_df = batch_df.filter(col("is_first").isNull()).drop("is_first")
            first_keys_df = batch_df.filter("is_first").select(*MESSAGE_KEY, "is_first")
            flagged_df = received_df.filter(keep).join(
                first_keys_df, list(MESSAGE_KEY), "left"
            )
            store.append(flagged_df.filter(col("is_first") | ~has_id), batch_key)
            return {
                "received": received_df.count(),
                "written": store.read_delivery(batch_key).count(),
            }

    job.for_each_batch(
        messages_df.unionByName(first_arrivals_df, allowMissingColumns=True),
        process_batch,
        LARGE_STATE_CONF,
    )
    return store.read()


def upsert_counts(
    job: StreamJob, table: str, counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into a table that holds the latest values for each key.

    There is no watermark, so late rows are always counted. The state has one row per key. Keys
    are expected to be time periods, so the state does not grow with input volume.
    """
    timestamped_df = counts_df.withColumn("updated_at", current_timestamp())
    store = KeyedStore(
        job.output / table,
        timestamped_df.schema,
        key=keys,
        wins=lambda values: max_by(values, "updated_at"),
    )
    job.for_each_batch(timestamped_df, store.append, SMALL_STATE_CONF)
    return store.read().drop("updated_at")
