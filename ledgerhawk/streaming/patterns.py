"""Streaming detection of fraud patterns that span multiple messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    unix_seconds,
    when,
)

from ledgerhawk.functions.times import MICROS_PER_SECOND, micros_between
from ledgerhawk.location import Location
from ledgerhawk.operators.messages import decode, may_contain_word
from ledgerhawk.plans.materialize import cached
from ledgerhawk.schema import MESSAGE_KEY
from ledgerhawk.streaming.runner import StreamJob, StreamOptions

# A message whose event time and broker time differ by more than this is too late or invalid.
MAX_CLOCK_SKEW_SECONDS = 10

# Pending legs are partitioned into periods of this many times the maximum gap within a pair.
_GAPS_PER_PERIOD = 15


def stream_transfer_cashout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_seconds: int = 60,
    grace_seconds: int = 86_400,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Detect transfers whose recipient cashes out the exact amount within ``within_seconds``.

    Matches are written to the ``pairs`` table regardless of arrival order or lag between topic
    partitions. Messages are buffered in the ``waiting`` table, partitioned by period, and a batch
    reads only the periods it overlaps. A period is evicted once every topic partition has passed
    it by ``grace_seconds``, which allows for partitions that have not been seen yet. Messages that
    arrive after eviction are counted as ``too_late`` in ``counts``.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    messages_df = job.messages()
    pending_store = _PendingLegStore(job.output / "waiting", within_seconds)
    pairs_schema = _match_legs(
        _extract_legs(messages_df).withColumn("is_new", lit(True)), within_seconds
    ).schema
    pairs_table = job.delivery_log("pairs", pairs_schema)

    def process_batch(batch_df: DataFrame, batch_key: str) -> dict[str, int]:
        with cached(batch_df), cached(_extract_legs(batch_df)) as legs_df:
            candidates_df, late_count = pending_store.around(legs_df, batch_key)
            pairs_table.append(_match_legs(candidates_df, within_seconds), batch_key)
            pending_store.add(legs_df, batch_key)
            partition_stats = batch_df.groupBy(col("partition_id").cast("string"))
            partition_stats = partition_stats.agg(
                unix_seconds(F.max("broker_time")), F.count("*")
            ).collect()
        pending_store.forget(
            {partition: broker_time for partition, broker_time, _ in partition_stats},
            grace_seconds,
        )
        return {
            "received": sum(count for _, _, count in partition_stats),
            "too_late": late_count,
        }

    job.for_each_batch(
        messages_df, process_batch, publish=job.counts_report("received", "too_late")
    )
    return pairs_table.read()


class _PendingLegStore:
    """Stores transfers and cash-outs from earlier batches, partitioned by event-time period."""

    def __init__(self, location: Location, within_seconds: int):
        self._folder = location
        self._reach = within_seconds
        self._period = within_seconds * _GAPS_PER_PERIOD
        self._clocks = location / "_clocks" / "latest.json"
        saved_state = self._clocks.read_json() if self._clocks.exists() else {}
        self._reached: dict[str, int] = saved_state.get("reached", {})
        self._first_kept: int | None = saved_state.get("first_kept")

    def around(self, legs_df: DataFrame, batch_key: str) -> tuple[DataFrame, int]:
        """Return new and nearby stored legs, and how many new legs need an evicted period."""
        sent_seconds = unix_seconds("sent_at")
        period_bounds = (
            floor((sent_seconds + shift) / self._period)
            for shift in (-self._reach, self._reach)
        )
        period_ranges = legs_df.groupBy(*period_bounds).count().collect()
        first_retained = self._first_kept
        late_count = sum(
            n
            for first, _, n in period_ranges
            if first_retained is not None and first < first_retained
        )

        period_dirs = {
            f"period={period}"
            for first, last, _ in period_ranges
            for period in (first, last)
        }
        paths = [
            str(self._folder / name)
            for name in period_dirs.intersection(self._periods())
        ]
        candidates_df = legs_df.withColumn("is_new", lit(True))
        if paths:
            # A replayed batch may have stored its legs already, and later batches then see duplicates.
            stored_df = legs_df.sparkSession.read.parquet(*paths).filter(
                col("delivery") != batch_key
            )
            stored_df = (
                stored_df.drop("delivery").distinct().withColumn("is_new", lit(False))
            )
            candidates_df = candidates_df.unionByName(stored_df)
        return candidates_df, late_count

    def add(self, legs_df: DataFrame, batch_key: str) -> None:
        """Append a batch's legs, partitioned by period."""
        period = floor(unix_seconds("sent_at") / self._period)
        output_df = legs_df.withColumns({"delivery": lit(batch_key), "period": period})
        writer = output_df.hint("rebalance", "period").write.mode("append")
        writer.partitionBy("period").parquet(str(self._folder))

    def forget(self, max_broker_times: dict[str, int], grace_seconds: int) -> None:
        """Archive the periods that had expired for every topic partition when this batch started.

        The batch's ``max_broker_times`` are saved afterwards, so a replay still finds its periods.
        """
        if self._reached:
            retention_seconds = grace_seconds + self._reach + MAX_CLOCK_SKEW_SECONDS
            cutoff_period = (
                min(self._reached.values()) - retention_seconds
            ) // self._period
            for name in self._periods():
                if (period := int(name.removeprefix("period="))) < cutoff_period:
                    (self._folder / name).archive()
                    self._first_kept = max(self._first_kept or period, period + 1)
        for partition, broker_time in max_broker_times.items():
            self._reached[partition] = max(
                self._reached.get(partition, broker_time), broker_time
            )
        self._clocks.write_json(
            {"reached": self._reached, "first_kept": self._first_kept}
        )

    def _periods(self) -> list[str]:
        return self._folder.child_names("period=*")


def _extract_legs(messages_df: DataFrame) -> DataFrame:
    """Return on-time transfers and cash-outs with a positive amount and a non-empty account."""
    candidates_df = messages_df.filter(
        may_contain_word("TRANSFER") | may_contain_word("CASH_OUT")
    )
    is_transfer = col("type") == "TRANSFER"
    is_cashout = col("type") == "CASH_OUT"
    account = when(is_transfer, col("nameDest")).when(is_cashout, col("nameOrig"))
    clock_skew_micros = F.abs(micros_between("event_time", "broker_time"))
    return (
        decode(candidates_df, ["type", "amount", "nameOrig", "nameDest", "timestamp"])
        .withColumn("account", account)
        .filter((col("amount") > 0) & (col("account") != ""))
        .filter(clock_skew_micros <= MAX_CLOCK_SKEW_SECONDS * MICROS_PER_SECOND)
        .select(
            *MESSAGE_KEY,
            "type",
            "account",
            "amount",
            col("event_time").alias("sent_at"),
        )
    )


def _match_legs(legs_df: DataFrame, within_seconds: int) -> DataFrame:
    """Join transfers to cash-outs, keeping pairs in which at least one leg has ``is_new`` set."""
    # The time slot is part of the join key. This reduces skew when an account repeatedly moves
    # the same amount, and limits comparisons to messages that are close in time.
    slot = floor(unix_seconds("sent_at") / within_seconds)
    transfers_df = legs_df.filter(col("type") == "TRANSFER")
    transfers_df = transfers_df.withColumn(
        "slot", explode(array(slot, slot + 1))
    ).alias("transfer")
    cashouts_df = (
        legs_df.filter(col("type") == "CASH_OUT")
        .withColumn("slot", slot)
        .alias("cashout")
    )

    transfer_time = col("transfer.sent_at")
    cashout_time = col("cashout.sent_at")
    key_conditions = [
        expr(f"transfer.{key} = cashout.{key}") for key in ("account", "amount", "slot")
    ]
    in_window = cashout_time.between(
        transfer_time, transfer_time + timedelta(seconds=within_seconds)
    )
    is_new = col("transfer.is_new") | col("cashout.is_new")
    return transfers_df.join(cashouts_df, [*key_conditions, in_window, is_new]).select(
        col("transfer.partition_id").alias("transfer_partition"),
        col("transfer.msg_offset").alias("transfer_offset"),
        col("cashout.partition_id").alias("cashout_partition"),
        col("cashout.msg_offset").alias("cashout_offset"),
        "transfer.account",
        "transfer.amount",
        micros_between(transfer_time, cashout_time).alias("gap_micros"),
    )
