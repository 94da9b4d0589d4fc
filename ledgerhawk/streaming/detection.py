"""Streaming anomaly detection that reads, decodes and scores each message once for all sinks."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    from_json,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from ledgerhawk.functions import payments
from ledgerhawk.functions.numbers import total
from ledgerhawk.models.anomaly import AnomalyModel
from ledgerhawk.models.tasks.sifting import (
    ARRIVAL_COLUMNS,
    COUNTER_COLUMNS,
    pass_first_arrival,
    score_and_sift,
)
from ledgerhawk.operators.alerts import first_arrival_store, build_message_alerts
from ledgerhawk.operators.messages import decode
from ledgerhawk.plans.materialize import cached
from ledgerhawk.schema import (
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    MONETARY_FIELDS,
    NUMERIC_FEATURES,
    to_ddl,
)
from ledgerhawk.sources.documents import DocumentCollection
from ledgerhawk.streaming.positions import OffsetLog
from ledgerhawk.streaming.runner import LARGE_STATE_CONF, StreamJob

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 15
_ALERTS_PER_FILE = 1_000_000

_PREVIEW_SCHEMA = (
    "batch string, place int, partition_id bigint, msg_offset bigint, transaction_id string, "
    "type string, amount double, prediction int, anomaly_score double, batch_rows bigint, "
    "rows_not_shown bigint"
)
_LOGGED_COLUMNS = ("transaction_id", "type", "amount", "prediction", "anomaly_score")


class PreviewLog:
    """Logs the earliest scored payments of each micro-batch and appends them to ``previews``."""

    def __init__(self, job: StreamJob, n_rows: int = PREVIEW_ROWS):
        self.n_rows = n_rows
        self.log = job.delivery_log("previews", StructType.fromDDL(_PREVIEW_SCHEMA))

    def earliest(self, batch_df: DataFrame) -> DataFrame:
        """Return the first ``n_rows`` rows of a batch in arrival order."""
        return batch_df.orderBy(*ARRIVAL_ORDER).limit(self.n_rows)

    def show(self, preview_df: DataFrame, batch_rows: int, batch_key: str) -> None:
        """Write and log the scored preview of a batch containing ``batch_rows`` payments."""
        rows_not_shown = max(batch_rows - self.n_rows, 0)
        preview_columns = {
            "batch": lit(batch_key),
            "place": row_number().over(Window.orderBy(*ARRIVAL_ORDER)),
            "prediction": payments.prediction(),
            "batch_rows": lit(batch_rows).cast("bigint"),
            "rows_not_shown": lit(rows_not_shown).cast("bigint"),
        }
        self.log.append(preview_df.withColumns(preview_columns), batch_key)
        if logger.isEnabledFor(logging.INFO):
            display_df = (
                self.log.read_delivery(batch_key)
                .orderBy("place")
                .select(*_LOGGED_COLUMNS)
            )
            text = display_df.toPandas().to_string(index=False)
            logger.info(
                "batch %s, %d more not shown:\n%s", batch_key, rows_not_shown, text
            )


@dataclass(frozen=True)
class DetectionPipeline:
    """Scores a job's stream and writes to the ``alerts`` store and any optional sinks.

    A batch's counters and inference time are logged before the batch is committed, so the progress
    log is as complete as the store. Inference time is summed over the batch's tasks.
    """

    job: StreamJob
    model: AnomalyModel
    mirror: DocumentCollection | None = None
    previews: PreviewLog | None = None
    positions: OffsetLog | None = None

    def run(self, publish: Callable[[], None] | None = None) -> DataFrame:
        """Run the stream, calling ``publish`` whenever the totals change, and return the alerts."""
        results_df = _deduplicate_alerts(self._findings())
        is_alert = col("kind") == "alert"
        store = first_arrival_store(
            self.job.output / "alerts", build_message_alerts(results_df).schema
        )
        store.on_failure = self.job.progress.count_failed_attempt
        agg_exprs = [
            *(total(name).alias(name) for name in COUNTER_COLUMNS),
            count_if(is_alert & col("is_new")).alias("written"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        ]

        def process_batch(batch_df: DataFrame, batch_key: str) -> dict[str, int]:
            with cached(batch_df):
                partition_stats = (
                    batch_df.groupBy("partition_id").agg(*agg_exprs).collect()
                )
                counts = {
                    name: sum(row[name] for row in partition_stats)
                    for name in (*COUNTER_COLUMNS, "written")
                }
                alerts_df = build_message_alerts(batch_df.filter(is_alert))
                store.append(
                    alerts_df.coalesce(counts["alerts"] // _ALERTS_PER_FILE + 1),
                    batch_key,
                )
                if self.previews:
                    preview_df = self.previews.earliest(
                        batch_df.filter(col("kind") == "shown")
                    )
                    self.previews.show(preview_df, counts["scored"], batch_key)
            if self.mirror:
                document_id = coalesce("transaction_id", concat_ws("@", *MESSAGE_KEY))
                self.mirror.upsert(store.read_delivery(batch_key), document_id)
            if self.positions:
                self.positions.poll(batch_key, partition_stats)
            if not counts["scored"]:
                del counts["predict_micros"]
            rejected_count = counts["received"] - counts["scored"]
            return {
                **counts,
                "rejected": rejected_count,
                "scoring_batches": min(counts["scored"], 1),
            }

        self.job.for_each_batch(results_df, process_batch, LARGE_STATE_CONF, publish)
        return store.read()

    def _findings(self) -> DataFrame:
        """Build the stream of alert, preview and counter rows; see ``score_and_sift``."""
        decoded_df = decode(
            self.job.messages(),
            ["transaction_id", "timestamp", "type", *NUMERIC_FEATURES],
        )
        first_feature, *other_features = self.model.scaler.features
        sent_micros = unix_micros("event_time").alias("sent")
        messages_df = decoded_df.withColumns(payments.type_flags()).select(
            unix_micros("broker_time").alias("arrived"),
            *MESSAGE_KEY,
            struct("transaction_id", sent_micros, "type", *MONETARY_FIELDS).alias(
                "payment"
            ),
            struct(
                when(payments.is_valid(), col(first_feature)), *other_features
            ).alias("features"),
        )
        passthrough_ddl = messages_df.drop("features").schema.toNullable().toDDL()
        scoring_ddl = to_ddl(
            {
                "anomaly_score": "double",
                **dict.fromkeys(COUNTER_COLUMNS, "bigint"),
                "kind": "string",
            }
        )
        scorer = self.model.forest.batch_scorer
        score_offset = self.model.score_offset
        score_partition = partial(
            score_and_sift,
            scorer,
            score_offset,
            self.previews.n_rows if self.previews else 0,
        )
        return messages_df.mapInArrow(
            score_partition, f"{passthrough_ddl}, {scoring_ddl}"
        )


def _deduplicate_alerts(results_df: DataFrame) -> DataFrame:
    """Keep the first alert per transaction, storing only its id and arrival order in state.

    If a lagging partition later delivers an earlier alert, it is also emitted, with ``is_new``
    false, and supersedes the stored one. A streaming aggregation would need full alerts in state.
    """
    content_schema = results_df.drop(*ARRIVAL_COLUMNS).schema
    alerted_id = when(col("kind") == "alert", col("payment.transaction_id"))
    serialized_df = results_df.select(
        alerted_id.alias("alerted_id"),
        when(alerted_id.isNull(), spark_partition_id()).alias("spread"),
        *ARRIVAL_COLUMNS,
        lit(True).alias("is_new"),
        # Serialize the other columns to JSON so the pandas round trip preserves nulls and precision.
        to_json(struct(*content_schema.names)).alias("content"),
    )
    state_schema = to_ddl(dict.fromkeys(ARRIVAL_COLUMNS, "bigint"))
    deduped_df = serialized_df.groupBy("alerted_id", "spread").applyInPandasWithState(
        pass_first_arrival, serialized_df.schema, state_schema, "update", "NoTimeout"
    )
    parsed_df = deduped_df.select(
        *ARRIVAL_COLUMNS, "is_new", inline(array(from_json("content", content_schema)))
    )
    timestamp_columns = {
        "broker_time": timestamp_micros("arrived"),
        "event_time": timestamp_micros("sent"),
    }
    return (
        parsed_df.select("*", "payment.*")
        .withColumns(timestamp_columns)
        .drop("payment", "arrived", "sent")
    )
