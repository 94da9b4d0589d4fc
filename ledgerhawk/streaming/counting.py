"""Streaming aggregations that compute counts and rates for the dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    window,
)

from ledgerhawk.functions.numbers import zero_if_null, percent
from ledgerhawk.functions.payments import (
    is_labelled,
    is_predicted_fraud,
    is_valid,
    type_flags,
)
from ledgerhawk.functions.shaping import explode_records, alias_columns
from ledgerhawk.functions.times import PERIOD_SECONDS, rate_per_second, period_start
from ledgerhawk.models.registry import PRODUCTION_MODEL, load_model
from ledgerhawk.operators.messages import decode
from ledgerhawk.operators.metrics import METRICS, OUTCOMES, outcome_counts, with_metrics
from ledgerhawk.operators.running import RunningAggregate, with_running
from ledgerhawk.schema import LABEL, NUMERIC_FEATURES
from ledgerhawk.sources.tables import stream_table
from ledgerhawk.streaming.runner import SMALL_STATE_CONF, StreamJob, StreamOptions
from ledgerhawk.streaming.state import upsert_counts

_MINUTE_SECONDS = PERIOD_SECONDS["minute"]
_VELOCITY_SLIDE_SECONDS = 5


def stream_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track scoring KPIs, including running totals of received, scored and flagged messages.

    Each micro-batch upserts the totals into ``kpis``, whose ``display`` column holds the rates
    rounded to two decimal places. The totals are checkpointed, so restarts do not double-count.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    model = load_model(spark, model_dir or data_dir, model_id)
    decoded = decode(job.messages(), ["type", *NUMERIC_FEATURES]).withColumns(
        type_flags()
    )
    received = count("*")
    scored = count("anomaly_score")
    alerts = count_if(is_predicted_fraud())
    rate_exprs = {
        "fraud_rate_pct": percent(alerts, scored),
        "rows_per_second": rate_per_second(
            scored, F.min("broker_time"), F.max("broker_time")
        ),
    }
    kpi_exprs = {
        "received": received,
        "rejected": received - scored,
        "scored": scored,
        "alerts": alerts,
        "normal": scored - alerts,
        **rate_exprs,
    }
    totals = (
        model.score(decoded, only_if=is_valid())
        .agg(*alias_columns(kpi_exprs))
        .withColumn(
            "display", struct(*[F.round(name, 2).alias(name) for name in rate_exprs])
        )
    )
    # The table is empty until the first message arrives; aggregate to get a row of zeros in that case.
    latest = upsert_counts(job, "kpis", totals, keys=[])
    return latest.agg(*[zero_if_null(F.max(name)).alias(name) for name in kpi_exprs])


def stream_model_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Compute hourly model evaluation metrics from the labelled payments in the stream.

    Confusion matrix counts are upserted into the ``outcomes`` table, so a drop in recall is
    visible before the next offline evaluation on the ledger.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    model = load_model(spark, model_dir or data_dir, model_id)
    decoded = decode(job.messages(), ["type", *NUMERIC_FEATURES, LABEL])
    scored = model.score(
        decoded.filter(is_valid() & is_labelled()).withColumns(type_flags())
    )
    hour_start = period_start("broker_time", PERIOD_SECONDS["hour"]).alias("hour_start")
    confusion_counts = scored.groupBy(hour_start).agg(
        *alias_columns(outcome_counts(is_predicted_fraud()))
    )
    hourly_metrics = with_metrics(
        upsert_counts(job, "outcomes", confusion_counts, ["hour_start"])
    )
    return hourly_metrics.select("hour_start", *OUTCOMES, *METRICS)


def stream_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track topic throughput as the number of messages per minute of broker time.

    All messages are counted, regardless of payload. The counts are upserted into ``minutes`` and
    returned with a running total.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    minute_start = period_start("broker_time", _MINUTE_SECONDS).alias("minute_start")
    counts = job.messages().groupBy(minute_start).agg(count("*").alias("messages"))
    minute_counts = upsert_counts(job, "minutes", counts, ["minute_start"])
    with_sort_key = minute_counts.withColumn("second", unix_seconds("minute_start"))
    running_aggs = {"total_messages": RunningAggregate.sum("messages")}
    return with_running(with_sort_key, [], "second", running_aggs).drop("second")


def stream_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track payment velocity over a sliding window to reveal bursts that per-minute totals hide.

    Windows span one minute of event time and slide every five seconds. Each message is counted
    once, in a five-second bucket of the ``slots`` table, and each bucket is then rolled up into its
    twelve overlapping windows. Every row also includes the overall mean and maximum rate.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    slide = _VELOCITY_SLIDE_SECONDS
    counts = (
        _read_event_times(job)
        .groupBy(period_start("event_time", slide).alias("slot_start"))
        .count()
    )
    buckets = upsert_counts(job, "slots", counts, ["slot_start"])

    start = unix_seconds("slot_start")
    windows = (
        buckets.withColumn(
            "end", explode(sequence(start + slide, start + _MINUTE_SECONDS, lit(slide)))
        )
        .groupBy(timestamp_seconds("end").alias("window_end"))
        .agg(F.sum("count").alias("messages"))
        .withColumn("rows_per_second", col("messages") / _MINUTE_SECONDS)
    )
    rate = col("rows_per_second")
    rate_stats = windows.agg(
        struct(avg(rate).alias("mean_rate"), F.max(rate).alias("max_rate"))
    )
    return windows.withColumn("overall", rate_stats.scalar()).select(
        *windows.columns, "overall.*"
    )


def stream_watermark_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    wait_seconds: int = 10,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Emit a final count for each one-minute event-time window, at the cost of dropping late data.

    When the watermark passes a window, it is written once to ``closed_minutes`` and its state is
    evicted. The result also includes open windows, read from the checkpoint's state store.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    counts = (
        _read_event_times(job)
        .withWatermark("event_time", f"{wait_seconds} seconds")
        .groupBy(window("event_time", "1 minute"))
        .count()
    )
    columns = ("minute_start", "messages")
    closed_windows = job.append(
        "closed_minutes",
        counts.select("window.start", "count").toDF(*columns),
        SMALL_STATE_CONF,
    )
    if not (job.checkpoint / "state").exists():
        return closed_windows
    state = spark.read.format("statestore").load(str(job.checkpoint))
    open_windows = state.select("key.window.start", "value.count").toDF(*columns)
    # Deduplicate: a job stopped mid-batch may have written a window that is still in the state store.
    by_minute = closed_windows.unionByName(open_windows).groupBy("minute_start")
    return by_minute.agg(F.max("messages").alias("messages"))


def _read_event_times(job: StreamJob) -> DataFrame:
    return decode(job.messages(), ["timestamp"]).select("event_time").dropna()


def alerts_over_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count alerts per minute, hour and day for the dashboard's trend charts.

    Streams the ``fraud_alerts`` table and upserts the counts into ``alert_counts``. Alerts are
    bucketed by detection time, no matter how late they were inserted.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    alerts = stream_table(
        job.source_table("fraud_alerts"), "fraud_alerts", options.max_per_batch
    )
    periods = explode_records(
        {"grain": grain, "period_start": period_start("detection_time", seconds)}
        for grain, seconds in PERIOD_SECONDS.items()
    )
    key_cols = ["grain", "period_start"]
    counts = (
        alerts.filter(col("prediction") == 1)
        .select(periods)
        .groupBy(*key_cols)
        .agg(count("*").alias("alerts"))
    )
    return upsert_counts(job, "alert_counts", counts, key_cols)
