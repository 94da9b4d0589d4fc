"""Streaming jobs that produce feature rows, classifications and previews from payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgerhawk.functions import payments
from ledgerhawk.location import Location
from ledgerhawk.models.classifiers import (
    FraudClassifier,
    RandomForestSettings,
    fit_random_forest,
)
from ledgerhawk.models.registry import PRODUCTION_MODEL, load_model, load_scaler
from ledgerhawk.operators.messages import decode
from ledgerhawk.operators.requests import require_features
from ledgerhawk.plans.materialize import cached
from ledgerhawk.schema import ARRIVAL_ORDER, MESSAGE_KEY, REQUEST_FIELDS, TYPE_FLAGS
from ledgerhawk.sources.tables import read_training_examples
from ledgerhawk.streaming.alerting import decode_valid_payments
from ledgerhawk.streaming.detection import PREVIEW_ROWS, PreviewLog
from ledgerhawk.streaming.runner import StreamJob, StreamOptions


def stream_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
    high_value_threshold: float = payments.HIGH_VALUE_AMOUNT,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append one model-ready row per well-formed message to the ``features`` table.

    Features are scaled with the stored model's scaler; nothing is fitted on the stream.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    scaler = load_scaler(spark, model_dir or data_dir, model_id)
    enriched_df = (
        decode(job.messages())
        .filter(payments.is_well_formed())
        .withColumns(
            payments.risk_features(high_value_threshold) | payments.type_flags()
        )
    )
    features_df = scaler.transform(require_features(enriched_df)).select(
        *MESSAGE_KEY,
        "transaction_id",
        *payments.RISK_FEATURES,
        *TYPE_FLAGS,
        *scaler.output_columns,
    )
    return job.append("features", features_df)


def stream_classify_confidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    classifier_dir: str | None = None,
    settings: RandomForestSettings = RandomForestSettings(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Predict a label and confidence for each streamed payment with a supervised classifier.

    Without ``classifier_dir``, the first run fits a random forest on the ledger and saves it as
    ``classifier``. Results go to ``classified``, and messages with missing fields to ``unusable``.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    classifier_path = Location(spark, classifier_dir or job.output / "classifier")
    if not classifier_dir and not classifier_path.exists():
        fit_random_forest(
            read_training_examples(spark, data_dir), settings=settings
        ).save(classifier_path)
    classifier = FraudClassifier.load(classifier_path)

    is_usable = payments.is_classifiable().eqNullSafe(True)
    decoded_df = decode(job.messages(), ["transaction_id", *REQUEST_FIELDS])
    decoded_df = decoded_df.withColumn("payload", when(~is_usable, col("payload")))

    def classify(messages_df: DataFrame) -> DataFrame:
        label = (
            when(col("prediction") == 1, "Fraud").otherwise("Legitimate").alias("label")
        )
        predictions_df = classifier.classify(messages_df.filter(is_usable))
        return predictions_df.select(
            *MESSAGE_KEY, "transaction_id", label, "confidence"
        )

    def select_unusable(messages_df: DataFrame) -> DataFrame:
        return messages_df.filter(~is_usable).select(*ARRIVAL_ORDER, "payload")

    classified_table = job.delivery_log("classified", classify(decoded_df).schema)
    dead_letter_table = job.delivery_log("unusable", select_unusable(decoded_df).schema)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(batch_df):
            classified_table.append(classify(batch_df), batch_key)
            dead_letter_table.append(select_unusable(batch_df), batch_key)

    job.for_each_batch(decoded_df, process_batch)
    return classified_table.read()


def stream_batch_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
    n_rows: int = PREVIEW_ROWS,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Preview the earliest payments of each micro-batch so operators can monitor live scoring.

    Previews are logged and written to the ``previews`` table with the number of omitted payments.
    Every message is decoded and counted, but only the previewed ones need to be scored.
    """
    job = StreamJob(spark, data_dir, output_dir, options)
    model = load_model(spark, model_dir or data_dir, model_id)
    previews = PreviewLog(job, n_rows)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(batch_df):
            previews.show(
                model.score(previews.earliest(batch_df)), batch_df.count(), batch_key
            )

    job.for_each_batch(decode_valid_payments(job.messages()), process_batch)
    return previews.log.read()
