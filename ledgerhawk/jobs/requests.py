"""Batch jobs that validate, score and log scoring requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size, when

from ledgerhawk.functions.payments import type_flags
from ledgerhawk.functions.times import utc_day
from ledgerhawk.location import Location
from ledgerhawk.models.anomaly import PREDICTION_FIELDS
from ledgerhawk.models.classifiers import (
    FraudClassifier,
    RandomForestSettings,
    fit_random_forest,
)
from ledgerhawk.models.registry import PRODUCTION_MODEL, load_model
from ledgerhawk.operators import requests
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import cached
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_table, read_training_examples


def check_feature_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scoring requests against the model's feature contract.

    A missing or non-numeric model feature makes a record invalid; extra fields are only reported.
    A body that is not a JSON object is treated as an empty object.
    """
    validated_df = requests.validate_features(_read_requests(spark, data_dir))
    return validated_df.select(
        "request_id", "is_valid", "missing_features", "wrong_type", "extra_fields"
    )


def align_features_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align records to the feature schema, zero-filling incomplete ones instead of rejecting them.

    Every JSON object yields the ten model features as doubles. Missing features default to 0 and
    are counted in ``filled``.
    """
    requests_df = _read_requests(spark, data_dir).select("request_id", "body")
    return requests.align_features(requests_df).drop("body")


def score_api_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Score each 'predict' request with the production model, or list its invalid fields.

    Writes the responses to ``answers``, and the request, fraud and normal totals to ``counts``.
    """
    output = JobOutput(spark, output_dir)
    model = load_model(spark, model_dir or data_dir, model_id)
    coerced_df = requests.coerce_requests(_read_requests(spark, data_dir, "predict"))
    scored_df = model.answer(
        coerced_df.withColumns(type_flags()), only_if=_is_accepted()
    )
    columns = ("request_id", "failed_fields", *PREDICTION_FIELDS)
    responses_df = output.table("answers", scored_df.select(*columns))
    counts_df = responses_df.agg(
        count("*").alias("requests"),
        count_if(col("is_fraud")).alias("fraud_answers"),
        count_if(~col("is_fraud")).alias("normal_answers"),
    )
    output.report("counts", counts_df.first().asDict())
    return responses_df


def score_feature_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_id: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Score 'features' requests, which contain precomputed model features.

    All ten features must be present as numbers or booleans. Writes the responses to ``answers``,
    and invalid requests with their failed fields to ``rejected``.
    """
    output = JobOutput(spark, output_dir)
    model = load_model(spark, model_dir or data_dir, model_id)
    parsed_df = requests.read_feature_records(
        _read_requests(spark, data_dir, "features")
    )
    with cached(_keep_body_if_rejected(parsed_df)) as requests_df:
        responses_df = model.answer(requests_df.filter(_is_accepted())).select(
            "request_id", *PREDICTION_FIELDS, lit(model.version).alias("model_version")
        )
        saved_df, _ = run_concurrently(
            spark,
            lambda: output.table("answers", responses_df),
            lambda: output.table("rejected", _select_rejected_requests(requests_df)),
        )
    return saved_df


def classify_and_log_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    classifier_dir: str | None = None,
    settings: RandomForestSettings = RandomForestSettings(),
) -> DataFrame:
    """Classify 'predict' requests with a random forest and append the results to an audit log.

    The model is loaded from ``classifier_dir`` if given, otherwise trained on the ledger.
    ``prediction_log`` is partitioned by day and deduplicates redelivered requests. Requests that
    cannot be classified are written to ``rejected``.
    """
    output = JobOutput(spark, output_dir)
    if classifier_dir:
        classifier = FraudClassifier.load(Location(spark, classifier_dir))
    else:
        classifier = fit_random_forest(
            read_training_examples(spark, data_dir), settings=settings
        )
    coerced_df = requests.coerce_requests(_read_requests(spark, data_dir, "predict"))
    coerced_df = requests.reject_unknown_types(coerced_df, classifier.types)
    with cached(_keep_body_if_rejected(coerced_df)) as requests_df:
        predictions_df = classifier.classify(requests_df.filter(_is_accepted())).select(
            "request_id",
            col("received_at").alias("logged_at"),
            col("step").try_cast("bigint"),
            "type",
            "amount",
            "prediction",
            when(col("prediction") == 1, "Fraud").otherwise("Normal").alias("label"),
            "confidence",
            utc_day("received_at").alias("day"),
        )
        log_df, _ = run_concurrently(
            spark,
            lambda: output.append_new(
                "prediction_log", predictions_df, ["request_id"], ["day"]
            ),
            lambda: output.append_new(
                "rejected", _select_rejected_requests(requests_df), ["request_id"]
            ),
        )
    return log_df.drop("day")


def _read_requests(
    spark: SparkSession, data_dir: str, route: str | None = None
) -> DataFrame:
    requests_df = read_table(spark, data_dir, "score_requests", spread=True)
    return requests_df.filter(col("route") == route) if route else requests_df


def _is_accepted() -> Column:
    return size("failed_fields") == 0


def _keep_body_if_rejected(parsed_df: DataFrame) -> DataFrame:
    """Null out the bodies of accepted requests, as they are large and unused after parsing."""
    return parsed_df.withColumn("body", when(~_is_accepted(), col("body")))


def _select_rejected_requests(requests_df: DataFrame) -> DataFrame:
    rejected_df = requests_df.filter(~_is_accepted())
    return rejected_df.select("request_id", "received_at", "failed_fields", "body")
