"""Train and compare supervised fraud classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerhawk.functions.payments import is_labelled
from ledgerhawk.models import classifiers
from ledgerhawk.models.classifiers import RandomForestSettings
from ledgerhawk.operators.cleaning import deduplicate
from ledgerhawk.operators.datasets import SUPERVISED_FIELDS, build_supervised_dataset
from ledgerhawk.operators.encoding import Vocabulary
from ledgerhawk.operators.metrics import (
    METRIC_PLACES,
    METRICS,
    OUTCOMES,
    class_report,
    evaluate,
)
from ledgerhawk.operators.sampling import is_test, is_train, stratified_split
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import create_local_dataframe, pin, stage
from ledgerhawk.schema import LABEL, REQUEST_FIELDS
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_ledger, read_training_examples


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RandomForestSettings = RandomForestSettings(),
) -> DataFrame:
    """Train a random forest on an 80/20 split of the preprocessed ledger and classify both splits.

    Saves the model as ``classifier``, along with the accuracy, confusion matrix and per-class
    report for the test set.
    """
    output = JobOutput(spark, output_dir)
    deduped_df = deduplicate(read_ledger(spark, data_dir))
    deduped_df = stage(deduped_df.select("row_id", *SUPERVISED_FIELDS))
    labelled_df = stage(
        build_supervised_dataset(deduped_df).dropna().filter(is_labelled())
    )
    split_df = stratified_split(labelled_df, LABEL, seed=settings.seed)
    type_vocab = Vocabulary.fit(deduped_df)
    classifier = classifiers.fit_random_forest(
        split_df.filter(is_train()), type_vocab, settings
    )

    def write_reports() -> None:
        metrics_df = pin(_judge(classifier, split_df))
        output.report(
            "test_results", metrics_df.select("accuracy", *OUTCOMES).first().asDict()
        )
        output.csv("class_report", class_report(metrics_df), METRIC_PLACES)

    run_concurrently(
        spark, write_reports, partial(classifier.save, output / "classifier")
    )
    predictions_df = classifier.classify(split_df)
    return predictions_df.select(
        "row_id", LABEL, "split", "fraud_probability", "prediction"
    )


def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RandomForestSettings = RandomForestSettings(n_trees=100),
) -> DataFrame:
    """Compare a random forest against a logistic regression baseline.

    Both are trained and evaluated on the same 80/20 split of the complete, labelled payments.
    The random forest is saved as ``classifier``.
    """
    split_df = stratified_split(
        read_training_examples(spark, data_dir), LABEL, seed=settings.seed
    )
    train_df = split_df.filter(is_train())

    def run_logistic() -> DataFrame:
        classifier = classifiers.fit_logistic_model(train_df)
        return _judge(classifier, split_df).withColumn(
            "model", lit("logistic_regression")
        )

    def run_forest() -> DataFrame:
        classifier = classifiers.fit_random_forest(train_df, settings=settings)
        classifier.save(JobOutput(spark, output_dir) / "classifier")
        return _judge(classifier, split_df).withColumn("model", lit("random_forest"))

    logistic_df, forest_df, n_train = run_concurrently(
        spark, run_logistic, run_forest, train_df.count
    )
    return logistic_df.unionByName(forest_df).select(
        "model",
        lit(n_train).cast("bigint").alias("train_rows"),
        col("n_rows").alias("test_rows"),
        "actual_frauds",
        *OUTCOMES,
        *METRICS,
    )


def _judge(classifier: classifiers.FraudClassifier, split_df: DataFrame) -> DataFrame:
    return evaluate(
        classifier.classify(split_df.filter(is_test())), col("prediction") == 1
    )


def fit_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    max_iterations: int = classifiers.MAX_ITERATIONS,
) -> DataFrame:
    """Fit a logistic regression on the request fields and return its coefficients.

    The model is trained on all complete, labelled payments, and coefficients are on the original
    feature scale. If either class is missing, the loss has no minimum and the result is empty.
    """
    train_df = read_training_examples(spark, data_dir)
    schema = "term string, coefficient double, n_rows bigint, objective double"
    if train_df.select(LABEL).distinct().count() < 2:
        return create_local_dataframe(spark, [], schema)

    classifier = classifiers.fit_logistic_model(train_df, max_iterations=max_iterations)
    fit_stats = classifiers.logistic_objective(classifier, train_df).first().asDict()
    weights = dict(
        zip(REQUEST_FIELDS, classifier.model.coefficients.toArray(), strict=True)
    )
    terms = weights | {"intercept": classifier.model.intercept}
    records = [
        {"term": term, "coefficient": weight, **fit_stats}
        for term, weight in terms.items()
    ]
    return create_local_dataframe(spark, records, schema)
