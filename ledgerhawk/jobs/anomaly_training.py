"""Isolation forest training, hyperparameter tuning and validation jobs."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stddev_pop

from ledgerhawk.errors import SchemaError
from ledgerhawk.functions.payments import is_predicted_fraud
from ledgerhawk.location import Location
from ledgerhawk.models.anomaly import fit_anomaly_model, scores_differ
from ledgerhawk.models.forest_training import (
    BASELINE,
    PRODUCTION,
    ForestSettings,
    grow_trees,
)
from ledgerhawk.models.registry import BASELINE_MODEL, load_package, save_package
from ledgerhawk.models.tuning import ForestSearch, SearchGrid, Trial, select_best_trial
from ledgerhawk.operators.datasets import split_anomaly_dataset
from ledgerhawk.operators.metrics import METRIC_PLACES, METRICS, OUTCOMES, evaluate
from ledgerhawk.operators.sampling import DEFAULT_SEED, is_test, is_train
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import create_local_dataframe
from ledgerhawk.schema import LABEL, MODEL_FEATURES, to_ddl
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_table, read_valid_payments

_STABILITY_DECIMALS = 8

_TRIAL_COLUMNS = {
    "model_id": "string",
    "contamination": "double",
    "n_estimators": "int",
    "max_samples": "string",
    "max_features": "double",
    **dict.fromkeys(
        ("test_rows", "actual_frauds", "predicted_frauds", *OUTCOMES), "bigint"
    ),
    **dict.fromkeys(METRICS, "double"),
    "is_best": "boolean",
}


def train_isolation_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = BASELINE,
) -> DataFrame:
    """Train uncalibrated isolation trees for inspection or for storage with other models.

    The trees are fitted on the unscaled features of all valid payments, have no score offset yet,
    and are written to the ``trees`` table.
    """
    valid = read_valid_payments(spark, data_dir)
    trees = grow_trees(
        valid, [col(name) for name in MODEL_FEATURES], valid.count(), settings
    )
    return JobOutput(spark, output_dir).table("trees", trees.drop("max_features"))


def train_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = BASELINE,
    model_id: str = BASELINE_MODEL,
) -> DataFrame:
    """Train an isolation forest on an 80/20 train/test split of the ledger and score both sets.

    Saves the ``model`` package, verifies that it produces the same scores after reloading, and
    exports the scored test set as ``test_results``. Test scores are also written to the
    ``holdout_scores`` table for the evaluation jobs.
    """
    output = JobOutput(spark, output_dir)
    dataset = split_anomaly_dataset(
        read_table(spark, data_dir, "txn_history"), settings.seed
    )
    model, scored = fit_anomaly_model(
        dataset, settings, model_id, is_train(), keep=dataset.columns
    )
    test_df = scored.filter(is_test())

    def save_and_verify() -> None:
        metrics = evaluate(test_df, is_predicted_fraud()).first()
        metadata = {
            "parameters": asdict(settings),
            "training_rows": model.scaler.n_rows,
            "test_rows": metrics.n_rows,
            "predicted_classes": _class_counts(
                metrics.predicted_frauds, metrics.n_rows
            ),
            "actual_classes": _class_counts(metrics.actual_frauds, metrics.n_rows),
            "metrics": {name: metrics[name] for name in (*METRICS, *OUTCOMES)},
        }
        save_package(model, output / "model", metadata)
        _check_saved_model(output / "model", test_df)

    results = model.scaler.transform(test_df).select(
        "row_id", *model.scaler.output_columns, LABEL, "prediction", "anomaly_score"
    )
    holdout_scores = test_df.select(
        "row_id", lit(model_id).alias("model_id"), "anomaly_score"
    )
    run_concurrently(
        spark,
        save_and_verify,
        partial(output.csv, "test_results", results),
        partial(output.table, "holdout_scores.parquet", holdout_scores),
    )
    return scored.select("row_id", LABEL, "split", "anomaly_score", "prediction")


def _class_counts(n_frauds: int, n_rows: int) -> dict[str, int]:
    return {"normal": n_rows - n_frauds, "fraud": n_frauds}


def _check_saved_model(package: Location, scored: DataFrame) -> None:
    rescored = scored.select(
        "anomaly_score", load_package(package).anomaly_score().alias("again")
    )
    if mismatches := rescored.filter(scores_differ("anomaly_score", "again")).count():
        raise SchemaError(
            f"the model saved in {package} scores {mismatches} rows differently"
        )


def tune_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grid: SearchGrid = SearchGrid(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid-search forest hyperparameters and select the model with the highest test recall.

    Ties are broken by F1, and all trials use the same test set. Writes ``comparison`` and the
    ``best_model`` package, whose metadata holds the best trial's settings and metrics.
    """
    output = JobOutput(spark, output_dir)
    dataset = split_anomaly_dataset(read_table(spark, data_dir, "txn_history"), seed)
    trials = ForestSearch(dataset, grid, seed).run()
    best = select_best_trial(trials)
    records = [_describe_trial(trial) | {"is_best": trial is best} for trial in trials]
    comparison = create_local_dataframe(spark, records, to_ddl(_TRIAL_COLUMNS))
    output.csv("comparison", comparison.coalesce(1), METRIC_PLACES)
    metadata = {
        "parameters": asdict(best.settings),
        "metrics": best.figures,
        "trials": len(trials),
    }
    save_package(best.model, output / "best_model", metadata)
    return comparison


def _describe_trial(trial: Trial) -> dict:
    settings = trial.settings
    is_default_size = settings.max_samples == BASELINE.max_samples
    return {
        "model_id": trial.model.model_id,
        "contamination": settings.contamination,
        "n_estimators": settings.n_trees,
        "max_samples": "auto" if is_default_size else str(settings.max_samples),
        "max_features": settings.max_features,
        "test_rows": trial.figures["n_rows"],
        **trial.figures,
    }


def model_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ForestSettings = PRODUCTION,
    seeds: Sequence[int] = (DEFAULT_SEED,) * 3,
) -> DataFrame:
    """Retrain the forest from scratch for each seed and measure the variation in test metrics.

    All runs share one train/test split, seeded by ``settings``. Identical ``seeds`` check that
    training is reproducible; different ones measure sensitivity to the random seed.
    """
    dataset = split_anomaly_dataset(
        read_table(spark, data_dir, "txn_history"), settings.seed
    )

    def refit(run_no: int, seed: int) -> DataFrame:
        run_settings = replace(settings, seed=seed)
        _, scored = fit_anomaly_model(
            dataset, run_settings, f"run{run_no}", is_train(), ["split", LABEL]
        )
        metrics = evaluate(scored.filter(is_test()), is_predicted_fraud())
        return metrics.withColumn("run_no", lit(run_no))

    refits = [
        partial(refit, run_no, seed) for run_no, seed in enumerate(seeds, start=1)
    ]
    runs = reduce(DataFrame.unionByName, run_concurrently(spark, *refits))
    stddev_columns = {
        "precision": "precision_std",
        "recall": "recall_std",
        "f1_score": "f1_std",
    }
    return runs.select(
        "run_no",
        col("n_rows").alias("test_rows"),
        "actual_frauds",
        "true_positives",
        "false_positives",
        *stddev_columns,
        *[
            F.round(
                stddev_pop(metric).over(Window.partitionBy()), _STABILITY_DECIMALS
            ).alias(name)
            for metric, name in stddev_columns.items()
        ],
    ).withColumn("is_stable", col("recall_std") == 0)
