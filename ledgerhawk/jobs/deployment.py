"""Deployment jobs that recalibrate, package and promote stored models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, count_if, get, lit

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.functions.numbers import zero_if_null
from ledgerhawk.functions.payments import is_fraud, is_labelled, is_predicted_fraud
from ledgerhawk.functions.shaping import explode_records
from ledgerhawk.models import registry
from ledgerhawk.models.anomaly import AnomalyModel, raw_scores_by_model, scores_differ
from ledgerhawk.operators import metrics
from ledgerhawk.operators.quantiles import exact_quantiles
from ledgerhawk.plans.concurrency import run_concurrently
from ledgerhawk.plans.materialize import create_local_dataframe, pin
from ledgerhawk.schema import LABEL
from ledgerhawk.sources.output import JobOutput
from ledgerhawk.sources.tables import read_valid_payments


def calibrate_score_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Recalibrate the stored models' score offsets to correct drift in alert volume.

    For each model, counts the valid payments currently flagged and computes the offset at which
    the alert rate matches its contamination. If ``output_dir`` is set, the models are saved with
    their new offsets under ``packages``.
    """
    models = registry.load_stored_models(spark, data_dir, model_ids)
    valid_df = read_valid_payments(spark, data_dir, spread=True)
    calibration_df = pin(_calibrate(models, valid_df))
    if output_dir:
        packages_dir = JobOutput(spark, output_dir) / "packages"
        offsets = dict(
            calibration_df.select("model_id", "new_offset").dropna().collect()
        )
        for model in models:
            offset = offsets.get(model.model_id, model.score_offset)
            updated = replace(
                model, version=f"{model.version}-recalibrated", score_offset=offset
            )
            registry.save_package(
                updated, packages_dir / registry.package_name(updated)
            )
    return calibration_df


def _calibrate(models: Sequence[AnomalyModel], valid_df: DataFrame) -> DataFrame:
    settings_df = create_local_dataframe(
        valid_df.sparkSession,
        [
            dict(
                model_id=m.model_id,
                contamination=m.contamination,
                old_offset=m.score_offset,
            )
            for m in models
        ],
        "model_id string, contamination double, old_offset double",
    )
    scores_df = raw_scores_by_model(
        valid_df, {model.model_id: model.forest for model in models}
    )
    scores_df = scores_df.join(broadcast(settings_df), "model_id")

    counts_df = scores_df.groupBy("model_id").agg(
        count_if(col("raw_score") < col("old_offset")).alias("flagged")
    )
    group_keys = ["model_id", "contamination"]
    offsets_df = exact_quantiles(
        scores_df, group_keys, "raw_score", [col("contamination")]
    )
    return (
        settings_df.join(counts_df, "model_id", "left")
        .join(offsets_df, group_keys, "left")
        .select(
            *group_keys,
            zero_if_null("n_values").alias("n_rows"),
            "old_offset",
            zero_if_null("flagged").alias("flagged_before"),
            get("quantiles", 0).alias("new_offset"),
        )
    )


def compare_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline_id: str = registry.BASELINE_MODEL,
    challenger_id: str = registry.PRODUCTION_MODEL,
) -> DataFrame:
    """Evaluate two stored models on the ledger and promote one to production.

    The challenger is promoted if its recall is at least the baseline's. Writes ``comparison``, the
    ``tradeoffs`` report and the promoted model's package, ``production``.
    """
    if baseline_id == challenger_id:
        raise ConfigurationError(
            "the challenger must be another model than the baseline"
        )
    output = JobOutput(spark, output_dir)
    models = registry.load_stored_models(spark, data_dir, [baseline_id, challenger_id])
    baseline, challenger = models
    labelled_df = read_valid_payments(spark, data_dir, spread=True).filter(
        is_labelled()
    )
    score_cols = {
        "baseline": baseline.anomaly_score(),
        "challenger": challenger.anomaly_score(),
    }
    outcome_counts = explode_records(
        {"model_id": model.model_id, **metrics.outcome_counts(is_predicted_fraud(role))}
        for role, model in zip(score_cols, models, strict=True)
    )
    metrics_df = pin(
        metrics.with_metrics(labelled_df.withColumns(score_cols).agg(outcome_counts))
    )

    model_metrics = {row.model_id: row.asDict() for row in metrics_df.collect()}
    should_promote = (
        model_metrics[challenger_id]["recall"] >= model_metrics[baseline_id]["recall"]
    )
    promoted_model = challenger if should_promote else baseline
    comparison_df = metrics_df.select(
        "model_id",
        *metrics.OUTCOMES,
        "predicted_frauds",
        *metrics.METRICS,
        (col("model_id") == promoted_model.model_id).alias("promoted"),
    )
    output.csv("comparison", comparison_df.coalesce(1), metrics.METRIC_PLACES)
    output.report(
        "tradeoffs", metrics.tradeoffs(metrics_df, baseline_id).first().asDict()
    )
    metadata = {
        "stage": "production",
        "metrics": model_metrics[promoted_model.model_id],
    }
    registry.save_package(promoted_model, output / "production", metadata)
    return comparison_df


def package_model_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Save each stored model as a standalone package and verify that its scores are unchanged.

    Packages are written under ``packages``. Each is reloaded and compared with the stored model on
    all valid payments. The returned model cards are also appended to the ``versions`` table, once
    per version.
    """
    output = JobOutput(spark, output_dir)

    def save_and_reload(model: AnomalyModel) -> AnomalyModel:
        package_dir = output / "packages" / registry.package_name(model)
        registry.save_package(model, package_dir)
        return registry.load_package(package_dir)

    models = registry.load_stored_models(spark, data_dir, model_ids)
    loaded_models = run_concurrently(
        spark, *[partial(save_and_reload, model) for model in models]
    )
    score_cols, cards = [], []
    for index, (stored, loaded) in enumerate(zip(models, loaded_models, strict=True)):
        stored_col = f"stored{index}"
        loaded_col = f"loaded{index}"
        score_cols += [
            stored.anomaly_score().alias(stored_col),
            loaded.anomaly_score().alias(loaded_col),
        ]
        cards.append(_build_model_card(loaded, stored_col, loaded_col))

    scored_df = read_valid_payments(spark, data_dir, spread=True).select(
        LABEL, *score_cols
    )
    model_cards_df = pin(scored_df.agg(explode_records(cards)))
    output.append_new(
        "versions", model_cards_df.coalesce(1), ["model_id", "model_version"]
    )
    return model_cards_df


def _build_model_card(
    model: AnomalyModel, stored_col: str, loaded_col: str
) -> dict[str, Any]:
    return {
        "model_id": model.model_id,
        "model_version": model.version,
        "contamination": model.contamination,
        "sample_size": model.forest.sample_size,
        "feature_names": list(model.scaler.features),
        "n_trees": model.forest.n_trees,
        "n_nodes": lit(model.forest.n_nodes).cast("bigint"),
        "rows_scored": count("*"),
        "actual_frauds": count_if(is_fraud()),
        "predicted_frauds": count_if(is_predicted_fraud(loaded_col)),
        "true_positives": count_if(is_fraud() & is_predicted_fraud(loaded_col)),
        "mean_score": avg(loaded_col),
        "mismatches": count_if(scores_differ(stored_col, loaded_col)),
    }
