"""Anomaly detection model: an isolation forest and the score offset used to classify payments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when

from ledgerhawk.errors import MissingInputError
from ledgerhawk.functions.payments import is_predicted_fraud, prediction
from ledgerhawk.functions.shaping import explode_records
from ledgerhawk.models.forest import Forest
from ledgerhawk.models.forest_training import ForestSettings, grow_trees
from ledgerhawk.operators.quantiles import tail_quantile
from ledgerhawk.operators.scaling import Scaler
from ledgerhawk.plans.materialize import stage
from ledgerhawk.schema import MODEL_FEATURES, to_ddl, require_columns

# Schema, labels and score precision of a scoring response.
PREDICTION_FIELDS = {
    "prediction": "int",
    "anomaly_score": "double",
    "is_fraud": "boolean",
    "label": "string",
}
FRAUD_LABEL = "FRAUD"
NORMAL_LABEL = "NORMAL"
SCORE_PLACES = 6

_SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class AnomalyModel:
    """Scores payments; a negative ``anomaly_score`` indicates suspected fraud."""

    model_id: str
    version: str
    trained_at: datetime
    forest: Forest
    contamination: float
    score_offset: float

    @classmethod
    def newly_trained(
        cls, model_id: str, forest: Forest, contamination: float, score_offset: float
    ) -> AnomalyModel:
        """Create a model versioned with the current UTC timestamp."""
        now = datetime.now(UTC)
        return cls(
            model_id, f"{now:%Y%m%d.%H%M%S}", now, forest, contamination, score_offset
        )

    @property
    def scaler(self) -> Scaler:
        return self.forest.scaler

    def anomaly_score(self, only_if: Column | None = None) -> Column:
        """Return the unrounded score, or null if a feature is invalid or ``only_if`` is not met."""
        return self.forest.raw_score(only_if) - self.score_offset

    def score(self, df: DataFrame, only_if: Column | None = None) -> DataFrame:
        """Add ``anomaly_score`` and ``prediction`` to a table or stream of unscaled features."""
        require_columns(df, self.scaler.features, f"the input of model {self.model_id}")
        scored_df = df.withColumn("anomaly_score", self.anomaly_score(only_if))
        return scored_df.withColumn("prediction", prediction())

    def answer(self, df: DataFrame, only_if: Column | None = None) -> DataFrame:
        """Add the ``PREDICTION_FIELDS`` columns. The prediction uses the unrounded score."""
        return self.score(df, only_if).withColumns(
            {
                "anomaly_score": F.round("anomaly_score", SCORE_PLACES),
                "is_fraud": is_predicted_fraud(),
                "label": when(is_predicted_fraud(), FRAUD_LABEL).when(
                    ~is_predicted_fraud(), NORMAL_LABEL
                ),
            }
        )

    def register(self, spark: SparkSession, name: str) -> None:
        """Register a SQL prediction UDF, called as ``name(<unscaled features in model order>)``."""
        raw_score = self.forest.batch_scorer
        offset = self.score_offset

        def predict(*features: pa.Array) -> pa.Array:
            score = pc.subtract(raw_score(*features), offset)
            is_fraud = pc.less(score, 0)
            fields = [
                is_fraud.cast(pa.int32()),
                pc.round(score, SCORE_PLACES, "half_towards_infinity"),
                is_fraud,
                pc.if_else(is_fraud, FRAUD_LABEL, NORMAL_LABEL),
            ]
            return pa.StructArray.from_arrays(fields, list(PREDICTION_FIELDS))

        spark.udf.register(name, arrow_udf(predict, to_ddl(PREDICTION_FIELDS)))


def scores_differ(left_col: str, right_col: str) -> Column:
    """Return whether two score columns differ by more than the floating-point tolerance."""
    return F.abs(col(left_col) - col(right_col)) > _SCORE_TOLERANCE


def fit_scaler_for_training(
    train_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> Scaler:
    """Fit the scaler for a new model, raising an error if there are no valid training rows."""
    scaler = Scaler.fit(train_df, features)
    if not scaler.n_rows:
        raise MissingInputError("there are no valid rows to train on")
    return scaler


def fit_anomaly_model(
    df: DataFrame,
    settings: ForestSettings,
    model_id: str,
    train_filter: Column | None = None,
    keep: Sequence[str] = (),
    features: Sequence[str] = MODEL_FEATURES,
) -> tuple[AnomalyModel, DataFrame]:
    """Fit the scaler, forest and offset, unsupervised, on the rows matching ``train_filter``.

    The offset is the exact ``contamination`` quantile of the training rows' raw scores. Computing
    it requires a scoring pass, so all rows are scored in that pass and returned with the model.
    The returned DataFrame has the ``keep`` columns, ``anomaly_score`` and ``prediction``.
    """
    train_filter = lit(True) if train_filter is None else train_filter
    train_df = df.filter(train_filter)
    scaler = fit_scaler_for_training(train_df, features)
    trees = stage(grow_trees(train_df, scaler.scaled(), scaler.n_rows, settings))
    forest = Forest(
        trees, min(settings.max_samples, scaler.n_rows), scaler, settings.n_trees
    )

    raw_df = stage(
        df.select(
            *keep, train_filter.alias("_trained"), forest.raw_score().alias("_raw")
        )
    )
    offset = tail_quantile(
        raw_df.filter("_trained"), "_raw", settings.contamination, scaler.n_rows
    )
    scored_df = raw_df.select(*keep, (col("_raw") - offset).alias("anomaly_score"))
    model = AnomalyModel.newly_trained(model_id, forest, settings.contamination, offset)
    return model, scored_df.withColumn("prediction", prediction())


def raw_scores_by_model(
    df: DataFrame, forests: Mapping[str, Forest], keep: Sequence[str] = ()
) -> DataFrame:
    """Score with multiple forests in one pass, returning ``keep``, ``model_id`` and ``raw_score``.

    The scores are materialized, so the result is cheap to reuse.
    """
    score_cols = {model_id: f"_raw{i}" for i, model_id in enumerate(forests)}
    scores = [
        forest.raw_score().alias(score_cols[model_id])
        for model_id, forest in forests.items()
    ]
    per_model = explode_records(
        {"model_id": model_id, "raw_score": col(name)}
        for model_id, name in score_cols.items()
    )
    return stage(df.select(*keep, *scores)).select(*keep, per_model)
